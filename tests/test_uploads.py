"""Whole statement uploads: golden ledger and report, broken files, single-file export.

The statements, accounts and projects below are invented for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.report import returns_report
from kassenbuch.operators.uploads import REASONS, bound_of, judge_uploads, lines_of, records_of, rejected_of, tagged_of, typed_of
from kassenbuch.plans.uploads import run_investment_ledger

HEADER = "Buchung;Valuta;Auftraggeber/Empfänger;Buchungstext;Verwendungszweck;Saldo;Währung;Betrag;Währung"
GOLDEN = [
    "02.01.2024;02.01.2024;Fund Desk;Überweisung;Order 71001 Solar Roofs;9.000,00;EUR;-1.000,00;EUR",
    "15.02.2024;16.02.2024;Fund Desk;Gutschrift;Interest SOLAR RO OFS, Q1;9.062,50;EUR;62,50;EUR",
    "01.03.2024;01.03.2024;Corner Shop;Lastschrift;Groceries;9.020,33;EUR;-42,17;EUR",
    "05.04.2024;05.04.2024;Grüne Wärme eG;Gutschrift;;9.045,33;EUR;25,00;EUR",
    '06.05.2024;06.05.2024;;Überweisung;"Ref 71003; ""final""";8.545,33;EUR;-500,00;EUR',
    "07.06.2024;07.06.2024;Wind Farm II BV;Gutschrift;Redemption;9.095,33;EUR;550,00;EUR",
    "08.07.2024;08.07.2024;Battery;Gutschrift;Park fee;9.096,33;EUR;1,00;EUR",
]
GOLDEN_LEDGER = [
    (dt.date(2024, 1, 2), Decimal("-1000.00"), "order 71001 solar roofs", "Solar Roofs"),
    (dt.date(2024, 2, 15), Decimal("62.50"), "interest solar ro ofs, q1", "Solar Roofs"),
    (dt.date(2024, 4, 5), Decimal("25.00"), None, "Grüne Wärme"),
    (dt.date(2024, 5, 6), Decimal("-500.00"), 'ref 71003; "final"', "Wind Farm II"),
    (dt.date(2024, 6, 7), Decimal("550.00"), "redemption", "Wind Farm II"),
]
GOLDEN_CSV = (
    "2024-01-02,-1000.00,order 71001 solar roofs,Solar Roofs\n"
    '2024-02-15,62.50,"interest solar ro ofs, q1",Solar Roofs\n'
    "2024-04-05,25.00,,Grüne Wärme\n"
    '2024-05-06,-500.00,"ref 71003; \\"final\\"",Wind Farm II\n'
    "2024-06-07,550.00,redemption,Wind Farm II\n"
)
RULES = [
    ("Solar Roofs", "71001"), ("Solar Roofs", "Solar Roofs"),
    ("Solar Roofs (Round 2)", "71002"), ("Solar Roofs (Round 2)", "Sun Power 2"),
    ("Wind Farm II", "71003"), ("Wind Farm II", "Wind Farm II"),
    ("Grüne Wärme", "71004"), ("Grüne Wärme", "GRÜNE WÄ RME"),
    ("Battery Park", "71005"), ("Battery Park", "Battery Park"),
]
PREAMBLE = ['"Umsätze Girokonto";"Zeitraum"', "", '"Kontonummer";"XX00"', "", "", "a", "b", "", "c", "d", "", "e", ""]


def export(lines, preamble=PREAMBLE, end="\n", final=True) -> bytes:
    text = end.join(preamble + lines) + (end if final else "")
    return text.encode("iso-8859-1")


def uploads(spark, contents):
    rows = [
        (i + 1, 10, f"statement_{i}.csv", dt.datetime(2024, 8, 1) + dt.timedelta(hours=i), bytearray(c))
        for i, c in enumerate(contents)
    ]
    return spark.createDataFrame(
        rows, "file_id bigint, account_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"
    )


@pytest.fixture(scope="module")
def rules(spark):
    return AliasRules.load(spark.createDataFrame(RULES, "project string, alias string"))


def ledger_rows(spark, rules, contents):
    judged = judge_uploads(uploads(spark, contents), rules)
    return sorted(
        (tuple(r) for r in tagged_of(judged).select("booking_date", "amount", "memo", "project").collect()),
        key=repr,
    ), {r.file_id: r.reason for r in judged.collect()}


def test_golden_ledger(spark, rules):
    rows, reasons = ledger_rows(spark, rules, [export([HEADER] + GOLDEN)])
    assert rows == sorted(GOLDEN_LEDGER, key=repr)
    assert reasons == {1: None}


def test_golden_report(spark, rules):
    judged = judge_uploads(uploads(spark, [export([HEADER] + GOLDEN)]), rules)
    report = {r.project: tuple(r)[1:] for r in returns_report(tagged_of(judged), ["project"]).collect()}
    assert report == {
        "Grüne Wärme": (Decimal("0.00"), Decimal("25.00"), Decimal("25.00"), True, None),
        "Solar Roofs": (Decimal("-1000.00"), Decimal("62.50"), Decimal("-937.50"), True, Decimal("-93.75")),
        "Wind Farm II": (Decimal("-500.00"), Decimal("550.00"), Decimal("50.00"), True, Decimal("10.00")),
    }


@pytest.mark.parametrize("end,final", [("\n", True), ("\r\n", True), ("\r", True), ("\n", False), ("\r\n", False)])
def test_line_ends(spark, rules, end, final):
    rows, _ = ledger_rows(spark, rules, [export([HEADER] + GOLDEN, end=end, final=final)])
    assert rows == sorted(GOLDEN_LEDGER, key=repr)


def test_lines_numbered_after_preamble(spark):
    # Content ends "...\n\n": one blank line, and the final line end starts no line.
    lines = lines_of(uploads(spark, [export([HEADER, GOLDEN[0], "", ""], final=False)])).collect()
    assert [(r.line_no, r.line) for r in lines] == [(14, HEADER), (15, GOLDEN[0]), (16, "")]


def test_blank_lines_and_repeated_headers_ignored(spark, rules):
    body = [HEADER, GOLDEN[0], "", HEADER, GOLDEN[1], "   "] + GOLDEN[2:]
    rows, reasons = ledger_rows(spark, rules, [export(body)])
    assert rows == sorted(GOLDEN_LEDGER, key=repr) and reasons == {1: None}


def test_swapped_columns_bind_by_name(spark, rules):
    def swap(line):
        f = line.split(";", 2)
        return ";".join([f[1], f[0], f[2]])

    rows, _ = ledger_rows(spark, rules, [export([swap(HEADER)] + [swap(g) for g in GOLDEN])])
    assert rows == sorted(GOLDEN_LEDGER, key=repr)


def test_quoted_header_and_extra_column(spark):
    header = ";".join(f'"{h}"' for h in HEADER.split(";")) + ";Extra"
    body = [header] + [g + ";x" for g in GOLDEN[:2]]
    bound = bound_of(judge_uploads(uploads(spark, [export(body)]), None)).collect()
    assert [r.amount for r in bound] == ["-1.000,00", "62,50"]
    assert bound[0].balance_currency == "EUR" and bound[0].memo == "Order 71001 Solar Roofs"


@pytest.mark.parametrize(
    "body,reason",
    [
        ([], "no_header"),
        ([HEADER.replace("Betrag", "Umsatz")] + GOLDEN, "missing_column"),
        ([HEADER.replace("Währung", "Waehrung", 1)] + GOLDEN, "missing_column"),
        ([HEADER, GOLDEN[0] + ";extra"], "malformed_record"),
        ([HEADER, GOLDEN[0].rsplit(";", 1)[0]], "malformed_record"),
        ([HEADER, GOLDEN[0].replace("Order", 'Or"der')], "malformed_record"),
        ([HEADER, GOLDEN[4].replace('""final""', '"final"')], "malformed_record"),
        ([HEADER, GOLDEN[2].replace("9.020,33", "+9.020,33")], "bad_money"),
        ([HEADER, GOLDEN[2].replace("-42,17", "")], "bad_money"),
        ([HEADER, GOLDEN[0].replace("Order 71001", "Order 71001 71002")], "ambiguous_match"),
        ([HEADER], None),
    ],
)
def test_rejections(spark, rules, body, reason):
    judged = judge_uploads(uploads(spark, [export(body)]), rules)
    r = judged.first()
    assert r.reason == reason
    if reason is not None:
        assert reason in REASONS
        assert tagged_of(judged).count() == 0
        assert [x.reason for x in rejected_of(judged).collect()] == [reason]


def test_twelve_line_preamble_is_rejected(spark, rules):
    judged = judge_uploads(uploads(spark, [export([HEADER] + GOLDEN, preamble=PREAMBLE[:12])]), rules)
    assert judged.first().reason == "missing_column"


def test_rejected_upload_does_not_affect_others(spark, rules):
    good = export([HEADER] + GOLDEN)
    bad = export([HEADER, GOLDEN[0] + ";extra"])
    rows, reasons = ledger_rows(spark, rules, [good, bad, good])
    assert reasons == {1: None, 2: "malformed_record", 3: None}
    assert rows == sorted(GOLDEN_LEDGER * 2, key=repr)


def test_identical_records_stay_separate(spark, rules):
    rows, _ = ledger_rows(spark, rules, [export([HEADER, GOLDEN[0], GOLDEN[0]])])
    assert rows == [GOLDEN_LEDGER[0], GOLDEN_LEDGER[0]]


def test_typed_records_skip_bad_money_but_not_ambiguity(spark):
    amb = export([HEADER, GOLDEN[0].replace("Order 71001", "Order 71001 71002")])
    bad = export([HEADER, GOLDEN[2].replace("-42,17", "x")])
    typed = typed_of(judge_uploads(uploads(spark, [amb, bad]), None)).collect()
    assert [r.file_id for r in typed] == [1]
    records = records_of(judge_uploads(uploads(spark, [amb, bad]), None)).collect()
    assert sorted(r.file_id for r in records) == [1, 2]


def test_file_ledger_single_csv(spark, workdir):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    for i, part in enumerate([GOLDEN[:3], GOLDEN[3:]]):
        with open(os.path.join(src, f"s{i}.csv"), "wb") as f:
            f.write(export([HEADER] + part))
    rules = spark.createDataFrame(RULES, "project string, alias string")
    out = os.path.join(workdir, "ledger.csv")
    ledger, rejected = run_investment_ledger(spark, os.path.join(src, "*.csv"), rules, out)
    assert os.path.isfile(out) and rejected.count() == 0
    text = open(out, encoding="utf-8").read()
    assert sorted(text.splitlines()) == sorted(GOLDEN_CSV.splitlines())
    with pytest.raises(FileExistsError):
        run_investment_ledger(spark, os.path.join(src, "*.csv"), rules, out)
    run_investment_ledger(spark, os.path.join(src, "*.csv"), rules, out, overwrite=True)
    assert sorted(open(out, encoding="utf-8").read().splitlines()) == sorted(GOLDEN_CSV.splitlines())


def test_command_line_ledger(spark, workdir):
    from kassenbuch.__main__ import main

    src = os.path.join(workdir, "exports")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "wb") as f:
        f.write(export([HEADER] + GOLDEN))
    with open(os.path.join(src, "b.csv"), "wb") as f:
        f.write(export([HEADER, GOLDEN[0] + ";extra"]))
    rules = os.path.join(workdir, "rules.csv")
    with open(rules, "w", encoding="utf-8") as f:
        f.write("project,alias\n" + "".join(f"{p},{a}\n" for p, a in RULES))
    out = os.path.join(workdir, "out.csv")
    assert main(["ledger", "--input", os.path.join(src, "*.csv"), "--rules", rules, "--output", out]) == 0
    assert sorted(open(out, encoding="utf-8").read().splitlines()) == sorted(GOLDEN_CSV.splitlines())


def test_line_break_inside_quoted_memo_is_malformed(spark, rules):
    broken = GOLDEN[4].replace('""final""', '""fin\nal""')
    judged = judge_uploads(uploads(spark, [export([HEADER, broken])]), rules)
    assert judged.first().reason == "malformed_record"


def test_three_files_under_one_glob(spark, workdir):
    src = os.path.join(workdir, "in3")
    os.makedirs(src)
    for i, part in enumerate([GOLDEN[:2], GOLDEN[2:5], GOLDEN[5:]]):
        with open(os.path.join(src, f"s{i}.csv"), "wb") as f:
            f.write(export([HEADER] + part, end="\r\n" if i == 1 else "\n"))
    rules = spark.createDataFrame(RULES, "project string, alias string")
    ledger, rejected = run_investment_ledger(
        spark, os.path.join(src, "s*.csv"), rules, os.path.join(workdir, "parts"), single_file=False
    )
    assert sorted((tuple(r) for r in ledger.collect()), key=repr) == sorted(GOLDEN_LEDGER, key=repr)
    assert rejected.count() == 0


def test_zero_amount_is_repayment_and_totals_stay_exact(spark):
    ledger = spark.createDataFrame(
        [("P", "0.00"), ("P", "-9999999.99"), ("P", "-9999999.99"), ("Q", "5.00")],
        "project string, amount string",
    ).select("project", F.col("amount").cast("decimal(9,2)").alias("amount"))
    exact = {r.project: r for r in returns_report(ledger, ["project"]).collect()}
    assert exact["P"].investment == Decimal("-19999999.98") and exact["P"].repayment == Decimal("0.00")
    assert exact["P"].result_pct == Decimal("-100.00") and exact["Q"].investment == Decimal("0.00")
    narrow = {r.project: r for r in returns_report(ledger, ["project"], "decimal(9,2)").collect()}
    assert narrow["P"].investment is None and narrow["P"].reconciled is None


def test_any_character_after_a_closing_quote_is_malformed(spark):
    lines = [GOLDEN[0], GOLDEN[0][:-3] + '"EUR"\x85', GOLDEN[0] + "\x85"]
    files = uploads(spark, [export([HEADER, line]) for line in lines])
    rules = AliasRules.load(spark.createDataFrame(RULES, "project string, alias string"))
    assert [tuple(r) for r in rejected_of(judge_uploads(files, rules)).select("file_id", "reason").collect()] == [(2, "malformed_record")]
