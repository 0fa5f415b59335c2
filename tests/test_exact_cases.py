"""Single cases whose results are written out by hand (all texts are made up)."""

from datetime import datetime
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from kassenbuch.functions import parse_money
from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.sequence import rank_in_groups
from kassenbuch.operators.uploads import judge_uploads, rejected_of, split_fields, tagged_of

HEADER = "Buchung;Valuta;Auftraggeber/Empfänger;Buchungstext;Verwendungszweck;Saldo;Währung;Betrag;Währung"


def test_quoted_field_may_hold_a_next_line_character(spark):
    line = 'a;"x\x85y ""z""";;" "'
    row = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line")).alias("f")).first()
    assert row["f"] == ["a", 'x\x85y "z"', None, " "]


def test_powers_of_ten_in_money(spark):
    texts = ["0E40", "0,00E99", "5E-9999999999", "5E-30", "-5E-1", "12E2", "1E40", "5E-3", "4E-3", "000123E-5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money("t").alias("m")).collect()
    want = ["0.00", "0.00", "0.00", "0.00", "-0.50", "1200.00", None, "0.01", "0.00", "0.00"]
    assert [r["m"] for r in rows] == [w and Decimal(w) for w in want]


def _upload(memo):
    record = f"01.02.2024;01.02.2024;Plattform;Lastschrift;{memo};1,00;EUR;-5,00;EUR"
    return "\n".join(["x"] * 13 + [HEADER, record]).encode("iso-8859-1")


def test_any_number_of_rules_gives_the_same_ledger(spark):
    few = [("Anlage A", "alpha 12"), ("Anlage B", "beta"), ("Anlage A", "gamma")]
    many = few + [(f"P{i}", f"zzz{i}x") for i in range(2_500)]
    files = spark.createDataFrame(
        [(i, 1, f"f{i}", datetime(2024, 1, 1), _upload(m)) for i, m in enumerate(["Alpha12", "beta gamma", "sonst"])],
        "file_id long, account_id long, file_name string, uploaded_at timestamp_ntz, content binary",
    )
    results = []
    for rules in (few, many):
        judged = judge_uploads(files, AliasRules.load(spark.createDataFrame(rules, "project string, alias string")))
        results.append((tagged_of(judged).collect(), rejected_of(judged).collect()))
    assert results[0] == results[1]
    assert [r["project"] for r in results[0][0]] == ["Anlage A"]
    assert [r["reason"] for r in results[0][1]] == ["ambiguous_match"]


def test_ranking_keeps_every_row_of_a_large_group(spark):
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 1000).alias("k"),
        F.xxhash64("id").alias("o"),
        F.concat(F.lit("text"), "id").alias("more"),
    )
    ranked = rank_in_groups(rows, ["k"], ["o"])
    per = ranked.groupBy("k").agg(
        F.count("*").alias("n"), F.countDistinct("rank").alias("d"), F.min("rank").alias("a"), F.max("rank").alias("b")
    )
    assert per.where("n != d or a != 1 or b != n").count() == 0
    assert per.agg(F.sum("n")).first()[0] == 300_000
