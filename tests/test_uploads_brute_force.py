"""The upload jobs on the real statement files against a plain Python reading of them."""

import os
import re

import pytest

from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.uploads import bound_of, judge_uploads, records_of
from kassenbuch.sources.tables import read_table

SKIP = 13
NAMES = {
    "booking_date": "buchung",
    "value_date": "valuta",
    "counterparty": "auftraggeber/empfänger",
    "posting_text": "buchungstext",
    "memo": "verwendungszweck",
    "balance": "saldo",
    "amount": "betrag",
}


def lines_of(content: bytes):
    text = re.sub(r"(\r\n|\r|\n)\Z", "", content.decode("latin-1"))
    parts = re.split(r"\r\n|\r|\n", text) if text else []
    return [(i + 1, line) for i, line in enumerate(parts) if i + 1 > SKIP]


def fields_of(line: str):
    """Fields of a line, or None when a quote is misplaced."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k] + '"')
                    j = k + 2
                else:
                    buf.append(line[j:k])
                    i = k + 1
                    break
            val = "".join(buf)
        else:
            k = line.find(";", i)
            end = n if k < 0 else k
            val = line[i:end]
            if '"' in val:
                return None
            i = end
        out.append(val if val != "" else None)
        if i == n:
            return out
        if line[i] != ";":
            return None
        i += 1


def money_ok(text):
    return text is not None and re.match(r"-?\.*,?[0-9]", text) is not None


def key(text):
    return (text or "").replace(" ", "").lower()


def judge(content: bytes, rules):
    """(reason, records, bound) of one upload."""
    body = lines_of(content)
    non_blank = [(no, line) for no, line in body if not re.fullmatch(r"\s*", line)]
    if not non_blank:
        return "no_header", None, None
    header = non_blank[0][1]
    hf = [(f or "").lower() for f in (fields_of(header) or [])]
    records = [(no, line, fields_of(line)) for no, line in non_blank[1:] if line != header]
    pos = {k: (hf.index(v) if v in hf else -1) for k, v in NAMES.items()}
    binds = all(p >= 0 for p in pos.values()) and len(hf) > 8 and hf[6] == hf[8] == "währung"
    header_n = len(fields_of(header) or [])
    well_formed = all(f is not None and len(f) == header_n for _, _, f in records)
    bound = None
    if binds and well_formed:
        bound = []
        for no, _, f in records:
            row = {k: f[p] if p < len(f) else None for k, p in pos.items()}
            row["balance_currency"], row["amount_currency"] = f[6], f[8]
            bound.append((no, row))
    if not binds:
        reason = "missing_column"
    elif not well_formed:
        reason = "malformed_record"
    elif any(not money_ok(r["balance"]) or not money_ok(r["amount"]) for _, r in bound):
        reason = "bad_money"
    elif any(
        len({p for p, k in rules if k in key(r["counterparty"]) or k in key(r["memo"])}) >= 2
        for _, r in bound
    ):
        reason = "ambiguous_match"
    else:
        reason = None
    recs = [(no, f) for no, _, f in records] if well_formed else None
    return reason, recs, bound


# The odd folder's rule table has a blank alias on purpose; its uploads are read with
# the rules of sf0.01 instead.
@pytest.mark.parametrize("folder,rules_folder", [("sf0.001", "sf0.001"), ("sf0.01", "sf0.01"), ("odd", "sf0.01")])
def test_uploads_match_brute_force(spark, data_root, folder, rules_folder):
    tables = os.path.join(data_root, folder)
    files = read_table(spark, tables, "statement_files")
    rules = AliasRules.load(read_table(spark, os.path.join(data_root, rules_folder), "project_rules"))
    judged = judge_uploads(files, rules).persist()

    want_reason, want_records, want_bound = {}, set(), set()
    for row in files.select("file_id", "content").collect():
        reason, recs, bound = judge(bytes(row.content), rules.inline)
        want_reason[row.file_id] = reason
        if recs is not None and reason != "no_header":
            want_records |= {(row.file_id, no, tuple(f)) for no, f in recs}
        if bound is not None:
            want_bound |= {(row.file_id, no, tuple(r.values())) for no, r in bound}

    got_reason = {r.file_id: r.reason for r in judged.select("file_id", "reason").collect()}
    assert got_reason == want_reason
    assert {(r.file_id, r.line_no, tuple(r.fields)) for r in records_of(judged).collect()} == want_records
    cols = list(NAMES) + ["balance_currency", "amount_currency"]
    got_bound = {(r.file_id, r.line_no, tuple(r[c] for c in cols)) for r in bound_of(judged).collect()}
    assert got_bound == want_bound
    judged.unpersist()
