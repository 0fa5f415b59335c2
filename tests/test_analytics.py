"""Jobs without exact SQL: checked against brute force, bounds or round trips."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from kassenbuch.operators.sequence import with_previous
from kassenbuch.plans import analytics, exports, landed, uploads
from kassenbuch.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_with_previous_small_chunks(spark):
    rows = [(1, n, n * 10) for n in [1, 2, 3, 5, 8, 9, 13, 20, 21]] + [(2, n, -n) for n in [4, 7]]
    df = spark.createDataFrame(rows, "g int, o int, v int")
    got = {(r.g, r.o): r.prev_v for r in with_previous(df, "g", "o", ["v"], chunk=3).collect()}
    want = {}
    for g in (1, 2):
        seq = sorted((o, v) for gg, o, v in rows if gg == g)
        for i, (o, v) in enumerate(seq):
            want[(g, o)] = seq[i - 1][1] if i else None
    assert got == want


def test_quantiles_within_rank_error(spark, tables):
    q = {r.project: r for r in analytics.approx_amount_quantiles(spark, tables).collect()}
    ledger = landed.landed_ledger(spark, tables).where(F.col("amount").isNotNull())
    by_project = {}
    for r in ledger.collect():
        by_project.setdefault(r.project, []).append(r.amount)
    assert set(q) == set(by_project)
    for p, amounts in by_project.items():
        n = len(amounts)
        assert q[p].amounts == n
        for qq, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = getattr(q[p], col)
            assert v in amounts
            assert sum(a < v for a in amounts) <= (qq + 0.01) * n
            assert sum(a <= v for a in amounts) >= (qq - 0.01) * n


def test_distinct_counterparties_within_error(spark, tables):
    got = {r.account_id: r.counterparties for r in analytics.approx_distinct_counterparties(spark, tables).collect()}
    keys = landed.match_keys(spark, tables).join(
        read_table(spark, tables, "statement_rows").select("file_id", "line_no", "account_id").distinct(),
        ["file_id", "line_no"],
    )
    exact = {r.account_id: r.n for r in keys.where("counterparty_key <> ''").groupBy("account_id").agg(F.countDistinct("counterparty_key").alias("n")).collect()}
    for a, n in exact.items():
        assert (got[a] == n) if n < 10 else abs(got[a] - n) <= 0.1 * n


def test_top_counterparties_thresholds(spark, tables):
    got = {r.counterparty_key: r.records for r in analytics.approx_top_counterparties(spark, tables).collect()}
    keys = [r.counterparty_key for r in landed.match_keys(spark, tables).collect() if r.counterparty_key]
    exact = Counter(keys)
    n = len(keys)
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.005 * n


def test_sample_audit_counts_and_repeatability(spark, tables):
    a = analytics.ledger_sample_audit(spark, tables, per_project=5, seed=7)
    b = analytics.ledger_sample_audit(spark, tables, per_project=5, seed=7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    ledger = landed.landed_ledger(spark, tables)
    sizes = {r.project: r["count"] for r in ledger.groupBy("project").count().collect()}
    per = Counter(r[2] for r in rows_a)
    assert per == {p: min(5, n) for p, n in sizes.items()}
    full = {(r.file_id, r.line_no): tuple(r) for r in ledger.collect()}
    for r in a.collect():
        f = full[(r.file_id, r.line_no)]
        assert (r.project, r.account_id, r.booking_date, r.amount, r.memo) == (f[6], f[2], f[3], f[4], f[5])


def test_csv_export_round_trip(spark, tables, workdir):
    target = os.path.join(workdir, "ledger.csv")
    back = exports.csv_export(spark, tables, target)
    assert os.path.isfile(target)
    ledger = landed.landed_ledger(spark, tables).orderBy("file_id", "line_no")
    want = [(r.booking_date, r.amount, (r.memo.strip() or None) if r.memo else None, r.project) for r in ledger.collect()]
    assert [tuple(r) for r in back.collect()] == want
    with pytest.raises(FileExistsError):
        exports.csv_export(spark, tables, target)


def test_typed_load_rerun_is_stable(spark, tables, workdir):
    target = os.path.join(workdir, "typed")
    first = sorted(tuple(r) for r in exports.typed_transaction_load(spark, tables, target).collect())
    again = sorted(tuple(r) for r in exports.typed_transaction_load(spark, tables, target).collect())
    assert first == again
    assert os.path.isdir(os.path.join(target)) and any(n.startswith("booking_month=") for n in os.listdir(target))
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_upsert_applied_upload_by_upload(spark, tables, workdir):
    from kassenbuch.operators.matching import AliasRules
    from kassenbuch.operators.upsert import apply_uploads
    from kassenbuch.operators.uploads import judge_uploads

    rules = AliasRules.load(read_table(spark, tables, "project_rules"))
    files = read_table(spark, tables, "statement_files")
    ids = [r.file_id for r in files.orderBy("uploaded_at", "file_id").select("file_id").collect()]
    table = os.path.join(workdir, "ledger")
    for part in (ids[::2], ids[1::2], ids[-1:], ids):
        current = apply_uploads(table, judge_uploads(files.where(F.col("file_id").isin(part)), rules))
    want = sorted(tuple(r) for r in uploads.ledger_upsert(spark, tables).collect())
    assert want and sorted(tuple(r) for r in current.collect()) == want


def test_upsert_keeps_a_replacement_without_ledger_rows(spark, workdir):
    """Invented uploads: B replaces A and has no project rows; A must not come back."""
    import datetime as dt

    from kassenbuch.operators.upsert import apply_uploads

    record = (
        "struct<line_no:int,booking_date:string,value_date:string,counterparty:string,posting_text:string,"
        "memo:string,balance:string,balance_currency:string,amount:string,amount_currency:string,"
        "candidates:array<string>>"
    )
    schema = (
        "account_id long, file_name string, file_id long, uploaded_at timestamp_ntz, "
        f"reason string, records array<{record}>"
    )

    def upload(file_id, day, candidates, reason=None):
        line = (15, "01.02.2024", "01.02.2024", "x", "y", "Memo", "1,00", "EUR", "-5,00", "EUR", candidates)
        return spark.createDataFrame([(1, "a.csv", file_id, dt.datetime(2024, 3, day), reason, [line])], schema)

    table = os.path.join(workdir, "ledger")
    a, b, rejected = upload(1, 1, ["Solar"]), upload(2, 2, []), upload(3, 3, ["Solar"], "bad_money")
    assert [r.file_id for r in apply_uploads(table, a).collect()] == [1]
    for batch in (b, a, rejected):
        assert apply_uploads(table, batch).count() == 0
    (row,) = apply_uploads(table, upload(4, 4, ["Wind"])).collect()
    assert tuple(row)[:4] == (1, "a.csv", 4, 15) and (row.memo, row.project) == ("memo", "Wind")


def test_rank_in_groups_matches_sort(spark):
    import random

    from kassenbuch.operators.sequence import rank_in_groups

    rnd = random.Random(3)
    # One hot group holding most rows, and small groups.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 20)}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    got = {r.id: r.rank for r in rank_in_groups(df, ["k"], ["t", "id"], partitions=7).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])), 1):
            want[r[2]] = pos
    assert got == want


def test_duplicate_uploads_brute_force(spark, tables):
    got = sorted(tuple(r) for r in uploads.duplicate_uploads(spark, tables).collect())
    files = read_table(spark, tables, "statement_files").collect()
    groups = {}
    for f in files:
        groups.setdefault(bytes(f.content), []).append(f)
    want = []
    for members in groups.values():
        members.sort(key=lambda f: (f.uploaded_at, f.file_id))
        for pos, f in enumerate(members[1:], 2):
            want.append((f.file_id, f.account_id, f.file_name, members[0].file_id, pos))
    assert got == sorted(want)


def test_report_steps_agree_with_report(spark, tables):
    report = {r.project: r for r in uploads.investment_report(spark, tables).collect()}
    flows = {r.project: r for r in uploads.project_cashflows(spark, tables).collect()}
    recon = {r.project: r.reconciled for r in uploads.project_reconciliation(spark, tables).collect()}
    pct = {r.project: r.result_pct for r in uploads.project_return_pct(spark, tables).collect()}
    assert set(report) == set(flows) == set(recon) == set(pct)
    for p, r in report.items():
        assert (r.investment, r.repayment, r.net) == (flows[p].investment, flows[p].repayment, flows[p].net)
        assert r.reconciled == recon[p] and r.result_pct == pct[p]
    ledger = sorted(tuple(r) for r in uploads.ledger_projection(spark, tables).collect())
    assert ledger == sorted(tuple(r) for r in uploads.investment_ledger(spark, tables).collect())


def test_publish_landed_ledger(spark, tables, workdir):
    target = os.path.join(workdir, "ledger")
    written = sorted(tuple(r) for r in exports.publish_landed_ledger(spark, tables, target).collect())
    assert written == sorted(tuple(r) for r in landed.landed_ledger(spark, tables).collect())
    rejected = spark.read.parquet(target + "_rejected").collect()
    assert {r.reason for r in rejected} <= {"bad_money", "ambiguous_match"}
    kept = {r[0] for r in written}
    assert kept.isdisjoint({r.file_id for r in rejected})
    again = sorted(tuple(r) for r in exports.publish_landed_ledger(spark, tables, target).collect())
    assert again == written


def test_quarantine_lets_later_jobs_skip_uploads(spark, tables, workdir):
    q = uploads.quarantine_rejected_uploads(spark, tables, os.path.join(workdir, "quarantine"))
    listed = sorted(tuple(r) for r in q.collect())
    assert listed == sorted(tuple(r) for r in uploads.rejected_files(spark, tables).collect())
    remaining = uploads.skip_quarantined(read_table(spark, tables, "statement_files"), q)
    assert remaining.count() == read_table(spark, tables, "statement_files").count() - len(listed)


def test_ngram_path_equals_compiled_path_on_statements(spark, tables):
    from kassenbuch.operators.landed import matched_landed
    from kassenbuch.operators.matching import AliasRules
    from kassenbuch.sources.landed import landed_records

    rules_df = read_table(spark, tables, "project_rules")
    recs = landed_records(read_table(spark, tables, "statement_rows"))
    compiled = matched_landed(recs, AliasRules.load(rules_df))
    joined = matched_landed(recs, AliasRules.load(rules_df, max_inline=0))
    a = sorted((r.file_id, r.line_no, tuple(r.candidates)) for r in compiled.select("file_id", "line_no", "candidates").collect())
    b = sorted((r.file_id, r.line_no, tuple(r.candidates)) for r in joined.select("file_id", "line_no", "candidates").collect())
    assert a == b and any(c for _, _, c in a)


def test_results_do_not_depend_on_partitioning_or_order(spark, tables):
    from kassenbuch.operators.landed import landed_ledger_detail, ledger_view
    from kassenbuch.operators.matching import AliasRules
    from kassenbuch.operators.uploads import judge_uploads, tagged_of

    rules_df = read_table(spark, tables, "project_rules")
    rules = AliasRules.load(rules_df)
    reversed_rules = AliasRules.load(rules_df.orderBy(F.col("rule_id").desc()).repartition(3))
    rows = read_table(spark, tables, "statement_rows")

    def ledger(df, r):
        return sorted(tuple(x) for x in ledger_view(landed_ledger_detail(df, r)).collect())

    base = ledger(rows, rules)
    assert ledger(rows.repartition(1), rules) == base
    assert ledger(rows.repartition(11, "amount").orderBy(F.rand(5)), reversed_rules) == base

    files = read_table(spark, tables, "statement_files")

    def upload_ledger(df):
        return sorted(tuple(x) for x in tagged_of(judge_uploads(df, rules)).collect())

    assert upload_ledger(files.repartition(5).orderBy(F.col("uploaded_at").desc())) == upload_ledger(files)


def test_analytics_on_a_published_ledger(spark, tables, workdir):
    from kassenbuch.operators import cashflows as CF

    published = exports.publish_landed_ledger(spark, tables, os.path.join(workdir, "ledger"))
    for of, job in [
        (CF.monthly_project_cashflows_of, landed.monthly_project_cashflows),
        (CF.project_payback_date_of, landed.project_payback_date),
        (CF.top_projects_by_year_of, landed.top_projects_by_year),
    ]:
        assert sorted((tuple(r) for r in of(published).collect()), key=repr) == sorted(
            (tuple(r) for r in job(spark, tables).collect()), key=repr
        )


def test_published_reports_equal_report_jobs(spark, tables, workdir):
    from kassenbuch.plans.reports import publish_landed_reports

    written = publish_landed_reports(spark, tables, os.path.join(workdir, "reports"))
    for name, df in written.items():
        if name in ("landed_ledger", "landed_rejected"):
            continue
        job = getattr(landed, name)(spark, tables)
        assert df.columns == job.columns, name
        assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(
            (tuple(r) for r in job.collect()), key=repr
        ), name


def test_command_line_landed_reports(spark, tables, workdir):
    from kassenbuch.__main__ import main

    out = os.path.join(workdir, "cli-reports")
    assert main(["landed-reports", "--tables", tables, "--output", out]) == 0
    written = spark.read.parquet(os.path.join(out, "landed_report"))
    assert sorted(tuple(r) for r in written.collect()) == sorted(
        tuple(r) for r in landed.landed_report(spark, tables).collect()
    )


def test_single_csv_is_sorted_in_many_tasks(spark, workdir, monkeypatch):
    from kassenbuch.sinks.csv_file import write_single_csv

    df = spark.range(0, 5000, 1, 7).selectExpr("(id * 2477) % 5000 AS k", "concat('text, ', id) AS t")
    sort, plans = type(df).sortWithinPartitions, []

    def spy(self, *order):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return sort(self, *order)

    monkeypatch.setattr(type(df), "sortWithinPartitions", spy)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        target = write_single_csv(df, os.path.join(workdir, "out.csv"), ["k", "t"], ["k"])
    finally:
        spark.conf.unset(coalesce)
    assert plans and not any("SinglePartition" in p or "RoundRobinPartitioning(1)" in p for p in plans)
    with open(target) as lines:
        assert [int(line.split(",")[0]) for line in lines] == list(range(5000))
    assert [n for n in os.listdir(workdir) if not n.endswith(".crc")] == ["out.csv"]
