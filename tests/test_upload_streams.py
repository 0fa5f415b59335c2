"""Streamed uploads with more rules than are compiled, on invented statements."""

import pytest

from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.report import project_cashflows
from kassenbuch.operators.uploads import judge_uploads, rejected_of, tagged_of
from kassenbuch.streaming import ledger_stream as streams
from kassenbuch.streaming.ledger_stream import ledger_stream, project_totals_stream, read_stream_ledger, read_totals
from tests.test_statements import BAD, BOTH, SHOP, SOLAR, WIND, file, rows
from tests.test_uploads import RULES, uploads


def test_streams_with_thousands_of_rules_equal_the_batch_jobs(spark, workdir):
    files = uploads(spark, [file(SOLAR, WIND), file(BOTH), file(SHOP), file(SOLAR), file(WIND, BAD), file(WIND, WIND)])
    rules = spark.createDataFrame(RULES + [(f"Other {i}", f"never-{i}-seen") for i in range(2001)], "project string, alias string")
    for part in ("file_id <= 3", "file_id > 3"):
        files.where(part).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        ledger_stream(spark, f"{workdir}/in", rules, f"{workdir}/ledger", f"{workdir}/rejected", f"{workdir}/c1")
        project_totals_stream(spark, f"{workdir}/in", rules, f"{workdir}/totals", f"{workdir}/c2")
    judged = judge_uploads(files, AliasRules.load(spark.createDataFrame(RULES, rules.schema)))
    ledger = tagged_of(judged, extra=["uploaded_at"])
    got = read_stream_ledger(spark, f"{workdir}/ledger")
    assert rows(got) == rows(ledger.select(*got.columns)) != []
    assert rows(read_totals(spark, f"{workdir}/totals")) == rows(project_cashflows(ledger))
    rejected = spark.read.parquet(f"{workdir}/rejected").select("file_id", "reason")
    assert rows(rejected) == rows(rejected_of(judged).select("file_id", "reason"))


@pytest.mark.parametrize("job", ["ledger_stream", "project_totals_stream"])
def test_uploads_of_one_file_are_judged_by_many_tasks(spark, workdir, monkeypatch, job):
    tasks = []

    def judge(batch, rules):
        tasks.append(batch.rdd.getNumPartitions())
        return judge_uploads(batch, rules)

    monkeypatch.setattr(streams, "judge_uploads", judge)
    uploads(spark, [file(SOLAR), file(WIND)]).coalesce(1).write.parquet(f"{workdir}/in")
    outputs = [f"{workdir}/out", f"{workdir}/rejected"][: 2 if job == "ledger_stream" else 1]
    rules = spark.createDataFrame(RULES, "project string, alias string")
    getattr(streams, job)(spark, f"{workdir}/in", rules, *outputs, f"{workdir}/checkpoint")
    assert len(tasks) == 1 and tasks[0] >= spark.sparkContext.defaultParallelism
