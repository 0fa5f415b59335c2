"""Statement uploads as a stream: append each accepted upload's ledger rows exactly once,
and keep the totals per project current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.report import TOTAL_TYPE, cash_flow_aggs
from kassenbuch.operators.uploads import judge_uploads, rejected_of, tagged_of
from kassenbuch.sources.tables import read_written
from kassenbuch.streaming.common import UPLOAD_SCHEMA, read_arrivals, run, spread, write_batch

LEDGER_SCHEMA = (
    "file_id BIGINT, uploaded_at TIMESTAMP_NTZ, booking_date DATE, amount DECIMAL(9,2), "
    "memo STRING, project STRING"
)
REJECTED_SCHEMA = "file_id BIGINT, account_id BIGINT, file_name STRING, reason STRING"
TOTALS_SCHEMA = (
    "project STRING, investment DECIMAL(19,2), repayment DECIMAL(19,2), net DECIMAL(19,2)"
)


def ledger_stream(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    ledger_path: str,
    rejected_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    timeout_s: float | None = None,
) -> None:
    """Process every upload that has arrived in ``source`` and stop (available-now).

    Each upload is judged on its own; a rejected upload adds no ledger rows and is written
    with its reason to ``rejected_path``. Progress is kept in ``checkpoint``: calling the
    job again processes only uploads that arrived since, and a batch interrupted midway
    is replayed and overwrites its own partial output.
    """
    alias_rules = AliasRules.load(rules)

    def sink(batch: DataFrame, batch_id: int) -> None:
        judged = judge_uploads(spread(batch), alias_rules).persist()
        rows = tagged_of(judged, extra=["uploaded_at"]).select(
            "file_id", "uploaded_at", "booking_date", "amount", "memo", "project"
        )
        write_batch(rows, ledger_path, batch_id)
        write_batch(rejected_of(judged), rejected_path, batch_id)
        judged.unpersist()

    q = (
        read_arrivals(spark, source, UPLOAD_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run(q, timeout_s)


def read_stream_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return read_written(spark, ledger_path, LEDGER_SCHEMA + ", batch_id BIGINT").drop("batch_id")


def project_totals_stream(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    totals_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    timeout_s: float | None = None,
) -> None:
    """Keep per-project investment, repayment and net totals over arriving uploads.

    Each batch is judged like the ledger's and leaves its sums below ``totals_path``;
    ``read_totals`` adds them up. A batch that is run again after a stop replaces its own
    sums, so a restart neither counts an upload twice nor skips one.
    """
    alias_rules = AliasRules.load(rules)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Kept, so that the filters on the records do not judge every upload again.
        judged = judge_uploads(spread(batch), alias_rules).select("file_id", "reason", "records").persist()
        write_batch(tagged_of(judged).groupBy("project").agg(*cash_flow_aggs()), totals_path, batch_id)
        judged.unpersist()

    q = (
        read_arrivals(spark, source, UPLOAD_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run(q, timeout_s)


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Totals per project over all batches."""
    sums = read_written(spark, totals_path, TOTALS_SCHEMA + ", batch_id BIGINT").groupBy("project")
    return sums.agg(*[F.sum(c).cast(TOTAL_TYPE).alias(c) for c in ("investment", "repayment", "net")])
