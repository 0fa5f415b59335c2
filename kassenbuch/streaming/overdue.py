"""Alerts for projects that owe an account money and have paid it nothing for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassenbuch.operators.landed import ledger_of_notable, ledger_view, rejected_of_notable
from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.report import TOTAL_TYPE
from kassenbuch.sources.tables import read_written
from kassenbuch.streaming.common import ROWS_SCHEMA, read_arrivals, run, write_batch
from kassenbuch.streaming.landed_stream import LANDED_REJECTED_SCHEMA, first_deliveries, new_records

PATIENCE_DAYS = 100
HOLDING = ["account_id", "project"]
DAYS_SCHEMA = (
    "file_id BIGINT, account_id BIGINT, project STRING, booking_date DATE, amount DECIMAL(19,2), repaid BOOLEAN"
)
CLOCK_SCHEMA = "landed_on DATE"


def overdue_of(days: DataFrame, today: DataFrame, patience: int = PATIENCE_DAYS) -> DataFrame:
    """Waits for a repayment that last, or lasted, more than ``patience`` days.

    ``days`` holds the amounts of each holding by booking day, ``today`` one row with a date. A
    wait starts when money is outstanding after a day without any before it, or after a
    repayment, and ends with the next repayment. A holding has at most one row a calendar day here.
    """
    daily = days.groupBy(*HOLDING, "booking_date").agg(
        F.sum("amount").alias("amount"), F.max("repaid").alias("repaid")
    )
    in_order = Window.partitionBy(*HOLDING).orderBy("booking_date")
    after = in_order.rowsBetween(1, Window.unboundedFollowing)
    outstanding = -F.sum("amount").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    waits = daily.select(
        *HOLDING,
        F.col("booking_date").alias("waiting_since"),
        outstanding.cast(TOTAL_TYPE).alias("outstanding"),
        (outstanding + F.col("amount")).alias("before"),
        "repaid",
        F.min(F.when(F.col("repaid"), F.col("booking_date"))).over(after).alias("repaid_on"),
    ).where("outstanding > 0 and (repaid or before <= 0)")
    end = F.coalesce("repaid_on", today.scalar())
    return waits.where(F.datediff(end, "waiting_since") > patience).select(
        *HOLDING, "waiting_since", "outstanding", "repaid_on"
    )


def overdue_repayments_stream(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    output: str,
    checkpoint: str,
    patience: int = PATIENCE_DAYS,
    redelivery_horizon: str | None = None,
    files_per_batch: int | None = None,
    timeout_s: float | None = None,
) -> None:
    """Raise, correct and withdraw alerts while landed rows stream in (available-now run).

    Each batch is judged like the landed ledger and leaves its amounts by file, holding and
    booking day, its rejected files and its latest landing day below ``output``. Then all
    alerts are derived from these sums and written. So an alert comes when its time is up,
    even if the holding has no new row, and late records or rejected files correct earlier ones.
    A batch that is run again after a stop replaces its own output.
    """
    alias_rules = AliasRules.load(rules)
    rows = first_deliveries(read_arrivals(spark, source, ROWS_SCHEMA, files_per_batch), redelivery_horizon)
    base = output.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if redelivery_horizon:
            batch.persist()  # else every reading of it would go through the keys kept for the horizon
        notable = new_records(spark, batch, batch_id, alias_rules, checkpoint, redelivery_horizon)
        rejected = spark.read.parquet(write_batch(rejected_of_notable(notable), f"{base}/rejected", batch_id))
        ledger = ledger_view(ledger_of_notable(notable, rejected)).where(
            "booking_date is not null and amount is not null"
        )
        days = ledger.groupBy("file_id", *HOLDING, "booking_date").agg(
            F.sum("amount").cast(TOTAL_TYPE).alias("amount"), F.max(F.col("amount") > 0).alias("repaid")
        )
        write_batch(days, f"{base}/days", batch_id)
        write_batch(batch.agg(F.max(F.to_date("landed_at")).alias("landed_on")), f"{base}/clock", batch_id)
        batch.unpersist()

        upto = F.col("batch_id") <= batch_id
        seen = lambda name, schema: read_written(spark, f"{base}/{name}", schema + ", batch_id BIGINT").where(upto)
        kept = seen("days", DAYS_SCHEMA).join(
            seen("rejected", LANDED_REJECTED_SCHEMA).select("file_id"), "file_id", "left_anti"
        )
        today = seen("clock", CLOCK_SCHEMA).agg(F.max("landed_on"))
        write_batch(overdue_of(kept, today, patience), f"{base}/alerts", batch_id)

    q = (
        rows.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run(q, timeout_s)


def read_overdue(spark: SparkSession, output: str) -> DataFrame:
    """The alerts that hold after the latest batch."""
    base = output.rstrip("/")
    schema = "account_id BIGINT, project STRING, waiting_since DATE, outstanding DECIMAL(19,2), repaid_on DATE"
    alerts = read_written(spark, f"{base}/alerts", schema + ", batch_id BIGINT")
    # The clock has a row for every batch, also for one that left no alerts.
    last = read_written(spark, f"{base}/clock", CLOCK_SCHEMA + ", batch_id BIGINT").agg(F.max("batch_id"))
    return alerts.where(F.col("batch_id") == last.scalar()).drop("batch_id")
