"""Jobs that publish results: the landed ledger as one CSV file, and the typed load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenbuch.functions import month_start
from kassenbuch.operators.landed import (
    landed_ledger_detail,
    ledger_of_notable,
    ledger_view,
    notable_records,
    rejected_of_notable,
    typed_landed,
)
from kassenbuch.operators.matching import AliasRules
from kassenbuch.session import fresh_path
from kassenbuch.sinks.csv_file import CSV_OPTIONS, write_single_csv
from kassenbuch.sources.landed import landed_records
from kassenbuch.sources.tables import read_statement_table, read_table

LEDGER_CSV_SCHEMA = "booking_date DATE, amount DECIMAL(9,2), memo STRING, project STRING"


def csv_export(
    spark: SparkSession, tables_dir: str, target: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write the landed ledger as one headerless CSV file and return the file read back.

    Rows are sorted by ``(file_id, line_no)``, which are not written. Without ``target`` a
    fresh path below the work root is used.
    """
    rows = read_statement_table(spark, tables_dir, "statement_rows")
    rules = AliasRules.load(read_table(spark, tables_dir, "project_rules"))
    ledger = ledger_view(landed_ledger_detail(rows, rules))
    target = target or fresh_path(spark, "landed-ledger") + ".csv"
    write_single_csv(
        ledger, target, ["booking_date", "amount", "memo", "project"], ["file_id", "line_no"], overwrite
    )
    return spark.read.options(**CSV_OPTIONS).schema(LEDGER_CSV_SCHEMA).csv(target)


def publish_landed_ledger(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    rejected_target: str | None = None,
) -> DataFrame:
    """Write the landed ledger table and the list of rejected landed files.

    The rejected files, with their reason, go to ``rejected_target`` (default
    ``<target>_rejected``) and are read back to filter the ledger; the ledger is written to
    ``target`` (default: a fresh path below the work root). Both are replaced on a rerun.
    Returns the written ledger.
    """
    rows = read_statement_table(spark, tables_dir, "statement_rows")
    rules = AliasRules.load(read_table(spark, tables_dir, "project_rules"))
    target = target or fresh_path(spark, "landed-ledger")
    rejected_target = rejected_target or target.rstrip("/") + "_rejected"
    notable = notable_records(rows, rules)
    rejected_of_notable(notable).write.mode("overwrite").parquet(rejected_target)
    rejected = spark.read.parquet(rejected_target)
    ledger = ledger_view(ledger_of_notable(notable, rejected))
    ledger.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


TYPED_LOAD_COLUMNS = [
    "file_id",
    "line_no",
    "account_id",
    "landed_at",
    "booking_date",
    "value_date",
    "counterparty",
    "posting_text",
    "memo",
    "balance",
    "balance_currency",
    "amount",
    "amount_currency",
    "booking_month",
]


def load_typed_transactions(
    spark: SparkSession, tables_dir: str, target: str, rejected_target: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load landed rows into a typed table at ``target`` partitioned by booking month.

    Files with an invalid money text are kept out and written, with the reason, to
    ``rejected_target`` (default ``<target>_rejected``). Both tables are replaced on every
    run, so a rerun over the same input leaves the same tables.
    """
    rows = read_statement_table(spark, tables_dir, "statement_rows")
    t = typed_landed(rows)
    bad = (
        t.groupBy("file_id")
        .agg(
            F.min("account_id").alias("account_id"),
            F.max(~(F.col("balance_valid") & F.col("amount_valid"))).alias("_bad"),
        )
        .where("_bad")
        .select("file_id", "account_id", F.lit("bad_money").alias("reason"))
    )
    rejected_target = rejected_target or target.rstrip("/") + "_rejected"
    bad.write.mode("overwrite").parquet(rejected_target)
    rejected = spark.read.parquet(rejected_target)
    typed = typed_landed(landed_records(rows)).join(rejected.select("file_id"), "file_id", "left_anti")
    out = typed.select(
        "file_id",
        "line_no",
        "account_id",
        "landed_at",
        F.col("booking_day").alias("booking_date"),
        F.col("value_day").alias("value_date"),
        "counterparty",
        "posting_text",
        F.lower("memo").alias("memo"),
        F.col("balance_value").alias("balance"),
        "balance_currency",
        F.col("amount_value").alias("amount"),
        "amount_currency",
        month_start(F.col("booking_day")).alias("booking_month"),
    )
    # Rows of a month meet in few tasks, so few files are written; busy months are split.
    out = out.hint("rebalance", "booking_month")
    out.write.mode("overwrite").partitionBy("booking_month").parquet(target)
    return spark.read.parquet(target).select(*TYPED_LOAD_COLUMNS), rejected


def typed_transaction_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Run the typed load into ``target`` (default: fresh path below the work root)."""
    table, _ = load_typed_transactions(spark, tables_dir, target or fresh_path(spark, "typed-transactions"))
    return table
