"""Keep one current ledger per statement name.

Banks let users export the same period again; a later upload of an account under the
same file name replaces the earlier one. Rejected uploads change nothing.

The ledger table only grows: each batch of uploads appends its ledger rows, and for every
accepted upload one marker row without a line number, so an upload without ledger rows
counts too. Reading the table picks the upload that counts for each statement name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassenbuch.format import DEFAULT_FORMAT, StatementFormat
from kassenbuch.operators.uploads import typed_record
from kassenbuch.sources.tables import read_written

STATEMENT_KEY = ["account_id", "file_name"]
UPSERT_COLUMNS = [
    "account_id",
    "file_name",
    "file_id",
    "line_no",
    "booking_date",
    "amount",
    "memo",
    "project",
]
TABLE_SCHEMA = (
    "account_id BIGINT, file_name STRING, file_id BIGINT, line_no INT, booking_date DATE, "
    "amount DECIMAL(9,2), memo STRING, project STRING, uploaded_at TIMESTAMP_NTZ"
)


def _rows_and_markers(judged: DataFrame, fmt: StatementFormat) -> DataFrame:
    """Marker and ledger rows of the accepted uploads, each upload judged once."""
    tagged = F.filter("records", lambda r: F.size(r["candidates"]) == 1)
    entries = F.when(F.col("reason").isNull(), F.concat(F.array(F.lit(None)), tagged))
    exploded = judged.select(*STATEMENT_KEY, "file_id", "uploaded_at", F.explode(entries).alias("r"))
    typed = typed_record(F.col("r"), fmt)
    return exploded.select(
        *STATEMENT_KEY,
        "file_id",
        F.col("r.line_no").alias("line_no"),
        *[typed[c].alias(c) for c in ("booking_date", "amount", "memo")],
        F.element_at("r.candidates", 1).alias("project"),
        "uploaded_at",
    )


def add_uploads(table: str, judged: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> None:
    """Append a batch of judged uploads to the ledger table at the path ``table``.

    The table is made by the first batch. Uploads that it already knows are left out, so
    adding an upload again changes nothing, in whatever order uploads arrive.
    """
    known = read_written(judged.sparkSession, table, TABLE_SCHEMA).where("line_no is null").select("file_id")
    new = _rows_and_markers(judged, fmt).join(known, "file_id", "left_anti")
    new.write.mode("append").parquet(table)


def apply_uploads(table: str, judged: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Merge a batch of judged uploads into the ledger table and return the current ledger."""
    add_uploads(table, judged, fmt)
    return current_ledger(judged.sparkSession, table)


def ledger_versions(spark: SparkSession, table: str) -> DataFrame:
    """Ledger rows of all accepted uploads with the time span in which each was current.

    ``valid_to`` is when the statement's next accepted upload came, even one without ledger
    rows; it is NULL for the current version.
    """
    rows = read_written(spark, table, TABLE_SCHEMA)
    in_order = Window.partitionBy(*STATEMENT_KEY).orderBy("uploaded_at", "file_id")
    spans = rows.where("line_no is null").select("file_id", F.lead("uploaded_at").over(in_order).alias("valid_to"))
    return (
        rows.where("line_no is not null")
        .join(spans, "file_id")
        .select(*UPSERT_COLUMNS, F.col("uploaded_at").alias("valid_from"), "valid_to")
    )


def current_ledger(spark: SparkSession, table: str) -> DataFrame:
    """Ledger rows of the upload that counts for every (account, file name).

    That is the accepted upload with the latest ``uploaded_at``, then the larger ``file_id``.
    """
    rows = read_written(spark, table, TABLE_SCHEMA)
    counting = (
        rows.where("line_no is null")
        .groupBy(*STATEMENT_KEY)
        .agg(F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id"))
    )
    # One upload has one account and name, so its id is enough to find its rows.
    return (
        rows.where("line_no is not null")
        .join(counting.select("file_id"), "file_id", "left_semi")
        .select(*UPSERT_COLUMNS)
    )
