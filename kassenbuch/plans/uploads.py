"""Jobs over whole statement uploads (``statement_files``): lines, records, binding,
typing, the investment ledger and report, rejections and upload audits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenbuch.format import DEFAULT_FORMAT, StatementFormat
from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.report import (
    project_cashflows as cash_totals,
    returns_report,
    with_reconciliation,
    with_return_pct,
)
from kassenbuch.operators.sequence import rank_in_groups
from kassenbuch.operators.upsert import apply_uploads
from kassenbuch.operators.uploads import (
    LEDGER_COLUMNS,
    bound_of,
    judge_uploads,
    keep_uploads,
    lines_of,
    records_of,
    rejected_of,
    tagged_of,
    typed_of,
    typed_record,
)
from kassenbuch.session import fresh_path, materialize
from kassenbuch.sinks.csv_file import write_single_csv
from kassenbuch.sources.tables import read_statement_table, read_table
from kassenbuch.sources.uploads import uploads_from_paths, uploads_from_table

def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads_from_table(read_statement_table(spark, tables_dir, "statement_files"))


def _rules(spark: SparkSession, tables_dir: str) -> AliasRules:
    return AliasRules.load(read_table(spark, tables_dir, "project_rules"))


# --- named jobs ---------------------------------------------------------------------------


def statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload's lines after the 13-line preamble, numbered by physical position."""
    return lines_of(_uploads(spark, tables_dir))


def statement_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records split into fields; blank lines and header repeats dropped."""
    return records_of(judge_uploads(_uploads(spark, tables_dir), None))


def header_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their fields bound to the nine transaction columns by header name."""
    return bound_of(judge_uploads(_uploads(spark, tables_dir), None))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads per distinct header text and whether that layout binds every column."""
    judged = judge_uploads(_uploads(spark, tables_dir), None)
    return (
        keep_uploads(judged, F.col("header").isNotNull())
        .groupBy("header")
        .agg(F.count("*").alias("uploads"), F.bool_and("binds_all").alias("binds_all"))
    )


def typed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the uploads converted to typed dates, decimals and strings."""
    return typed_of(judge_uploads(_uploads(spark, tables_dir), None))


def tagged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of accepted uploads with their single matching project."""
    judged = judge_uploads(_uploads(spark, tables_dir), _rules(spark, tables_dir))
    return tagged_of(judged)


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected upload with the first reason found."""
    judged = judge_uploads(_uploads(spark, tables_dir), _rules(spark, tables_dir))
    return rejected_of(judged)


def quarantine_rejected_uploads(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Write the rejected uploads with their reason as a quarantine table and return it.

    ``target`` defaults to a fresh path below the work root and is replaced on a rerun.
    Later jobs pass the table to ``skip_quarantined`` to leave those uploads out without
    judging them again.
    """
    judged = judge_uploads(_uploads(spark, tables_dir), _rules(spark, tables_dir))
    target = target or fresh_path(spark, "quarantine")
    rejected_of(judged).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def skip_quarantined(uploads: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Uploads whose ``file_id`` is not in the quarantine table."""
    return uploads.join(quarantine.select("file_id"), "file_id", "left_anti")


def investment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project ledger of the statement uploads: booking date, amount, memo, project."""
    judged = judge_uploads(_uploads(spark, tables_dir), _rules(spark, tables_dir))
    return tagged_of(judged).select(*LEDGER_COLUMNS)


def project_ledger(tagged: DataFrame) -> DataFrame:
    """The ledger projection of tagged records: booking date, amount, memo, project."""
    return tagged.select(*LEDGER_COLUMNS)


def ledger_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged records of the accepted uploads reduced to the four ledger columns."""
    return project_ledger(tagged_transactions(spark, tables_dir))


def _upload_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = judge_uploads(_uploads(spark, tables_dir), _rules(spark, tables_dir))
    return tagged_of(judged)


def project_cashflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: invested (negative sum), repaid and net money of the upload ledger."""
    return cash_totals(_upload_ledger(spark, tables_dir))


def project_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project totals of the upload ledger with the net = investment + repayment check."""
    return with_reconciliation(cash_totals(_upload_ledger(spark, tables_dir)))


def project_return_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project totals of the upload ledger with the simple return percentage."""
    return with_return_pct(cash_totals(_upload_ledger(spark, tables_dir)))


def investment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: invested, repaid, net, reconciliation and simple return of the uploads."""
    judged = judge_uploads(_uploads(spark, tables_dir), _rules(spark, tables_dir))
    return returns_report(tagged_of(judged), ["project"])


def upload_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per upload: line ends, records, booking period, status and ledger rows."""
    judged = judge_uploads(_uploads(spark, tables_dir), _rules(spark, tables_dir))
    parsed = F.col("header").isNotNull() & F.col("well_formed")
    bound = parsed & F.col("binds_all")
    days = F.filter(
        F.transform("records", lambda r: typed_record(r)["booking_date"]),
        lambda d: d.isNotNull(),
    )
    ledger_rows = F.size(F.filter("records", lambda r: F.size(r["candidates"]) == 1))
    return judged.select(
        "file_id",
        "account_id",
        "uploaded_at",
        "line_end",
        F.when(parsed, F.size("records")).otherwise(0).cast("bigint").alias("records"),
        F.when(bound, F.array_min(days)).alias("first_booking"),
        F.when(bound, F.array_max(days)).alias("last_booking"),
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("status"),
        F.when(F.col("reason").isNull(), ledger_rows).otherwise(0).cast("bigint").alias(
            "ledger_rows"
        ),
    )


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose bytes equal an earlier upload's, with the first upload and copy number.

    Contents are compared through their SHA-256 digest and length, so only a small key per
    upload is shuffled. Copies are numbered with a range-partitioned ranking, so content
    uploaded very many times is numbered by many tasks; the first upload per content is a
    plain aggregate.
    """
    group = ["_digest", "_len"]
    # Contents are read and hashed once; every later step works on the small key table.
    up = materialize(
        _uploads(spark, tables_dir).select(
            "file_id",
            "account_id",
            "file_name",
            "uploaded_at",
            F.sha2("content", 256).alias("_digest"),
            F.length("content").alias("_len"),
        ),
        "upload-digests",
    )
    first = up.groupBy(*group).agg(
        F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias("first_file_id"),
        F.count("*").alias("_copies"),
    ).where(F.col("_copies") >= 2)
    copies = up.join(first.select(*group, "first_file_id"), group, "left_semi")
    ranked = rank_in_groups(copies, group, ["uploaded_at", "file_id"], "copy_no")
    return (
        ranked.where(F.col("copy_no") >= 2)
        .join(first.select(*group, "first_file_id"), group)
        .select("file_id", "account_id", "file_name", "first_file_id", "copy_no")
    )


def ledger_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One current ledger per statement name: per (account, file name) only the latest
    accepted upload counts.

    Merges the uploads into the ledger table at ``table`` (default: a fresh path below the
    work root) and returns the current ledger.
    """
    judged = judge_uploads(_uploads(spark, tables_dir), _rules(spark, tables_dir))
    return apply_uploads(table or fresh_path(spark, "statement-ledger"), judged)


# --- file-based entry point ---------------------------------------------------------------


def run_investment_ledger(
    spark: SparkSession,
    inputs: str | Iterable[str],
    rules: DataFrame,
    output: str = "out.csv",
    single_file: bool = True,
    overwrite: bool = False,
    fmt: StatementFormat = DEFAULT_FORMAT,
) -> tuple[DataFrame, DataFrame]:
    """Read raw statement exports from paths or globs, write the ledger as headerless
    UTF-8 CSV at ``output`` and return ``(ledger, rejected uploads)``.

    With ``single_file`` the ledger is one named file, rows in upload and line order;
    otherwise ``output`` is a folder of part files written in parallel.
    """
    judged = judge_uploads(uploads_from_paths(spark, inputs), AliasRules.load(rules), fmt)
    tagged = tagged_of(judged, fmt)
    ledger = tagged.select(*LEDGER_COLUMNS)
    if single_file:
        write_single_csv(tagged, output, LEDGER_COLUMNS, ["file_id", "line_no"], overwrite)
    else:
        ledger.write.mode("overwrite" if overwrite else "errorifexists").csv(output)
    return ledger, rejected_of(judged)
