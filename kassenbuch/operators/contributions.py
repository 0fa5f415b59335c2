"""What each statement upload contributes to the project report.

The kept table has, for every upload, one row for each project with its sums and one row
without a project. Later runs read only uploads that it does not know; how the report changed
with each upload follows from these small rows alone, in whatever order uploads arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassenbuch.format import DEFAULT_FORMAT, StatementFormat
from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.report import TOTAL_TYPE
from kassenbuch.operators.uploads import judge_uploads, typed_record
from kassenbuch.operators.upsert import STATEMENT_KEY
from kassenbuch.sources.tables import read_written

TABLE_SCHEMA = (
    "account_id BIGINT, file_name STRING, file_id BIGINT, uploaded_at TIMESTAMP_NTZ, accepted BOOLEAN, "
    "project STRING, investment DECIMAL(19,2), repayment DECIMAL(19,2)"
)
SUMS = ("investment", "repayment")


def contributions(judged: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Sums of every judged upload by project, and a row without a project for each upload."""
    tagged = F.filter("records", lambda r: F.size(r["candidates"]) == 1)
    own = F.when(F.col("reason").isNull(), F.concat(F.array(F.lit(None)), tagged)).otherwise(F.array(F.lit(None)))
    key = [*STATEMENT_KEY, "file_id", "uploaded_at"]
    rows = judged.select(*key, F.col("reason").isNull().alias("accepted"), F.explode(own).alias("r"))
    amount = F.col("amount")
    total = lambda where: F.coalesce(F.sum(F.when(where, amount)), F.lit(0)).cast(TOTAL_TYPE)
    return (
        rows.select(
            *key,
            "accepted",
            F.element_at("r.candidates", 1).alias("project"),
            typed_record(F.col("r"), fmt)["amount"].alias("amount"),
        )
        .groupBy(*key, "accepted", "project")
        .agg(total(amount < 0).alias("investment"), total(amount >= 0).alias("repayment"))
    )


def add_contributions(table: str, uploads: DataFrame, rules: AliasRules) -> None:
    """Judge the uploads that the table at the path ``table`` lacks, and append what they contribute.

    Rejected uploads are remembered too, so no upload is judged twice.
    """
    known = read_written(uploads.sparkSession, table, TABLE_SCHEMA).where("project is null").select("file_id")
    new = uploads.join(known, "file_id", "left_anti")
    contributions(judge_uploads(new, rules)).write.mode("append").parquet(table)


def report_changes_of(spark: SparkSession, table: str) -> DataFrame:
    """How each accepted upload changed the totals of its projects, and the totals after it.

    Uploads count in order of ``uploaded_at`` and ``file_id``. Each takes back what the accepted
    upload of the same statement before it had counted. Running totals are made over days first
    and then inside a day, so a project with very many uploads is spread over tasks.
    """
    kept = read_written(spark, table, TABLE_SCHEMA).where("accepted")
    in_order = Window.partitionBy(*STATEMENT_KEY).orderBy("uploaded_at", "file_id")
    this = F.struct("file_id", "uploaded_at")
    versions = kept.where("project is null").select(
        "file_id",
        F.struct(this.alias("upload"), F.lag("file_id").over(in_order).alias("replaced_file_id")).alias("own"),
        F.struct(F.lead(this).over(in_order).alias("upload"), F.col("file_id").alias("replaced_file_id")).alias("next"),
    )
    sides = F.explode(
        F.array(
            F.struct(F.col("own").alias("version"), F.lit(1).alias("sign")),
            F.struct(F.col("next").alias("version"), F.lit(-1).alias("sign")),
        )
    )
    sums = kept.where("project is not null").select("file_id", "project", *SUMS).join(versions, "file_id")
    counted = sums.select("project", *SUMS, sides.alias("s")).where("s.version.upload is not null")
    changes = counted.groupBy("s.version.upload.file_id", "s.version.upload.uploaded_at", "s.version.replaced_file_id", "project").agg(
        *[F.sum(F.col(c) * F.col("s.sign")).cast(TOTAL_TYPE).alias(f"{c}_change") for c in SUMS]
    )
    dated = changes.withColumn("day", F.to_date("uploaded_at"))
    days = Window.partitionBy("project").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        dated.groupBy("project", "day")
        .agg(*[F.sum(f"{c}_change").alias(c) for c in SUMS])
        .select("project", "day", *[F.coalesce(F.sum(c).over(days), F.lit(0)).alias(f"{c}_before") for c in SUMS])
    )
    upto = (
        Window.partitionBy("project", "day").orderBy("uploaded_at", "file_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    return dated.join(earlier, ["project", "day"]).select(
        "file_id",
        "project",
        "uploaded_at",
        "replaced_file_id",
        *[f"{c}_change" for c in SUMS],
        *[(F.col(f"{c}_before") + F.sum(f"{c}_change").over(upto)).cast(TOTAL_TYPE).alias(c) for c in SUMS],
    )
