"""Statement uploads: whole export files, one row per upload.

Two sources give the same columns ``file_id, account_id, file_name, uploaded_at, content``:
the ``statement_files`` table, where uploads arrive as binary cells, and raw files on any
Hadoop file system, read with the ``binaryFile`` source from paths, folders or globs. Each
upload is one row, so per-upload checks run inside that row without a shuffle; a single
export must fit in one task's memory (Spark's binary cells are limited to 2 GiB).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPLOAD_COLUMNS = ["file_id", "account_id", "file_name", "uploaded_at", "content"]


def uploads_from_table(statement_files: DataFrame) -> DataFrame:
    return statement_files.select(*UPLOAD_COLUMNS)


def uploads_from_paths(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Raw statement files as uploads.

    ``file_id`` is a 64-bit hash of the full path, ``file_name`` its last component and
    ``uploaded_at`` the modification time; the account is unknown (NULL).
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.format("binaryFile").load(list(paths))
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(None).cast("bigint").alias("account_id"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("content"),
    )
