"""Parquet tables of a data folder, one file or folder per table (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job keeps at ``path``; an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Scans with this many splits or more are never spread, however many cores there are.
MAX_SPREAD_SPLITS = 8


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan of a few splits over as many tasks as the session runs at once.

    Parsing uploads and typing records is CPU-bound per row, and a small table stored as
    one large row group scans in a single task. At most ``MAX_SPREAD_SPLITS`` - 1 splits are
    ever shuffled for this; a larger table is returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(target, MAX_SPREAD_SPLITS):
        return df
    return df.repartition(target)


def read_statement_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``statement_files`` or ``statement_rows``, spread when the scan is narrow."""
    return spread_small_scan(read_table(spark, tables_dir, name))
