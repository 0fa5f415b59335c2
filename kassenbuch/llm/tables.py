"""Readers and Arrow mapping shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a few numbers each that may be sent to every task (some 50 MB).
MAX_SENT_ROWS = 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def release_memory() -> None:
    """Give back what Arrow keeps of a finished task; the worker lives on with other work."""
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Run ``work`` on every Arrow batch; it may return nothing for a batch."""

    def run(batches):
        for batch in batches:
            if batch.num_rows and (out := work(batch)) is not None:
                yield out
        release_memory()

    return df.mapInArrow(run, schema)


def sent_if_small(written: DataFrame) -> DataFrame:
    """A written table of narrow rows, marked for broadcast if it is small enough.

    A larger one is left to the planner, which shuffles both sides of the join.
    """
    return F.broadcast(written) if written.count() <= MAX_SENT_ROWS else written
