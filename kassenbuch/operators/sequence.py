"""Ordered look-backs inside large groups without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassenbuch.session import materialize

CHUNK_ROWS = 4096


def with_previous(
    df: DataFrame, group: str, order: str, cols: list[str], chunk: int = CHUNK_ROWS
) -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the value of the row with the next lower
    ``order`` (an integer column) in the same ``group``; NULL for the first row.

    Rows are windowed per ``(group, order div chunk)``, so no window partition exceeds
    ``chunk`` order values however large a group is. The first row of a chunk takes its
    predecessor from the last row of the nearest earlier non-empty chunk, found on a
    per-chunk summary that is ``chunk`` times smaller than the data.
    """
    chunk_col = F.floor(F.col(order) / F.lit(chunk)).alias("_chunk")
    base = df.withColumn("_chunk", chunk_col)
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(order)
    local = base.withColumns({f"prev_{c}": F.lag(c).over(in_chunk) for c in cols}).withColumn(
        "_first", F.row_number().over(in_chunk) == 1
    )
    last = base.groupBy(group, "_chunk").agg(
        F.max_by(F.struct(*cols), F.col(order)).alias("_last")
    )
    carried = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(group).orderBy("_chunk"))
    ).select(group, "_chunk", "_carry")
    joined = local.join(carried, [group, "_chunk"], "left")
    return joined.withColumns(
        {
            f"prev_{c}": F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"prev_{c}"))
            for c in cols
        }
    ).drop("_chunk", "_first", "_carry")


def rank_in_groups(
    df: DataFrame, keys: list[str], order: list[str], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys`` group by ``order``.

    The rows are range-partitioned on ``keys + order``, so one large group spans several
    partitions in order. Each partition numbers its share of a group locally, and a group's
    offset in a partition is the count of its rows in earlier partitions, found on a
    summary with one row per (group, partition). No task holds more than one partition's
    rows, however large a group is. ``order`` must make the order total.
    """
    spark = df.sparkSession
    # Written once: sampled range bounds, and so partition numbers, may differ between reads.
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged, "ranked-rows")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_pid").orderBy(*order))
    )
    counts = ranged.groupBy(*keys, "_pid").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        local.join(offsets.select(*keys, "_pid", "_offset"), [*keys, "_pid"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )
