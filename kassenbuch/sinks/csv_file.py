"""Write a result as exactly one named, headerless CSV file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

# Spark's CSV writer defaults, stated so that reading the file back uses the same dialect:
# UTF-8, comma, no header, ISO dates, '"' quotes with backslash escapes, NULL as empty.
CSV_OPTIONS = {"header": "false", "sep": ",", "encoding": "UTF-8"}


def write_single_csv(
    df: DataFrame,
    target: str,
    columns: list[str],
    order_by: list[str],
    overwrite: bool = False,
) -> str:
    """Write ``columns`` of ``df`` sorted by ``order_by`` as the single file ``target``.

    The rows are range-partitioned, sorted in parallel and written as parts; one task then
    copies the parts in order into the file, so it never holds more than a few rows. The
    file is written into a fresh sibling folder and renamed onto ``target`` through the Hadoop file system, so the target appears whole or
    not at all. An existing target is an error unless ``overwrite`` is set, in which case
    the rename replaces it atomically.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    path = hpath(target)
    fs = path.getFileSystem(conf)
    if fs.exists(path) and not overwrite:
        raise FileExistsError(f"{target} exists; pass overwrite=True to replace it")
    token = jvm.java.util.UUID.randomUUID().toString()
    staging = hpath(path.getParent(), f".{path.getName()}.staging-{token}")
    work = staging.toString()

    def parts_of(folder: str) -> list:
        found = [s.getPath() for s in fs.listStatus(hpath(folder))]
        return sorted((p for p in found if p.getName().startswith("part-")), key=lambda p: p.getName())

    try:
        # Written before they are sorted: Spark reads the rows twice to find ranges of equal size.
        df.select(*dict.fromkeys([*order_by, *columns])).write.parquet(f"{work}/rows")
        rows = spark.read.parquet(f"{work}/rows")
        ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by).select(*columns)
        ordered.write.parquet(f"{work}/sorted")
        pieces = [spark.read.schema(ordered.schema).parquet(p.toString()) for p in parts_of(f"{work}/sorted")]
        reduce(DataFrame.union, pieces).coalesce(1).write.options(**CSV_OPTIONS).csv(f"{work}/file")
        parts = parts_of(f"{work}/file")
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file, found {len(parts)}")
        # Rename with OVERWRITE replaces an existing target in one step, so the target is
        # never missing or partial and is not deleted separately.
        rename_option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        options = sc._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE if overwrite else rename_option.NONE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), conf).rename(
            parts[0], path, options
        )
    finally:
        if fs.exists(staging):
            fs.delete(staging, True)  # the staging folder was made above, in this call
    return target
