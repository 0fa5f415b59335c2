"""Landed statement rows: records already split into string columns by an upstream loader.

A landed file may be delivered more than once, so the same ``(file_id, line_no)`` can
appear in several rows; those rows are copies and count as one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

RECORD_KEY = ["file_id", "line_no"]


def landed_records(statement_rows: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``.

    A grouping on the record key: copies collapse map-side before the shuffle, so even a
    record delivered very many times costs one row per task, and rows spread by record
    key, so one very large file is split over all tasks.
    """
    return statement_rows.dropDuplicates(RECORD_KEY)
