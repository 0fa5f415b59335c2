"""Comparison keys for alias matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(c: Column | str) -> Column:
    """Text with every U+0020 space removed, then lower-cased; NULL gives ``''``.

    Only the plain space is removed: tabs, non-breaking spaces, punctuation and accents
    stay, and no Unicode normalisation is applied.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.translate(F.coalesce(c, F.lit("")), " ", ""))
