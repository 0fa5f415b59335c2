"""Day-first dotted dates (``31.12.2024``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two digits, a dot, two digits, a dot and four digits (\z: nothing may follow,
# not even a line end).
_DOTTED = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dotted_date(c: Column | str, pattern: str = "dd.MM.yyyy") -> Column:
    """Text ``dd.MM.yyyy`` to DATE; NULL for anything else, impossible dates included.

    The shape is checked first so that short years, missing leading zeros, ISO dates and
    surrounding spaces give NULL instead of a lenient parse; ``try_to_date`` then rejects
    dates that do not exist (``31.02.2024``) without failing under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(_DOTTED), F.try_to_date(c, pattern))


def month_start(c: Column | str) -> Column:
    """First day of the date's month (NULL stays NULL)."""
    return F.trunc(_col(c), "month")
