"""German-format money texts (``-1.234,56``) to exact decimals.

The bank export is read the way a German locale number parser reads it: the longest
leading number is used and the rest of the text is ignored, dots are grouping marks whose
position is not checked, the comma is the decimal mark and ``E`` introduces a power of ten.
The text never passes through a floating point type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text is usable when it starts with an optional minus, any dots, an optional comma
# and then a digit.
VALID_MONEY = r"^-?\.*,?[0-9]"
# The longest leading number: sign, digits and dots, decimal part, exponent.
LEADING_NUMBER = r"^-?[0-9.]*(,[0-9]*)?(E-?[0-9]+)?"
# What almost every text looks like: nothing but a number of ordinary length, without a power of ten.
PLAIN_MONEY = r"\A-?[0-9][0-9.]{0,17}(,[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text_valid(c: Column | str) -> Column:
    """TRUE when the text can be read as money; FALSE for NULL, ``+5,00``, `` 5,00``, ``abc``."""
    return F.coalesce(_col(c).rlike(VALID_MONEY), F.lit(False))


def parse_money(c: Column | str, money_type: str = "decimal(9,2)") -> Column:
    """Exact decimal value of a money text.

    Rounds half away from zero to the scale of ``money_type`` and gives NULL beyond its
    range (``10.000.000,00`` with the default ``decimal(9,2)``) and for invalid texts.
    """
    c = _col(c)
    plain = F.translate(c, ",.", ".").try_cast(money_type)
    number = F.translate(F.regexp_extract(c, LEADING_NUMBER, 0), ",.", ".")
    # A value of zero, or one far below the last decimal, whatever its power of ten says.
    whole = F.length(F.translate(F.regexp_extract(c, r"^-?([0-9.]*)", 1), ".", ""))
    power = F.regexp_extract(number, r"E-0*([0-9]+)$", 1)
    # Spark throws and catches an error for every text that it fails to cast, which costs more than all the rest.
    short = F.when(F.length(power).between(1, 9), power).try_cast("int")
    tiny = (F.length(power) > 9) | (short - whole > 40)
    zero = ~F.split_part(number, F.lit("E"), F.lit(1)).rlike("[1-9]") | F.coalesce(tiny, F.lit(False))
    value = F.when(zero, F.lit("0").cast(money_type)).otherwise(number.try_cast(money_type))
    return F.when(c.rlike(PLAIN_MONEY), plain).when(money_text_valid(c), value)
