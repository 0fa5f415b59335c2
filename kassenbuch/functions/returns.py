"""Simple (not time-weighted) return of a project."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENTS = "decimal(38,0)"


def simple_return_pct(investment: Column, repayment: Column) -> Column:
    """``(repayment / -investment - 1) * 100`` as DECIMAL(5,2).

    ``investment`` is the (negative or zero) sum of money paid in, ``repayment`` the sum
    received. The quotient is computed exactly on whole cents and rounded once, half away
    from zero, to hundredths of a percent. NULL when nothing was invested or the rounded
    value lies outside -999.99..999.99.
    """
    paid = (-investment * 100).cast(_CENTS)  # > 0 when money was invested
    gain = ((repayment + investment) * 100).cast(_CENTS)  # repayment minus paid, in cents
    scaled = F.abs(gain) * 10000  # hundredths of a percent, times paid
    # scaled / paid >= 99999.5 rounds to 1000.00 % or more, which is out of range.
    ok = (paid > 0) & (scaled * 2 < paid * 199999)
    num = F.when(ok, scaled)
    den = F.when(ok, paid)
    # Decimal division rounds at six decimals, so the floor can be one too high.
    q0 = F.floor(num / den)
    r0 = num - q0 * den
    quotient = F.when(r0 < 0, q0 - 1).otherwise(q0)
    remainder = F.when(r0 < 0, r0 + den).otherwise(r0)
    rounded = quotient + F.when(remainder * 2 >= den, 1).otherwise(0)
    signed = F.when(gain < 0, -rounded).otherwise(rounded)
    return F.when(ok, (signed.cast("decimal(7,0)") / F.lit(100)).cast("decimal(5,2)"))
