"""Exact decimal ratios with halves rounded away from zero.

Spark's decimal division keeps only as many fractional digits as the operand
types allow (as few as 6), so a quotient can be rounded twice. Doubles are
worse. Both operands are therefore kept integral and the rounding is done with
one integer division: for a >= 0 and b > 0, round(a / b) = (2a + b) div (2b).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def exact_ratio(numerator: Column, denominator: Column, places: int = 2, numerator_places: int = 0) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, halves away
    from zero, as ``decimal(20, places)``.

    ``numerator`` is integral and holds the value times ``10**numerator_places``
    (amounts in cents use ``numerator_places=2``); ``denominator`` is integral.
    NULL when either side is NULL or the denominator is zero.
    """
    a = F.abs(numerator).cast(_WIDE) * F.lit(10**places).cast(_WIDE)
    b = denominator.cast(_WIDE) * F.lit(10**numerator_places).cast(_WIDE)
    twice_b = b * F.lit(2).cast(_WIDE)
    t = a * F.lit(2).cast(_WIDE) + b
    # t - pmod(t, 2b) is an exact multiple of 2b, so the quotient is exact.
    q = ((t - F.pmod(t, twice_b)) / twice_b).cast(_WIDE)
    signed = F.when(numerator < 0, -q).otherwise(q)
    scaled = (signed / F.lit(10**places).cast(_WIDE)).cast(f"decimal(20,{places})")
    return F.when(denominator.isNull() | (denominator == 0), F.lit(None).cast(f"decimal(20,{places})")).otherwise(scaled)


def cents(amount: Column) -> Column:
    """A decimal amount with at most 2 places as whole cents (bigint)."""
    return (amount * 100).cast("bigint")
