"""Exact decimal arithmetic for report ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_ratio(numerator: Column, denominator: Column, places: int, scale: int = 3) -> Column:
    """``numerator / denominator`` truncated toward zero to ``places`` decimals, as a double.

    Both operands are first scaled to integers (``scale`` decimals), so the
    quotient is computed with exact integer division and never rounds before
    it is truncated.  A NULL operand or a zero divisor gives NULL.
    """
    factor = 10**scale
    n = (numerator * F.lit(factor)).cast("decimal(24,0)")
    d = (denominator * F.lit(factor)).cast("decimal(24,0)")
    shifted = (n * F.lit(10**places)).cast("decimal(24,0)")
    # Integer operands keep 14 fraction digits in the quotient, far more than
    # the gap between a quotient of integers and the next whole number.
    q = F.when(d != 0, shifted / d)
    whole = F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q))
    return whole.cast("double") / F.lit(float(10**places))

