"""Money and ratio expressions.

Money stays ``DECIMAL`` so sums are exact and independent of partitioning;
values become doubles only to divide. Rounding follows NumPy: scale, round
half to even, scale back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
CENTS = "decimal(38,0)"


def money(c: Column) -> Column:
    """Cast to the ledger's money type, DECIMAL(18,2)."""
    return c.cast(MONEY)


def pct(a: Column, b: Column) -> Column:
    """``a / b * 100`` as a double; null when ``b`` is zero or either is null."""
    return F.try_divide(a.cast("double"), b.cast("double")) * F.lit(100.0)


def rnd(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` places (scale, rint, unscale)."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def to_cents(amount: Column) -> Column:
    """A two-decimal money value as an exact whole number of cents."""
    return (amount * F.lit(100)).cast(CENTS)


def div_round_half_even(num: Column, den: Column) -> Column:
    """Exact ``num / den`` rounded half to even, for whole numbers and ``den > 0``.

    Works on the magnitude and restores the sign, which is valid because
    rounding half to even is symmetric about zero.
    """
    a = F.abs(num).cast(CENTS)
    d = den.cast(CENTS)
    q = ((a - F.pmod(a, d)) / d).cast(CENTS)
    r = a - q * d
    twice = r * F.lit(2)
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == F.lit(1)))
    rounded = F.when(up, q + F.lit(1)).otherwise(q).cast(CENTS)
    return F.when(num < 0, -rounded).otherwise(rounded).cast(CENTS)
