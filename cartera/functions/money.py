"""Exact money arithmetic.

Amounts are ``decimal(15,2)`` and their sums ``decimal(25,2)``; they are never
converted to floating point.  The loss percentage ``100 x written_off / lent``
is rounded half-up (away from zero) to six decimals.  Spark's decimal division
rounds its quotient before a second rounding could apply, which is wrong for a
few values in a hundred thousand, so :func:`percent` works on whole cents:

    q = floor((2 * 10^8 * |w| + |a|) / (2 * |a|))

is the percentage times 10^6, rounded half-up, with ``w`` and ``a`` in cents.
The floor is taken exactly with ``%`` on ``decimal(38,0)`` operands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_TYPE = "decimal(24,6)"
SUM_TYPE = "decimal(25,2)"
AMOUNT_TYPE = "decimal(15,2)"


def _cents(c: Column) -> Column:
    return (c * 100).cast("decimal(38,0)")


def percent(numerator: Column, denominator: Column) -> Column:
    """``100 x numerator / denominator``, half-up to 6 places; NULL when it is 0."""
    w = _cents(numerator)
    a = _cents(denominator)
    n = F.abs(w) * F.lit(200000000).cast("decimal(38,0)") + F.abs(a)
    d = F.abs(a) * 2
    q = ((n - n % d) / d).cast("decimal(38,0)")
    magnitude = (q.cast("decimal(38,6)") / F.lit(1000000)).try_cast(PERCENT_TYPE)
    negative = (w < 0) != (a < 0)
    signed = F.when(negative & (w != 0), -magnitude).otherwise(magnitude)
    return F.when(a != 0, signed).try_cast(PERCENT_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, typed ``decimal(25,2)``; NULL if all NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(SUM_TYPE)


def money_sum_or_zero(c: Column | str) -> Column:
    """Exact sum treating NULL as 0, typed ``decimal(25,2)``."""
    return F.coalesce(money_sum(c), F.lit(0).cast(SUM_TYPE))
