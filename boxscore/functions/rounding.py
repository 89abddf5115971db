"""Rounding that agrees with Python's ``round`` on doubles.

Python rounds the exact binary value of a double to the nearest multiple of
10^-places, ties to even.  Spark's ``round`` rounds ties away from zero and
``bround`` works on the shortest decimal text of the double, so 0.35 (stored
as 0.34999...) becomes 0.4 instead of 0.3.  The recipe below computes
``y = x * m`` and the exact error of that product with Dekker's split
(Dekker, 1971): when ``y`` lands exactly on a half only because of rounding,
the error says which neighbour the exact value is nearer to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def py_round(x: Column | str, places: int) -> Column:
    """Round a double column like Python's ``round(x, places)``; NULL stays NULL."""
    x = F.col(x) if isinstance(x, str) else x
    x = x.cast("double")
    m = F.lit(float(10**places))
    y = x * m
    big = x * F.lit(_SPLIT)
    hi = big - (big - x)
    err = (hi * m - y) + (x - hi) * m
    fl = F.floor(y).cast("double")
    on_half = (y - fl) == F.lit(0.5)
    n = (
        F.when(on_half & (err > 0), fl + F.lit(1.0))
        .when(on_half & (err < 0), fl)
        .otherwise(F.rint(y))
    )
    return n / m + F.lit(0.0)


def r1(x: Column | str) -> Column:
    """Round to one decimal place, half to even on the exact double."""
    return py_round(x, 1)


def r2(x: Column | str) -> Column:
    """Round to two decimal places, half to even on the exact double."""
    return py_round(x, 2)
