"""Numeric expressions: log quantities, half-to-even rounding and small-array statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_quantity(col: Column) -> Column:
    """``ln(1 + x)``; null when ``x <= -1`` (Spark's ``log1p`` returns null there)."""
    return F.log1p(col)


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Scale, round half to even and scale back, like NumPy's ``round``.

    ``bround`` rounds the decimal value instead (``bround(1.015, 2)`` is 1.02 while the
    scaled double rounds to 1.01), so the scaling is written out.
    """
    scale = float(10**digits)
    if digits == 0:
        return F.rint(col)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clamp_at_zero(col: Column) -> Column:
    """``max(0, x)`` that keeps null (``greatest`` would skip a null argument)."""
    return F.when(col.isNotNull(), F.greatest(F.lit(0.0), col))


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value calculated once, however often the body reads it, also per array element."""
    return F.transform(F.array(value), body)[0]


def _mean(arr: Column) -> Column:
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def array_mean(arr: Column) -> Column:
    """Mean of an array of doubles; null when empty or when any element is null."""
    return with_value(arr, _mean)


def array_std(arr: Column, ddof: int) -> Column:
    """Standard deviation of an array (``ddof`` 0: population, 1: sample); null if a value is null."""

    def deviation(values: Column) -> Column:
        squares = with_value(_mean(values), lambda mean: F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)))
        return F.when(F.size(values) > ddof, F.sqrt(squares / (F.size(values) - ddof)))

    return with_value(arr, deviation)


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of them when it is shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), n)
