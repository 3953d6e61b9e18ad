"""Exact arithmetic for percentages and means.

Rounding a double quotient is not exact at ties and depends on the engine.
Percentages are therefore computed on decimals as an integer division that
rounds half up, and means of four-place ratios are summed as scaled integers,
which also makes them independent of partitioning and task order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_percentage(numerator, denominator, places: int) -> Column:
    """numerator / denominator * 100, rounded half up (away from zero) to
    ``places`` decimals and returned as a double; null when the denominator is
    0 or null."""
    n = _col(numerator).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    scale = 10 ** (places + 2)
    top = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    units = (top - top % bottom) / bottom
    signed = F.signum(n) * F.signum(d) * units.cast("double")
    return F.when(d != 0, signed / F.lit(float(10 ** places)))


def ratio_or_zero(numerator, views, places: int = 4) -> Column:
    """Percentage of views, 0.0 when views <= 0 (the silver ratio rule)."""
    v = _col(views)
    return F.when(v > 0, rounded_percentage(numerator, v, places)).otherwise(F.lit(0.0))


def mean_of_ratio(c, places: int = 4) -> Column:
    """Mean of a ratio stored with ``places`` decimals, summed exactly as
    scaled integers; null over no values."""
    r = _col(c)
    factor = float(10 ** places)
    scaled = F.sum(F.round(r * F.lit(factor)).cast(_WIDE))
    return F.try_divide(scaled.cast("double"), F.count(r)) / F.lit(factor)


def mean_of_counter(c) -> Column:
    """Mean of a bigint counter from its exact sum; null over no values."""
    v = _col(c)
    return F.try_divide(F.sum(v).cast("double"), F.count(v))
