"""Exact half-up rounding for rates and means.

Rates and means are reported with two decimals, rounded half-up on the exact
value.  Floating point (and Spark's decimal division, which rounds once to
six places before any final rounding) can round twice, so hundredths are
computed with integer arithmetic on decimals instead:

    rate  = 100 * n / d        -> hundredths = (20000 * n + d) div (2 * d)
    mean  = s / c              -> hundredths = (200 * |s| + c) div (2 * c), sign restored
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative integers, exact at any size."""
    a_ = a.cast(_WIDE)
    b_ = b.cast(_WIDE)
    return ((a_ - F.pmod(a_, b_)) / b_).cast(_WIDE)


def _from_hundredths(h: Column, precision: int) -> Column:
    return (h.cast(_WIDE) / F.lit(100)).cast(f"decimal({precision},2)")


def half_up_rate(n: Column, d: Column, precision: int = 5) -> Column:
    """100 * n / d rounded half-up to two places; null when d is null or 0."""
    h = _int_div(n.cast(_WIDE) * 20000 + d.cast(_WIDE), d.cast(_WIDE) * 2)
    return F.when(d > 0, _from_hundredths(h, precision))


def half_up_mean(total: Column, count: Column, precision: int = 5) -> Column:
    """total / count rounded half-up (away from zero at .5) to two places; null when count is 0."""
    t = total.cast(_WIDE)
    c = count.cast(_WIDE)
    h = _int_div(F.abs(t) * 200 + c, c * 2)
    signed = F.when(t < 0, -h).otherwise(h)
    return F.when(count > 0, _from_hundredths(signed, precision))


def yes_no(flag: Column) -> Column:
    """Report label for a flag: 'Да' for true, 'Нет' otherwise."""
    return F.when(flag, F.lit("Да")).otherwise(F.lit("Нет"))


# Report cell values: yes, no, and the placeholder for an empty list.
YES = "Да"
NO = "Нет"
NONE_LABEL = "—"
