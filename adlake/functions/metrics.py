"""Column expressions for money, ratios and display percentages.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen.  Money is cleaned to exact cents (decimal(18, 2)) before any ratio is
taken.  Ratios are exact quotients returned as double; because counters and
cents are integers far below 2**53, comparing those doubles with a threshold
such as 0.40 gives the same answer as comparing the exact fractions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.schema import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """Stored money as exact cents: NaN counts as null, rounded half away from zero."""
    c = _col(c)
    return F.when(~F.isnan(c), c).try_cast(MONEY)


def ratio(num: Column | str, den: Column | str, strict: bool = False) -> Column:
    """num / den as double.

    Default: null unless the denominator is > 0 (a negative denominator gives null).
    strict=True: null only when a side is null or the denominator is 0, so a negative
    denominator yields a negative ratio.
    """
    num, den = _col(num), _col(den)
    guard = den != 0 if strict else den > 0
    return F.when(guard, F.try_divide(num, den)).cast("double")


def money_units(c: Column | str) -> Column:
    """A decimal(18, 2) money value as a whole number of cents."""
    return (_col(c) * 100).cast("long")


def percent_1dp(num: Column | str, den: Column | str) -> Column:
    """100 * num / den for integral num, den, rounded half away from zero to 0.1.

    The rounding is done in integer arithmetic, so no intermediate decimal or
    double rounding can move a value across a .x5 boundary:
    round(1000 * |n| / |d|) = (2000 * |n| + |d|) div (2 * |d|).
    Null when either side is null or den is 0; opposite signs give a negative value.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    tenths = F.call_function("div", F.abs(n) * 2000 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -tenths).otherwise(tenths)
    return F.when(d != 0, signed / F.lit(10.0))


def money_percent_1dp(num: Column | str, den: Column | str) -> Column:
    """percent_1dp of two decimal(18, 2) money values."""
    return percent_1dp(money_units(num), money_units(den))
