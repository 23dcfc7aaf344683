"""Money and measure expressions.

Money is ``decimal(18,2)`` so that sums do not depend on partitioning or on
the order in which partial aggregates are merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def to_money(x: Column) -> Column:
    """Double to cents, rounded half up; NaN and NULL give NULL."""
    clean = F.when(~F.isnan(x), x)
    return F.round(clean, 2).try_cast(MONEY)


def round_money(x: Column) -> Column:
    """Round a decimal half up to cents."""
    return F.round(x, 2).cast(MONEY)


def mean_money(total: Column, count: Column) -> Column:
    """Mean of money values from their decimal sum and count, rounded half up to cents.

    Worked in whole cents with integer arithmetic, so no intermediate rounding
    can move a mean across a half cent. NULL when ``count`` is 0.
    """
    cents = (total * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    magnitude = F.floor((F.abs(cents) * 2 + n) / (n * 2))
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed / 100).cast(MONEY))


def coerce_measure(text: Column) -> Column:
    """Measure text to double: a plain decimal number keeps its value, anything else is 0."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double")).otherwise(F.lit(0.0))
