"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """A boolean that is never null: a null condition counts as false."""
    return F.coalesce(condition, F.lit(False))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double"))


def share_within(count_col: str, *partition_cols: str) -> Column:
    """count over the sum of counts within a group of an already aggregated result.

    Used only on small aggregated outputs (one row per category pair), where
    the window is cheap; with no partition columns it is the share of the total.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy()
    return ratio(F.col(count_col), F.sum(count_col).over(w))
