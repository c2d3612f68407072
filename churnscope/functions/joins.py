"""Join helpers: size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (plan catalogue, staff list) hold a handful of rows. They are
# broadcast only after a bounded count proves them small; past the bound the
# join is left to Spark, which shuffles both sides or broadcasts by its own
# runtime size estimate under adaptive execution.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       bounded_by: DataFrame | None = None) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap on a small
    table and bounded on a large one. ``bounded_by`` may name a table with at
    least as many rows as ``df`` (the raw table a de-duplication or grouping
    was taken from); counting it proves the same bound without running the
    shuffle that produces ``df``.
    """
    n = (bounded_by if bounded_by is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
