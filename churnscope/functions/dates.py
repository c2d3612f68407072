"""Column expressions for ages, age groups and durations.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.functions.columns import as_col

# The age bands used in every report, lower bound inclusive.
AGE_GROUPS: tuple[tuple[str, int], ...] = (
    ("Under 18", 0),
    ("18-24", 18),
    ("25-34", 25),
    ("35-44", 35),
    ("45-54", 45),
    ("55-64", 55),
    ("65+", 65),
)
UNKNOWN_AGE_GROUP = "Unknown"


def completed_years(born, at) -> Column:
    """Age in completed years from ``born`` to ``at`` (both dates).

    The year difference, less one when ``at``'s (month, day) comes before the
    birthday's, so someone born on 29 February ages on 1 March in common
    years. When ``at`` precedes ``born`` the result is minus the age from
    ``at`` to ``born``. Null when either date is null.
    """
    b, a = as_col(born), as_col(at)

    def forward(lo: Column, hi: Column) -> Column:
        years = F.year(hi) - F.year(lo)
        before_birthday = (F.month(hi) < F.month(lo)) | (
            (F.month(hi) == F.month(lo)) & (F.dayofmonth(hi) < F.dayofmonth(lo)))
        return years - F.when(before_birthday, 1).otherwise(0)

    return F.when(a >= b, forward(b, a)).otherwise(-forward(a, b)).cast("int")


def age_group(age) -> Column:
    """Band an age in years; null gives 'Unknown', anything below 18 'Under 18'."""
    a = as_col(age)
    expr = F.when(a.isNull(), F.lit(UNKNOWN_AGE_GROUP))
    for label, lower in reversed(AGE_GROUPS[1:]):
        expr = expr.when(a >= lower, F.lit(label))
    return expr.otherwise(F.lit(AGE_GROUPS[0][0]))


def minutes_between(start, end) -> Column:
    """Elapsed minutes as a double, negative when ``end`` precedes ``start``."""
    return F.timestamp_diff("MICROSECOND", as_col(start), as_col(end)).cast("double") / 60_000_000.0


def hours_between(start, end) -> Column:
    """Elapsed hours as a double, negative when ``end`` precedes ``start``."""
    return F.timestamp_diff("MICROSECOND", as_col(start), as_col(end)).cast("double") / 3_600_000_000.0


def resolution_minutes(start, end) -> Column:
    """Minutes to resolve, rounded half away from zero to 2 places, decimal(18,2)."""
    micros = F.timestamp_diff("MICROSECOND", as_col(start), as_col(end)).cast("decimal(20,0)")
    return F.round(micros / F.lit(60_000_000).cast("decimal(20,0)"), 2).cast("decimal(18,2)")


def month_start(d) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(as_col(d), "month")
