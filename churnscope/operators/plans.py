"""The plan ladder: rank, tier and billing cycle of each catalogue plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import as_col

# The plan ladder, lowest to highest. Rank is the position here, not the price.
PLAN_LADDER: tuple[str, ...] = (
    "Basic28",
    "Basic365",
    "DataPlus28",
    "DataPlus365",
    "Unlimited28",
    "Unlimited365",
)


def _ladder_map() -> Column:
    pairs = []
    for rank, name in enumerate(PLAN_LADDER, start=1):
        pairs += [F.lit(name), F.lit(rank)]
    return F.create_map(*pairs)


def plan_rank(plan_name) -> Column:
    """Ladder rank (1-6) of an exact plan name; null for any other name."""
    return F.try_element_at(_ladder_map(), as_col(plan_name)).cast("int")


def plan_tier(plan_name) -> Column:
    """Tier of a ladder plan: its name without the trailing digits; null off the ladder."""
    name = as_col(plan_name)
    return F.when(plan_rank(name).isNotNull(), F.regexp_extract(name, r"^(\D+)\d+$", 1))


def plan_cycle_days(plan_name) -> Column:
    """Billing cycle of a ladder plan: the trailing number of its name; null off the ladder."""
    name = as_col(plan_name)
    return F.when(plan_rank(name).isNotNull(), F.regexp_extract(name, r"(\d+)$", 1).cast("int"))


def ranked_plans(plans: DataFrame) -> DataFrame:
    """Distinct catalogue rows with plan_rank, plan_tier and plan_cycle_days.

    The ladder is a literal map evaluated per row, so no join is needed;
    names off the ladder (including case or space variants) get nulls.
    """
    return plans.distinct().select(
        "plan_id", "plan_name", "plan_description", "plan_duration", "price",
        plan_rank("plan_name").alias("plan_rank"),
        plan_tier("plan_name").alias("plan_tier"),
        plan_cycle_days("plan_name").alias("plan_cycle_days"),
    )
