"""Time-ordered operators over subscription periods.

A phone holds a chain of subscription periods. These operators find each
period's neighbours on the phone, label what happened when it expired, and
summarise a phone's history. Every window is partitioned by ``phone_id`` and
placed right after the join that already hash-partitions the periods by
``phone_id``, so the window adds no shuffle of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import as_col, flag
from churnscope.functions.joins import broadcast_if_small
from churnscope.operators.plans import ranked_plans

EPOCH_FLOOR = dt.date(1900, 1, 1)

# The two successor orderings used by the facts: the lifecycle fact orders a
# phone's periods by (start_date, end_date, subscription_id); the phone
# summary by (start_date, subscription_id). They differ only on shared starts.
START_END_ID = "start_end_id"
START_ID = "start_id"
ORDER_COLUMNS: dict[str, tuple[str, ...]] = {
    START_END_ID: ("start_date", "end_date", "subscription_id"),
    START_ID: ("start_date", "subscription_id"),
}

# Lifecycle labels, in the order the rules test them.
IMMEDIATE_RENEWAL = "Immediate Renewal"
RETURNED_AFTER_GAP = "Returned After Gap"
CHURN = "Churn"
ACTIVE_AT_DATA_END = "Active at Data End"
NOT_EVALUATED = "Not Evaluated"

# A successor starting at most this many days after the period's end (or
# overlapping it) is an immediate renewal.
RENEWAL_GRACE_DAYS = 1


# --------------------------------------------------------------------------
# Observation cutoff
# --------------------------------------------------------------------------

def data_boundary(subscriptions: DataFrame, payments: DataFrame, requests: DataFrame) -> DataFrame:
    """One row, ``data_end_date``: the last date on which any event was recorded.

    The greatest of the latest subscription start, the latest payment date and
    the latest request open date, each taken as 1900-01-01 when its table has
    no value. End dates and close times are deliberately not events. The three
    maxima come from one pass over a union of three narrow projections, with
    partial aggregation before the single-row exchange.
    """
    dates = (
        subscriptions.select(F.lit(0).alias("src"), F.col("start_date").alias("d"))
        .unionByName(payments.select(F.lit(1).alias("src"), F.col("payment_date").alias("d")))
        .unionByName(requests.select(F.lit(2).alias("src"), F.to_date("open_time").alias("d")))
    )
    floor = F.lit(EPOCH_FLOOR)
    maxima = [F.coalesce(F.max(F.when(F.col("src") == i, F.col("d"))), floor) for i in range(3)]
    return dates.agg(F.greatest(*maxima).alias("data_end_date"))


def cutoff_date(subscriptions: DataFrame, payments: DataFrame, requests: DataFrame) -> dt.date:
    """The observation cutoff as a Python date, computed once per run.

    Facts take it as a literal so one value is shared by all of them and
    Catalyst can fold and push down comparisons against it.
    """
    return data_boundary(subscriptions, payments, requests).first()["data_end_date"]


# --------------------------------------------------------------------------
# Sequencing
# --------------------------------------------------------------------------

_CATALOGUES: dict[int, tuple[DataFrame, DataFrame]] = {}


def plan_catalogue(plans: DataFrame) -> DataFrame:
    """Ranked distinct plans, broadcast when the catalogue proves small.

    The size check runs once per plans DataFrame; later calls reuse its result.
    """
    cached = _CATALOGUES.get(id(plans))
    if cached is not None and cached[0] is plans:
        return cached[1]
    # Plan ids are unique already; grouping by them tells Spark so, and it drops joins whose columns nobody reads.
    ranked = ranked_plans(plans)
    row = F.collect_list(F.struct(*[c for c in ranked.columns if c != "plan_id"]))[0]
    unique = ranked.groupBy("plan_id").agg(row.alias("plan")).select("plan_id", "plan.*")
    catalogue = broadcast_if_small(unique, bounded_by=plans)
    if len(_CATALOGUES) > 64:
        _CATALOGUES.clear()
    _CATALOGUES[id(plans)] = (plans, catalogue)
    return catalogue


def known_plan_periods(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Periods whose plan exists in the catalogue, with the plan's attributes.

    Columns: the six subscription columns plus plan_name, plan_description,
    plan_duration, plan_price, plan_rank, plan_tier, plan_cycle_days.
    """
    catalogue = plan_catalogue(plans).select(
        "plan_id", "plan_name", "plan_description", "plan_duration",
        F.col("price").alias("plan_price"), "plan_rank", "plan_tier", "plan_cycle_days")
    return subscriptions.join(catalogue, "plan_id", "inner")


def sequence_window(ordering: str, partition: str = "phone_id") -> Window:
    """The window of a phone's periods in one of the two successor orderings."""
    return Window.partitionBy(partition).orderBy(*ORDER_COLUMNS[ordering])


def with_neighbours(periods: DataFrame, ordering: str, next_fields: tuple[str, ...],
                    prev_fields: tuple[str, ...] = ()) -> DataFrame:
    """Add ``next_<field>`` (and ``previous_<field>``) columns from the adjacent periods of the phone.

    One ``lead``/``lag`` of a struct per direction, over a single window spec,
    so Catalyst plans one sort and one window operator.
    """
    w = sequence_window(ordering)
    nxt = F.lead(F.struct(*next_fields)).over(w)
    cols = [nxt.alias("_next")]
    if prev_fields:
        cols.append(F.lag(F.struct(*prev_fields)).over(w).alias("_prev"))
    out = periods.select("*", *cols)
    extra = [F.col(f"_next.{f}").alias(f"next_{f}") for f in next_fields]
    extra += [F.col(f"_prev.{f}").alias(f"previous_{f}") for f in prev_fields]
    return out.select(*[c for c in periods.columns], *extra)


def sequenced_base(subscriptions: DataFrame, phones: DataFrame, plans: DataFrame, ordering: str) -> DataFrame:
    """Periods eligible for an ordering: known plan, and for 'start_end_id' also a known phone.

    For 'start_end_id' the phone owner is attached as ``owner_id`` by an inner
    join on phone_id, which also leaves the rows hash-partitioned by phone_id
    for the window that follows.
    """
    base = known_plan_periods(subscriptions, plans)
    if ordering == START_END_ID:
        owners = phones.select("phone_id", F.col("customer_id").alias("owner_id"))
        base = base.join(owners, "phone_id", "inner")
    elif ordering != START_ID:
        raise ValueError(f"unknown ordering {ordering!r}")
    return base


def subscription_sequence(subscriptions: DataFrame, phones: DataFrame, plans: DataFrame) -> DataFrame:
    """Previous and next period on the same phone under both orderings, stacked.

    Columns: ordering, subscription_id, phone_id, previous_subscription_id,
    previous_end_date, next_subscription_id, next_start_date.
    """
    parts = []
    for ordering in (START_END_ID, START_ID):
        base = sequenced_base(subscriptions, phones, plans, ordering)
        seq = with_neighbours(base, ordering, ("subscription_id", "start_date"),
                              ("subscription_id", "end_date"))
        parts.append(seq.select(
            F.lit(ordering).alias("ordering"), "subscription_id", "phone_id",
            "previous_subscription_id", "previous_end_date",
            "next_subscription_id", F.col("next_start_date")))
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------------
# Forward as-of match
# --------------------------------------------------------------------------

def next_subscription_asof(subscriptions: DataFrame, plans: DataFrame,
                           carry: tuple[str, ...] = ("plan_id", "end_date")) -> DataFrame:
    """Each known-plan period with the first strictly later-starting period on its phone.

    The successor is the least (start_date, subscription_id) among the
    phone's periods that start on a later day; periods sharing the start day
    are never successors. Computed as a running minimum of a struct over a
    window ordered by start day descending, framed from the top down to the
    previous distinct day (``rangeBetween(unboundedPreceding, -1)``), which
    Spark evaluates incrementally in one pass per phone.

    Returns all columns of ``known_plan_periods`` plus ``next_subscription_id``,
    ``next_subscription_start_date`` and ``next_<c>`` for each column in ``carry``.
    """
    base = known_plan_periods(subscriptions, plans)
    day = F.unix_date("start_date")
    w = (Window.partitionBy("phone_id").orderBy(day.desc())
         .rangeBetween(Window.unboundedPreceding, -1))
    fields = [F.col("start_date").alias("s"), F.col("subscription_id").alias("i")]
    fields += [F.col(c).alias(f"c{k}") for k, c in enumerate(carry)]
    best = F.min(F.struct(*fields)).over(w)
    out = base.select("*", best.alias("_succ"))
    extra = [F.col("_succ.i").alias("next_subscription_id"),
             F.col("_succ.s").alias("next_subscription_start_date")]
    extra += [F.col(f"_succ.c{k}").alias(f"next_{c}") for k, c in enumerate(carry)]
    return out.select(*base.columns, *extra)


def next_subscription_asof_report(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """The forward as-of match in report form, one row per known-plan period."""
    return next_subscription_asof(subscriptions, plans).select(
        "subscription_id", "phone_id", "next_subscription_id", "next_plan_id",
        "next_subscription_start_date", F.col("next_end_date").alias("next_subscription_end_date"))


# --------------------------------------------------------------------------
# Lifecycle and plan change rules
# --------------------------------------------------------------------------

def gap_days(next_start, end) -> Column:
    """Days from a period's end to its successor's start: 1 back to back, <= 0 on overlap."""
    return F.datediff(as_col(next_start), as_col(end)).cast("int")


def lifecycle_status(has_next: Column, gap: Column, end, cutoff) -> Column:
    """Renewal, return, churn or still active at the cutoff; first match wins."""
    end, cutoff = as_col(end), as_col(cutoff)
    return (F.when(has_next & (gap <= RENEWAL_GRACE_DAYS), F.lit(IMMEDIATE_RENEWAL))
            .when(has_next & (gap > RENEWAL_GRACE_DAYS), F.lit(RETURNED_AFTER_GAP))
            .when(~has_next & (end <= cutoff), F.lit(CHURN))
            .when(~has_next & (end > cutoff), F.lit(ACTIVE_AT_DATA_END))
            .otherwise(F.lit(NOT_EVALUATED)))


def status_flags(status: Column, guard: Column | None = None) -> list[Column]:
    """The four outcome flags, each true exactly for its status; never null."""
    names = (("immediate_renewal_flag", IMMEDIATE_RENEWAL), ("returned_after_gap_flag", RETURNED_AFTER_GAP),
             ("churn_flag", CHURN), ("active_at_data_end_flag", ACTIVE_AT_DATA_END))
    out = []
    for name, label in names:
        cond = status == label
        if guard is not None:
            cond = guard & cond
        out.append(flag(cond).alias(name))
    return out


def plan_transition_status(next_id, plan_id, next_plan_id) -> Column:
    """Same or switched plan, compared by plan_id."""
    next_id, plan_id, next_plan_id = as_col(next_id), as_col(plan_id), as_col(next_plan_id)
    return (F.when(next_id.isNull(), F.lit("No Later Subscription"))
            .when(next_plan_id == plan_id, F.lit("Same Plan"))
            .when(next_plan_id != plan_id, F.lit("Switched Plan"))
            .otherwise(F.lit("Unclassified")))


def plan_change_status(next_id, plan_id, next_plan_id, rank, next_rank) -> Column:
    """Kept, upgraded or downgraded along the plan ladder; first match wins."""
    next_id, plan_id, next_plan_id = as_col(next_id), as_col(plan_id), as_col(next_plan_id)
    rank, next_rank = as_col(rank), as_col(next_rank)
    return (F.when(next_id.isNull(), F.lit("No Later Plan"))
            .when(next_plan_id == plan_id, F.lit("Retained Same Plan"))
            .when(next_rank > rank, F.lit("Upgrade"))
            .when(next_rank < rank, F.lit("Downgrade"))
            .otherwise(F.lit("Changed Plan - Unclassified")))


def lifecycle_classification(outcome: DataFrame) -> DataFrame:
    """Lifecycle columns of the lifecycle fact, one row per sequenced period."""
    return outcome.select(
        "subscription_id", "gap_days_after_expiry", "lifecycle_status", "immediate_renewal_flag",
        "returned_after_gap_flag", "churn_flag", "active_at_data_end_flag", "eligible_outcome_flag")


def plan_change_classification(subscriptions: DataFrame, phones: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan transition flags and ladder move of each period's successor ('start_end_id' ordering)."""
    base = sequenced_base(subscriptions, phones, plans, START_END_ID)
    seq = with_neighbours(base, START_END_ID, ("subscription_id", "plan_id", "plan_rank"))
    has_next = F.col("next_subscription_id").isNotNull()
    return seq.select(
        "subscription_id", "next_subscription_id",
        flag(has_next).alias("has_later_subscription_flag"),
        flag(has_next & (F.col("next_plan_id") == F.col("plan_id"))).alias("same_plan_flag"),
        flag(has_next & (F.col("next_plan_id") != F.col("plan_id"))).alias("switched_plan_flag"),
        plan_transition_status("next_subscription_id", "plan_id", "next_plan_id").alias("plan_transition_status"),
        plan_change_status("next_subscription_id", "plan_id", "next_plan_id", "plan_rank",
                           "next_plan_rank").alias("plan_change_status"),
    )


# --------------------------------------------------------------------------
# Phone history
# --------------------------------------------------------------------------

def phone_history_with_latest(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Per phone history over the 'start_id' ordering, plus its latest period.

    One window (for the gap to the next period) and one aggregate, both keyed
    by phone_id, so the periods are shuffled once. The latest period is the
    greatest (start_date, subscription_id), folded into the same aggregate.
    """
    base = known_plan_periods(subscriptions, plans)
    w = sequence_window(START_ID)
    gap = gap_days(F.lead("start_date").over(w), F.col("end_date"))
    with_gap = base.select("*", gap.alias("gap"))
    latest = F.max(F.struct(
        "start_date", "subscription_id", "end_date", "plan_id", "plan_name", "plan_rank",
        "plan_tier", "plan_cycle_days", "plan_price"))
    return with_gap.groupBy("phone_id").agg(
        F.count(F.lit(1)).cast("int").alias("subscription_count"),
        F.min("start_date").alias("first_subscription_start_date"),
        F.max("end_date").alias("latest_recorded_end_date"),
        flag(F.bool_or(F.col("gap") <= RENEWAL_GRACE_DAYS)).alias("ever_immediate_renewal_flag"),
        flag(F.bool_or(F.col("gap") > RENEWAL_GRACE_DAYS)).alias("ever_returned_after_gap_flag"),
        F.max("gap").alias("maximum_gap_days"),
        latest.alias("latest"),
    )


PHONE_HISTORY_COLUMNS = (
    "phone_id", "subscription_count", "first_subscription_start_date", "latest_recorded_end_date",
    "ever_immediate_renewal_flag", "ever_returned_after_gap_flag", "maximum_gap_days")


def phone_history(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Per phone: period count, first start, last end, ever renewed/returned, largest gap."""
    return phone_history_with_latest(subscriptions, plans).select(*PHONE_HISTORY_COLUMNS)
