"""Support request attribution: which subscription was in force when a request was opened.

A request names a customer but not a phone, and a customer may hold several
periods at once, so a request is attributed only when exactly one of the
customer's periods covers the request date.

Counting the covering periods by joining requests to periods on customer_id
pairs every request with every period of the customer. One fleet account can
hold a large share of all periods and requests, and that join would then be
quadratic in one task. Instead the periods are turned into a step function per
customer:

1. every period contributes +1 on its start day and -1 on the day after its
   end (and each phone's merged coverage contributes the same to a phone
   count); the deltas are pre-aggregated per (customer, day), so a customer has
   at most one row per calendar day however many periods it holds;
2. a running sum over those rows gives, for each stretch of days, how many
   periods and phones are active, plus the sum of the active periods' id
   hashes; when exactly one period is active, that sum *is* its hash;
3. each request looks up its stretch through an equi-join on (customer, month)
   with a range check, which meets at most the stretches of one month;
4. attributable requests fetch their period by (customer, hash), re-checking
   the date range, so even a hash collision cannot attach the wrong period.

Every step is linear in its input and no group is materialised whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import flag
from churnscope.functions.dates import age_group, completed_years, resolution_minutes
from churnscope.operators import temporal as tp

NO_ACTIVE = "No Active Subscription"
AMBIGUOUS = "Ambiguous Multiple Active Phones"
OVERLAPPING = "Data Issue - Overlapping Subscriptions"
UNIQUE = "Unique Active Subscription"


def request_enrichment(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct requests of known customers with date, minutes to resolve and age at the time."""
    reqs = requests.distinct()
    born = customers.select("customer_id", "date_of_birth")
    joined = reqs.join(born, "customer_id", "inner")
    request_date = F.to_date("open_time")
    age = completed_years(F.col("date_of_birth"), request_date)
    return joined.select(
        "request_id", "customer_id", "csr_id", "request_type", "open_time", "closed_time",
        request_date.alias("request_date"),
        resolution_minutes("open_time", "closed_time").alias("resolution_minutes"),
        age.alias("age_at_request"),
        age_group(age).alias("age_group_at_request"),
    )


def _period_hash():
    """A 62-bit identity of a period as two non-negative 31-bit halves.

    Summed as longs, the halves cannot overflow below 2**32 simultaneously
    active periods, and a sum over exactly one active period equals that
    period's pair. Matches are re-checked by date range, so a collision
    between two periods of one customer can never attach the wrong one.
    """
    h = F.xxhash64("subscription_id")
    return (F.shiftright(h, 33).bitwiseAND(0x7FFFFFFF), h.bitwiseAND(0x7FFFFFFF))


def activity_segments(subscriptions: DataFrame) -> DataFrame:
    """Stretches of days with a constant set of active periods, per customer.

    Columns: customer_id, seg_start, seg_end (inclusive), active_count,
    active_phones, hash_hi, hash_lo (sums of the active periods' hash
    halves). Only stretches with at least one active period are returned. Inverted periods (start after end) are never active.

    One window pass over each (customer, phone)'s periods emits up to four
    deltas per period: +1/-1 to the period count on its start and the day
    after its end, and +1/-1 to the phone count where the phone's merged
    coverage opens (the period starts after everything before it ended) and
    closes (the next period starts after everything so far ended).
    """
    periods = subscriptions.where(F.col("start_date") <= F.col("end_date")).select(
        "customer_id", "phone_id", "subscription_id", "start_date", "end_date")
    w = Window.partitionBy("customer_id", "phone_id").orderBy("start_date", "end_date", "subscription_id")
    reach_before = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    reach = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_start = F.lead("start_date").over(w)
    hi, lo = _period_hash()
    staged = periods.select(
        "customer_id", "start_date", "end_date", hi.alias("h1"), lo.alias("h2"),
        (reach_before.isNull() | (F.col("start_date") > reach_before)).alias("opens"),
        reach.alias("reach"), next_start.alias("next_start"))

    def delta(day, dc, dp, h1, h2):
        return F.struct(day.alias("d"), F.lit(dc).alias("dc"), F.lit(dp).alias("dp"),
                        h1.cast("long").alias("h1"), h2.cast("long").alias("h2"))

    zero = F.lit(0)
    closes = F.col("next_start").isNull() | (F.col("next_start") > F.col("reach"))
    deltas = F.array_compact(F.array(
        delta(F.col("start_date"), 1, 0, F.col("h1"), F.col("h2")),
        delta(F.date_add("end_date", 1), -1, 0, -F.col("h1"), -F.col("h2")),
        F.when(F.col("opens"), delta(F.col("start_date"), 0, 1, zero, zero)),
        F.when(closes, delta(F.date_add("reach", 1), 0, -1, zero, zero)),
    ))
    daily = (staged.select("customer_id", F.explode(deltas).alias("e"))
             .groupBy("customer_id", F.col("e.d").alias("d"))
             .agg(F.sum("e.dc").alias("dc"), F.sum("e.dp").alias("dp"),
                  F.sum("e.h1").alias("h1"), F.sum("e.h2").alias("h2")))
    ws = Window.partitionBy("customer_id").orderBy("d")
    running = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = daily.select(
        "customer_id",
        F.col("d").alias("seg_start"),
        F.date_sub(F.lead("d").over(ws), 1).alias("seg_end"),
        F.sum("dc").over(running).cast("int").alias("active_count"),
        F.sum("dp").over(running).cast("int").alias("active_phones"),
        F.sum("h1").over(running).alias("hash_hi"),
        F.sum("h2").over(running).alias("hash_lo"),
    )
    return steps.where(F.col("active_count") > 0)


def _month_buckets(start, end):
    return F.explode(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")))


def bucketed_segments(subscriptions: DataFrame) -> DataFrame:
    """Activity segments repeated once per calendar month they touch, ready for the lookup join."""
    segs = activity_segments(subscriptions)
    return segs.select(
        F.col("customer_id").alias("seg_customer"), _month_buckets("seg_start", "seg_end").alias("seg_month"),
        "seg_start", "seg_end", "active_count", "active_phones", "hash_hi", "hash_lo")


def count_active(enriched: DataFrame, subscriptions: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Requests with active_subscription_count, active_phone_count and the step's hash sums.

    Keeps every column of ``enriched``; requests covered by no period get 0 and 0.
    ``segments`` may be a stored result of :func:`bucketed_segments`.
    """
    segs = segments if segments is not None else bucketed_segments(subscriptions)
    req = enriched.select("*", F.trunc("request_date", "month").alias("_month"))
    cond = ((req["customer_id"] == segs["seg_customer"]) & (req["_month"] == segs["seg_month"])
            & req["request_date"].between(segs["seg_start"], segs["seg_end"]))
    joined = req.join(segs, cond, "left")
    return joined.select(
        *enriched.columns,
        F.coalesce("active_count", F.lit(0)).alias("active_subscription_count"),
        F.coalesce("active_phones", F.lit(0)).alias("active_phone_count"),
        "hash_hi", "hash_lo",
    )


def active_subscription_counts(requests: DataFrame, customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per request: how many of the customer's periods and phones were active on its date."""
    counted = count_active(request_enrichment(requests, customers), subscriptions)
    return counted.select("request_id", "active_subscription_count", "active_phone_count")


def assignment_status():
    """Label a request by how many periods and phones of its customer were active."""
    n, p = F.col("active_subscription_count"), F.col("active_phone_count")
    return (F.when(n == 0, F.lit(NO_ACTIVE))
            .when(p > 1, F.lit(AMBIGUOUS))
            .when((p == 1) & (n > 1), F.lit(OVERLAPPING))
            .when((p == 1) & (n == 1), F.lit(UNIQUE)))


# Columns a matched period contributes to an attributed request.
MATCH_COLUMNS: dict[str, str] = {
    "subscription_id_at_request": "subscription_id",
    "phone_id_at_request": "phone_id",
    "plan_id_at_request": "plan_id",
    "plan_name_at_request": "plan_name",
    "plan_rank_at_request": "plan_rank",
    "plan_tier_at_request": "plan_tier",
    "plan_cycle_days_at_request": "plan_cycle_days",
    "plan_price_at_request": "plan_price",
    "subscription_start_date": "start_date",
    "subscription_end_date": "end_date",
    "next_subscription_id": "next_subscription_id",
    "next_plan_id": "next_plan_id",
    "next_plan_name": "next_plan_name",
    "next_plan_rank": "next_plan_rank",
    "next_plan_tier": "next_plan_tier",
    "next_plan_cycle_days": "next_plan_cycle_days",
    "next_plan_price": "next_plan_price",
    "next_subscription_start_date": "next_subscription_start_date",
    "next_subscription_end_date": "next_end_date",
}


def candidate_periods(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Known-plan periods with their forward as-of successor and both plans' ladder attributes."""
    nxt = tp.next_subscription_asof(subscriptions, plans, carry=("plan_id", "end_date"))
    cat = tp.plan_catalogue(plans).select(
        F.col("plan_id").alias("_np_id"), F.col("plan_name").alias("next_plan_name"),
        F.col("plan_rank").alias("next_plan_rank"), F.col("plan_tier").alias("next_plan_tier"),
        F.col("plan_cycle_days").alias("next_plan_cycle_days"), F.col("price").alias("next_plan_price"))
    return nxt.join(cat, nxt["next_plan_id"] == cat["_np_id"], "left").drop("_np_id")


def lookup_periods(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Candidate periods keyed by (customer, id hash) with the columns they give a matched request."""
    periods = candidate_periods(subscriptions, plans)
    hi, lo = _period_hash()
    return periods.select(
        F.col("customer_id").alias("_p_customer"), hi.cast("long").alias("_p_hash_hi"),
        lo.cast("long").alias("_p_hash_lo"),
        *[F.col(src).alias(f"_m_{dst}") for dst, src in MATCH_COLUMNS.items()])


def attribute(enriched: DataFrame, subscriptions: DataFrame, plans: DataFrame,
              segments: DataFrame | None = None, periods: DataFrame | None = None) -> DataFrame:
    """Requests with counts, assignment status and, when unique, the period in force and its successor.

    The period is described only when its plan exists in the catalogue;
    otherwise its columns are null although the request stays attributable.
    ``segments`` and ``periods`` may be stored results of
    :func:`bucketed_segments` and :func:`lookup_periods` (the stream reuses them).
    """
    counted = count_active(enriched, subscriptions, segments).select(
        "*", assignment_status().alias("phone_assignment_status"))
    unique = F.col("phone_assignment_status") == UNIQUE

    periods = periods if periods is not None else lookup_periods(subscriptions, plans)
    # A single left join, so the counting pipeline is evaluated once. Only
    # attributable requests carry their period's hash; the others get a
    # negative key derived from the request id, which no period hash equals
    # (those are non-negative) and which spreads them across partitions even
    # when one customer holds most of the unattributable requests.
    spread = -1 - F.pmod(F.xxhash64(counted["request_id"]), F.lit(1_000_003))
    lookup_hi = F.when(unique, counted["hash_hi"]).otherwise(spread)
    cond = ((counted["customer_id"] == periods["_p_customer"])
            & (lookup_hi == periods["_p_hash_hi"])
            & (counted["hash_lo"] == periods["_p_hash_lo"])
            & counted["request_date"].between(periods["_m_subscription_start_date"],
                                              periods["_m_subscription_end_date"]))
    joined = counted.join(periods, cond, "left")
    return joined.select(
        *[c for c in counted.columns if c not in ("hash_hi", "hash_lo")],
        flag(unique).alias("attributable_phone_flag"),
        *[F.col(f"_m_{dst}").alias(dst) for dst in MATCH_COLUMNS])


UNIQUE_ATTRIBUTION_COLUMNS = (
    "request_id", "phone_assignment_status", "attributable_phone_flag", "subscription_id_at_request",
    "phone_id_at_request", "plan_id_at_request", "plan_name_at_request", "plan_rank_at_request",
    "plan_price_at_request", "subscription_start_date", "subscription_end_date")


def unique_attribution(requests: DataFrame, customers: DataFrame, subscriptions: DataFrame,
                       plans: DataFrame) -> DataFrame:
    """Per request, the sole period in force when it was opened, if exactly one."""
    enriched = request_enrichment(requests, customers)
    return attribute(enriched, subscriptions, plans).select(*UNIQUE_ATTRIBUTION_COLUMNS)


def support_impact(requests: DataFrame, customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                   cutoff: dt.date) -> DataFrame:
    """The attribution fact: every request with its period in force and what happened to it next."""
    enriched = request_enrichment(requests, customers)
    att = attribute(enriched, subscriptions, plans)
    attributable = F.col("attributable_phone_flag")
    has_next = F.col("next_subscription_id").isNotNull()
    gap = tp.gap_days("next_subscription_start_date", "subscription_end_date")
    cut = F.lit(cutoff)
    # Lifecycle of the matched period; null dates (unknown plan) fall through to 'Not Evaluated'.
    status = F.when(~attributable, F.lit(tp.NOT_EVALUATED)).otherwise(
        tp.lifecycle_status(has_next, gap, F.col("subscription_end_date"), cut))
    followup = (F.when(~attributable, F.lit(tp.NOT_EVALUATED))
                .when(has_next, F.lit("Later Subscription Found"))
                .otherwise(F.lit("No Later Subscription Found")))
    change = F.when(~attributable, F.lit(tp.NOT_EVALUATED)).otherwise(
        tp.plan_change_status("next_subscription_id", "plan_id_at_request", "next_plan_id",
                              "plan_rank_at_request", "next_plan_rank"))
    staged = att.select("*", gap.alias("gap_days_after_expiry"), status.alias("lifecycle_status"),
                        followup.alias("followup_status"), change.alias("plan_change_status"))
    return staged.select(
        *FACT_SUPPORT_IMPACT_COLUMNS[:34],
        "followup_status", "lifecycle_status", "plan_change_status",
        *tp.status_flags(F.col("lifecycle_status"), guard=attributable),
        cut.alias("data_end_date"),
    )


FACT_SUPPORT_IMPACT_COLUMNS = (
    "request_id", "customer_id", "csr_id", "request_type", "open_time", "closed_time", "request_date",
    "resolution_minutes", "age_at_request", "age_group_at_request", "active_subscription_count",
    "active_phone_count", "phone_assignment_status", "attributable_phone_flag", "subscription_id_at_request",
    "phone_id_at_request", "plan_id_at_request", "plan_name_at_request", "plan_rank_at_request",
    "plan_tier_at_request", "plan_cycle_days_at_request", "plan_price_at_request", "subscription_start_date",
    "subscription_end_date", "next_subscription_id", "next_plan_id", "next_plan_name", "next_plan_rank",
    "next_plan_tier", "next_plan_cycle_days", "next_plan_price", "next_subscription_start_date",
    "next_subscription_end_date", "gap_days_after_expiry", "followup_status", "lifecycle_status",
    "plan_change_status", "immediate_renewal_flag", "returned_after_gap_flag", "churn_flag",
    "active_at_data_end_flag", "data_end_date",
)
