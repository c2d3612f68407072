"""Facts and summaries of the star schema.

Every fact that depends on the observation cutoff takes it as an argument, so
one value computed once per run is shared by all of them: a single new event
can move the cutoff and relabel periods of unrelated phones, which is why the
facts are always recomputed in full rather than refreshed per phone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import flag
from churnscope.operators import attribution as at
from churnscope.operators import temporal as tp
from churnscope.sources.tables import RawTables


def cutoff_of(raw: RawTables) -> dt.date:
    """The run's observation cutoff (computed once; pass it to every fact)."""
    return tp.cutoff_date(raw.subscriptions, raw.payments, raw.support_requests)


# --------------------------------------------------------------------------
# Revenue
# --------------------------------------------------------------------------

def fact_subscription_payment(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Every subscription period with each of its payments; unpaid periods kept.

    Subscription ids are unique, so only payments are de-duplicated before the
    join. That aggregates map-side first: however many copies of one row
    arrive, each map task sends a single one to the shuffle.
    """
    pays = payments.distinct().select(
        "subscription_id", "payment_id", "payment_date", "payment_method", "amount")
    return subscriptions.join(pays, "subscription_id", "left").select(
        "subscription_id", "payment_id", "customer_id", "phone_id", "plan_id", "start_date", "end_date",
        "payment_date", "payment_method", "amount")


# --------------------------------------------------------------------------
# Lifecycle
# --------------------------------------------------------------------------

FACT_SUBSCRIPTION_OUTCOME_COLUMNS = (
    "subscription_id", "phone_id", "customer_id", "plan_id", "plan_name", "plan_description", "plan_duration",
    "plan_price", "subscription_start_date", "subscription_end_date", "actual_service_days",
    "next_subscription_id", "next_plan_id", "next_plan_name", "next_plan_description", "next_plan_duration",
    "next_plan_price", "next_subscription_start_date", "next_subscription_end_date", "gap_days_after_expiry",
    "has_later_subscription_flag", "same_plan_flag", "switched_plan_flag", "plan_transition_status",
    "lifecycle_status", "immediate_renewal_flag", "returned_after_gap_flag", "churn_flag",
    "active_at_data_end_flag", "eligible_outcome_flag", "data_end_date",
)


def fact_subscription_outcome(subscriptions: DataFrame, phones: DataFrame, plans: DataFrame,
                              cutoff: dt.date) -> DataFrame:
    """Each period of a known phone and plan with its successor, plan transition and lifecycle.

    The customer is the phone's owner. Successors are found among bare ids and
    dates: plan names and descriptions are attached to both periods afterwards,
    so they are neither shuffled nor sorted. The join to phones reuses the
    order of the successor window.
    """
    catalogue = tp.plan_catalogue(plans)
    periods = subscriptions.select("subscription_id", "phone_id", "plan_id", "start_date", "end_date").join(
        catalogue.select("plan_id"), "plan_id", "left_semi")
    seq = tp.with_neighbours(periods, tp.START_END_ID, ("subscription_id", "plan_id", "start_date", "end_date"))
    described = catalogue.select("plan_id", "plan_name", "plan_description", "plan_duration", F.col("price").alias("plan_price"))
    successors = described.toDF(*[f"next_{c}" for c in described.columns])
    seq = (seq.join(phones.select("phone_id", F.col("customer_id").alias("owner_id")), "phone_id")
           .join(described, "plan_id", "left")
           .join(successors, "next_plan_id", "left"))
    has_next = F.col("next_subscription_id").isNotNull()
    gap = tp.gap_days("next_start_date", "end_date")
    cut = F.lit(cutoff)
    status = tp.lifecycle_status(has_next, gap, F.col("end_date"), cut)
    staged = seq.select("*", gap.alias("gap_days_after_expiry"), status.alias("lifecycle_status"))
    return staged.select(
        "subscription_id", "phone_id", F.col("owner_id").alias("customer_id"), "plan_id", "plan_name",
        "plan_description", "plan_duration", "plan_price",
        F.col("start_date").alias("subscription_start_date"), F.col("end_date").alias("subscription_end_date"),
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("actual_service_days"),
        "next_subscription_id", "next_plan_id", "next_plan_name", "next_plan_description", "next_plan_duration",
        "next_plan_price", F.col("next_start_date").alias("next_subscription_start_date"),
        F.col("next_end_date").alias("next_subscription_end_date"),
        "gap_days_after_expiry",
        flag(has_next).alias("has_later_subscription_flag"),
        flag(has_next & (F.col("next_plan_id") == F.col("plan_id"))).alias("same_plan_flag"),
        flag(has_next & (F.col("next_plan_id") != F.col("plan_id"))).alias("switched_plan_flag"),
        tp.plan_transition_status("next_subscription_id", "plan_id", "next_plan_id").alias("plan_transition_status"),
        "lifecycle_status",
        *tp.status_flags(F.col("lifecycle_status")),
        flag(F.col("end_date") <= cut).alias("eligible_outcome_flag"),
        cut.alias("data_end_date"),
    )


# --------------------------------------------------------------------------
# Support
# --------------------------------------------------------------------------

def fact_support_request(requests: DataFrame) -> DataFrame:
    """Distinct request rows with their open and close dates."""
    return requests.distinct().select(
        "request_id", "customer_id", "open_time", "closed_time", "request_type", "csr_id",
        F.to_date("open_time").alias("open_date"), F.to_date("closed_time").alias("closed_date"))


def fact_customer_support_impact(requests: DataFrame, customers: DataFrame, subscriptions: DataFrame,
                                 plans: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each request of a known customer with the period in force and what happened next."""
    return at.support_impact(requests, customers, subscriptions, plans, cutoff)


def _frequency_group(n):
    return (F.when(n == 0, F.lit("0")).when(n == 1, F.lit("1"))
            .when(n <= 3, F.lit("2-3")).otherwise(F.lit("4+")))


def _contact_status(n):
    return (F.when(n == 0, F.lit("Never Contacted Support"))
            .when(n == 1, F.lit("One-time Support Customer"))
            .otherwise(F.lit("Repeat Support Customer")))


def requests_per_customer(requests: DataFrame) -> DataFrame:
    """Distinct requests aggregated per customer_id (known or not): count, first and last open time.

    The aggregate runs before any join, with partial aggregation map-side, so a
    hot customer contributes one row per map task to the shuffle.
    """
    return requests.distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("int").alias("request_count"),
        F.min("open_time").alias("first_request_time"),
        F.max("open_time").alias("last_request_time"))


def customer_request_summary(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Per customer, how often they contacted support, including customers who never did."""
    per = requests_per_customer(requests)
    joined = customers.select("customer_id").join(per, "customer_id", "left")
    n = F.coalesce(F.col("request_count"), F.lit(0))
    return joined.select(
        "customer_id", n.alias("request_count"), "first_request_time", "last_request_time",
        _contact_status(n).alias("support_customer_status"),
        _frequency_group(n).alias("request_frequency_group"),
        (n > 0).alias("has_contacted_support_flag"),
        (n > 1).alias("repeat_support_flag"))


def support_rollups_with_latest(impact: DataFrame) -> DataFrame:
    """Per phone, attributed request count, type count, time span and the latest request."""
    rows = impact.where(F.col("attributable_phone_flag") & F.col("phone_id_at_request").isNotNull())
    return rows.groupBy(F.col("phone_id_at_request").alias("phone_id")).agg(
        F.count(F.lit(1)).cast("int").alias("attributed_support_request_count"),
        F.count_distinct("request_type").cast("int").alias("attributed_request_type_count"),
        F.min("open_time").alias("first_attributed_request_time"),
        F.max("open_time").alias("last_attributed_request_time"),
        F.max(F.struct("open_time", "request_id", "request_type", "request_date")).alias("latest_request"))


SUPPORT_ROLLUP_COLUMNS = (
    "phone_id", "attributed_support_request_count", "attributed_request_type_count",
    "first_attributed_request_time", "last_attributed_request_time")


def support_rollups(impact: DataFrame) -> DataFrame:
    """Per phone: attributed request count, distinct types, first and last open time."""
    return support_rollups_with_latest(impact).select(*SUPPORT_ROLLUP_COLUMNS)


def latest_per_key(history: DataFrame, rollups: DataFrame) -> DataFrame:
    """Per phone, its latest period and its latest attributed request.

    ``history`` is :func:`temporal.phone_history_with_latest`, ``rollups``
    :func:`support_rollups_with_latest`; both are keyed by phone_id.
    """
    h = history.select("phone_id", F.col("latest.subscription_id").alias("latest_subscription_id"))
    r = rollups.select("phone_id", F.col("latest_request.request_id").alias("latest_attributed_request_id"))
    return h.join(r, "phone_id", "full_outer")


PHONE_SUMMARY_COLUMNS = (
    "phone_id", "customer_id", "phone_number", "activation_date", "subscription_count",
    "first_subscription_start_date", "latest_recorded_end_date", "latest_subscription_id", "latest_plan_id",
    "latest_plan_name", "latest_plan_rank", "latest_plan_tier", "latest_plan_cycle_days", "latest_plan_price",
    "latest_subscription_start_date", "latest_subscription_end_date", "current_phone_status",
    "current_churn_flag", "current_active_flag", "ever_immediate_renewal_flag", "ever_returned_after_gap_flag",
    "maximum_gap_days", "attributed_support_request_count", "attributed_request_type_count",
    "first_attributed_request_time", "last_attributed_request_time", "latest_attributed_request_id",
    "latest_attributed_request_type", "latest_attributed_request_date", "has_attributed_support_flag",
    "phone_support_status", "customer_total_request_count", "customer_has_support_flag", "data_end_date",
)


def phone_subscription_summary(phones: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                               requests: DataFrame, impact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per phone: history, current status and support exposure, including phones never subscribed.

    The phone-keyed inputs (history, roll-ups) are joined first; the
    per-customer request total is joined last, on the owner.
    """
    hist = tp.phone_history_with_latest(subscriptions, plans)
    roll = support_rollups_with_latest(impact)
    per_customer = requests_per_customer(requests).select(
        "customer_id", F.col("request_count").alias("_customer_requests"))
    joined = (phones.join(hist, "phone_id", "left")
              .join(roll, "phone_id", "left")
              .join(per_customer, "customer_id", "left"))
    cut = F.lit(cutoff)
    ls, le = F.col("latest.start_date"), F.col("latest.end_date")
    has_latest = F.col("latest").isNotNull()
    status = (F.when(~has_latest, F.lit("Never Subscribed"))
              .when(le <= cut, F.lit(tp.CHURN))
              .when((ls <= cut) & (cut < le), F.lit(tp.ACTIVE_AT_DATA_END))
              .when(ls > cut, F.lit("Future Subscription"))
              .otherwise(F.lit("Unclassified")))
    n_att = F.coalesce(F.col("attributed_support_request_count"), F.lit(0))
    n_cust = F.coalesce(F.col("_customer_requests"), F.lit(0))
    support_status = (F.when(n_att == 0, F.lit("No Attributed Support"))
                      .when(n_att == 1, F.lit("One Attributed Request"))
                      .otherwise(F.lit("Multiple Attributed Requests")))
    return joined.select(
        "phone_id", "customer_id", "phone_number", "activation_date",
        F.coalesce(F.col("subscription_count"), F.lit(0)).alias("subscription_count"),
        "first_subscription_start_date", "latest_recorded_end_date",
        F.col("latest.subscription_id").alias("latest_subscription_id"),
        F.col("latest.plan_id").alias("latest_plan_id"),
        F.col("latest.plan_name").alias("latest_plan_name"),
        F.col("latest.plan_rank").alias("latest_plan_rank"),
        F.col("latest.plan_tier").alias("latest_plan_tier"),
        F.col("latest.plan_cycle_days").alias("latest_plan_cycle_days"),
        F.col("latest.plan_price").alias("latest_plan_price"),
        ls.alias("latest_subscription_start_date"), le.alias("latest_subscription_end_date"),
        status.alias("current_phone_status"),
        flag(has_latest & (le <= cut)).alias("current_churn_flag"),
        flag(has_latest & ~(le <= cut) & (ls <= cut) & (cut < le)).alias("current_active_flag"),
        flag(F.col("ever_immediate_renewal_flag")).alias("ever_immediate_renewal_flag"),
        flag(F.col("ever_returned_after_gap_flag")).alias("ever_returned_after_gap_flag"),
        "maximum_gap_days",
        n_att.alias("attributed_support_request_count"),
        F.coalesce(F.col("attributed_request_type_count"), F.lit(0)).alias("attributed_request_type_count"),
        "first_attributed_request_time", "last_attributed_request_time",
        F.col("latest_request.request_id").alias("latest_attributed_request_id"),
        F.col("latest_request.request_type").alias("latest_attributed_request_type"),
        F.col("latest_request.request_date").alias("latest_attributed_request_date"),
        (n_att > 0).alias("has_attributed_support_flag"),
        support_status.alias("phone_support_status"),
        n_cust.alias("customer_total_request_count"),
        (n_cust > 0).alias("customer_has_support_flag"),
        cut.alias("data_end_date"),
    )
