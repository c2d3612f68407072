"""Business metrics over the facts: revenue, retention and support reports.

All are aggregations of the facts with partial (map-side) aggregation; shares
within a category are windowed only over the small aggregated result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import flag, ratio, share_within
from churnscope.functions.joins import broadcast_if_small
from churnscope.functions.dates import age_group, completed_years, hours_between, minutes_between, month_start
from churnscope.operators import temporal as tp
from churnscope.operators.sequences import frequent_sequences


def _zero_money():
    return F.lit(0).cast("decimal(20,2)")


def in_year(c: str, year: int):
    """``c`` falls in calendar ``year``, as a date range Parquet can push down and prune on."""
    return (F.col(c) >= F.lit(dt.date(year, 1, 1))) & (F.col(c) < F.lit(dt.date(year + 1, 1, 1)))


def _money_sum(c: str):
    return F.sum(F.col(c).cast("decimal(20,2)")).cast("decimal(20,2)")


def _rates():
    """eligible_periods and the three lifecycle rates over eligible rows."""
    eligible = F.col("eligible_outcome_flag")
    n = F.count_if(eligible)
    return [
        n.alias("eligible_periods"),
        ratio(F.count_if(eligible & F.col("immediate_renewal_flag")), n).alias("renewal_rate"),
        ratio(F.count_if(eligible & F.col("returned_after_gap_flag")), n).alias("return_rate"),
        ratio(F.count_if(eligible & F.col("churn_flag")), n).alias("churn_rate"),
    ]


# --------------------------------------------------------------------------
# Lifecycle
# --------------------------------------------------------------------------

def churn_rate_by_plan(outcome: DataFrame) -> DataFrame:
    """Renewal, return and churn rates of eligible periods, per plan.

    plan_id is the catalogue's key, so grouping by (plan_id, plan_name) gives
    one row per plan while every aggregate stays fixed-width: Spark runs a
    hash aggregate with map-side partial counts instead of sorting each map
    task's rows to take a string maximum.
    """
    return outcome.groupBy("plan_id", "plan_name").agg(
        *_rates(),
        F.count_if(F.col("lifecycle_status") == tp.ACTIVE_AT_DATA_END).alias("active_at_data_end"))


def lifecycle_rates(outcome: DataFrame) -> DataFrame:
    """Overall renewal, return and churn rates over eligible periods."""
    return outcome.agg(
        *_rates(),
        F.count_if(F.col("lifecycle_status") == tp.ACTIVE_AT_DATA_END).alias("active_at_data_end"))


def lifecycle_by_entity(outcome: DataFrame) -> DataFrame:
    """Lifecycle rates per customer (phone owner), per phone and per plan.

    One grouping-sets aggregate: the fact is read and shuffled once for the
    three levels.
    """
    rows = outcome.select(
        "customer_id", "phone_id", "plan_id", "eligible_outcome_flag", "immediate_renewal_flag",
        "returned_after_gap_flag", "churn_flag")
    agg = rows.groupingSets([["customer_id"], ["phone_id"], ["plan_id"]], "customer_id", "phone_id", "plan_id").agg(
        *_rates(), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 3, F.lit("customer"))
             .when(F.col("_gid") == 5, F.lit("phone"))
             .otherwise(F.lit("plan")))
    entity = F.coalesce(F.when(F.col("_gid") == 3, F.col("customer_id")),
                        F.when(F.col("_gid") == 5, F.col("phone_id")),
                        F.when(F.col("_gid") == 6, F.col("plan_id")))
    return agg.select(level.alias("level"), entity.alias("entity_id"), "eligible_periods", "renewal_rate",
                      "return_rate", "churn_rate")


def plan_transition_matrix(outcome: DataFrame) -> DataFrame:
    """Moves from each plan to its successor's plan and their share of the source plan's moves."""
    moved = outcome.where(F.col("next_subscription_id").isNotNull())
    # Names depend on the plan ids (the catalogue's key), so they are grouping
    # keys rather than string maxima, which keeps the aggregate hash-based.
    agg = moved.groupBy("plan_id", "plan_name", "next_plan_id", "next_plan_name").agg(
        F.count(F.lit(1)).alias("moves"))
    return agg.select("plan_id", "plan_name", "next_plan_id", "next_plan_name", "moves",
                      share_within("moves", "plan_id").alias("share"))


# --------------------------------------------------------------------------
# Revenue
# --------------------------------------------------------------------------

def revenue_totals(payment_fact: DataFrame) -> DataFrame:
    """Total revenue, periods, paid periods and payments in one row."""
    paid = F.col("payment_id").isNotNull()
    per_period = payment_fact.groupBy("subscription_id").agg(
        _money_sum("amount").alias("revenue"), F.count_if(paid).alias("payments"))
    return per_period.agg(
        F.coalesce(_money_sum("revenue"), _zero_money()).alias("total_revenue"),
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("payments") > 0).alias("paid_periods"),
        F.coalesce(F.sum("payments"), F.lit(0)).cast("bigint").alias("payments"))


def revenue_by_entity(payment_fact: DataFrame) -> DataFrame:
    """Revenue, periods and paid periods per customer, phone and plan.

    Payments are first folded to one row per period (the fact's grain is the
    period-payment pair), which makes the distinct period counts plain counts;
    a grouping-sets aggregate then serves the three levels in one shuffle.
    """
    per_period = payment_fact.groupBy("subscription_id", "customer_id", "phone_id", "plan_id").agg(
        _money_sum("amount").alias("revenue"),
        F.count("payment_id").alias("n_payments"))
    agg = per_period.groupingSets([["customer_id"], ["phone_id"], ["plan_id"]],
                                  "customer_id", "phone_id", "plan_id").agg(
        F.coalesce(_money_sum("revenue"), _zero_money()).alias("revenue"),
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("n_payments") > 0).alias("paid_periods"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 3, F.lit("customer"))
             .when(F.col("_gid") == 5, F.lit("phone"))
             .otherwise(F.lit("plan")))
    entity = F.coalesce(F.when(F.col("_gid") == 3, F.col("customer_id")),
                        F.when(F.col("_gid") == 5, F.col("phone_id")),
                        F.when(F.col("_gid") == 6, F.col("plan_id")))
    return agg.select(level.alias("level"), entity.alias("entity_id"), "revenue", "periods", "paid_periods")


def revenue_leakage_by_month(payment_fact: DataFrame, plans: DataFrame) -> DataFrame:
    """Per month of period start: revenue owed at list price against revenue received.

    A period owes its plan's list price; periods on a plan missing from the
    catalogue are counted but owe nothing known. Among priced periods the
    report counts those with no payment, those paid less than the price in
    total and those paid more (for example twice), and gives the shortfall
    (owed minus received). Payments are folded to one row per period on the
    payment fact's own partitioning before the catalogue (size-checked
    broadcast) is attached.
    """
    per_period = payment_fact.groupBy("subscription_id", "plan_id", "start_date").agg(
        _money_sum("amount").alias("paid"), F.count("payment_id").alias("n_payments"))
    prices = tp.plan_catalogue(plans).select("plan_id", F.col("price").cast("decimal(20,2)").alias("price"))
    rows = per_period.join(prices, "plan_id", "left")
    priced = F.col("price").isNotNull()
    paid = F.coalesce(F.col("paid"), _zero_money())
    return rows.groupBy(month_start("start_date").alias("start_month")).agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(priced).alias("priced_periods"),
        F.coalesce(_money_sum("price"), _zero_money()).alias("revenue_owed"),
        F.coalesce(F.sum(F.when(priced, paid)).cast("decimal(20,2)"), _zero_money()).alias("revenue_received"),
        F.count_if(priced & (F.col("n_payments") == 0)).alias("unpaid_periods"),
        F.count_if(priced & (F.col("n_payments") > 0) & (paid < F.col("price"))).alias("underpaid_periods"),
        F.count_if(priced & (paid > F.col("price"))).alias("overpaid_periods"),
    ).select("*", (F.col("revenue_owed") - F.col("revenue_received")).cast("decimal(20,2)").alias("shortfall"))


def payment_method_distribution(payment_fact: DataFrame) -> DataFrame:
    """Payments, amount and share of all payments per payment method as stored."""
    paid = payment_fact.where(F.col("payment_id").isNotNull())
    agg = paid.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"), _money_sum("amount").alias("amount"))
    return agg.select("payment_method", "payments", "amount", share_within("payments").alias("share"))


def monthly_revenue(payment_fact: DataFrame) -> DataFrame:
    """Payments and revenue per payment month and plan."""
    paid = payment_fact.where(F.col("payment_id").isNotNull())
    return paid.groupBy(month_start("payment_date").alias("payment_month"), "plan_id").agg(
        F.count(F.lit(1)).alias("payments"), _money_sum("amount").alias("revenue"))


def plan_popularity_revenue(payment_fact: DataFrame, plan_dim: DataFrame, year: int = 2024) -> DataFrame:
    """Periods started and revenue received in ``year`` per plan, each ranked (ties share a rank)."""
    rows = payment_fact.where(in_year("start_date", year) | in_year("payment_date", year))
    agg = rows.groupBy("plan_id").agg(
        F.count_distinct(F.when(in_year("start_date", year), F.col("subscription_id"))).alias("started"),
        F.sum(F.when(in_year("payment_date", year), F.col("amount").cast("decimal(20,2)"))).alias("rev"))
    joined = plan_dim.select("plan_id", "plan_name").join(agg, "plan_id", "left")
    started = F.coalesce(F.col("started"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("rev"), _zero_money()).cast("decimal(20,2)")
    staged = joined.select("plan_id", "plan_name", started.alias("subscriptions_started"),
                           revenue.alias("revenue"))
    w_pop = Window.orderBy(F.col("subscriptions_started").desc())
    w_rev = Window.orderBy(F.col("revenue").desc())
    return staged.select("*", F.rank().over(w_pop).alias("popularity_rank"),
                         F.rank().over(w_rev).alias("revenue_rank"))


def subscription_start_end_trend(payment_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month: periods starting, periods ending and the net change, zero-filled."""
    periods = payment_fact.select("subscription_id", "start_date", "end_date").distinct()
    events = periods.select(month_start("start_date").alias("m"), F.lit(1).alias("s"), F.lit(0).alias("e")).unionByName(
        periods.select(month_start("end_date").alias("m"), F.lit(0).alias("s"), F.lit(1).alias("e")))
    per_month = events.groupBy("m").agg(F.sum("s").alias("starts"), F.sum("e").alias("ends"))
    months = calendar.select("year_month").distinct()
    joined = months.join(per_month, months["year_month"] == per_month["m"], "left")
    starts = F.coalesce(F.col("starts"), F.lit(0)).cast("bigint")
    ends = F.coalesce(F.col("ends"), F.lit(0)).cast("bigint")
    return joined.select("year_month", starts.alias("starts"), ends.alias("ends"),
                         (starts - ends).alias("net_change"))


def payment_method_by_age_group(payment_fact: DataFrame, customers: DataFrame, year: int = 2024) -> DataFrame:
    """Payments per age group (age at payment) and method in ``year``, with share and preference rank."""
    paid = payment_fact.where(F.col("payment_id").isNotNull() & in_year("payment_date", year))
    born = customers.select("customer_id", "date_of_birth")
    joined = paid.join(born, "customer_id", "left")
    group = age_group(completed_years("date_of_birth", "payment_date"))
    agg = joined.groupBy(group.alias("age_group"), "payment_method").agg(F.count(F.lit(1)).alias("payments"))
    w = Window.partitionBy("age_group").orderBy(F.col("payments").desc())
    return agg.select("age_group", "payment_method", "payments", share_within("payments", "age_group").alias("share"),
                      F.rank().over(w).alias("preference_rank"))


def payment_delay_by_method(payment_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from period start to payment per method and age group (age at payment), and who often pays late.

    A payment after the start day is late; an early one counts as a negative
    delay. Payments are first summed per customer, so a customer's late ones
    are counted without a distinct over all payments.
    """
    paid = payment_fact.where(F.col("payment_id").isNotNull())
    joined = paid.join(customers.select("customer_id", "date_of_birth"), "customer_id", "left")
    delay = F.datediff("payment_date", "start_date")
    per_customer = joined.groupBy(
        "payment_method", age_group(completed_years("date_of_birth", "payment_date")).alias("age_group"), "customer_id").agg(
        F.count("*").alias("n"), F.sum(delay).alias("days"), F.max(delay).alias("longest"), F.count_if(delay > 0).alias("late"))
    agg = per_customer.groupBy("payment_method", "age_group").agg(
        F.sum("n").alias("payments"), F.sum("days").alias("days"), F.max("longest").alias("max_delay_days"),
        F.sum("late").alias("late_payments"), F.count_if(F.col("late") >= 2).alias("habitual_late_payers"))
    return agg.select("payment_method", "age_group", "payments", ratio("days", "payments").alias("avg_delay_days"),
                      "max_delay_days", "late_payments", ratio("late_payments", "payments").alias("late_share"),
                      "habitual_late_payers")


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

def registrations_by_age_group(customer_dim: DataFrame, year_a: int = 2023, year_b: int = 2024) -> DataFrame:
    """Registrations per age group (age at registration) in two years and the change."""
    rows = customer_dim.where(in_year("registration_date", year_a) | in_year("registration_date", year_b))
    y = F.year("registration_date")
    agg = rows.groupBy(age_group("age_at_registration").alias("age_group")).agg(
        F.count_if(y == year_a).alias("a"), F.count_if(y == year_b).alias("b"))
    change = F.col("b") - F.col("a")
    return agg.select("age_group", F.col("a").alias(f"registrations_{year_a}"),
                      F.col("b").alias(f"registrations_{year_b}"), change.alias("change"),
                      (ratio(change, F.col("a")) * 100).alias("percent_change"))


def registrations_by_year(customer_dim: DataFrame) -> DataFrame:
    """Registrations per year and growth over the previous calendar year."""
    per_year = customer_dim.where(F.col("registration_date").isNotNull()).groupBy(
        F.year("registration_date").alias("registration_year")).agg(F.count(F.lit(1)).alias("registrations"))
    prev = per_year.select((F.col("registration_year") + 1).alias("registration_year"),
                           F.col("registrations").alias("prev"))
    joined = per_year.join(prev, "registration_year", "left")
    change = F.col("registrations") - F.col("prev")
    return joined.select("registration_year", "registrations", change.alias("change"),
                         (ratio(change, F.col("prev")) * 100).alias("growth_percent"))


# --------------------------------------------------------------------------
# Support
# --------------------------------------------------------------------------

def request_type_resolution(request_fact: DataFrame) -> DataFrame:
    """Requests per type, share and mean hours to close (closed requests only)."""
    agg = request_fact.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(hours_between("open_time", "closed_time")).alias("avg_hours_to_close"))
    return agg.select("request_type", "requests", share_within("requests").alias("share"), "avg_hours_to_close")


def workload_by_employment_type(request_fact: DataFrame, csr_dim: DataFrame) -> DataFrame:
    """Requests, share, headcount and requests per CSR for each employment type."""
    per_csr = request_fact.where(F.col("csr_id").isNotNull()).groupBy("csr_id").agg(
        F.count(F.lit(1)).alias("n"))
    staff = csr_dim.select("csr_id", "employment_type")
    joined = staff.join(per_csr, "csr_id", "left")
    agg = joined.groupBy("employment_type").agg(
        F.count_distinct("csr_id").alias("csr_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("requests"))
    return agg.select("employment_type", "csr_count", "requests", share_within("requests").alias("share"),
                      ratio(F.col("requests"), F.col("csr_count")).alias("requests_per_csr"))


def support_volume_trend(request_fact: DataFrame) -> DataFrame:
    """Requests and distinct customers per month opened."""
    return request_fact.groupBy(month_start("open_date").alias("open_month")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("customer_id").alias("distinct_customers"))


def csr_workload_resolution(request_fact: DataFrame, csr_dim: DataFrame) -> DataFrame:
    """Requests and mean minutes to close per CSR and per CSR and request type."""
    rows = request_fact.select("csr_id", "request_type", minutes_between("open_time", "closed_time").alias("m"))
    agg = rows.groupingSets([["csr_id"], ["csr_id", "request_type"]], "csr_id", "request_type").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("m").alias("avg_minutes_to_close"),
        F.grouping("request_type").alias("_g"))
    grain = F.when(F.col("_g") == 1, F.lit("csr")).otherwise(F.lit("csr_type"))
    names = csr_dim.groupBy("csr_id").agg(F.min("csr_name").alias("csr_name"),
                                          F.min("employment_type").alias("employment_type"))
    joined = agg.join(broadcast_if_small(names), "csr_id", "left")
    return joined.select(grain.alias("grain"), "csr_id", "request_type", "csr_name", "employment_type",
                         "requests", "avg_minutes_to_close")


# A request counts as resolved at first contact when the same customer opens
# no other request within this many days after it.
FOLLOW_UP_DAYS = 7


def follow_up_flags(requests: DataFrame, cutoff: dt.date, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Distinct requests with ``followed_up`` and ``judged`` flags.

    ``followed_up``: the customer opened another request strictly after this
    one and at most ``days`` days later. ``judged``: the follow-up window
    closes on or before the cutoff, so its outcome is fully observed.

    Pairing each request with the customer's other requests would be
    quadratic for a busy account. Instead requests are reduced to one row per
    (customer, day) with the day's first and last open time; a window over
    those daily rows (at most one per calendar day) tells whether any request
    falls on the ``days - 1`` whole days after, and the first open time on
    day ``days`` after. A request opened at t on day d is followed up when
    the day's last request is later than t, any of days d+1 .. d+days-1 has
    a request, or day d+days has one by t + ``days`` days. Requests then meet
    their own (customer, day) row through an equi-join.

    The de-duplication aggregates map-side before its shuffle, so many
    copies of one row never gather in one task, and the join is keyed by
    (customer, day), which spreads a busy account over as many partitions as
    it has days. Copies do not change a day's first and last open time, so
    the daily summary reads the raw rows (two columns) and also combines them
    map-side before its shuffle.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    dated = requests.withColumn("d", F.to_date("open_time"))
    reqs = dated.distinct().select("request_id", "customer_id", "csr_id", "open_time", "d")
    daily = dated.groupBy("customer_id", "d").agg(F.min("open_time").alias("first_open"),
                                                 F.max("open_time").alias("last_open"))
    w = Window.partitionBy("customer_id").orderBy(F.unix_date("d"))
    between = (F.count(F.lit(1)).over(w.rangeBetween(1, days - 1)) > 0) if days > 1 else F.lit(False)
    edge_first = F.min("first_open").over(w.rangeBetween(days, days))
    reach = daily.select("customer_id", "d", "last_open", between.alias("busy_between"),
                         edge_first.alias("edge_first"))
    # A left join keeps a request without a customer id; it has no follow-up.
    joined = reqs.join(reach, ["customer_id", "d"], "left")
    window_end = F.col("open_time") + F.make_interval(days=F.lit(days))
    followed = F.coalesce((F.col("last_open") > F.col("open_time")) | F.col("busy_between")
                          | F.coalesce(F.col("edge_first") <= window_end, F.lit(False)), F.lit(False))
    return joined.select("request_id", "customer_id", "csr_id", "open_time",
                         followed.alias("followed_up"),
                         (F.to_date(window_end) <= F.lit(cutoff)).alias("judged"))


def csr_first_contact_resolution(requests: DataFrame, csr_dim: DataFrame, cutoff: dt.date,
                                 days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per CSR: requests, those judged, those resolved at first contact, and the rate.

    The rate is resolved over judged requests (null when none is judged);
    requests with no CSR form their own row with a null csr_id.
    """
    flags = follow_up_flags(requests, cutoff, days)
    judged = F.col("judged")
    agg = flags.groupBy("csr_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(judged).alias("judged_requests"),
        F.count_if(judged & ~F.col("followed_up")).alias("resolved_first_contact"))
    names = csr_dim.groupBy("csr_id").agg(F.min("csr_name").alias("csr_name"),
                                          F.min("employment_type").alias("employment_type"))
    joined = agg.join(broadcast_if_small(names), "csr_id", "left")
    return joined.select("csr_id", "csr_name", "employment_type", "requests", "judged_requests",
                         "resolved_first_contact",
                         ratio(F.col("resolved_first_contact"), F.col("judged_requests"))
                         .alias("first_contact_resolution_rate"))


def first_contact_resolution_by_type(request_fact: DataFrame, cutoff: dt.date,
                                     days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """First-contact resolution per request type and month opened, in whole days.

    A request is followed up when the customer's next one, of any type, opens
    at most ``days`` days after its day. Every request but a day's last has
    its next on the same day; the last one's lies on the customer's next day
    with requests. So only one row per customer and day enters the window,
    however busy the account. Requests whose ``days`` have not passed by the
    cutoff are counted but not judged.
    """
    place = F.struct("open_time", "request_id")
    by_day = request_fact.groupBy("customer_id", "open_date").agg(F.max(place).alias("last"))
    next_day = F.lead("open_date").over(Window.partitionBy("customer_id").orderBy("open_date"))
    by_day = by_day.withColumn("returns", flag(next_day <= F.date_add("open_date", days)))
    followed = (place < F.col("last")) | F.col("returns")
    judged = F.date_add("open_date", days) <= F.lit(cutoff)
    agg = request_fact.join(by_day, ["customer_id", "open_date"]).groupBy(
        "request_type", month_start("open_date").alias("open_month")).agg(
        F.count("*").alias("requests"), F.count_if(judged).alias("judged_requests"),
        F.count_if(judged & ~followed).alias("resolved_requests"))
    return agg.withColumn("first_contact_resolution_rate", ratio("resolved_requests", "judged_requests"))


def _attributed(impact: DataFrame) -> DataFrame:
    return impact.where(F.col("attributable_phone_flag"))


def support_impact_rates(impact: DataFrame) -> DataFrame:
    """Lifecycle rates of expired attributed subscriptions, each subscription counted once."""
    rows = _attributed(impact).where(
        F.col("subscription_id_at_request").isNotNull() & (F.col("subscription_end_date") <= F.col("data_end_date")))
    # A period's lifecycle status is the same on every request attributed to
    # it, so one distinct (period, status) pair per period: a hash aggregate.
    per_sub = rows.select("subscription_id_at_request", F.col("lifecycle_status").alias("s")).distinct()
    n = F.count(F.lit(1))
    return per_sub.agg(
        n.alias("subscriptions"),
        ratio(F.count_if(F.col("s") == tp.IMMEDIATE_RENEWAL), n).alias("renewal_rate"),
        ratio(F.count_if(F.col("s") == tp.RETURNED_AFTER_GAP), n).alias("return_rate"),
        ratio(F.count_if(F.col("s") == tp.CHURN), n).alias("churn_rate"))


# Days at the end of a period in which support contact counts as "before expiry".
LATE_SUPPORT_DAYS = 30


def support_before_expiry(outcome: DataFrame, impact: DataFrame, days: int = LATE_SUPPORT_DAYS) -> DataFrame:
    """Per lifecycle outcome of expired periods: how many had attributed support in their last ``days`` days.

    Periods are the lifecycle fact's rows ended by the cutoff; a request
    counts when it is attributed to the period and opened on one of its last
    ``days`` days. Requests are first counted per period (map-side partial
    aggregation), then joined to the periods, one row per period on each side.
    """
    late = _attributed(impact).where(
        F.col("subscription_id_at_request").isNotNull()
        & F.col("request_date").between(F.date_sub("subscription_end_date", days - 1), F.col("subscription_end_date")))
    per_period = late.groupBy(F.col("subscription_id_at_request").alias("subscription_id")).agg(
        F.count(F.lit(1)).alias("late_requests"))
    expired = outcome.where(F.col("eligible_outcome_flag")).select("subscription_id", "lifecycle_status")
    rows = expired.join(per_period, "subscription_id", "left")
    n = F.count(F.lit(1))
    with_support = F.count_if(F.col("late_requests") > 0)
    return rows.groupBy("lifecycle_status").agg(
        n.alias("expired_periods"),
        with_support.alias("periods_with_late_support"),
        F.coalesce(F.sum("late_requests"), F.lit(0)).cast("bigint").alias("late_support_requests"),
        ratio(with_support, n).alias("late_support_share"))


def _type_breakdown(impact: DataFrame, col: str) -> DataFrame:
    agg = _attributed(impact).groupBy("request_type", col).agg(F.count(F.lit(1)).alias("requests"))
    return agg.select("request_type", col, "requests", share_within("requests", "request_type").alias("share"))


def request_type_vs_lifecycle(impact: DataFrame) -> DataFrame:
    """Attributed requests by request type and the lifecycle outcome of their period."""
    return _type_breakdown(impact, "lifecycle_status")


def plan_change_after_support(impact: DataFrame) -> DataFrame:
    """Attributed requests by request type and the plan change that followed."""
    return _type_breakdown(impact, "plan_change_status")


def support_by_age_group(requests: DataFrame) -> DataFrame:
    """Requests, distinct customers and mean minutes to resolve per age group at request time."""
    return requests.groupBy("age_group_at_request").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("customer_id").alias("distinct_customers"),
        F.avg(F.col("resolution_minutes").cast("double")).alias("avg_resolution_minutes"))


def support_contact_segments(request_summary: DataFrame) -> DataFrame:
    """Customers per support contact status and frequency group, with their share."""
    agg = request_summary.groupBy("support_customer_status", "request_frequency_group").agg(
        F.count(F.lit(1)).alias("customers"))
    return agg.select("support_customer_status", "request_frequency_group", "customers",
                      share_within("customers").alias("share"))


def phone_support_retention(phone_summary: DataFrame) -> DataFrame:
    """Phones per support status and current phone status, share within the support status."""
    agg = phone_summary.groupBy("phone_support_status", "current_phone_status").agg(
        F.count(F.lit(1)).alias("phones"))
    return agg.select("phone_support_status", "current_phone_status", "phones",
                      share_within("phones", "phone_support_status").alias("share"))


def latest_request_type_mix(phone_summary: DataFrame) -> DataFrame:
    """Phones and churned phones by the type of their latest attributed request."""
    rows = phone_summary.where(F.col("has_attributed_support_flag"))
    agg = rows.groupBy("latest_attributed_request_type").agg(
        F.count(F.lit(1)).alias("phones"), F.count_if(F.col("current_churn_flag")).alias("churned_phones"))
    return agg.select("latest_attributed_request_type", "phones", "churned_phones",
                      ratio(F.col("churned_phones"), F.col("phones")).alias("churn_share"))


def top_support_customers(request_summary: DataFrame, k: int = 20) -> DataFrame:
    """Customers ranked by request count (ties share a rank); ranks up to ``k``, contacted customers only.

    The rank is computed without a global sort: the count of customers per
    request_count is tiny (one row per distinct count), and a customer's rank
    is one plus the number of customers with a greater count.
    """
    contacted = request_summary.where(F.col("request_count") > 0).select("customer_id", "request_count")
    per_count = request_summary.groupBy("request_count").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("request_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select("request_count",
                             (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int").alias("request_rank"))
    # At most k distinct counts can rank within k, so this side is bounded by k rows.
    ranks = ranks.where(F.col("request_rank") <= k)
    return contacted.join(F.broadcast(ranks), "request_count", "inner").select(
        "request_rank", "customer_id", "request_count")


# --------------------------------------------------------------------------
# Approximate summaries (bounded memory per group)
# --------------------------------------------------------------------------

# HyperLogLog++ relative standard deviation for distinct counts, and the
# accuracy (inverse rank error) of the percentile sketches.
DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 100_000


def approx_support_customers_by_month(request_fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact requests and estimated distinct customers per month opened.

    The distinct count is a HyperLogLog++ sketch merged across partitions, so
    memory per month is fixed however many customers call.
    """
    return request_fact.groupBy(month_start("open_date").alias("open_month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimated_customers"))


def approx_resolution_percentiles(request_fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact count and estimated median, 90th and 99th percentile of minutes to close per type."""
    closed = request_fact.where(F.col("closed_time").isNotNull()).select(
        "request_type", minutes_between("open_time", "closed_time").alias("m"))
    agg = closed.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("closed_requests"),
        F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return agg.select("request_type", "closed_requests", F.col("p")[0].alias("p50_minutes"),
                      F.col("p")[1].alias("p90_minutes"), F.col("p")[2].alias("p99_minutes"))


def support_effect_on_churn(outcome: DataFrame, impact: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Churn after each type of request, beside that of like periods whose customer never called.

    Like periods have the same plan and end in the same month, which takes the
    plan's and the season's part out of the difference. A customer's request
    days are one array of at most one entry per calendar day, so looking for a
    call during a period needs no join of periods with requests.
    """
    judged = outcome.where("eligible_outcome_flag").select(
        "subscription_id", "plan_id", month_start("subscription_end_date").alias("end_month"),
        "subscription_start_date", "subscription_end_date", "churn_flag")
    contacted = impact.where(F.col("subscription_id_at_request").isNotNull()).select(
        "request_type", F.col("subscription_id_at_request").alias("subscription_id")).distinct()

    called = impact.groupBy("customer_id").agg(F.collect_set("request_date").alias("days"))
    payer = subscriptions.select("subscription_id", "customer_id")
    during = F.exists("days", lambda day: day.between(F.col("subscription_start_date"), F.col("subscription_end_date")))
    quiet = judged.join(payer, "subscription_id").join(called, "customer_id", "left").where(~flag(during))
    peers = quiet.groupBy("plan_id", "end_month").agg(
        ratio(F.count_if("churn_flag"), F.count("*")).alias("peer_churn"))

    compared = F.col("peer_churn").isNotNull()
    agg = contacted.join(judged, "subscription_id").join(peers, ["plan_id", "end_month"], "left").groupBy("request_type").agg(
        F.count("*").alias("contacted_periods"), F.count_if(compared).alias("compared_periods"),
        F.count_if(compared & F.col("churn_flag")).alias("churned"), F.avg("peer_churn").alias("expected_churn_rate"))
    return agg.select("request_type", "contacted_periods", "compared_periods",
                      ratio("churned", "compared_periods").alias("churn_rate"), "expected_churn_rate")


def request_type_sequences(impact: DataFrame, phone_summary: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sequences of request types found on at least ``min_share`` of churned phones, beside active phones.

    A phone's requests are those attributed to it, in the order they were
    opened; its history is held in one row.
    """
    events = F.array_sort(F.collect_list(F.struct("open_time", "request_id", "request_type")))
    told = impact.where(F.col("phone_id_at_request").isNotNull()).groupBy(
        F.col("phone_id_at_request").alias("phone_id")).agg(events.alias("requests"))
    churned = F.col("current_phone_status") == tp.CHURN
    status = phone_summary.where(F.col("current_phone_status").isin(tp.CHURN, tp.ACTIVE_AT_DATA_END)).select(
        "phone_id", churned.alias("churned"))
    histories = told.join(status, "phone_id").groupBy(F.col("requests.request_type").alias("events")).agg(
        F.count_if("churned").alias("targets"), F.count_if(~F.col("churned")).alias("others")).checkpoint()
    phones = histories.agg(F.sum("targets").alias("churned"), F.sum("others").alias("active")).first()
    return frequent_sequences(histories, min_share).select(
        F.col("sequence").alias("request_sequence"), F.col("targets").alias("churned_phones"),
        ratio("targets", F.lit(phones["churned"])).alias("churned_share"), F.col("others").alias("active_phones"),
        ratio("others", F.lit(phones["active"])).alias("active_share"))
