"""Retention analytics over the lifecycle fact, and the per-customer 360 view.

Daily and monthly activity counts use the same sweep as request attribution:
periods become +1/-1 deltas that are pre-aggregated per (key, day), so a hot
key costs at most one row per calendar day however many periods it holds,
and running sums replace any join of days against periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import ratio
from churnscope.operators import temporal as tp


# --------------------------------------------------------------------------
# Renewal spells
# --------------------------------------------------------------------------

SPELL_ORDER = ("subscription_start_date", "subscription_end_date", "subscription_id")


def _numbered_spells(outcome: DataFrame) -> DataFrame:
    """The lifecycle fact with ``spell_no``, which counts each phone's chains of immediate renewals.

    A period links to its successor when its status is 'Immediate Renewal';
    in the lifecycle fact the successor is the next row of the phone's
    (start, end, id) ordering, so a chain is a run of consecutive rows, and a
    running count of chain starts numbers the chains in one pass.
    """
    w = Window.partitionBy("phone_id").orderBy(*SPELL_ORDER)
    prev_links = F.lag(F.col("lifecycle_status") == tp.IMMEDIATE_RENEWAL).over(w)
    starts = F.when(F.coalesce(prev_links, F.lit(False)), 0).otherwise(1)
    return outcome.withColumn("starts", starts).withColumn("spell_no", F.sum("starts").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("starts")


def renewal_spells(outcome: DataFrame) -> DataFrame:
    """Maximal chains of immediate renewals on each phone, one row per chain."""
    first_to_last = F.struct(*SPELL_ORDER)
    spells = _numbered_spells(outcome).groupBy("phone_id", "spell_no").agg(
        F.min(first_to_last).alias("first"), F.max(first_to_last).alias("last"),
        F.count(F.lit(1)).alias("periods"), F.max("subscription_end_date").alias("spell_end_date"))
    return spells.select(
        F.col("first.subscription_id").alias("first_subscription_id"),
        F.col("last.subscription_id").alias("last_subscription_id"),
        "phone_id", "periods",
        F.col("first.subscription_start_date").alias("spell_start_date"),
        "spell_end_date",
        (F.datediff("spell_end_date", "first.subscription_start_date") + 1).cast("int").alias("spell_days"))


def subscription_survival(outcome: DataFrame) -> DataFrame:
    """Per plan, the share of renewal spells still renewing after each cycle (Kaplan-Meier).

    A spell belongs to the plan of its first period; its periods are its
    cycles. It is watched up to the first period whose outcome cannot be
    judged yet, so spells that still run count in the cycles they have
    completed and neither as lost nor as renewed after that. A phone that
    returns after a gap starts a new spell. The windows reuse the
    partitioning by phone.
    """
    spell = Window.partitionBy("phone_id", "spell_no").orderBy(*SPELL_ORDER)
    so_far = spell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cycles = _numbered_spells(outcome).select(
        F.first("plan_id").over(so_far).alias("plan_id"), F.row_number().over(spell).alias("cycle"),
        F.bool_and("eligible_outcome_flag").over(so_far).alias("judged"),
        (F.col("lifecycle_status") == tp.IMMEDIATE_RENEWAL).alias("renewed"))
    counted = cycles.where("judged").groupBy("plan_id", "cycle").agg(
        F.count("*").alias("judged_spells"), F.count_if("renewed").alias("renewed_spells"))
    through = Window.partitionBy("plan_id").orderBy("cycle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("survival_share", F.product(ratio("renewed_spells", "judged_spells")).over(through))


# --------------------------------------------------------------------------
# Cohort retention
# --------------------------------------------------------------------------

def cohort_retention(outcome: DataFrame, cutoff: dt.date) -> DataFrame:
    """Share of each first-subscription-month cohort of phones still subscribed k months later.

    The check day of month k is its last day, or the cutoff in the cutoff's
    month. Each period is expanded only to the check days it covers and no
    earlier period of the phone reached, so every phone counts once a day
    without comparing days.
    """
    cut = F.lit(cutoff)
    start, end = F.col("subscription_start_date"), F.col("subscription_end_date")
    phone = Window.partitionBy("phone_id").orderBy(start, end)
    counts = (start <= cut) & (start <= end)
    periods = outcome.select(
        start, end, counts.alias("counts"), F.row_number().over(phone).alias("place"),
        F.trunc(F.first(start).over(phone.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "month").alias("cohort_month"),
        F.max(F.when(counts, end)).over(phone.rowsBetween(Window.unboundedPreceding, -1)).alias("reached"))

    months = F.sequence(F.trunc(start, "month"), F.least(F.trunc(end, "month"), F.trunc(cut, "month")),
                        F.expr("INTERVAL 1 MONTH"))
    day = F.col("check_date")
    active = (periods.where("counts").select("*", F.explode(months).alias("m"))
              .withColumn("check_date", F.least(F.last_day("m"), cut))
              .where(day.between(start, end) & (F.isnull("reached") | (day > F.col("reached"))))
              .groupBy("cohort_month", "check_date").agg(F.count(F.lit(1)).alias("active_phones")))
    sizes = periods.where("place = 1").groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_phones"))
    grid = sizes.select(
        "cohort_month", "cohort_phones",
        F.posexplode(F.sequence("cohort_month", F.trunc(cut, "month"), F.expr("INTERVAL 1 MONTH"))).alias(
            "months_since", "m"))
    grid = grid.select("cohort_month", "cohort_phones", F.col("months_since").cast("int").alias("months_since"),
                       F.least(F.last_day("m"), cut).alias("check_date"))
    joined = grid.join(active, ["cohort_month", "check_date"], "left")
    n = F.coalesce(F.col("active_phones"), F.lit(0)).cast("bigint")
    return joined.select("cohort_month", "months_since", "check_date", "cohort_phones", n.alias("active_phones"),
                         ratio(n, F.col("cohort_phones")).alias("retention_rate"))


# --------------------------------------------------------------------------
# Daily activity
# --------------------------------------------------------------------------

def _coverage_deltas(periods: DataFrame, key: str) -> DataFrame:
    """(key, d, delta): +1 where the key's merged coverage opens, -1 the day after it closes.

    One window pass per key over its periods ordered by start; a period
    opens coverage when it starts after everything before it ended, and
    coverage closes when the next period starts after everything so far ended.
    """
    w = Window.partitionBy(key).orderBy("start_date", "end_date")
    reach_before = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    reach = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = periods.select(key, "start_date", reach_before.alias("rb"), reach.alias("r"),
                            F.lead("start_date").over(w).alias("ns"))
    events = F.array_compact(F.array(
        F.when(F.col("rb").isNull() | (F.col("start_date") > F.col("rb")),
               F.struct(F.col("start_date").alias("d"), F.lit(1).alias("delta"))),
        F.when(F.col("ns").isNull() | (F.col("ns") > F.col("r")),
               F.struct(F.date_add("r", 1).alias("d"), F.lit(-1).alias("delta")))))
    return staged.select(key, F.explode(events).alias("e")).select(key, "e.d", "e.delta")


def active_subscriptions_daily(outcome: DataFrame, cutoff: dt.date, start: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Active periods, phones and customers (phone owners) on every day from ``start`` to the cutoff.

    Periods: +1/-1 per period. Phones: merged coverage per phone. Customers:
    the phone deltas summed per (customer, day) give each customer's active
    phone count as a running sum over at most one row per day; the customer
    is active while it is positive, so only its 0 <-> positive transitions
    become customer deltas. All deltas are then summed per day and
    accumulated over the calendar.
    """
    periods = outcome.where(F.col("subscription_start_date") <= F.col("subscription_end_date")).select(
        "phone_id", "customer_id", F.col("subscription_start_date").alias("start_date"),
        F.col("subscription_end_date").alias("end_date"))
    period_deltas = periods.select(F.explode(F.array(
        F.struct(F.col("start_date").alias("d"), F.lit(1).alias("dp"), F.lit(0).alias("dh"), F.lit(0).alias("dc")),
        F.struct(F.date_add("end_date", 1).alias("d"), F.lit(-1).alias("dp"), F.lit(0).alias("dh"),
                 F.lit(0).alias("dc")))).alias("e")).select("e.*")

    owners = periods.select("phone_id", "customer_id").distinct()
    phone_deltas = _coverage_deltas(periods.select("phone_id", "start_date", "end_date"), "phone_id")
    phone_daily = phone_deltas.select("d", F.lit(0).alias("dp"), F.col("delta").alias("dh"), F.lit(0).alias("dc"))

    per_customer = (phone_deltas.join(owners, "phone_id", "inner")
                    .groupBy("customer_id", "d").agg(F.sum("delta").alias("delta")))
    wc = Window.partitionBy("customer_id").orderBy("d")
    level = F.sum("delta").over(wc.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = per_customer.select("customer_id", "d", level.alias("now"))
    levels = levels.select("d", "now", F.coalesce(F.lag("now").over(wc), F.lit(0)).alias("before"))
    customer_daily = levels.select(
        "d", F.lit(0).alias("dp"), F.lit(0).alias("dh"),
        (F.when((F.col("before") == 0) & (F.col("now") > 0), 1)
         .when((F.col("before") > 0) & (F.col("now") == 0), -1).otherwise(0)).alias("dc"))

    daily = (period_deltas.unionByName(phone_daily).unionByName(customer_daily)
             .groupBy("d").agg(F.sum("dp").alias("dp"), F.sum("dh").alias("dh"), F.sum("dc").alias("dc")))
    spark = outcome.sparkSession
    days = spark.range(1 if cutoff >= start else 0).select(F.explode(F.sequence(F.lit(start), F.lit(cutoff))).alias("full_date"))
    # Deltas dated before the first reported day still count toward its level.
    early = daily.where(F.col("d") < F.lit(start)).agg(
        F.lit(start).alias("d"), F.sum("dp").alias("dp"), F.sum("dh").alias("dh"), F.sum("dc").alias("dc"))
    in_range = daily.where(F.col("d") >= F.lit(start)).unionByName(early).groupBy("d").agg(
        F.sum("dp").alias("dp"), F.sum("dh").alias("dh"), F.sum("dc").alias("dc"))
    joined = days.join(in_range, days["full_date"] == in_range["d"], "left")
    # One row per calendar day: the running sums run over a few thousand rows.
    w = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "full_date",
        F.coalesce(F.sum("dp").over(w), F.lit(0)).cast("bigint").alias("active_periods"),
        F.coalesce(F.sum("dh").over(w), F.lit(0)).cast("bigint").alias("active_phones"),
        F.coalesce(F.sum("dc").over(w), F.lit(0)).cast("bigint").alias("active_customers"))


# --------------------------------------------------------------------------
# Revenue around plan moves
# --------------------------------------------------------------------------

# Length in days of the revenue windows before and after a plan move.
MOVE_WINDOW_DAYS = 90


def _no_money():
    return F.lit(0).cast("decimal(20,2)")


def plan_moves(subscriptions: DataFrame, phones: DataFrame, plans: DataFrame) -> DataFrame:
    """Each period whose successor on the phone is on another plan, with the move's date and direction.

    Columns: move_id (the period left), phone_id, move_date (the successor's
    start) and plan_change_status (Upgrade, Downgrade or Changed Plan -
    Unclassified), under the lifecycle fact's (start, end, id) ordering.
    """
    base = tp.sequenced_base(subscriptions, phones, plans, tp.START_END_ID)
    seq = tp.with_neighbours(base, tp.START_END_ID, ("subscription_id", "plan_id", "plan_rank", "start_date"))
    status = tp.plan_change_status("next_subscription_id", "plan_id", "next_plan_id", "plan_rank", "next_plan_rank")
    return seq.where(F.col("next_subscription_id").isNotNull() & (F.col("next_plan_id") != F.col("plan_id"))).select(
        F.col("subscription_id").alias("move_id"), "phone_id", F.col("next_start_date").alias("move_date"),
        status.alias("plan_change_status"))


def move_revenue(moves: DataFrame, payment_fact: DataFrame, days: int = MOVE_WINDOW_DAYS) -> DataFrame:
    """Each move with the phone's revenue in the ``days`` days before the move day and from it on.

    Joining every move to every payment of its phone would pair them all.
    Instead payments and three probes per move (the ends of day move - days -
    1, move - 1 and move + days - 1) are stacked and swept once per phone in
    date order; a running sum of amounts, with a day's payments before its
    probes, gives the revenue through each probe, and differences of those
    give both windows. The sweep is one window pass over a phone's own rows,
    and the per-move aggregate reuses its partitioning. The probes carry the
    move's columns, so the moves are computed once and never joined back.
    """
    pays = payment_fact.where(F.col("payment_id").isNotNull()).select(
        "phone_id", F.col("payment_date").alias("d"), F.lit(0).alias("k"),
        F.col("amount").cast("decimal(20,2)").alias("amt"),
        F.lit(None).cast("string").alias("move_id"), F.lit(None).cast("date").alias("move_date"),
        F.lit(None).cast("string").alias("plan_change_status"), F.lit(None).cast("int").alias("probe"))
    probe_days = F.array(*[F.struct(F.date_add("move_date", offset).alias("d"), F.lit(i).alias("probe"))
                           for i, offset in enumerate((-days - 1, -1, days - 1))])
    probes = moves.select("phone_id", "move_id", "move_date", "plan_change_status",
                          F.explode(probe_days).alias("p")).select(
        "phone_id", F.col("p.d").alias("d"), F.lit(1).alias("k"), _no_money().alias("amt"), "move_id",
        "move_date", "plan_change_status", F.col("p.probe").alias("probe"))
    w = (Window.partitionBy("phone_id").orderBy("d", "k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = pays.unionByName(probes).select(
        "phone_id", "k", "move_id", "move_date", "plan_change_status", "probe",
        F.coalesce(F.sum("amt").over(w), _no_money()).alias("through"))

    def through(i):
        return F.max(F.when(F.col("probe") == i, F.col("through")))

    per_move = swept.where(F.col("k") == 1).groupBy("phone_id", "move_id", "move_date", "plan_change_status").agg(
        through(0).alias("t0"), through(1).alias("t1"), through(2).alias("t2"))
    return per_move.select(
        "move_id", "phone_id", "move_date", "plan_change_status",
        (F.col("t1") - F.col("t0")).cast("decimal(20,2)").alias("revenue_before"),
        (F.col("t2") - F.col("t1")).cast("decimal(20,2)").alias("revenue_after"))


def plan_switch_revenue_impact(moves: DataFrame, payment_fact: DataFrame, cutoff: dt.date,
                               days: int = MOVE_WINDOW_DAYS) -> DataFrame:
    """Per move direction: moves, those whose after-window closed by the cutoff, and revenue around them.

    Revenue totals and means cover the judged moves only (after-window
    fully observed); means are null when none is judged.
    """
    judged = F.date_add("move_date", days - 1) <= F.lit(cutoff)
    rows = move_revenue(moves, payment_fact, days).select(
        "plan_change_status", judged.alias("judged"), "revenue_before", "revenue_after")

    def judged_only(c):
        return F.when(F.col("judged"), c)

    return rows.groupBy("plan_change_status").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if("judged").alias("judged_moves"),
        F.coalesce(F.sum(judged_only(F.col("revenue_before"))), _no_money()).cast("decimal(20,2)").alias("revenue_before"),
        F.coalesce(F.sum(judged_only(F.col("revenue_after"))), _no_money()).cast("decimal(20,2)").alias("revenue_after"),
        F.avg(judged_only(F.col("revenue_before").cast("double"))).alias("avg_revenue_before"),
        F.avg(judged_only(F.col("revenue_after").cast("double"))).alias("avg_revenue_after"),
        F.avg(judged_only((F.col("revenue_after") - F.col("revenue_before")).cast("double")))
        .alias("avg_revenue_change"))


# --------------------------------------------------------------------------
# Customer 360
# --------------------------------------------------------------------------

def customer_360(customers: DataFrame, phones: DataFrame, payment_fact: DataFrame, request_summary: DataFrame,
                 phone_summary: DataFrame) -> DataFrame:
    """One row per customer with phones, periods, revenue, support contact and current phone status.

    Every input is aggregated per customer_id before the joins, so each join
    meets at most one row per customer.
    """
    phone_counts = phones.groupBy("customer_id").agg(F.count(F.lit(1)).alias("phones"))
    per_period = payment_fact.groupBy("customer_id", "subscription_id").agg(
        F.sum(F.col("amount").cast("decimal(20,2)")).alias("rev"), F.max("end_date").alias("end_date"))
    money = per_period.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("periods"), F.sum("rev").cast("decimal(20,2)").alias("revenue"),
        F.max("end_date").alias("last_period_end"))
    status = phone_summary.groupBy("customer_id").agg(
        F.count_if(F.col("current_active_flag")).alias("active_phones"),
        F.count_if(F.col("current_churn_flag")).alias("churned_phones"))
    support = request_summary.select("customer_id", "request_count", "support_customer_status")
    joined = (customers.select("customer_id")
              .join(phone_counts, "customer_id", "left")
              .join(money, "customer_id", "left")
              .join(support, "customer_id", "left")
              .join(status, "customer_id", "left"))
    return joined.select(
        "customer_id",
        F.coalesce("phones", F.lit(0)).cast("bigint").alias("phones"),
        F.coalesce("periods", F.lit(0)).cast("bigint").alias("periods"),
        F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue"),
        "last_period_end", "request_count", "support_customer_status",
        F.coalesce("active_phones", F.lit(0)).cast("bigint").alias("active_phones"),
        F.coalesce("churned_phones", F.lit(0)).cast("bigint").alias("churned_phones"))
