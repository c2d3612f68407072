"""Revenue over time: when it is earned, and how the recurring part of it moves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.dates import month_start

MONEY = "decimal(20,2)"


def earned_revenue_by_month(payments: DataFrame) -> DataFrame:
    """Received and earned revenue per month, with the balance customers have paid for but not yet received.

    ``payments`` is the revenue fact. A payment is spread evenly over the days
    of its period. Each month earns the difference of two rounded running
    totals, so a payment's months always add up to its amount. One row per
    payment and month is made, not one per day.
    """
    paid = payments.where("payment_id is not null").selectExpr(
        "payment_date", "amount", "cast(amount * 100 as bigint) as cents", "start_date",
        "greatest(start_date, end_date) as last_day")
    monthly = paid.withColumn("month", F.explode(F.expr(
        "sequence(trunc(start_date, 'month'), trunc(last_day, 'month'), interval 1 month)"))).selectExpr(
        "month", "cents", "datediff(last_day, start_date) + 1 as length",
        "datediff(least(last_day, last_day(month)), start_date) + 1 as days",
        "greatest(0, datediff(month, start_date)) as days_before")
    until = "sign(cents) * ((2 * abs(cents) * {0} + length) div (2 * length))"
    earned = monthly.selectExpr("month", f"cast({until.format('days')} - {until.format('days_before')} as bigint) as cents")
    totals = earned.selectExpr("month", "0 as received", "cents as earned").unionByName(
        paid.select(month_start("payment_date").alias("month"), F.col("cents").alias("received"), F.lit(0).alias("earned")))
    totals = totals.groupBy("month").agg(F.sum("received").alias("received"), F.sum("earned").alias("earned"))
    # From here on there is one row a month.
    months = totals.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null").select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month")
    filled = months.join(totals, "month", "left").na.fill(0, ["received", "earned"])
    filled = filled.withColumn("deferred_balance", F.sum(F.col("received") - F.col("earned")).over(so_far))
    return filled.select("month", *[(F.col(c).cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY).alias(c)
                                    for c in ("received", "earned", "deferred_balance")])


def recurring_revenue_movement(periods: DataFrame, cutoff: dt.date) -> DataFrame:
    """Phones and their daily revenue that came, went, rose and fell between one month end and the next.

    ``periods`` is the lifecycle fact. Each phone gets one row per month end on
    which it is subscribed; its neighbours in time tell what happened.
    """
    last = (cutoff + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)  # last month end up to the cutoff
    number = "year({0}) * 12 + month({0})"
    ends = periods.where(F.col("subscription_start_date") <= F.least("subscription_end_date", F.lit(last))).withColumn(
        "month_end", F.explode(F.expr(
            f"transform(sequence(trunc(subscription_start_date, 'month'), trunc(least(subscription_end_date, date'{last}'), "
            "'month'), interval 1 month), m -> last_day(m))"))).where("month_end <= subscription_end_date")
    state = ends.groupBy("phone_id", "month_end").agg(F.max_by(
        F.col("plan_price").cast("double") / F.col("plan_duration"),
        F.struct("subscription_start_date", "subscription_id")).alias("now")).withColumn(
        "at", F.expr(number.format("month_end")))
    phone = Window.partitionBy("phone_id").orderBy("at")
    seen = state.select("*", F.lag("at").over(phone).alias("at_before"), F.lag("now").over(phone).alias("before"),
                        F.lead("at").over(phone).alias("at_next"))
    movement = (F.when(F.isnull("at_before"), "New").when(F.col("at") - F.col("at_before") > 1, "Returned")
                .when(F.col("now") > F.col("before"), "Increased").when(F.col("now") < F.col("before"), "Decreased")
                .otherwise("Unchanged"))
    held = F.when(F.col("at") - F.col("at_before") == 1, F.col("before")).otherwise(0.0)
    here = seen.select("month_end", movement.alias("movement"), held.alias("revenue_before"), F.col("now").alias("revenue_after"))
    gone = seen.where((F.col("month_end") < F.lit(last)) & (F.isnull("at_next") | (F.col("at_next") - F.col("at") > 1))).select(
        F.last_day(F.date_add("month_end", 1)).alias("month_end"), F.lit("Lost").alias("movement"),
        F.col("now").alias("revenue_before"), F.lit(0.0).alias("revenue_after"))
    return here.union(gone).groupBy("month_end", "movement").agg(
        F.count("*").alias("phones"), F.sum("revenue_before").alias("revenue_before"), F.sum("revenue_after").alias("revenue_after"))
