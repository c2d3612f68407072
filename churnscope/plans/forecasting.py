"""Daily support demand per request type, forecast from the calendar and the recent level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import ratio

HORIZON_DAYS = 28
# Days this close to a month's first or last day have a factor of their own.
EDGE_DAYS = 5
# A day is compared with the mean of this many days before and after it, about a month in all.
AROUND_DAYS = 15
# Shares of the request types are taken over this many days.
SHARE_DAYS = 84
# The level may at most double or halve from one four-week stretch to the next.
GROWTH_LIMIT = 2.0


def _place_in_month(day: str) -> Column:
    """1, 2, ... for a month's first days, -1, -2, ... for its last ones, 0 between."""
    left = F.datediff(F.last_day(day), F.col(day))
    return F.when(F.dayofmonth(day) <= EDGE_DAYS, F.dayofmonth(day)).when(left < EDGE_DAYS, -1 - left).otherwise(0)


def _days(one_row: DataFrame, first, last) -> DataFrame:
    """One row per calendar day with its place in the month and weekday."""
    days = one_row.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("full_date"))
    return days.select("full_date", _place_in_month("full_date").alias("place"), F.dayofweek("full_date").alias("weekday"))


def seasonal_forecast(daily: DataFrame, until: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the ``horizon`` days after ``until`` from the days up to it.

    ``daily`` holds full_date, request_type and requests, without rows for
    days that had none. A day's total is the recent level times a factor for
    its place in the month and one for its weekday, both learnt from how past
    days compare with the month around them. The level grows as it did over
    the last two stretches of four weeks, and is shared out among the types by
    their recent shares. Returns full_date, request_type, expected_requests
    for the types that occur in the last ``SHARE_DAYS`` days.
    """
    spark = daily.sparkSession
    known = daily.where(F.col("full_date") <= F.lit(until))
    first = known.agg(F.min("full_date")).first()[0]
    if first is None:
        return spark.createDataFrame([], "full_date date, request_type string, expected_requests double")
    calendar = _days(spark.range(1), first, until + dt.timedelta(days=horizon))
    totals = known.groupBy("full_date").agg(F.sum("requests").alias("total"))
    past = calendar.where(F.col("full_date") <= F.lit(until)).join(totals, "full_date", "left").fillna(0, ["total"])

    # One row a day from here on, so a single partition holds the whole series.
    around = Window.orderBy("full_date").rowsBetween(-AROUND_DAYS, AROUND_DAYS)
    compared = past.select("*", F.avg("total").over(around).alias("usual"), F.count("*").over(around).alias("seen"))
    compared = compared.where(F.col("seen") > 2 * AROUND_DAYS).withColumn("relative", ratio("total", "usual"))
    by_place = compared.groupBy("place").agg(F.avg("relative").alias("place_factor"))
    by_weekday = compared.join(by_place, "place").groupBy("weekday").agg(
        ratio(F.sum("relative"), F.sum("place_factor")).alias("weekday_factor"))
    factor = F.coalesce("place_factor", F.lit(1.0)) * F.coalesce("weekday_factor", F.lit(1.0))
    factors = calendar.join(by_place, "place", "left").join(by_weekday, "weekday", "left").select(
        "full_date", factor.alias("factor"))

    age = F.datediff(F.lit(until), F.col("full_date"))
    recent, before = age < HORIZON_DAYS, (age >= HORIZON_DAYS) & (age < 2 * HORIZON_DAYS)

    def level(stretch: Column) -> Column:
        return ratio(F.sum(F.when(stretch, F.col("total"))), F.sum(F.when(stretch, F.col("factor"))))

    levels = past.join(factors, "full_date").agg(level(recent).alias("now"), level(before).alias("then")).first()
    now, then = levels["now"] or 0.0, levels["then"] or 0.0
    growth = min(GROWTH_LIMIT, max(1 / GROWTH_LIMIT, now / then)) if then else 1.0

    latest = known.where(age < SHARE_DAYS)
    counted = latest.agg(F.sum("requests")).first()[0] or 0
    shares = latest.groupBy("request_type").agg(ratio(F.sum("requests"), F.lit(counted)).alias("share"))
    ahead = F.sequence(F.lit(until + dt.timedelta(days=1)), F.lit(until + dt.timedelta(days=horizon)))
    return shares.withColumn("full_date", F.explode(ahead)).join(factors, "full_date").select(
        "full_date", "request_type", (F.lit(now * growth) * F.col("share") * F.col("factor")).alias("expected_requests"))


def support_demand_forecast(requests: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected requests per type for the four weeks after the cutoff, and a test on the four weeks up to it.

    One row per type and day. Test days carry the actual count beside a
    forecast made only from the days before them; later days have no actual
    count. Types not seen lately are expected to stay away.
    """
    daily = (requests.select("request_type", F.to_date("open_time").alias("full_date"), "request_id").distinct()
             .groupBy("full_date", "request_type").agg(F.count("*").alias("requests")).checkpoint())
    tested_from = cutoff - dt.timedelta(days=HORIZON_DAYS)
    expected = seasonal_forecast(daily, tested_from).union(seasonal_forecast(daily, cutoff))
    days = F.sequence(F.lit(tested_from + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=HORIZON_DAYS)))
    rows = daily.select("request_type").distinct().withColumn("full_date", F.explode(days))
    key = ["full_date", "request_type"]
    actual = F.when(F.col("full_date") <= F.lit(cutoff), F.coalesce("requests", F.lit(0)))
    return rows.join(daily, key, "left").join(expected, key, "left").select(
        *key, actual.alias("actual_requests"), F.coalesce("expected_requests", F.lit(0.0)).alias("expected_requests"))
