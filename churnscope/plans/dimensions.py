"""Dimensions of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.dates import completed_years, month_start

# Default calendar range and the reporting date the ages are measured to.
CALENDAR_START = dt.date(2021, 12, 25)
CALENDAR_END = dt.date(2026, 12, 31)
AS_OF_DATE = dt.date(2025, 1, 1)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    The day sequence is generated on the executors from a single seed row,
    so nothing is built on the driver.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    iso_dow = F.weekday(d) + 1
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_format(d, "MMMM").alias("month_name_full"),
        month_start(d).alias("year_month"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_dow.alias("day_of_week_number"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.date_format(d, "EEEE").alias("day_name_full"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )


def dim_customer(customers: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """One row per customer row with registration period and ages (completed years)."""
    return customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "email", "address", "date_of_birth", "registration_date",
        F.year("registration_date").alias("registration_year"),
        month_start("registration_date").alias("registration_month"),
        completed_years("date_of_birth", "registration_date").alias("age_at_registration"),
        completed_years("date_of_birth", F.lit(as_of)).alias("age_as_of_2025"),
    )


def dim_plan(plans: DataFrame) -> DataFrame:
    """One row per distinct catalogue row."""
    return plans.distinct().select("plan_id", "plan_name", "plan_description", "plan_duration", "price")


def dim_phone(phones: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """One row per phone row with activation period and phone age in completed years."""
    return phones.select(
        "phone_id", "customer_id", "phone_number", "activation_date",
        F.year("activation_date").alias("activation_year"),
        month_start("activation_date").alias("activation_month"),
        completed_years("activation_date", F.lit(as_of)).alias("phone_age_as_of_2025"),
    )


def dim_csr(csrs: DataFrame) -> DataFrame:
    """One row per distinct staff row."""
    return csrs.distinct().select("csr_id", "csr_name", "employment_type")
