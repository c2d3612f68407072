"""Data-quality checks and profiles over the raw tables.

Checks return the offending rows and never raise, so a pipeline can report
dirty data and carry on. Generic checks (key cardinality, null profile,
duplicate keys, orphans, schema profile) stack their cases into one result
labelled by table and column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schemas as S
from churnscope.functions.dates import completed_years
from churnscope.functions.joins import broadcast_if_small
from churnscope.sources.tables import RawTables

MIN_AGE = 16


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------

def row_counts(raw: RawTables) -> DataFrame:
    """Rows per raw table, repeats and nulls included."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in raw.items()])


def table_preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (top-k per partition, then merged)."""
    return df.orderBy(F.col(key).asc()).limit(n)


KEY_CARDINALITY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customers", "customer_id"),
    ("phone_number", "phone_id"),
    ("phone_number", "phone_number"),
    ("subscriptions", "subscription_id"),
    ("payments", "payment_id"),
    ("payments", "subscription_id"),
)


def key_cardinality(raw: RawTables) -> DataFrame:
    """Rows against distinct non-null values for each identifying column.

    Each column is its own two-stage aggregate: rows are counted per value
    (partially, before the shuffle), then the groups are summed for the row
    total and counted for the distinct total, null group excluded.
    """
    parts = []
    for table, column in KEY_CARDINALITY_COLUMNS:
        per_value = raw.get(table).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_value.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count(column).alias("distinct_values")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "total_rows", "distinct_values"))
    return _union(parts)


NULL_PROFILE_TABLES = ("customers", "phone_number", "subscriptions", "payments")


def null_profile(raw: RawTables, tables: tuple[str, ...] = NULL_PROFILE_TABLES) -> DataFrame:
    """Null count of every column, one aggregate pass per table, unpivoted to rows."""
    parts = []
    for table in tables:
        df = raw.get(table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "null_count")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name",
                                 F.col("null_count").cast("bigint").alias("null_count")))
    return _union(parts)


DUPLICATE_KEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customers", "email"),
    ("phone_number", "phone_number"),
    ("payments", "payment_id"),
    ("payments", "subscription_id"),
    ("customer_service_rep", "csr_id"),
)


def duplicate_keys(raw: RawTables) -> DataFrame:
    """Values that should be unique but occur on two or more rows (null grouped as one value)."""
    parts = []
    for table, column in DUPLICATE_KEY_COLUMNS:
        counts = raw.get(table).groupBy(column).agg(F.count(F.lit(1)).alias("duplicate_count"))
        parts.append(counts.where(F.col("duplicate_count") > 1).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"), "duplicate_count"))
    return _union(parts)


def orphan_keys(raw: RawTables) -> DataFrame:
    """Child rows whose foreign key is null or names no parent row, for all eight references."""
    parts = []
    for child, column, parent, key in S.FOREIGN_KEYS:
        c = raw.get(child)
        p = raw.get(parent).select(F.col(key).alias("_parent_key"))
        orphans = c.join(p, c[column] == p["_parent_key"], "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit(column).alias("fk_column"),
            F.col(S.PRIMARY_KEYS[child]).alias("row_key"), F.col(column).alias("fk_value")))
    return _union(parts)


def schema_profile(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Every declared column with its type and length limit against the longest value observed."""
    meta_rows, parts = [], []
    for table in S.TABLE_NAMES:
        schema = S.SCHEMAS[table]
        limits = S.MAX_LENGTHS.get(table, {})
        for pos, field in enumerate(schema.fields, start=1):
            meta_rows.append((table, pos, field.name, S.type_name(field.dataType), limits.get(field.name)))
        strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
        df = raw.get(table)
        observed = df.agg(*[F.max(F.char_length(c)).cast("int").alias(c) for c in strings])
        long = observed.unpivot([], strings, "column_name", "observed_max_length")
        parts.append(long.select(F.lit(table).alias("_t"), F.col("column_name").alias("_c"),
                                 "observed_max_length"))
    meta = spark.createDataFrame(meta_rows, "table_name string, ordinal_position int, column_name string, "
                                            "data_type string, character_maximum_length int")
    observed = _union(parts)
    joined = meta.join(observed, (meta["table_name"] == observed["_t"]) & (meta["column_name"] == observed["_c"]),
                       "left")
    return joined.select("table_name", "ordinal_position", "column_name", "data_type", "character_maximum_length",
                         "observed_max_length")


# --------------------------------------------------------------------------
# Customers and phones
# --------------------------------------------------------------------------

def registered_before_birth(customers: DataFrame) -> DataFrame:
    """Customers whose registration date precedes their date of birth."""
    return customers.where(F.col("registration_date") < F.col("date_of_birth")).select(
        "customer_id", "date_of_birth", "registration_date")


def underage_customers(customers: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    """Customers younger than ``min_age`` at registration, including those registered before birth."""
    age = completed_years("date_of_birth", "registration_date")
    return customers.select("customer_id", "date_of_birth", "registration_date",
                            age.alias("age_at_registration")).where(F.col("age_at_registration") < min_age)


def activation_before_registration(phones: DataFrame, customers: DataFrame) -> DataFrame:
    """Phones activated before their owner registered (known owners, both dates present)."""
    reg = customers.select("customer_id", "registration_date")
    return phones.join(reg, "customer_id", "inner").where(
        F.col("activation_date") < F.col("registration_date")).select(
        "phone_id", "customer_id", "registration_date", "activation_date")


def phones_per_customer(phones: DataFrame) -> DataFrame:
    """Phones per owner id (known or not), most phones first."""
    return (phones.groupBy("customer_id").agg(F.count(F.lit(1)).alias("phone_count"))
            .orderBy(F.col("phone_count").desc(), F.col("customer_id").asc()))


def phone_count_histogram(phones: DataFrame) -> DataFrame:
    """Customers by number of phones owned, ascending."""
    per = phones.groupBy("customer_id").agg(F.count(F.lit(1)).alias("phone_count"))
    return (per.groupBy("phone_count").agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy("phone_count"))


# --------------------------------------------------------------------------
# Subscriptions and payments
# --------------------------------------------------------------------------

def inverted_subscription_range(subscriptions: DataFrame) -> DataFrame:
    """Periods that start after they end; equal dates pass."""
    return subscriptions.where(F.col("start_date") > F.col("end_date"))


def subscription_owner_mismatch(subscriptions: DataFrame, phones: DataFrame) -> DataFrame:
    """Periods whose subscriber differs from the owner of the subscribed (known) phone."""
    owners = phones.select("phone_id", F.col("customer_id").alias("phone_owner"))
    return subscriptions.join(owners, "phone_id", "inner").where(
        F.col("customer_id") != F.col("phone_owner")).select(
        "subscription_id", F.col("customer_id").alias("subscription_customer"), "phone_owner", "phone_id")


def invalid_payment_method(payments: DataFrame, allowed: tuple[str, ...] = S.PAYMENT_METHODS) -> DataFrame:
    """Payments whose method is set but not one of the allowed values, compared exactly."""
    m = F.col("payment_method")
    return payments.where(m.isNotNull() & ~m.isin(*allowed))


def non_positive_payment(payments: DataFrame) -> DataFrame:
    """Payments of zero or less."""
    return payments.where(F.col("amount") <= 0)


def payment_amount_stats(payments: DataFrame) -> DataFrame:
    """Largest, smallest and mean amount; the mean is exact, rounded half up to 6 places."""
    amount = F.col("amount")
    total = F.sum(amount.cast("decimal(38,2)"))
    n = F.count(amount).cast("decimal(20,0)")
    return payments.agg(
        F.max(amount).alias("max_amount"), F.min(amount).alias("min_amount"),
        F.round(F.try_divide(total, n), 6).cast("decimal(14,6)").alias("avg_amount"))


def _with_subscription(payments: DataFrame, subscriptions: DataFrame, cols: list[str]) -> DataFrame:
    subs = subscriptions.select("subscription_id", *[F.col(c).alias(f"sub_{c}") for c in cols])
    return payments.join(subs, "subscription_id", "inner")


def payment_customer_mismatch(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Payments made by a customer other than the subscriber of their (known) period."""
    joined = _with_subscription(payments, subscriptions, ["customer_id"])
    return joined.where(F.col("customer_id") != F.col("sub_customer_id")).select(
        "payment_id", "subscription_id", F.col("customer_id").alias("payment_customer_id"),
        F.col("sub_customer_id").alias("subscription_customer_id"))


def payment_before_start(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Payments dated before their (known) period starts."""
    joined = _with_subscription(payments, subscriptions, ["start_date"])
    return joined.where(F.col("payment_date") < F.col("sub_start_date")).select(
        "payment_id", "payment_method", "subscription_id", "payment_date",
        F.col("sub_start_date").alias("start_date"))


def payment_price_mismatch(payments: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Payments whose amount differs from the list price of the period's plan."""
    joined = _with_subscription(payments, subscriptions, ["plan_id"])
    prices = broadcast_if_small(plans.select(F.col("plan_id").alias("sub_plan_id"), "price"))
    return joined.join(prices, "sub_plan_id", "inner").where(F.col("amount") != F.col("price")).select(
        "payment_id", "subscription_id", F.col("sub_plan_id").alias("plan_id"), "amount", "price")


# --------------------------------------------------------------------------
# Staff and support
# --------------------------------------------------------------------------

def csr_headcount(csrs: DataFrame) -> DataFrame:
    """Staff rows with an id per employment type as stored, repeats included."""
    return csrs.groupBy("employment_type").agg(F.count("csr_id").alias("total_csr"))


def request_type_counts(requests: DataFrame) -> DataFrame:
    """Stored request rows per request type as stored, most first."""
    return (requests.groupBy("request_type").agg(F.count(F.lit(1)).alias("total_request"))
            .orderBy(F.col("total_request").desc()))


def closed_before_open(requests: DataFrame) -> DataFrame:
    """Requests closed before they were opened; open requests are not listed."""
    return requests.where(F.col("closed_time") < F.col("open_time")).select("request_id", "open_time", "closed_time")
