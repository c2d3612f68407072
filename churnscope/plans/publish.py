"""Publishing the star schema in versions, and the data-quality report, as Parquet folders.

A version is written to a folder of its own. When all its relations are
complete, one small file names it as the newest, and from then on readers get
it. A run that stops part-way leaves the version before it as it was; its
unfinished folder is never read. Earlier versions stay until someone removes
their folders.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.concurrency import run_all
from churnscope.operators import integrity as ig
from churnscope.operators import quality as q
from churnscope.sources.storage import list_names, read_text, write_text_atomic
from churnscope.sources.tables import RawTables

# Event dates of the facts. Files are sorted by them, so a reader filtering on a
# period skips row groups by their minimum and maximum.
EVENT_DATES: dict[str, str] = {
    "fact_subscription_payment": "start_date",
    "fact_subscription_outcome": "subscription_start_date",
    "fact_support_request": "open_date",
    "fact_customer_support_impact": "request_date",
}


# What tells the rows of each relation apart.
KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("full_date",),
    "dim_customer": ("customer_id",),
    "dim_plan": ("plan_id",),
    "dim_phone": ("phone_id",),
    "dim_csr": ("csr_id",),
    "fact_subscription_payment": ("subscription_id", "payment_id"),
    "fact_subscription_outcome": ("subscription_id",),
    "fact_support_request": ("request_id",),
    "fact_customer_support_impact": ("request_id",),
    "customer_request_summary": ("customer_id",),
    "phone_subscription_summary": ("phone_id",),
}


def publish_relations(spark: SparkSession, relations: dict[str, DataFrame], folder: str) -> None:
    """Write each relation to ``<folder>/<name>`` with exactly its columns; facts are sorted by event date within files."""

    def write(name: str, df: DataFrame) -> None:
        if name in EVENT_DATES:
            df = df.sortWithinPartitions(EVENT_DATES[name])
        df.write.mode("overwrite").parquet(f"{folder}/{name}")

    run_all([lambda n=n, d=d: write(n, d) for n, d in relations.items()])


def versions(spark: SparkSession, out_path: str) -> list[int]:
    """Numbers of the complete versions under ``out_path``, oldest first."""
    return sorted(int(name) for name in list_names(spark, f"{out_path.rstrip('/')}/_versions") if name.isdigit())


def new_version_folder(out_path: str) -> str:
    """A folder for the relations of a version that nobody reads yet."""
    return f"{out_path.rstrip('/')}/{uuid.uuid4().hex}"


def commit_version(spark: SparkSession, out_path: str, folder: str) -> int:
    """Make the finished folder the newest version, in one step; returns its number.

    If another run commits at the same moment, one of the two fails and its
    version is not used.
    """
    number = max(versions(spark, out_path), default=0) + 1
    write_text_atomic(spark, f"{out_path.rstrip('/')}/_versions/{number}", folder.rsplit("/", 1)[-1])
    return number


def read_version(spark: SparkSession, out_path: str, number: int | None = None) -> dict[str, DataFrame]:
    """The relations of a complete version, the newest unless a number is given; none if nothing was published."""
    number = number or max(versions(spark, out_path), default=None)
    if number is None:
        return {}
    base = out_path.rstrip("/")
    folder = f"{base}/{read_text(spark, f'{base}/_versions/{number}').strip()}"
    return {name: spark.read.parquet(f"{folder}/{name}") for name in list_names(spark, folder)}


def register_views(relations: dict[str, DataFrame]) -> DataFrame:
    """Register each published relation as a view of its name and return their row counts."""
    counts = []
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def compare_versions(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per relation of ``after``, how many keys were added, removed, changed and left as they were.

    Both versions are stacked as (key, hash of the other columns) and grouped by
    key, which combines map-side. ``data_end_date`` is left out: it moves in
    every row whenever a day has passed. Equal nulls count as equal, also in
    keys. A relation that ``before`` lacks is all new.
    """
    reports = []
    for name, new in after.items():
        key = KEYS[name]
        rest = [F.col(c) for c in sorted(new.columns) if c not in (*key, "data_end_date")]

        def side(df: DataFrame, is_new: bool) -> DataFrame:
            content = F.xxhash64(F.to_json(F.struct(F.lit(0), *rest))) if rest else F.lit(0).cast("long")
            return df.select(*key, F.lit(is_new).alias("is_new"), content.cast("decimal(38,0)").alias("content"))

        stacked = side(new, True)
        if name in before:
            stacked = stacked.unionByName(side(before[name], False))
        states = stacked.groupBy(*key).agg(
            F.max("is_new").alias("is_there"), F.min("is_new").alias("only_new"),
            F.sum(F.when(F.col("is_new"), F.col("content")).otherwise(-F.col("content"))).alias("difference"))
        there, only_new = F.col("is_there"), F.col("only_new")
        reports.append(states.agg(
            F.count_if(only_new).alias("rows_added"), F.count_if(~there).alias("rows_removed"),
            F.count_if(there & ~only_new & (F.col("difference") != 0)).alias("rows_changed"),
            F.count_if(there & ~only_new & (F.col("difference") == 0)).alias("rows_unchanged")).select(
            F.lit(name).alias("relation_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def validation_checks(raw: RawTables) -> dict[str, DataFrame]:
    """Each data-quality check's offending rows over one set of raw tables."""
    r = raw
    return {
        "duplicate_keys": q.duplicate_keys(r),
        "orphan_keys": q.orphan_keys(r),
        "registered_before_birth": q.registered_before_birth(r.customers),
        "underage_customers": q.underage_customers(r.customers),
        "activation_before_registration": q.activation_before_registration(r.phone_number, r.customers),
        "inverted_subscription_range": q.inverted_subscription_range(r.subscriptions),
        "subscription_owner_mismatch": q.subscription_owner_mismatch(r.subscriptions, r.phone_number),
        "invalid_payment_method": q.invalid_payment_method(r.payments),
        "non_positive_payment": q.non_positive_payment(r.payments),
        "payment_customer_mismatch": q.payment_customer_mismatch(r.payments, r.subscriptions),
        "payment_before_start": q.payment_before_start(r.payments, r.subscriptions),
        "payment_price_mismatch": q.payment_price_mismatch(r.payments, r.subscriptions, r.plans),
        "closed_before_open": q.closed_before_open(r.support_requests),
        "integrity_gate": ig.integrity_violations(r),
    }


def validation_report(spark: SparkSession, raw: RawTables, out_path: str) -> DataFrame:
    """Write each check's offending rows to ``<out_path>/checks/<check>`` and a summary table.

    The summary (check_name, offending_rows) is counted from the written rows
    and written to ``<out_path>/summary``; it is returned as read back. Checks
    only report: dirty data never fails the job.
    """
    base = out_path.rstrip("/")
    checks = validation_checks(raw)
    run_all([lambda n=n, d=d: d.write.parquet(f"{base}/checks/{n}") for n, d in checks.items()])
    parts = []
    for name in checks:
        parts.append(spark.read.parquet(f"{base}/checks/{name}").agg(F.count(F.lit(1)).alias("offending_rows"))
                     .select(F.lit(name).alias("check_name"), "offending_rows"))
    reduce(DataFrame.unionByName, parts).write.parquet(f"{base}/summary")
    return spark.read.parquet(f"{base}/summary")
