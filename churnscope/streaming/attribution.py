"""Support attribution maintained as request rows arrive.

Subscriptions, plans, customers and payments are read whole; support
requests stream in. Which period a request is attributed to does not depend
on the observation cutoff, so each micro-batch attributes only its own new
requests, against activity segments and candidate periods that are computed
once per run and stored, and adds them to a batch table. The batch's latest
open date goes to a second one. The labels that do depend on the cutoff
(churned or still active) are applied when the table is read, against the
latest cutoff of all batches so far, so every earlier request is relabelled as
soon as the cutoff moves, without rewriting stored rows.

Each batch has its own folders, so a restart from the stream checkpoint replays
an unfinished batch without duplicating it; a request that arrives more than
once is kept once when the table is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators import attribution as at
from churnscope.operators import temporal as tp
from churnscope.schemas import SCHEMAS
from churnscope.sources import storage
from churnscope.streaming.batch_table import BatchTable
from churnscope.streaming.requests import read_stream

ATTRIBUTED_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("phone_assignment_status", T.StringType()),
    T.StructField("attributable_phone_flag", T.BooleanType()),
    T.StructField("subscription_id_at_request", T.StringType()),
    T.StructField("subscription_end_date", T.DateType()),
    T.StructField("next_subscription_id", T.StringType()),
    T.StructField("gap_days_after_expiry", T.IntegerType()),
    T.StructField("plan_change_status", T.StringType()),
])
CUTOFF_SCHEMA = T.StructType([T.StructField("data_end_date", T.DateType())])


def attribute_batch(requests: DataFrame, customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                    segments: DataFrame, periods: DataFrame) -> DataFrame:
    """Cutoff-independent attribution columns of a batch of request rows."""
    att = at.attribute(at.request_enrichment(requests, customers), subscriptions, plans, segments, periods)
    attributable = F.col("attributable_phone_flag")
    change = F.when(~attributable, F.lit(tp.NOT_EVALUATED)).otherwise(
        tp.plan_change_status("next_subscription_id", "plan_id_at_request", "next_plan_id",
                              "plan_rank_at_request", "next_plan_rank"))
    return att.select(
        "request_id", "phone_assignment_status", "attributable_phone_flag", "subscription_id_at_request",
        "subscription_end_date", "next_subscription_id",
        tp.gap_days("next_subscription_start_date", "subscription_end_date").alias("gap_days_after_expiry"),
        change.alias("plan_change_status"))


def label(attributed: DataFrame, cutoff: dt.date) -> DataFrame:
    """Lifecycle labels of attributed requests under a given cutoff."""
    attributable = F.col("attributable_phone_flag")
    has_next = F.col("next_subscription_id").isNotNull()
    status = F.when(~attributable, F.lit(tp.NOT_EVALUATED)).otherwise(
        tp.lifecycle_status(has_next, F.col("gap_days_after_expiry"), F.col("subscription_end_date"),
                            F.lit(cutoff)))
    return attributed.select(
        "request_id", "phone_assignment_status", "subscription_id_at_request", "next_subscription_id",
        status.alias("lifecycle_status"), "plan_change_status", F.lit(cutoff).alias("data_end_date"))


class AttributionState:
    """The stored state of one attribution stream under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work = work_dir.rstrip("/")
        self.attributed = BatchTable(spark, f"{self.work}/attributed", ATTRIBUTED_SCHEMA)
        self.latest_dates = BatchTable(spark, f"{self.work}/latest_open_dates", CUTOFF_SCHEMA)

    def static_ready(self) -> bool:
        return storage.exists(self.spark, f"{self.work}/static/_COMPLETE")

    def prepare_static(self, subscriptions: DataFrame, plans: DataFrame, payments: DataFrame) -> None:
        """Store the segments, candidate periods and the cutoff floor from the static tables."""
        at.bucketed_segments(subscriptions).write.mode("overwrite").parquet(f"{self.work}/static/segments")
        at.lookup_periods(subscriptions, plans).write.mode("overwrite").parquet(f"{self.work}/static/periods")
        no_requests = self.spark.createDataFrame([], SCHEMAS["support_requests"])
        tp.data_boundary(subscriptions, payments, no_requests).write.mode("overwrite").parquet(
            f"{self.work}/static/cutoff_floor")
        if not self.static_ready():
            storage.write_text_atomic(self.spark, f"{self.work}/static/_COMPLETE", "ok")

    def segments(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/static/segments")

    def periods(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/static/periods")

    def cutoff(self) -> dt.date:
        floor = self.spark.read.parquet(f"{self.work}/static/cutoff_floor").select("data_end_date")
        return floor.unionByName(self.latest_dates.read()).agg(F.max("data_end_date")).first()[0]

    def current(self) -> DataFrame:
        """Every request seen so far, once, labelled under the latest cutoff."""
        return label(self.attributed.read().dropDuplicates(["request_id"]), self.cutoff())


def support_attribution_stream(spark: SparkSession, source_dir: str, customers: DataFrame,
                               subscriptions: DataFrame, plans: DataFrame, payments: DataFrame,
                               work_dir: str) -> DataFrame:
    """Run the attribution stream over all available request files; return the labelled table."""
    state = AttributionState(spark, work_dir)
    if not state.static_ready():
        state.prepare_static(subscriptions, plans, payments)
    segments, periods = state.segments(), state.periods()

    def process(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.dropDuplicates(["request_id"])
        state.attributed.add(attribute_batch(rows, customers, subscriptions, plans, segments, periods), epoch_id)
        state.latest_dates.add(rows.agg(F.max(F.to_date("open_time")).alias("data_end_date"))
                                 .where(F.col("data_end_date").isNotNull()), epoch_id)

    query = (read_stream(spark, source_dir, "support_requests").writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{state.work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return state.current()
