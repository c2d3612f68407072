"""Structured Streaming jobs over support request and payment rows as they arrive.

Rows arrive in file order, some late and some repeated. Each job
de-duplicates by the row's id inside Spark's checkpointed state, aggregates
incrementally, and adds every micro-batch's changed result rows to a
:class:`BatchTable` through ``foreachBatch``, under the micro-batch's number. A
restart from the checkpoint therefore never applies a batch twice, and the
query's offsets make sure nothing is lost.

Late data: a row may arrive any length of time after rows with later times, so
no job sets a watermark and none drops a row. The price is state that keeps
every id seen; the RocksDB state store holds it on disk, spread over the
shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.schemas import SCHEMAS
from churnscope.streaming.batch_table import BatchTable


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` in arrival (modification time) order.

    ``files_per_trigger`` bounds a micro-batch; without it, a batch takes all
    files that have arrived.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _run(query_df: DataFrame, sink: BatchTable, checkpoint_dir: str, output_mode: str = "update") -> None:
    """Run a streaming aggregate until all available input is processed."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        sink.add(batch, epoch_id)

    query = (query_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


# --------------------------------------------------------------------------
# Requests per day and type
# --------------------------------------------------------------------------

REQUEST_COUNTS_SCHEMA = T.StructType([
    T.StructField("open_date", T.DateType()), T.StructField("request_type", T.StringType()),
    T.StructField("requests", T.LongType())])


def request_counts_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Count distinct requests per day opened and type as rows arrive; returns the sink table.

    Repeats are dropped by request_id, and every row counts however late it
    comes. The newest count of each (open_date, request_type) is the sink's.
    """
    rows = read_stream(spark, source_dir, "support_requests", files_per_trigger).dropDuplicates(["request_id"])
    counts = (rows.groupBy(F.to_date("open_time").alias("open_date"), "request_type")
              .agg(F.count(F.lit(1)).alias("requests")))
    sink = BatchTable(spark, sink_dir, REQUEST_COUNTS_SCHEMA, ["open_date", "request_type"])
    _run(counts, sink, checkpoint_dir)
    return sink.read()


# --------------------------------------------------------------------------
# Open backlog per day
# --------------------------------------------------------------------------

BACKLOG_DELTAS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("opened", T.LongType()),
    T.StructField("backlog_delta", T.LongType())])


def backlog_deltas_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                          files_per_trigger: int | None = None) -> BatchTable:
    """Maintain, per day, requests opened and the change in the end-of-day open backlog.

    A request is open at the end of day D when it opened before the next
    midnight and is not closed by then: it adds 1 to the backlog from its open
    date and removes 1 from its close date (never, when still open). A request
    closed before it opened is closed from its close time, so it never counts.
    """
    rows = read_stream(spark, source_dir, "support_requests", files_per_trigger).dropDuplicates(["request_id"])
    od, cd = F.to_date("open_time"), F.to_date("closed_time")
    counted = F.col("closed_time").isNull() | (cd > od)
    events = F.array_compact(F.array(
        F.struct(od.alias("day"), F.lit(1).alias("opened"), F.when(counted, 1).otherwise(0).alias("delta")),
        F.when(F.col("closed_time").isNotNull() & (cd > od),
               F.struct(cd.alias("day"), F.lit(0).alias("opened"), F.lit(-1).alias("delta")))))
    deltas = (rows.select(F.explode(events).alias("e"))
              .groupBy(F.col("e.day").alias("day"))
              .agg(F.sum("e.opened").cast("bigint").alias("opened"),
                   F.sum("e.delta").cast("bigint").alias("backlog_delta")))
    sink = BatchTable(spark, sink_dir, BACKLOG_DELTAS_SCHEMA, ["day"])
    _run(deltas, sink, checkpoint_dir)
    return sink


def open_backlog(deltas: DataFrame) -> DataFrame:
    """Daily backlog from the maintained per-day deltas, every day from first to last open date.

    The per-day table has one row per calendar day, so the running sum runs
    over a few thousand rows at most.
    """
    bounds = deltas.where(F.col("opened") > 0).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    joined = days.join(deltas, days["full_date"] == deltas["day"], "left")
    w = joined.select("full_date", F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
                      F.coalesce("backlog_delta", F.lit(0)).alias("d"))
    running = F.sum("d").over(Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0))
    return w.select("full_date", "opened", running.cast("bigint").alias("open_at_day_end"))


def open_backlog_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the daily backlog deltas from arriving request rows; return the daily backlog."""
    sink = backlog_deltas_stream(spark, source_dir, sink_dir, checkpoint_dir, files_per_trigger)
    return open_backlog(sink.read())


# --------------------------------------------------------------------------
# Payments per day and method
# --------------------------------------------------------------------------

PAYMENT_REVENUE_SCHEMA = T.StructType([
    T.StructField("payment_date", T.DateType()), T.StructField("payment_method", T.StringType()),
    T.StructField("payments", T.LongType()), T.StructField("amount", T.DecimalType(20, 2))])


def payment_revenue_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Distinct payments and amount per payment date and method as rows arrive.

    Payment files are ordered by payment id, not by date, so no event-time
    bound exists: repeats are dropped with keyed state on payment_id (held in
    the state store, sharded by key across the shuffle partitions).
    """
    rows = read_stream(spark, source_dir, "payments").dropDuplicates(["payment_id"])
    agg = (rows.groupBy("payment_date", "payment_method")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum(F.col("amount").cast("decimal(20,2)")).cast("decimal(20,2)").alias("amount")))
    sink = BatchTable(spark, sink_dir, PAYMENT_REVENUE_SCHEMA, ["payment_date", "payment_method"])
    _run(agg, sink, checkpoint_dir)
    return sink.read()
