"""Spark session settings the jobs are written for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps in UTC, adaptive query
# execution so Spark re-plans joins and partition counts from runtime sizes,
# and skew-join splitting for the hot accounts a telecom book always has.
# Joins are broadcast only on measured sizes: the planner's file-size estimate
# is switched off, and adaptive execution broadcasts a side once its shuffle
# has shown it to be small. Lookup tables are broadcast explicitly after a
# bounded row count.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# Parquet stores the tables some ten times smaller than tasks shuffle and sort them.
BYTES_PER_PARTITION = 8 << 20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "churnscope", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master=None`` and ``shuffle_partitions=None`` leave those to
    ``spark-submit`` or the cluster's defaults. On a cluster, size the shuffle
    partitions so that one partition holds roughly 128-256 MB of shuffled
    data; adaptive execution then coalesces small ones and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def size_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Let shuffles deal tables of this stored size into enough partitions, by settings of the session.

    Adaptive execution merges small partitions but cannot divide one whose rows
    have to stay together, so with a fixed number each task would hold more
    whenever the tables grow. Small tables change nothing, and a larger number
    that is already set stays.
    """
    now = int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if table_bytes > now * BYTES_PER_PARTITION:
        spark.conf.set(INITIAL_PARTITIONS, str(-(-table_bytes // BYTES_PER_PARTITION)))
        spark.conf.set(MERGED_SIZE, "16MB")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session, which a cluster points at
    shared storage. Only a local-mode session (a laptop or a test) may leave
    it unset: this then falls back to a fresh local folder and records it in
    the session so every later caller shares it. On a cluster a machine-local
    folder would vanish with the executor that wrote it, so an unset setting
    is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="churnscope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
