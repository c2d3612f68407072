"""A table that grows by one Parquet folder per batch; the newest row of each key counts.

Batches are numbered. A batch that is already complete is not written again, so
a replay after a restart, or a batch that is merged twice, changes nothing. One
that stopped part-way has no success marker, is not read, and is written afresh.
Adding a batch costs its own size, whatever the size of the table. Writers
of different batches never touch each other's folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources import storage


class BatchTable:
    """A Parquet table of numbered batches; without ``keys`` every row of every batch is kept."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Iterable[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def complete(self) -> list[int]:
        """Numbers of the batches that are completely written, in order."""
        found = [name for name in storage.list_names(self.spark, self.root) if name.startswith("batch-")]
        return sorted(int(name[6:]) for name in found if storage.exists(self.spark, f"{self.root}/{name}/_SUCCESS"))

    def add(self, rows: DataFrame, number: int) -> bool:
        """Write a batch; False if it is there already. Its rows of one key should be equal."""
        folder = f"{self.root}/batch-{number}"
        if storage.exists(self.spark, f"{folder}/_SUCCESS"):
            return False
        rows.select(*self.schema.fieldNames(), F.lit(number).cast("long").alias("batch")).write.mode("overwrite").parquet(folder)
        return True

    def read(self) -> DataFrame:
        """The newest row of each key over all complete batches; empty before the first."""
        folders = [f"{self.root}/batch-{number}" for number in self.complete()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        rows = self.spark.read.schema(stored).parquet(*folders)
        if not self.keys:
            return rows.drop("batch")
        # A maximum combines map-side: many versions of one key never meet in one task.
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.fieldNames()), "batch").alias("row"))
        return newest.select("row.*")


def add_batches(table: BatchTable, batches: list[tuple[int, DataFrame]]) -> DataFrame:
    """Add numbered batches in order and return the table; a rerun goes on with the first one missing."""
    done = set(table.complete())
    for number, rows in batches:
        if number not in done:
            table.add(rows, number)
    return table.read()
