"""Reading the seven raw tables."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from churnscope.schemas import SCHEMAS, TABLE_NAMES
from churnscope.session import size_shuffles
from churnscope.sources.storage import size_of


@dataclass(frozen=True)
class RawTables:
    """The seven raw tables of the operator as lazy DataFrames."""

    customers: DataFrame
    plans: DataFrame
    phone_number: DataFrame
    subscriptions: DataFrame
    payments: DataFrame
    customer_service_rep: DataFrame
    support_requests: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        """(table name, DataFrame) pairs in load order."""
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def get(self, name: str) -> DataFrame:
        """The table of that name."""
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "RawTables":
        """A copy with one table replaced."""
        return replace(self, **{name: df})


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as ``<path>/<name>.parquet`` with its declared schema.

    The declared schema is applied instead of the file's, so a file with extra
    columns reads the same and column pruning still reaches the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, path: str) -> RawTables:
    """Read all seven tables from one folder of Parquet files, and size the session's shuffles for them."""
    tables = RawTables(**{name: read_table(spark, path, name) for name in TABLE_NAMES})
    size_shuffles(spark, sum(size_of(spark, f"{path.rstrip('/')}/{name}.parquet") for name in TABLE_NAMES))
    return tables
