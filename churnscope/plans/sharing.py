"""A copy of the raw tables that can leave the company: no personal data, no traceable ids."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.concurrency import run_all
from churnscope.sources.tables import RawTables

TOKENS = ("customer_id", "phone_id", "subscription_id", "payment_id", "request_id", "csr_id")
LEFT_OUT = ("name", "email", "address", "phone_number", "csr_name")
# Tokens are long and repeat: each is stored once for many rows, and their hexadecimal digits at half their length.
COPY_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(32 << 20)}


def keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under a secret, as hexadecimal digits; null stays null.

    Equal values give equal tokens. Ids are short and could all be tried, so a
    plain digest would not hide them; without the secret these can't be made.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def without_personal_data(table: DataFrame, secret: str) -> DataFrame:
    """A table with tokens for ids, the year for a date of birth, and no names, addresses or numbers."""
    columns = []
    for name in table.columns:
        if name in TOKENS:
            columns.append(keyed_token(F.col(name), secret).alias(name))
        elif name == "date_of_birth":
            columns.append(F.year(name).alias("birth_year"))
        elif name not in LEFT_OUT:
            columns.append(F.col(name))
    return table.select(*columns)


def column_profile(table_name: str, table: DataFrame) -> DataFrame:
    """Rows, nulls and distinct values of each column, exactly.

    Columns are stacked as (place, value) and counted by value first, so common
    values shrink before they are shuffled and no column meets in one task.
    Tokens are compared as the bytes that their digits stand for.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("place"), (F.unhex(c) if c in TOKENS else F.col(c).cast("string").cast("binary")).alias("value"))
        for i, c in enumerate(table.columns)])).alias("cell")
    values = table.select(cells).groupBy("cell.place", "cell.value").agg(F.count("*").alias("n"))
    found = values.groupBy("place").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.isnull("value"), F.col("n")).otherwise(0)).alias("null_values"),
        F.count("value").alias("distinct_values"))
    names = table.sparkSession.createDataFrame(list(enumerate(table.columns)), "place int, column_name string")
    return names.join(found, "place", "left").drop("place").na.fill(0).select(F.lit(table_name).alias("table_name"), "*")


def write_extract(spark: SparkSession, raw: RawTables, out_path: str, secret: str) -> DataFrame:
    """Write the copy to ``<out_path>/<table>.parquet`` and profile its columns from what was written."""
    tables = {name: without_personal_data(df, secret) for name, df in raw.items()}
    run_all([lambda n=n, d=d: d.write.options(**COPY_OPTIONS).parquet(f"{out_path}/{n}.parquet") for n, d in tables.items()])
    return reduce(DataFrame.unionByName, [
        column_profile(name, spark.read.parquet(f"{out_path}/{name}.parquet")) for name in tables])
