"""Reading headed CSV exports of the raw tables into their declared schemas.

The exports are UTF-8 (a byte-order mark is tolerated), end lines with CRLF
or LF, may name columns in any letter case, quote fields holding a comma, quote
or line break (quotes doubled inside), and leave null fields empty. No type is
inferred: every field is read as text and converted to its declared type, and
a field that does not convert fails the read instead of becoming null.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.concurrency import run_all
from churnscope.schemas import SCHEMAS, TABLE_NAMES, type_name
from churnscope.sources.storage import replace_folder
from churnscope.sources.tables import read_tables

ISO_DATE = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
FIELD_SEPARATOR = "\u001f"

# The files of an export folder and the tables they hold.
EXPORT_FILES: dict[str, str] = {
    "customers.csv": "customers",
    "phone.csv": "phone_number",
    "plans.csv": "plans",
    "subscriptions.csv": "subscriptions",
    "payments.csv": "payments",
    "support_requests.csv": "support_requests",
    "csr_table.csv": "customer_service_rep",
}


def _checked(raw: Column, parsed: Column, what: str) -> Column:
    """``parsed``, failing the job when a non-null field did not convert."""
    message = F.concat(F.lit(f"malformed {what}: "), raw)
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def _convert(raw: Column, dtype: T.DataType, date_format: str, timestamp_format: str, name: str) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DateType):
        parsed = F.to_date(F.try_to_timestamp(raw, F.lit(date_format)))
        return _checked(raw, parsed, f"date in {name}")
    if isinstance(dtype, T.TimestampNTZType):
        # Wall-clock times have no zone: going through a zoned timestamp would shift those that a clock change skips.
        return F.to_timestamp_ntz(raw, F.lit(timestamp_format))
    if isinstance(dtype, T.IntegerType):
        return _checked(raw, raw.try_cast("int"), f"integer in {name}")
    if isinstance(dtype, T.DecimalType):
        exact = raw.try_cast("decimal(38,10)")
        fitted = raw.try_cast(dtype)
        # The value must fit the declared precision and scale without rounding.
        parsed = F.when(fitted.cast("decimal(38,10)") == exact, fitted)
        return _checked(raw, parsed, f"{dtype.simpleString()} in {name}")
    raise TypeError(f"unsupported column type {dtype}")


def _line_end(spark: SparkSession, path: str) -> str:
    """How the header line ends. Naming it keeps line breaks inside quotes as they are."""
    header = spark.read.option("lineSep", "\n").text(path).first()
    return "\r\n" if header and header["value"].endswith("\r") else "\n"


def read_raw_csv(spark: SparkSession, path: str, table: str, date_format: str = ISO_DATE,
                 timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Read one table's CSV export (a file or folder) into its declared typed schema."""
    text = (spark.read.option("header", True).option("multiLine", True).option("mode", "FAILFAST")
            .option("escape", '"').option("lineSep", _line_end(spark, path)).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).csv(path))
    by_name = {c.lstrip("\ufeff").strip().lower(): c for c in text.columns}
    schema = SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"{table}: CSV header lacks {missing}")
    return text.select(*[
        _convert(F.col(f"`{by_name[f.name.lower()]}`"), f.dataType, date_format, timestamp_format,
                 f"{table}.{f.name}").cast(f.dataType).alias(f.name)
        for f in schema.fields])


def read_raw_csv_tables(spark: SparkSession, folder: str, date_format: str = ISO_DATE) -> dict[str, DataFrame]:
    """Read ``<folder>/<table>.csv`` for all seven tables."""
    return {t: read_raw_csv(spark, f"{folder.rstrip('/')}/{t}.csv", t, date_format) for t in TABLE_NAMES}


def render(c: Column, dtype: T.DataType, date_format: str = ISO_DATE,
           timestamp_format: str = TIMESTAMP_FORMAT) -> Column:
    """A typed value in the export notation; null renders as an empty string."""
    if isinstance(dtype, T.DateType):
        text = F.date_format(c, date_format)
    elif isinstance(dtype, T.TimestampNTZType):
        text = F.date_format(c, timestamp_format)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def row_texts(df: DataFrame, table: str, date_format: str = ISO_DATE) -> DataFrame:
    """table_name and row_text (fields rendered and joined by U+001F in declared order)."""
    schema = SCHEMAS[table]
    fields = [render(F.col(f.name), f.dataType, date_format) for f in schema.fields]
    return df.select(F.lit(table).alias("table_name"), F.concat_ws(FIELD_SEPARATOR, *fields).alias("row_text"))


def all_row_texts(tables: dict[str, DataFrame], date_format: str = ISO_DATE) -> DataFrame:
    """Rendered rows of several tables, stacked."""
    return reduce(DataFrame.unionByName, [row_texts(df, t, date_format) for t, df in tables.items()])


def import_exports(spark: SparkSession, export_folder: str, out_path: str) -> DataFrame:
    """Load a folder of CSV exports into ``<out_path>/<table>.parquet`` and profile what was written.

    All seven tables are read, checked and written to a staging folder first. A
    malformed field or a missing column fails the load there, and the tables
    of earlier loads stay as they are. Only then do the new tables take their
    places; those they replace are kept in ``<out_path>/.replaced-<load>``.

    Returns one row per column: table_name, column_name, data_type, row_count,
    null_values, and the least and greatest value as the export writes them.
    """
    base, load = out_path.rstrip("/"), uuid.uuid4().hex
    staging = f"{base}/.incoming-{load}"
    tables = {table: read_raw_csv(spark, f"{export_folder.rstrip('/')}/{file}", table) for file, table in EXPORT_FILES.items()}
    run_all([lambda t=t, d=d: d.write.parquet(f"{staging}/{t}.parquet") for t, d in tables.items()])
    for table in tables:
        replace_folder(spark, f"{staging}/{table}.parquet", f"{base}/{table}.parquet", f"{base}/.replaced-{load}/{table}.parquet")
    return reduce(DataFrame.unionByName, [value_ranges(df, table) for table, df in read_tables(spark, base).items()])


def value_ranges(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, least and greatest value of each column, in one pass."""
    fields = SCHEMAS[table].fields
    sums = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(f.name).alias("known"), F.min(f.name).alias("least"), F.max(f.name).alias("greatest")).alias(f.name)
        for f in fields])

    def shown(f: T.StructField, which: str) -> Column:
        value = F.col(f"{f.name}.{which}")
        return F.when(value.isNotNull(), render(value, f.dataType)).alias(f"{which}_value")

    return sums.select(F.inline(F.array(*[F.struct(
        F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("data_type"),
        F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"{f.name}.known")).alias("null_values"),
        shown(f, "least"), shown(f, "greatest")) for f in fields])))
