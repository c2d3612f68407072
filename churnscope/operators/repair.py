"""Mend spellings that split reports, and list every change."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import schemas as S
from churnscope.operators.accounts import plain_number
from churnscope.sources.tables import RawTables


def _as_allowed(column: str, allowed: tuple[str, ...]) -> Column:
    """The allowed value that differs only in letter case and surrounding white space, else the value as it is."""
    plain = F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))
    return F.coalesce(*[F.when(plain == value.lower(), F.lit(value)) for value in allowed], F.col(column))


# The mended columns by table.
REPAIRS: dict[str, tuple[str, Callable[[], Column]]] = {
    "payments": ("payment_method", lambda: _as_allowed("payment_method", S.PAYMENT_METHODS)),
    "customer_service_rep": ("employment_type", lambda: _as_allowed("employment_type", S.EMPLOYMENT_TYPES)),
    "support_requests": ("request_type", lambda: _as_allowed("request_type", S.REQUEST_TYPES)),
    "phone_number": ("phone_number", lambda: plain_number(F.col("phone_number"))),
}


def repaired_tables(raw: RawTables) -> RawTables:
    """The seven tables with mended values; of rows that are then equal in every column one is left.

    Payment methods, employment types and request types become the allowed
    value they spell. Telephone numbers lose their white space and start with
    0 instead of +44. Nulls and all other values stay. Mending the result
    again changes nothing.
    """
    mended = {}
    for table, df in raw.items():
        if table in REPAIRS:
            column, repaired = REPAIRS[table]
            df = df.withColumn(column, repaired())
        mended[table] = df.distinct()
    return RawTables(**mended)


def repaired_values(raw: RawTables) -> DataFrame:
    """table_name, row_key, column_name, old_value and new_value of every value that mending changes."""
    return reduce(DataFrame.union, [
        raw.get(table).select(
            F.lit(table).alias("table_name"), F.col(S.PRIMARY_KEYS[table]).alias("row_key"),
            F.lit(column).alias("column_name"), F.col(column).alias("old_value"), repaired().alias("new_value"))
        .where("old_value <> new_value").distinct()
        for table, (column, repaired) in REPAIRS.items()])
