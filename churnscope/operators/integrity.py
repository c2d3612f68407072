"""Declared constraints as a batch gate, and cascading deletes as a new snapshot.

The source schema declares NOT NULL columns, length limits, CHECK lists,
primary, unique and foreign keys. Parquet and CSV enforce none of them, so
:func:`integrity_violations` evaluates them all in bulk and
:func:`apply_integrity_gate` splits every table into clean and quarantined
rows. :func:`cascade_delete` removes parent rows with all their dependants,
as the schema's ON DELETE CASCADE would, producing a new snapshot.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schemas as S
from churnscope.functions.concurrency import run_all
from churnscope.functions.joins import broadcast_if_small
from churnscope.session import checkpoint_root
from churnscope.sources.storage import stored
from churnscope.sources.tables import RawTables

# CHECK constraints: column -> allowed values (null passes).
_ALLOWED = {
    ("plans", "plan_duration"): S.PLAN_DURATIONS,
    ("payments", "payment_method"): S.PAYMENT_METHODS,
    ("customer_service_rep", "employment_type"): S.EMPLOYMENT_TYPES,
    ("support_requests", "request_type"): S.REQUEST_TYPES,
}
# CHECK constraints: money columns that may not be negative.
_NON_NEGATIVE = {("plans", "price"), ("payments", "amount")}


def _row_checks(table: str) -> list:
    """Per-row constraint tests of one table as (name, violated-condition) pairs."""
    schema = S.SCHEMAS[table]
    tests = [(f"not_null:{f.name}", F.col(f.name).isNull()) for f in schema.fields]
    for column, limit in S.MAX_LENGTHS.get(table, {}).items():
        tests.append((f"max_length:{column}", F.char_length(column) > limit))
    for (t, column), allowed in _ALLOWED.items():
        if t == table:
            tests.append((f"check:{column}", ~F.col(column).isin(*allowed)))
    for t, column in _NON_NEGATIVE:
        if t == table:
            tests.append((f"check:{column}", F.col(column) < 0))
    return tests


def _broken_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows that break a constraint on their own values, one row per constraint."""
    checks = _row_checks(table)
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]))
    return df.where(reduce(Column.__or__, [broken for _, broken in checks])).select(
        F.explode(names).alias("constraint_name"), F.col(S.PRIMARY_KEYS[table]).alias("row_key"))


def _repeated_values(df: DataFrame, column: str, key: str) -> DataFrame:
    """row_key of the rows whose value in ``column`` occurs on two rows or more; nulls don't count."""
    rows = df.where(F.isnotnull(column)).select(F.col(column).alias("value"), F.col(key).alias("row_key"))
    repeated = rows.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    if column == key:
        return repeated.toDF("row_key")
    return rows.join(repeated, "value", "left_semi").select("row_key")


def integrity_violations(raw: RawTables) -> DataFrame:
    """Every declared constraint over the seven tables: one row per (table, constraint, row key).

    Rows are checked on their own values where they are read, and only broken
    ones go further. Each key and each reference is then checked on its own
    column and the row key alone, so that no other value is shuffled.
    """
    parents = {parent: broadcast_if_small(raw.get(parent).select(F.col(key).alias("value")))
               for parent, key in {(parent, key) for _, _, parent, key in S.FOREIGN_KEYS}}
    found = []
    for table, df in raw.items():
        key = S.PRIMARY_KEYS[table]
        parts = [_broken_rows(df, table)]
        for name, column in [("primary_key", key), *[("unique", column) for column in S.UNIQUE_COLUMNS.get(table, ())]]:
            parts.append(_repeated_values(df, column, key).select(F.lit(f"{name}:{column}").alias("constraint_name"), "row_key"))
        for child, column, parent, _ in S.FOREIGN_KEYS:
            if child == table:
                named = df.where(F.isnotnull(column)).select(F.col(column).alias("value"), F.col(key).alias("row_key"))
                parts.append(named.join(parents[parent], "value", "left_anti").select(
                    F.lit(f"foreign_key:{column}").alias("constraint_name"), "row_key"))
        found += [part.select(F.lit(table).alias("table_name"), "constraint_name", "row_key") for part in parts]
    return reduce(DataFrame.unionByName, found).distinct()


def apply_integrity_gate(raw: RawTables, out_path: str) -> DataFrame:
    """Write violations and every table split into clean and rejected rows; return the violations.

    Layout under ``out_path``: ``violations``, ``clean/<table>.parquet`` (rows
    without a violation and only the table's own columns, so the folder can be
    read like the raw tables) and ``quarantine/<table>.parquet`` (rejected rows
    with a ``constraint_names`` array). Keys match null-safely.
    """
    spark = raw.customers.sparkSession
    base = out_path.rstrip("/")
    integrity_violations(raw).write.parquet(f"{base}/violations")
    violations = spark.read.parquet(f"{base}/violations")

    def split(table: str, df: DataFrame) -> None:
        per_row = (violations.where(F.col("table_name") == table).groupBy("row_key")
                   .agg(F.sort_array(F.collect_set("constraint_name")).alias("constraint_names")))
        same = df[S.PRIMARY_KEYS[table]].eqNullSafe(per_row["row_key"])
        df.join(per_row, same, "left_anti").write.parquet(f"{base}/clean/{table}.parquet")
        df.join(per_row, same).drop("row_key").write.parquet(f"{base}/quarantine/{table}.parquet")

    run_all([lambda t=t, d=d: split(t, d) for t, d in raw.items()])
    return violations


def clean_table(spark: SparkSession, out_path: str, table: str) -> DataFrame:
    """The rows of one table that :func:`apply_integrity_gate` found clean."""
    return spark.read.schema(S.SCHEMAS[table]).parquet(f"{out_path.rstrip('/')}/clean/{table}.parquet")


def quarantined_rows(spark: SparkSession, out_path: str, table: str) -> DataFrame:
    """The rejected rows of one table with the names of the constraints they violate."""
    return spark.read.parquet(f"{out_path.rstrip('/')}/quarantine/{table}.parquet")


# --------------------------------------------------------------------------
# Cascading delete
# --------------------------------------------------------------------------

# Parent table and key referenced by each child column, in load order.
_DEPENDENCIES = {
    child: [(column, parent) for c, column, parent, _ in S.FOREIGN_KEYS if c == child]
    for child in S.TABLE_NAMES
}


def cascade_delete(raw: RawTables, deletions: dict[str, DataFrame]) -> RawTables:
    """Remove the given parent rows and every row that depends on them, transitively.

    ``deletions`` maps a table name to a one-column DataFrame of its
    first-column values to delete (it can be derived from the table itself,
    e.g. customers registered before a date). A row goes when its own first
    column is removed or any of its references names a removed key. The
    references form a DAG, so one pass in load order reaches the fixed point;
    each step is a semi or anti join on the key. Rows that were already
    orphans, and rows whose references are null, stay.
    """
    removed: dict[str, DataFrame] = {}
    survivors: dict[str, DataFrame] = {}
    for table in S.TABLE_NAMES:
        df = raw.get(table)
        key = S.PRIMARY_KEYS[table]
        doomed_parts = []
        if table in deletions:
            given = deletions[table]
            doomed_parts.append(given.select(F.col(given.columns[0]).alias("_k")))
        for column, parent in _DEPENDENCIES[table]:
            if parent in removed:
                hit = df.join(removed[parent], df[column] == removed[parent]["_k"], "left_semi")
                doomed_parts.append(hit.select(F.col(key).alias("_k")))
        if not doomed_parts:
            survivors[table] = df
            continue
        doomed = reduce(DataFrame.unionByName, doomed_parts).where(F.col("_k").isNotNull()).distinct()
        # Only keys that exist are removed: a child of a key that never existed was already an orphan.
        doomed = doomed.join(df.select(F.col(key).alias("_k")), "_k", "left_semi")
        # Written once: the table itself and all its children read these keys back.
        removed[table] = stored(doomed, f"{checkpoint_root(df.sparkSession)}/removed-keys/{uuid.uuid4().hex}")
        doomed = removed[table]
        keep = df.join(doomed, df[key] == doomed["_k"], "left_anti")
        for column, parent in _DEPENDENCIES[table]:
            if parent in removed:
                keep = keep.join(removed[parent], keep[column] == removed[parent]["_k"], "left_anti")
        survivors[table] = keep
    return RawTables(**survivors)


def surviving_keys(snapshot: RawTables) -> DataFrame:
    """table_name and row_key (first column) of every row of a snapshot, repeats kept."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.col(S.PRIMARY_KEYS[name]).cast("string").alias("row_key"))
        for name, df in snapshot.items()])


def write_snapshot(snapshot: RawTables, out_path: str) -> None:
    """Write the seven tables of a snapshot as ``<out_path>/<table>.parquet`` folders."""
    run_all([lambda n=n, d=d: d.write.parquet(f"{out_path.rstrip('/')}/{n}.parquet")
             for n, d in snapshot.items()])
