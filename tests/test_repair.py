"""Mended copies of the raw tables, on the test tables and on made-up spellings."""

from __future__ import annotations

from churnscope import jobs
from churnscope import schemas as S
from churnscope.operators.repair import repaired_tables, repaired_values
from churnscope.sources.tables import RawTables, read_tables


def test_made_up_spellings_are_mended_and_others_stay(spark):
    empty = {t: spark.createDataFrame([], S.SCHEMAS[t]) for t in S.TABLE_NAMES}
    staff = [("CSR1", "A", " part-TIME\t"), ("CSR1", "A", "Part-time"), ("CSR2", "B", "part time"), ("CSR3", "C", None)]
    numbers = {"P1": " +44 7 1 2", "P2": "07 12", "P3": "0712", "P4": None, "P5": "7+44"}
    raw = RawTables(**{
        **empty, "customer_service_rep": spark.createDataFrame(staff, S.SCHEMAS["customer_service_rep"]),
        "phone_number": spark.createDataFrame([(p, "C1", n, None) for p, n in numbers.items()], S.SCHEMAS["phone_number"])})
    mended = repaired_tables(raw)
    assert sorted(tuple(r) for r in mended.customer_service_rep.collect()) == [
        ("CSR1", "A", "Part-time"), ("CSR2", "B", "part time"), ("CSR3", "C", None)]
    assert {r["phone_id"]: r["phone_number"] for r in mended.phone_number.collect()} == {
        "P1": "0712", "P2": "0712", "P3": "0712", "P4": None, "P5": "7+44"}
    assert {tuple(r) for r in repaired_values(raw).collect()} == {
        ("customer_service_rep", "CSR1", "employment_type", " part-TIME\t", "Part-time"),
        ("phone_number", "P1", "phone_number", " +44 7 1 2", "0712"),
        ("phone_number", "P2", "phone_number", "07 12", "0712")}


def test_copy_keeps_every_key_and_needs_no_further_repair(spark, odd_dir, tmp_path):
    changes = jobs.repair_raw_tables(spark, odd_dir, str(tmp_path / "mended")).collect()
    assert changes and len({(r["table_name"], r["row_key"], r["column_name"]) for r in changes}) == len(changes)
    raw, copy = read_tables(spark, odd_dir), read_tables(spark, str(tmp_path / "mended"))
    assert repaired_values(copy).isEmpty()
    for table, df in raw.items():
        key = S.PRIMARY_KEYS[table]
        assert {r[key] for r in df.select(key).collect()} == {r[key] for r in copy.get(table).select(key).collect()}
        assert copy.get(table).count() == copy.get(table).distinct().count()
