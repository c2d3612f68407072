"""Integrity gate and cascading delete on the test tables and on planted defects."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from churnscope import schemas as S
from churnscope.operators import integrity as ig
from churnscope.operators import quality as q
from churnscope.sources.tables import RawTables, read_tables


def test_gate_splits_every_row_once(spark, sf_dir):
    raw = read_tables(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="gate-")
    violations = ig.apply_integrity_gate(raw, out)
    assert violations.count() > 0
    for table, df in raw.items():
        clean = ig.clean_table(spark, out, table)
        quarantined = ig.quarantined_rows(spark, out, table)
        assert clean.count() + quarantined.count() == df.count(), table
        assert quarantined.where(F.size("constraint_names") == 0).count() == 0
    # Clean tables hold no duplicate primary key.
    clean_pay = ig.clean_table(spark, out, "payments")
    assert clean_pay.groupBy("payment_id").count().where("count > 1").count() == 0


def test_gate_catches_planted_defects(spark):
    # Made-up rows with one planted defect each.
    plans = spark.createDataFrame([("PL1", "Basic28", "x", 30, Decimal("-1.00"))], S.SCHEMAS["plans"])
    csr = spark.createDataFrame([("CSR1", "A", "Full-time"), ("CSR1", "A", "Full-time"),
                                 ("CSR2", "B", "part-time")], S.SCHEMAS["customer_service_rep"])
    empty = {t: spark.createDataFrame([], S.SCHEMAS[t]) for t in S.TABLE_NAMES}
    raw = RawTables(**{**empty, "plans": plans, "customer_service_rep": csr})
    got = {(r["table_name"], r["constraint_name"], r["row_key"]) for r in ig.integrity_violations(raw).collect()}
    assert ("plans", "check:plan_duration", "PL1") in got
    assert ("plans", "check:price", "PL1") in got
    assert ("customer_service_rep", "primary_key:csr_id", "CSR1") in got
    assert ("customer_service_rep", "check:employment_type", "CSR2") in got


def test_checks_find_repeats_and_lost_references_without_writing(spark, monkeypatch):
    # Made-up rows: a telephone number on two phones, whose owner is unknown, and one that comes twice.
    phones = spark.createDataFrame([("P1", "C1", "0711", None), ("P2", None, "0711", None), ("P3", None, None, None),
                                    ("P3", None, None, None)], S.SCHEMAS["phone_number"])
    raw = RawTables(**{t: spark.createDataFrame([], S.SCHEMAS[t]) for t in S.TABLE_NAMES}).with_table("phone_number", phones)
    monkeypatch.setattr(ig, "stored", None)
    found = ig.integrity_violations(raw).where("constraint_name not like 'not_null:%'").collect()
    assert sorted(map(tuple, found)) == [
        ("phone_number", "foreign_key:customer_id", "P1"), ("phone_number", "primary_key:phone_id", "P3"),
        ("phone_number", "unique:phone_number", "P1"), ("phone_number", "unique:phone_number", "P2")]


def test_cascade_delete_laws(spark, sf_dir):
    raw = read_tables(spark, sf_dir)
    before = {t: q.orphan_keys(raw).where(F.col("table_name") == t).count() for t in S.TABLE_NAMES}
    nothing = ig.cascade_delete(raw, {})
    for table, df in raw.items():
        assert nothing.get(table).count() == df.count()
    doomed = raw.customers.where(F.col("registration_date") < F.lit("2022-04-01").cast("date")).select("customer_id")
    plan = raw.plans.where(F.col("plan_id") == "PLF028").select("plan_id")
    snap = ig.cascade_delete(raw, {"customers": doomed, "plans": plan})
    assert snap.customers.join(doomed, "customer_id", "left_semi").count() == 0
    assert snap.subscriptions.where(F.col("plan_id") == "PLF028").count() == 0
    after = q.orphan_keys(snap)
    for table in S.TABLE_NAMES:
        # No new orphans: every orphan of the snapshot was already an orphan.
        assert after.where(F.col("table_name") == table).count() <= before[table]
