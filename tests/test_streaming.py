"""Batch tables and the streaming jobs on small arrival files built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal


from churnscope.schemas import SCHEMAS
from churnscope.streaming import requests as st
from churnscope.streaming.batch_table import BatchTable, add_batches

T = dt.datetime


def _requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["support_requests"])


# Made-up support requests: a repeat, a late row, an open request and one closed before it opened.
BATCHES = [
    [("R1", "C1", T(2024, 1, 1, 9), T(2024, 1, 1, 10), "General Inquiry", "CSR001"),
     ("R2", "C2", T(2024, 1, 2, 9), None, "Technical Support", None)],
    [("R3", "C1", T(2024, 1, 5, 9), T(2024, 1, 4, 9), "General Inquiry", "CSR002"),
     ("R1", "C1", T(2024, 1, 1, 9), T(2024, 1, 1, 10), "General Inquiry", "CSR001")],
    [("R4", "C3", T(2024, 1, 3, 23), T(2024, 1, 6, 8), "Billing & Payments", "CSR003")],
]


def _arrivals(spark, batches, table="support_requests") -> str:
    folder = tempfile.mkdtemp(prefix="arrivals-")
    base = time.time() - 100
    for i, rows in enumerate(batches):
        part = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.utime(os.path.join(part, name), (base + i, base + i))
    return folder + "/*"


def test_adding_batches_is_idempotent_and_resumable(spark, tmp_path):
    def table():
        return BatchTable(spark, str(tmp_path / "requests"), SCHEMAS["support_requests"], ["request_id"])

    parts = [(i, _requests(spark, rows)) for i, rows in enumerate(BATCHES)]
    assert table().read().count() == 0
    first = sorted(tuple(r) for r in add_batches(table(), parts[:2]).collect())
    assert [r[0] for r in first] == ["R1", "R2", "R3"]
    assert table().add(parts[1][1], 1) is False
    # A restarted run goes on with the first batch that is missing.
    final = sorted(tuple(r) for r in add_batches(table(), parts).collect())
    assert [r[0] for r in final] == ["R1", "R2", "R3", "R4"]
    # The same rows under a new number change nothing.
    table().add(parts[0][1], 3)
    assert sorted(tuple(r) for r in table().read().collect()) == final
    # A late close of R2 replaces its row and leaves the others.
    table().add(_requests(spark, [(*BATCHES[0][1][:3], T(2024, 2, 2, 9), *BATCHES[0][1][4:])]), 12)
    closed = {r["request_id"]: r["closed_time"] for r in table().read().collect()}
    assert closed == {r[0]: r[3] for r in final} | {"R2": T(2024, 2, 2, 9)}


def test_a_batch_that_stopped_part_way_is_not_read_and_can_be_repeated(spark, tmp_path):
    slow, fast = (BatchTable(spark, str(tmp_path), SCHEMAS["support_requests"], ["request_id"]) for _ in range(2))
    slow.add(_requests(spark, BATCHES[2]), 7)
    (tmp_path / "batch-7" / "_SUCCESS").unlink()
    fast.add(_requests(spark, BATCHES[1]), 8)
    assert {r["request_id"] for r in slow.read().collect()} == {"R1", "R3"}
    assert slow.add(_requests(spark, BATCHES[2]), 7)
    assert {r["request_id"] for r in fast.read().collect()} == {"R1", "R3", "R4"}


def test_request_counts_and_backlog_streams(spark):
    src = _arrivals(spark, BATCHES)
    work = tempfile.mkdtemp(prefix="stream-")
    counts = {(r["open_date"], r["request_type"]): r["requests"]
              for r in st.request_counts_stream(spark, src, f"{work}/c", f"{work}/cc").collect()}
    assert counts == {(dt.date(2024, 1, 1), "General Inquiry"): 1, (dt.date(2024, 1, 2), "Technical Support"): 1,
                      (dt.date(2024, 1, 5), "General Inquiry"): 1, (dt.date(2024, 1, 3), "Billing & Payments"): 1}
    backlog = {r["full_date"]: (r["opened"], r["open_at_day_end"])
               for r in st.open_backlog_stream(spark, src, f"{work}/b", f"{work}/bc").collect()}
    assert backlog == {
        dt.date(2024, 1, 1): (1, 0), dt.date(2024, 1, 2): (1, 1), dt.date(2024, 1, 3): (1, 2),
        dt.date(2024, 1, 4): (0, 2), dt.date(2024, 1, 5): (1, 2),
    }


def test_stream_restart_does_not_double_count(spark):
    work = tempfile.mkdtemp(prefix="restart-")
    folder = tempfile.mkdtemp(prefix="arrivals-")
    base = time.time() - 100

    def add(i):
        part = os.path.join(folder, f"part-{i:03d}")
        _requests(spark, BATCHES[i]).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.utime(os.path.join(part, name), (base + i, base + i))

    add(0)
    st.request_counts_stream(spark, folder + "/*", f"{work}/sink", f"{work}/ckpt")
    add(1)
    add(2)
    again = st.request_counts_stream(spark, folder + "/*", f"{work}/sink", f"{work}/ckpt")
    assert sum(r["requests"] for r in again.collect()) == 4


def test_payment_revenue_stream_drops_repeats(spark):
    # Made-up payments; PAY2 arrives twice, one method is missing.
    rows = [[("PAY1", "S1", "C1", dt.date(2024, 1, 1), "Cash", Decimal("10.00")),
             ("PAY2", "S2", "C2", dt.date(2024, 1, 1), None, Decimal("-5.00"))],
            [("PAY2", "S2", "C2", dt.date(2024, 1, 1), None, Decimal("-5.00")),
             ("PAY3", "S3", "C3", dt.date(2023, 1, 1), "Cash", Decimal("1.50"))]]
    src = _arrivals(spark, rows, "payments")
    work = tempfile.mkdtemp(prefix="pay-")
    got = {(r["payment_date"], r["payment_method"]): (r["payments"], r["amount"])
           for r in st.payment_revenue_stream(spark, src, f"{work}/s", f"{work}/c").collect()}
    assert got == {(dt.date(2024, 1, 1), "Cash"): (1, Decimal("10.00")),
                   (dt.date(2024, 1, 1), None): (1, Decimal("-5.00")),
                   (dt.date(2023, 1, 1), "Cash"): (1, Decimal("1.50"))}


def test_streams_count_rows_of_any_lateness_in_any_time_zone(spark):
    # Made-up requests: the last one arrives a year after its time, just before a London clock change.
    late = [*BATCHES, [("R5", "C4", T(2023, 3, 26, 0, 30), None, "General Inquiry", None)]]
    src, work = _arrivals(spark, late), tempfile.mkdtemp(prefix="late-")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        counts = st.request_counts_stream(spark, src, f"{work}/c", f"{work}/cc", files_per_trigger=1).collect()
        backlog = st.open_backlog_stream(spark, src, f"{work}/b", f"{work}/bc", files_per_trigger=1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sum(r["requests"] for r in counts) == 5
    assert dt.date(2023, 3, 26) in {r["open_date"] for r in counts}
    assert sum(r["opened"] for r in backlog) == 5
