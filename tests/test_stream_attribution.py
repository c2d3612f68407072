"""The attribution stream relabels earlier requests when a later one moves the cutoff.

Uses the made-up customers, phones and periods of the hand-worked cases.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from churnscope.jobs import Star
from churnscope.schemas import SCHEMAS
from churnscope.streaming.attribution import support_attribution_stream
from tests.test_hand_worked import REQUEST_DAYS
from tests.test_hand_worked import star as star  # the shared made-up fixture

COLUMNS = ["request_id", "phone_assignment_status", "subscription_id_at_request", "next_subscription_id",
           "lifecycle_status", "plan_change_status", "data_end_date"]


def _request_rows(ids):
    out = []
    for rid, customer, day in REQUEST_DAYS:
        if rid in ids:
            out.append((rid, customer, dt.datetime.combine(day, dt.time(9)), dt.datetime.combine(day, dt.time(10, 1, 40)),
                        "General Inquiry", "CSR001"))
    return out


def test_cutoff_move_relabels_and_restart_is_exact(spark, star):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    work = tempfile.mkdtemp(prefix="attr-")
    base = time.time() - 100

    def arrive(i, ids):
        part = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(_request_rows(ids), SCHEMAS["support_requests"]).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.utime(os.path.join(part, name), (base + i, base + i))

    raw = star.raw
    # RQ6 (the last day) arrives last; RQ1 arrives twice.
    arrive(0, {"RQ1", "RQ2", "RQ3", "RQ4", "RQ5", "RQ7", "RQ8", "RQ9"})
    first = {r["request_id"]: r for r in support_attribution_stream(
        spark, folder + "/*", raw.customers, raw.subscriptions, raw.plans, raw.payments, work).collect()}
    assert first["RQ8"]["data_end_date"] == dt.date(2024, 12, 20)
    assert first["RQ8"]["lifecycle_status"] == "Active at Data End"

    arrive(1, {"RQ6", "RQ1"})
    final = support_attribution_stream(spark, folder + "/*", raw.customers, raw.subscriptions, raw.plans,
                                       raw.payments, work)
    got = sorted(tuple(r[c] for c in COLUMNS) for r in final.collect())
    batch = Star(spark, raw).fact_customer_support_impact().select(*COLUMNS)
    assert got == sorted(tuple(r) for r in batch.collect())
    relabelled = {r[0]: r for r in got}
    assert relabelled["RQ8"][4] == "Churn"
