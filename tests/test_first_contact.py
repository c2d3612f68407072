"""First-contact resolution: follow-up flags against a brute-force pairing of requests.

All requests and staff here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from churnscope.plans import metrics as mx
from churnscope.schemas import SCHEMAS

T = dt.datetime
CUTOFF = dt.date(2024, 3, 20)


def _request(rid, customer, when, csr="CSR001"):
    return (rid, customer, when, when + dt.timedelta(hours=1), "General Inquiry", csr)


# Boundaries worked by hand: a follow-up at exactly 7 days counts, one second
# later does not; a same-second request is not "later"; an exact copy is one
# request; a window running past the cutoff is not judged.
HAND = [
    _request("R01", "C1", T(2024, 1, 1, 9, 0)),
    _request("R02", "C1", T(2024, 1, 8, 9, 0)),                 # exactly 7 days after R01
    _request("R03", "C2", T(2024, 1, 1, 9, 0)),
    _request("R04", "C2", T(2024, 1, 8, 9, 0, 1)),              # 7 days and a second after R03
    _request("R05", "C3", T(2024, 2, 1, 12, 0)),
    _request("R06", "C3", T(2024, 2, 1, 12, 0), csr=None),      # same second as R05, no CSR
    _request("R07", "C4", T(2024, 2, 10, 23, 59)),
    _request("R07", "C4", T(2024, 2, 10, 23, 59)),              # exact copy of R07
    _request("R08", "C4", T(2024, 2, 14, 0, 0)),                # a whole day between R07 and R08
    _request("R09", "C5", T(2024, 3, 14, 8, 0)),                # window ends 2024-03-21, after the cutoff
    _request("R10", "C5", T(2024, 3, 13, 8, 0)),                # window ends on the cutoff day
]
HAND_FOLLOWED = {"R01": True, "R02": False, "R03": False, "R04": False, "R05": False, "R06": False,
                 "R07": True, "R08": False, "R09": False, "R10": True}
HAND_JUDGED = {rid: rid != "R09" for rid in HAND_FOLLOWED}


def _requests_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["support_requests"])


def _brute_force(rows, days=mx.FOLLOW_UP_DAYS):
    distinct = set(rows)
    out = {}
    for rid, customer, t, *_ in distinct:
        out[rid] = any(c == customer and t < t2 <= t + dt.timedelta(days=days) for _, c, t2, *_ in distinct)
    return out


def test_hand_worked_follow_ups(spark):
    flags = {r["request_id"]: (r["followed_up"], r["judged"])
             for r in mx.follow_up_flags(_requests_df(spark, HAND), CUTOFF).collect()}
    assert {k: v[0] for k, v in flags.items()} == HAND_FOLLOWED
    assert {k: v[1] for k, v in flags.items()} == HAND_JUDGED
    assert _brute_force(HAND) == HAND_FOLLOWED


def test_random_requests_match_brute_force(spark):
    rng = random.Random(7)
    start = T(2024, 1, 1)
    rows = []
    for i in range(600):
        # One busy account holds about a third of the rows.
        customer = "C0" if rng.random() < 0.33 else f"C{rng.randint(1, 40)}"
        when = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 80))
        rows.append(_request(f"R{i:04d}", customer, when, csr=rng.choice(["CSR001", "CSR002", None])))
    rows += rows[:20]   # repeated rows
    got = {r["request_id"]: r["followed_up"] for r in mx.follow_up_flags(_requests_df(spark, rows), CUTOFF).collect()}
    assert got == _brute_force(rows)


def test_report_counts_and_rate(spark):
    staff = spark.createDataFrame([("CSR001", "Agent One", "Full-time")], SCHEMAS["customer_service_rep"])
    report = {r["csr_id"]: r for r in
              mx.csr_first_contact_resolution(_requests_df(spark, HAND), staff, CUTOFF).collect()}
    one = report["CSR001"]
    # Nine distinct requests have a CSR; R09 is not judged; of the other eight, R01, R07 and R10 were followed.
    assert (one["csr_name"], one["requests"], one["judged_requests"], one["resolved_first_contact"]) == (
        "Agent One", 9, 8, 5)
    assert one["first_contact_resolution_rate"] == 5 / 8
    unassigned = report[None]
    assert (unassigned["csr_name"], unassigned["requests"], unassigned["resolved_first_contact"]) == (None, 1, 1)
