"""Support before expiry: the report against a brute-force count over the two facts' rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from churnscope.jobs import Star
from churnscope.plans import metrics as mx
from tests.conftest import data_root


def _brute_force(outcome_rows, impact_rows, days=mx.LATE_SUPPORT_DAYS):
    late = Counter()
    for r in impact_rows:
        sid, end = r["subscription_id_at_request"], r["subscription_end_date"]
        if (r["attributable_phone_flag"] and sid is not None
                and end - dt.timedelta(days - 1) <= r["request_date"] <= end):
            late[sid] += 1
    out = defaultdict(lambda: [0, 0, 0])
    for r in outcome_rows:
        if r["eligible_outcome_flag"]:
            row = out[r["lifecycle_status"]]
            row[0] += 1
            row[1] += late[r["subscription_id"]] > 0
            row[2] += late[r["subscription_id"]]
    return {k: (v[0], v[1], v[2], v[1] / v[0]) for k, v in out.items()}


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_matches_brute_force(spark, folder):
    star = Star.read(spark, f"{data_root()}/{folder}")
    outcome, impact = star.fact_subscription_outcome(), star.fact_customer_support_impact()
    got = {r["lifecycle_status"]: (r["expired_periods"], r["periods_with_late_support"], r["late_support_requests"],
                                   r["late_support_share"])
           for r in mx.support_before_expiry(outcome, impact).collect()}
    outcome_rows = outcome.select("subscription_id", "lifecycle_status", "eligible_outcome_flag").collect()
    impact_rows = impact.select("attributable_phone_flag", "subscription_id_at_request", "subscription_end_date",
                                "request_date").collect()
    expected = _brute_force(outcome_rows, impact_rows)
    assert got.keys() == expected.keys()
    for status, row in expected.items():
        assert got[status][:3] == row[:3], status
        assert abs(got[status][3] - row[3]) < 1e-12, status
