"""The phone summary and the reports on it, worked out phone by phone in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from churnscope import jobs
from churnscope.sources.tables import read_tables
from tests.conftest import assert_same_rows

SUMMARY = (
    "phone_id", "subscription_count", "first_subscription_start_date", "latest_recorded_end_date", "latest_subscription_id",
    "latest_plan_name", "latest_subscription_end_date", "current_phone_status", "ever_immediate_renewal_flag",
    "ever_returned_after_gap_flag", "maximum_gap_days", "attributed_support_request_count", "attributed_request_type_count",
    "first_attributed_request_time", "latest_attributed_request_id", "latest_attributed_request_type", "phone_support_status",
    "customer_total_request_count")


@pytest.fixture(scope="module")
def phones(spark, odd_dir) -> dict[str, dict]:
    """What the summary should say of each phone, from its periods and attributed requests."""
    raw = read_tables(spark, odd_dir)
    plans = {r["plan_id"]: r["plan_name"] for r in raw.plans.collect()}
    periods, requests = defaultdict(list), defaultdict(list)
    for r in raw.subscriptions.collect():
        if r["plan_id"] in plans:
            periods[r["phone_id"]].append((r["start_date"], r["subscription_id"], r["end_date"], r["plan_id"]))
    for r in jobs.fact_customer_support_impact(spark, odd_dir).collect():
        if r["attributable_phone_flag"]:
            requests[r["phone_id_at_request"]].append((r["open_time"], r["request_id"], r["request_type"]))
    cutoff = jobs.data_boundary(spark, odd_dir).first()[0]
    contacts = Counter(r["customer_id"] for r in set(raw.support_requests.collect()))
    found = {}
    for phone in raw.phone_number.collect():
        own, asked = sorted(periods[phone["phone_id"]]), sorted(requests[phone["phone_id"]])
        gaps = [(b[0] - a[2]).days for a, b in zip(own, own[1:])]
        last, ask = (own or [(None,) * 4])[-1], (asked or [(None,) * 3])[-1]
        status = ("Never Subscribed" if not own else "Churn" if last[2] <= cutoff else
                  "Active at Data End" if last[0] <= cutoff else "Future Subscription")
        support = ("No Attributed Support", "One Attributed Request", "Multiple Attributed Requests")[min(2, len(asked))]
        values = (phone["phone_id"], len(own), min((p[0] for p in own), default=None), max((p[2] for p in own), default=None),
                  last[1], plans.get(last[3]), last[2], status, any(g <= 1 for g in gaps), any(g > 1 for g in gaps),
                  max(gaps, default=None), len(asked), len({a[2] for a in asked}), asked[0][0] if asked else None, ask[1],
                  ask[2], support, contacts[phone["customer_id"]])
        found[phone["phone_id"]] = dict(zip(SUMMARY, values)) | {"customer_id": phone["customer_id"]}
    return found


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_phone_summary(spark, odd_dir, phones):
    assert_same_rows(_rows(jobs.phone_subscription_summary(spark, odd_dir).select(*SUMMARY)),
                     [tuple(p[c] for c in SUMMARY) for p in phones.values()])


def test_history_and_latest_rows(spark, odd_dir, phones):
    columns = SUMMARY[:4] + SUMMARY[8:11]
    history = {r["phone_id"]: tuple(r[c] for c in columns) for r in jobs.phone_history(spark, odd_dir).collect()}
    latest = {r[0]: r[1:] for r in _rows(jobs.latest_per_key(spark, odd_dir))}
    for phone_id, p in phones.items():
        assert history.get(phone_id) == (tuple(p[c] for c in columns) if p["subscription_count"] else None)
        ids = p["latest_subscription_id"], p["latest_attributed_request_id"]
        assert latest.get(phone_id, (None, None)) == ids


def test_reports_on_phones(spark, odd_dir, phones):
    pairs = Counter((p["phone_support_status"], p["current_phone_status"]) for p in phones.values())
    totals = Counter(p["phone_support_status"] for p in phones.values())
    assert_same_rows(_rows(jobs.phone_support_retention(spark, odd_dir)), [(*k, n, n / totals[k[0]]) for k, n in pairs.items()])
    asked = [p for p in phones.values() if p["attributed_support_request_count"]]
    types = Counter(p["latest_attributed_request_type"] for p in asked)
    gone = Counter(p["latest_attributed_request_type"] for p in asked if p["current_phone_status"] == "Churn")
    assert_same_rows(_rows(jobs.latest_request_type_mix(spark, odd_dir)), [(t, n, gone[t], gone[t] / n) for t, n in types.items()])


def test_customers_add_up_their_phones(spark, odd_dir, phones):
    revenue, periods, ends = defaultdict(Decimal), defaultdict(set), {}
    for r in jobs.fact_subscription_payment(spark, odd_dir).collect():
        revenue[r["customer_id"]] += r["amount"] or 0
        periods[r["customer_id"]].add(r["subscription_id"])
        ends[r["customer_id"]] = max(ends.get(r["customer_id"], r["end_date"]), r["end_date"])
    owned = Counter(p["customer_id"] for p in phones.values())
    states = Counter((p["customer_id"], p["current_phone_status"]) for p in phones.values())
    for r in jobs.customer_360(spark, odd_dir).collect():
        c = r["customer_id"]
        assert tuple(r)[1:5] == (owned[c], len(periods[c]), revenue[c], ends.get(c))
        assert (r["active_phones"], r["churned_phones"]) == (states[c, "Active at Data End"], states[c, "Churn"])
