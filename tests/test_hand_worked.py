"""Hand-worked cases for the boundaries and ties of the lifecycle and attribution rules.

All customers, phones, periods and requests here are made up for the test.
Expected values were worked out by hand from the rules, not by running code.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.functions.dates import completed_years
from churnscope.jobs import Star
from churnscope.operators import temporal as tp
from churnscope.plans import dimensions as dims
from churnscope.plans import metrics as mx
from churnscope.schemas import SCHEMAS
from churnscope.sources.tables import RawTables

D = dt.date

PLANS = [
    ("PL0001", "Basic28", "basic, four weeks", 28, Decimal("10.00")),
    ("PL0002", "Basic365", "basic, one year", 365, Decimal("90.00")),
    ("PL0003", "DataPlus28", "data, four weeks", 28, Decimal("15.00")),
    ("PL0004", "DataPlus365", "data, one year", 365, Decimal("135.00")),
    ("PL0005", "Unlimited28", "unlimited, four weeks", 28, Decimal("20.00")),
    ("PL0006", "Unlimited365", "unlimited, one year", 365, Decimal("180.00")),
]
REGISTERED = D(2023, 12, 1)
CUSTOMERS = [
    ("C1", REGISTERED, D(2000, 2, 29), "Test One", "one@example.test", "1 Test Road"),
    ("C2", REGISTERED, D(1959, 6, 15), "Test Two", "two@example.test", "2 Test Road"),
    ("C3", REGISTERED, D(2007, 1, 20), "Test Three", "three@example.test", "3 Test Road"),
    ("C4", REGISTERED, D(1990, 1, 1), "Test Four", "four@example.test", "4 Test Road"),
    ("C5", REGISTERED, D(1980, 5, 5), "Test Five", "five@example.test", "5 Test Road"),
]
PHONES = [(f"P{i}", owner, f"0700000000{i}", D(2024, 1, 1))
          for i, owner in enumerate(["C1", "C2", "C2", "C3", "C4", "C4"], start=1)]
OWNER = {p[0]: p[1] for p in PHONES}
PERIODS = [
    ("SB01", "P1", "PL0001", D(2024, 1, 1), D(2024, 1, 28)),
    ("SB02", "P1", "PL0001", D(2024, 1, 29), D(2024, 2, 25)),
    ("SB03", "P1", "PL0003", D(2024, 2, 27), D(2024, 3, 25)),
    ("SB04", "P2", "PL0002", D(2024, 6, 1), D(2025, 5, 31)),
    ("SB05", "P3", "PL0001", D(2024, 12, 4), D(2024, 12, 31)),
    ("SB06", "P4", "PL0006", D(2024, 1, 1), D(2024, 12, 30)),
    ("SB07", "P4", "PL0005", D(2024, 1, 1), D(2024, 1, 28)),
    ("SB08", "P5", "PL0004", D(2024, 1, 10), D(2025, 1, 8)),
    ("SB09", "P5", "PL0002", D(2024, 12, 20), D(2025, 12, 19)),
    ("SB10", "P5", "PL0005", D(2024, 12, 20), D(2025, 1, 16)),
]
PRICE = {p[0]: p[4] for p in PLANS}
REQUEST_DAYS = [
    ("RQ1", "C1", D(2024, 1, 28)), ("RQ2", "C1", D(2024, 1, 29)), ("RQ3", "C1", D(2024, 2, 26)),
    ("RQ4", "C1", D(2024, 2, 29)), ("RQ5", "C2", D(2024, 6, 14)), ("RQ6", "C2", D(2024, 12, 31)),
    ("RQ7", "C3", D(2024, 1, 15)), ("RQ8", "C3", D(2024, 3, 1)), ("RQ9", "C4", D(2024, 5, 1)),
]


@pytest.fixture(scope="module")
def star(spark):
    def frame(rows, table):
        return spark.createDataFrame(rows, SCHEMAS[table])

    subs = [(s, OWNER[p], p, plan, a, b) for s, p, plan, a, b in PERIODS]
    pays = [(f"PAY{s}", s, OWNER[p], a, "Debit Card", PRICE[plan]) for s, p, plan, a, b in PERIODS]
    reqs = [(r, c, dt.datetime.combine(d, dt.time(9, 0)), dt.datetime.combine(d, dt.time(10, 1, 40)),
             "General Inquiry", "CSR001") for r, c, d in REQUEST_DAYS]
    raw = RawTables(
        customers=frame(CUSTOMERS, "customers"),
        plans=frame(PLANS, "plans"),
        phone_number=frame(PHONES, "phone_number"),
        subscriptions=frame(subs, "subscriptions"),
        payments=frame(pays, "payments"),
        customer_service_rep=frame([("CSR001", "Staff One", "Full-time")], "customer_service_rep"),
        support_requests=frame(reqs, "support_requests"),
    )
    return Star(spark, raw)


def test_cutoff_is_the_last_request_day(star):
    assert star.cutoff == D(2024, 12, 31)


def test_lifecycle_fact(star):
    rows = {r["subscription_id"]: r for r in star.fact_subscription_outcome().collect()}
    expected = {
        "SB01": ("SB02", 1, "Immediate Renewal", True),
        "SB02": ("SB03", 2, "Returned After Gap", True),
        "SB03": (None, None, "Churn", True),
        "SB04": (None, None, "Active at Data End", False),
        "SB05": (None, None, "Churn", True),
        "SB06": (None, None, "Churn", True),
        "SB07": ("SB06", -27, "Immediate Renewal", True),
        "SB08": ("SB10", -19, "Immediate Renewal", False),
        "SB09": (None, None, "Active at Data End", False),
        "SB10": ("SB09", -27, "Immediate Renewal", False),
    }
    assert set(rows) == set(expected)
    for sid, (nxt, gap, status, eligible) in expected.items():
        r = rows[sid]
        assert (r["next_subscription_id"], r["gap_days_after_expiry"], r["lifecycle_status"],
                r["eligible_outcome_flag"]) == (nxt, gap, status, eligible), sid
        flags = [r["immediate_renewal_flag"], r["returned_after_gap_flag"], r["churn_flag"],
                 r["active_at_data_end_flag"]]
        assert sum(flags) == 1, sid


def test_lifecycle_rates(star):
    r = mx.lifecycle_rates(star.fact_subscription_outcome()).first()
    assert r["eligible_periods"] == 6
    assert r["renewal_rate"] == pytest.approx(2 / 6)
    assert r["return_rate"] == pytest.approx(1 / 6)
    assert r["churn_rate"] == pytest.approx(3 / 6)


def test_attribution_fact(star):
    rows = {r["request_id"]: r for r in star.fact_customer_support_impact().collect()}
    expected = {
        "RQ1": (23, "Unique Active Subscription", "SB01", "SB02", "Immediate Renewal", "Retained Same Plan"),
        "RQ2": (23, "Unique Active Subscription", "SB02", "SB03", "Returned After Gap", "Upgrade"),
        "RQ3": (23, "No Active Subscription", None, None, "Not Evaluated", "Not Evaluated"),
        "RQ4": (24, "Unique Active Subscription", "SB03", None, "Churn", "No Later Plan"),
        "RQ5": (64, "Unique Active Subscription", "SB04", None, "Active at Data End", "No Later Plan"),
        "RQ6": (65, "Ambiguous Multiple Active Phones", None, None, "Not Evaluated", "Not Evaluated"),
        "RQ7": (16, "Data Issue - Overlapping Subscriptions", None, None, "Not Evaluated", "Not Evaluated"),
        "RQ8": (17, "Unique Active Subscription", "SB06", None, "Churn", "No Later Plan"),
        "RQ9": (34, "Unique Active Subscription", "SB08", "SB09", "Immediate Renewal", "Downgrade"),
    }
    assert set(rows) == set(expected)
    for rid, (age, assignment, match, nxt, status, change) in expected.items():
        r = rows[rid]
        got = (r["age_at_request"], r["phone_assignment_status"], r["subscription_id_at_request"],
               r["next_subscription_id"], r["lifecycle_status"], r["plan_change_status"])
        assert got == (age, assignment, match, nxt, status, change), rid
        assert r["resolution_minutes"] == Decimal("61.67")
        assert r["attributable_phone_flag"] == (assignment == "Unique Active Subscription")
        for f in ("immediate_renewal_flag", "returned_after_gap_flag", "churn_flag", "active_at_data_end_flag"):
            assert r[f] is not None


def test_phone_summary(star):
    rows = {r["phone_id"]: r for r in star.phone_subscription_summary().collect()}
    expected = {
        "P1": (3, "SB03", "Churn", 2, 3),
        "P2": (1, "SB04", "Active at Data End", None, 1),
        "P3": (1, "SB05", "Churn", None, 0),
        "P4": (2, "SB07", "Churn", -364, 1),
        "P5": (3, "SB10", "Active at Data End", -19, 1),
        "P6": (0, None, "Never Subscribed", None, 0),
    }
    for pid, (count, latest, status, gap, attributed) in expected.items():
        r = rows[pid]
        got = (r["subscription_count"], r["latest_subscription_id"], r["current_phone_status"],
               r["maximum_gap_days"], r["attributed_support_request_count"])
        assert got == (count, latest, status, gap, attributed), pid


def test_customer_frequency_groups(star):
    rows = {r["customer_id"]: r["request_frequency_group"] for r in star.customer_request_summary().collect()}
    assert rows == {"C1": "4+", "C2": "2-3", "C3": "2-3", "C4": "1", "C5": "0"}


def test_supplied_cutoff_gives_future_subscription(spark, star):
    early = Star(spark, star.raw, cutoff=D(2024, 12, 1))
    rows = {r["phone_id"]: r["current_phone_status"] for r in early.phone_subscription_summary().collect()}
    assert rows["P3"] == "Future Subscription"


def test_off_ladder_move_is_unclassified(spark):
    plans = spark.createDataFrame(PLANS + [("PL0007", "FamilyShare28", "family", 28, Decimal("30.00"))],
                                  SCHEMAS["plans"])
    subs = spark.createDataFrame([
        ("S1", "C1", "P1", "PL0001", D(2024, 1, 1), D(2024, 1, 28)),
        ("S2", "C1", "P1", "PL0007", D(2024, 1, 29), D(2024, 2, 25)),
    ], SCHEMAS["subscriptions"])
    phones = spark.createDataFrame([("P1", "C1", "0700", D(2024, 1, 1))], SCHEMAS["phone_number"])
    rows = {r["subscription_id"]: r for r in tp.plan_change_classification(subs, phones, plans).collect()}
    assert rows["S1"]["plan_change_status"] == "Changed Plan - Unclassified"
    assert rows["S2"]["plan_change_status"] == "No Later Plan"


def test_ages_across_leap_days(spark):
    df = spark.createDataFrame([
        (D(2000, 2, 29), D(2023, 2, 28)), (D(2000, 2, 29), D(2023, 3, 1)), (D(2025, 2, 10), D(2025, 1, 1)),
        (D(2000, 2, 29), D(2024, 2, 29)), (D(2010, 6, 1), D(2000, 1, 1)), (None, D(2000, 1, 1))],
        "b date, a date")
    got = [r[0] for r in df.select(completed_years("b", "a")).collect()]
    assert got == [22, 23, 0, 24, -10, None]


def test_default_calendar(spark):
    cal = dims.dim_date(spark)
    assert cal.count() == 1833
    assert cal.where(F.col("is_weekend")).count() == 524
    first = cal.orderBy("full_date").first()
    assert first["day_of_week_number"] == 6 and first["quarter_name"] == "Q4"


def test_empty_inputs_give_floor_cutoff(spark):
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in ("subscriptions", "payments", "support_requests")}
    r = tp.data_boundary(empty["subscriptions"], empty["payments"], empty["support_requests"]).first()
    assert r["data_end_date"] == D(1900, 1, 1)
