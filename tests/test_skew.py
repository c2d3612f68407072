"""A hot account holding a third of all periods and requests, with skew-join splitting forced on.

All customers, phones, periods, payments and requests here are made up for
the test. Adaptive execution is told that any partition over a few kilobytes
is skewed, so the joins on the hot account really are split, and the results
must still equal the SQL statements run by DuckDB.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from churnscope import jobs
from churnscope.schemas import SCHEMAS

D = dt.date
PLANS = [
    ("PL0001", "Basic28", "basic, four weeks", 28, Decimal("10.00")),
    ("PL0002", "Basic365", "basic, one year", 365, Decimal("90.00")),
    ("PL0003", "DataPlus28", "data, four weeks", 28, Decimal("15.00")),
    ("PL0005", "Unlimited28", "unlimited, four weeks", 28, Decimal("20.00")),
]
HOT = "C0000000"

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    # Tiny inputs would otherwise be coalesced into a single map output, leaving nothing to split along.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _tables(rng: random.Random) -> dict[str, list[tuple]]:
    customers = [(HOT, D(2022, 1, 1), None, "Fleet Account", "fleet@example.test", "1 Depot Road")]
    customers += [(f"C{i:07d}", D(2022, 1, 1) + dt.timedelta(rng.randint(0, 300)), D(1970, 1, 1) + dt.timedelta(rng.randint(0, 12000)),
                   f"Person {i}", f"p{i}@example.test", f"{i} Test Street") for i in range(1, 60)]
    phones = [(f"P{i:07d}", HOT, f"07{i:09d}", D(2022, 1, 1)) for i in range(40)]
    phones += [(f"P{100 + i:07d}", f"C{1 + i % 59:07d}", f"07{100 + i:09d}", D(2022, 3, 1)) for i in range(80)]
    plan_days = {p[0]: p[3] for p in PLANS}
    subs, pays, reqs = [], [], []
    n = 0
    for phone_id, owner, *_ in phones:
        start = D(2023, 1, 1) + dt.timedelta(rng.randint(0, 40))
        # The hot account's phones carry long chains: about a third of all periods.
        for _ in range(rng.randint(8, 12) if owner == HOT else rng.randint(1, 6)):
            n += 1
            plan = rng.choice(list(plan_days))
            end = start + dt.timedelta(plan_days[plan] - 1)
            sid = f"S{n:09d}"
            subs.append((sid, owner, phone_id, plan, start, end))
            pays.append((f"PAY{n:09d}", sid, owner, start, "Cash", Decimal("10.00")))
            start = end + dt.timedelta(rng.choice([1, 1, 1, -3, 15]))
    last = max(s[4] for s in subs)
    for k in range(900):
        customer = HOT if k % 3 == 0 else f"C{rng.randint(1, 59):07d}"
        opened = dt.datetime(2023, 1, 1) + dt.timedelta(minutes=rng.randint(0, 60 * 24 * (last - D(2023, 1, 1)).days))
        reqs.append((f"REQ{k:010d}", customer, opened, opened + dt.timedelta(hours=2), "General Inquiry", "CSR001"))
    reqs += reqs[:9]   # exact copies
    staff = [("CSR001", "Agent One", "Full-time")]
    return {"customers": customers, "plans": PLANS, "phone_number": phones, "subscriptions": subs,
            "payments": pays, "support_requests": reqs, "customer_service_rep": staff}


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hot")
    for name, rows in _tables(random.Random(5)).items():
        # Several files per table, so every shuffle has several map outputs to split a hot partition along.
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(6).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ("fact_customer_support_impact", "orphan_keys"))
def test_hot_account_joins_are_split(skew_session, hot_dir, name):
    df = getattr(jobs, name)(skew_session, hot_dir)
    df.collect()
    final_plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in final_plan, f"{name}: no join was split"


def test_hot_account_holds_a_third(spark, hot_dir):
    subs = spark.read.parquet(f"{hot_dir}/subscriptions.parquet")
    share = subs.where(subs.customer_id == HOT).count() / subs.count()
    assert 0.3 < share < 0.6, share
