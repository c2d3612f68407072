"""Revenue around plan moves: the per-phone sweep against a brute-force pairing of moves and payments.

All phones, periods and payments here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from churnscope.plans import analytics as an
from churnscope.plans.facts import fact_subscription_payment
from churnscope.schemas import SCHEMAS

D = dt.date
PLANS = [
    ("PL0001", "Basic28", "basic, four weeks", 28, Decimal("10.00")),
    ("PL0003", "DataPlus28", "data, four weeks", 28, Decimal("15.00")),
    ("PL0005", "Unlimited28", "unlimited, four weeks", 28, Decimal("20.00")),
    ("PLF028", "FamilyShare28", "off the ladder", 28, Decimal("25.00")),
]
RANK = {"PL0001": 1, "PL0003": 3, "PL0005": 5}


def _tables(spark, phones, periods, payments):
    return (spark.createDataFrame(phones, SCHEMAS["phone_number"]),
            spark.createDataFrame(periods, SCHEMAS["subscriptions"]),
            spark.createDataFrame(PLANS, SCHEMAS["plans"]),
            spark.createDataFrame(payments, SCHEMAS["payments"]))


def _brute_force(phones, periods, payments, days=an.MOVE_WINDOW_DAYS):
    known_phones = {p[0] for p in phones}
    known_plans = {p[0] for p in PLANS}
    chains = {}
    for sid, _, phone, plan, start, end in set(periods):
        if phone in known_phones and plan in known_plans:
            chains.setdefault(phone, []).append((start, end, sid, plan))
    phone_of = {sid: phone for sid, _, phone, *_ in set(periods)}
    revenue = [(phone_of.get(sub), paid, amount) for _, sub, _, paid, _, amount in set(payments)
               if sub in phone_of]
    out = {}
    for phone, chain in chains.items():
        chain.sort()
        for (_, _, sid, plan), (start, _, _, next_plan) in zip(chain, chain[1:]):
            if plan == next_plan:
                continue
            a, b = RANK.get(plan), RANK.get(next_plan)
            status = ("Upgrade" if a and b and b > a else "Downgrade" if a and b and b < a
                      else "Changed Plan - Unclassified")
            before = sum((amt for ph, d, amt in revenue
                          if ph == phone and start - dt.timedelta(days) <= d <= start - dt.timedelta(1)), Decimal(0))
            after = sum((amt for ph, d, amt in revenue
                         if ph == phone and start <= d <= start + dt.timedelta(days - 1)), Decimal(0))
            out[sid] = (status, start, before, after)
    return out


def _sweep(spark, phones, periods, payments):
    ph, subs, plans, pays = _tables(spark, phones, periods, payments)
    moves = an.plan_moves(subs, ph, plans)
    rows = an.move_revenue(moves, fact_subscription_payment(subs, pays)).collect()
    return {r["move_id"]: (r["plan_change_status"], r["move_date"], r["revenue_before"], r["revenue_after"])
            for r in rows}


def test_window_edges_by_hand(spark):
    phones = [("P1", "C1", "07000000001", D(2024, 1, 1))]
    move = D(2024, 6, 1)
    periods = [("S1", "C1", "P1", "PL0001", D(2024, 5, 4), D(2024, 5, 31)),
               ("S2", "C1", "P1", "PL0005", move, D(2024, 6, 28))]
    # One payment on each side of each window edge; the copy of X3 is one payment.
    edges = [("X1", -91, "1.00"), ("X2", -90, "2.00"), ("X3", -1, "4.00"), ("X4", 0, "8.00"),
             ("X5", 89, "16.00"), ("X6", 90, "32.00")]
    payments = [(pid, "S1", "C1", move + dt.timedelta(off), "Cash", Decimal(amt)) for pid, off, amt in edges]
    payments.append(payments[2])
    got = _sweep(spark, phones, periods, payments)
    assert got == {"S1": ("Upgrade", move, Decimal("6.00"), Decimal("24.00"))}
    assert _brute_force(phones, periods, payments) == got


def test_random_phones_match_brute_force(spark):
    rng = random.Random(11)
    phones = [(f"P{i}", f"C{i % 7}", f"0700000{i:04d}", D(2023, 1, 1)) for i in range(25)]
    periods, payments = [], []
    n = 0
    for phone, owner, *_ in phones + [("P99", "C99", None, None)]:      # P99 is not a known phone
        start = D(2023, 1, 1) + dt.timedelta(rng.randint(0, 60))
        for _ in range(rng.randint(0, 14)):
            n += 1
            plan = rng.choice([p[0] for p in PLANS] + ["PLX999"])        # PLX999 is not a known plan
            sid = f"S{n:05d}"
            periods.append((sid, owner, phone, plan, start, start + dt.timedelta(27)))
            for k in range(rng.choice([0, 1, 1, 1, 2])):                # unpaid, paid, paid twice
                paid = start + dt.timedelta(rng.randint(-3, 14))
                payments.append((f"Y{n:05d}{k}", sid, owner, paid, "Cash", Decimal(rng.randint(1, 40))))
            if rng.random() < 0.1:                                        # same-day rebooking
                n += 1
                periods.append((f"S{n:05d}", owner, phone, rng.choice(["PL0001", "PL0003"]), start,
                                start + dt.timedelta(27)))
            start += dt.timedelta(28 + rng.choice([0, 0, 0, -5, 20]))
    payments += payments[:10]                                             # exact copies
    got = _sweep(spark, phones, periods, payments)
    assert got == _brute_force(phones, periods, payments)
    assert len(got) > 20
