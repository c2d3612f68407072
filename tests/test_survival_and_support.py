"""Survival curves, support effects, request sequences and forecasts, against plain Python over the facts."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from churnscope import jobs
from churnscope.functions.dates import age_group, completed_years
from churnscope.operators.sequences import frequent_sequences
from churnscope.plans.forecasting import support_demand_forecast
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    jobs.checkpoint_root(spark)
    return jobs.Star.read(spark, odd_dir)


@pytest.fixture(scope="module")
def outcome(star):
    return star.fact_subscription_outcome().collect()


@pytest.fixture(scope="module")
def impact(star):
    return star.fact_customer_support_impact().collect()


def test_survival_follows_each_spell_until_it_cannot_be_judged(spark, odd_dir, outcome):
    period = {r["subscription_id"]: r for r in outcome}
    renewed_into = {r["next_subscription_id"] for r in outcome if r["lifecycle_status"] == "Immediate Renewal"}
    judged, renewed = Counter(), Counter()
    for first in outcome:
        if first["subscription_id"] in renewed_into:
            continue
        now, cycle = first, 1
        while now["eligible_outcome_flag"]:
            judged[first["plan_id"], cycle] += 1
            if now["lifecycle_status"] != "Immediate Renewal":
                break
            renewed[first["plan_id"], cycle] += 1
            now, cycle = period[now["next_subscription_id"]], cycle + 1
    expected = [(plan, cycle, n, renewed[plan, cycle],
                 math.prod(renewed[plan, c] / judged[plan, c] for c in range(1, cycle + 1)))
                for (plan, cycle), n in judged.items()]
    assert_same_rows([tuple(r) for r in jobs.subscription_survival(spark, odd_dir).collect()], expected)


def test_contacted_periods_are_compared_with_quiet_ones_of_plan_and_month(spark, odd_dir, star, outcome, impact):
    payer = {r["subscription_id"]: r["customer_id"] for r in star.raw.subscriptions.collect()}
    called = defaultdict(set)
    for r in impact:
        called[r["customer_id"]].add(r["request_date"])

    def peer_key(r):
        return r["plan_id"], r["subscription_end_date"].replace(day=1)

    judged = {r["subscription_id"]: r for r in outcome if r["eligible_outcome_flag"]}
    peers = defaultdict(list)
    for key, r in judged.items():
        if not any(r["subscription_start_date"] <= d <= r["subscription_end_date"] for d in called[payer[key]]):
            peers[peer_key(r)].append(r["churn_flag"])
    contacted = {(r["request_type"], r["subscription_id_at_request"]) for r in impact} & {
        (kind, key) for kind in {r["request_type"] for r in impact} for key in judged}
    expected = []
    for kind in {k for k, _ in contacted}:
        periods = [judged[s] for k, s in contacted if k == kind]
        compared = [r for r in periods if peers.get(peer_key(r))]
        means = [sum(peers[peer_key(r)]) / len(peers[peer_key(r)]) for r in compared]
        n = len(compared)
        expected.append((kind, len(periods), n, sum(r["churn_flag"] for r in compared) / n if n else None,
                         sum(means) / n if n else None))
    assert_same_rows([tuple(r) for r in jobs.support_effect_on_churn(spark, odd_dir).collect()], expected)


def test_requests_followed_within_a_week_are_not_resolved(spark, odd_dir, star):
    requests = sorted(star.fact_support_request().collect(), key=lambda r: (r["customer_id"], r["open_time"], r["request_id"]))
    week, groups = dt.timedelta(days=7), defaultdict(lambda: [0, 0, 0])
    for r, later in itertools.zip_longest(requests, requests[1:]):
        followed = later is not None and later["customer_id"] == r["customer_id"] and later["open_date"] <= r["open_date"] + week
        judged = r["open_date"] + week <= star.cutoff
        group = groups[r["request_type"], r["open_date"].replace(day=1)]
        for i, counts in enumerate((True, judged, judged and not followed)):
            group[i] += counts
    expected = [(*key, n, judged, resolved, resolved / judged if judged else None)
                for key, (n, judged, resolved) in groups.items()]
    assert_same_rows([tuple(r) for r in jobs.first_contact_resolution_by_type(spark, odd_dir).collect()], expected)


def test_late_payers_are_counted_per_method_and_age_group(spark, odd_dir, star):
    ages = star.fact_subscription_payment().join(star.raw.customers, "customer_id", "left").where("payment_id is not null")
    groups = defaultdict(list)
    for r in ages.select("payment_method", age_group(completed_years("date_of_birth", "payment_date")).alias("age"),
                         "customer_id", "payment_date", "start_date").collect():
        groups[r["payment_method"], r["age"]].append((r["customer_id"], (r["payment_date"] - r["start_date"]).days))
    expected = []
    for key, rows in groups.items():
        late = Counter(c for c, days in rows if days > 0)
        expected.append((*key, len(rows), sum(d for _, d in rows) / len(rows), max(d for _, d in rows), late.total(),
                         late.total() / len(rows), sum(n > 1 for n in late.values())))
    assert_same_rows([tuple(r) for r in jobs.payment_delay_by_method(spark, odd_dir).collect()], expected)


def _subsequences(events):
    return {picked for n in range(1, len(events) + 1) for picked in itertools.combinations(events, n)}


def test_frequent_sequences_equal_a_full_enumeration(spark):
    jobs.checkpoint_root(spark)
    rng = random.Random(7)
    histories = [("".join(rng.choices("aab cd", k=rng.randint(0, 8))), rng.randint(0, 3), rng.randint(0, 3)) for _ in range(60)]
    histories += [("a" * 10, 9, 0), ("dcb", 0, 5)]
    targets, others = Counter(), Counter()
    for events, t, o in histories:
        for sequence in _subsequences(events):
            targets[sequence] += t
            others[sequence] += o
    total = sum(t for _, t, _ in histories)
    rows = spark.createDataFrame([(list(e), t, o) for e, t, o in histories], "events array<string>, targets long, others long")
    for share in (0.0, 0.1, 0.3):
        found = {tuple(r["sequence"]): (r["targets"], r["others"]) for r in frequent_sequences(rows, share).collect()}
        assert found == {s: (n, others[s]) for s, n in targets.items() if n and n / total >= share}
    assert frequent_sequences(rows.limit(0), 0.1).count() == 0


def test_request_sequences_of_churned_phones(spark, odd_dir, star, impact):
    status = {r["phone_id"]: r["current_phone_status"] for r in star.phone_subscription_summary().collect()}
    told = defaultdict(list)
    for r in sorted(impact, key=lambda r: (r["open_time"], r["request_id"])):
        told[r["phone_id_at_request"]].append(r["request_type"])
    phones = {kind: [events for phone, events in told.items() if status.get(phone) == kind]
              for kind in ("Churn", "Active at Data End")}
    rows = jobs.request_type_sequences(spark, odd_dir).collect()
    single = Counter(kind for events in phones["Churn"] for kind in set(events))
    assert {r["request_sequence"][0] for r in rows if len(r["request_sequence"]) == 1} == {
        kind for kind, n in single.items() if n / len(phones["Churn"]) >= 0.01}

    def holds(events, sequence):
        rest = iter(events)
        return all(event in rest for event in sequence)

    for r in rows:
        churned, active = (sum(holds(events, r["request_sequence"]) for events in group) for group in phones.values())
        assert tuple(r)[1:] == (churned, churned / len(phones["Churn"]), active, active / len(phones["Active at Data End"]))


def test_forecast_beats_the_mean_daily_count(spark, sf_dir):
    star = jobs.Star.read(spark, sf_dir)
    rows = jobs.support_demand_forecast(spark, sf_dir).collect()
    counts = Counter((r["request_type"], r["open_date"]) for r in star.fact_support_request().collect())
    types, cutoff = {kind for kind, _ in counts}, star.cutoff
    days = [cutoff + dt.timedelta(days=n) for n in range(-27, 29)]
    assert {(r["request_type"], r["full_date"]) for r in rows} == set(itertools.product(types, days))
    assert len(rows) == len(types) * len(days) and all(r["expected_requests"] >= 0 for r in rows)
    before = (days[0] - min(day for _, day in counts)).days
    mean = {kind: sum(n for (k, day), n in counts.items() if k == kind and day < days[0]) / before for kind in types}
    tested = [r for r in rows if r["full_date"] <= cutoff]
    assert all(r["actual_requests"] == counts[r["request_type"], r["full_date"]] for r in tested)
    assert all(r["actual_requests"] is None for r in rows if r["full_date"] > cutoff)
    missed = sum(abs(r["expected_requests"] - r["actual_requests"]) for r in tested)
    assert missed < 0.8 * sum(abs(mean[r["request_type"]] - r["actual_requests"]) for r in tested)


def test_forecast_of_short_and_empty_series(spark):
    jobs.checkpoint_root(spark)
    cutoff = dt.date(2024, 3, 31)
    rows = [(f"R{n}", "steady", dt.datetime(2024, 3, 1, 9) + dt.timedelta(days=n)) for n in range(31)]
    requests = spark.createDataFrame([*rows, rows[0], ("new", "new", dt.datetime(2024, 3, 31, 8))],
                                     "request_id string, request_type string, open_time timestamp_ntz")
    found = {(r["request_type"], r["full_date"]): r for r in support_demand_forecast(requests, cutoff).collect()}
    assert len(found) == 2 * 56
    assert found["new", cutoff]["actual_requests"] == 1 and found["new", cutoff]["expected_requests"] == 0
    assert found["steady", cutoff]["expected_requests"] == pytest.approx(1)
    assert support_demand_forecast(requests.limit(0), cutoff).count() == 0
