"""Physical plan checks: no cartesian products, no Python evaluation, pruned scans.

A plan that pairs rows without a key, or ships rows to Python workers,
would not survive a large cluster; these tests fail on either.
"""

from __future__ import annotations

import itertools

import pytest

from churnscope import jobs

FACTS = ("fact_subscription_payment", "fact_subscription_outcome", "fact_support_request",
         "fact_customer_support_impact", "customer_request_summary", "phone_subscription_summary",
         "churn_rate_by_plan", "lifecycle_by_entity", "revenue_by_entity", "active_subscriptions_daily",
         "renewal_spells", "cohort_retention", "customer_360", "integrity_gate", "orphan_keys")

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACTS)
def test_no_cartesian_or_python(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_lifecycle_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(jobs.churn_rate_by_plan(spark, sf_dir))
    # The phone table contributes its key and owner only, never the number or activation date.
    assert "activation_date" not in plan
    assert "phone_number:string" not in plan


def test_attribution_fact_does_not_reread_requests(spark, sf_dir):
    plan = _plan(jobs.fact_customer_support_impact(spark, sf_dir))
    scans = plan.count("support_requests.parquet")
    assert scans == 1, scans


@pytest.mark.parametrize("name", ("churn_rate_by_plan", "plan_transition_matrix", "support_impact_rates",
                                  "lifecycle_by_entity", "revenue_by_entity"))
def test_report_aggregates_are_hash_based(spark, sf_dir, name):
    # Grouping keys carry the names, so no aggregate needs a sorted input.
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "SortAggregate" not in plan, f"{name} sorts to aggregate"


@pytest.mark.parametrize("name", ("fact_subscription_payment", "fact_subscription_outcome", "fact_support_request",
                                  "fact_customer_support_impact", "customer_request_summary",
                                  "phone_subscription_summary", "customer_360", "renewal_spells"))
def test_row_level_outputs_never_gather_into_one_task(spark, sf_dir, name):
    # One output row per period, request, customer or phone: every exchange must keep a key.
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


def test_broadcast_only_below_the_proven_bound(spark):
    from churnscope.functions.joins import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")

    def joined_plan(side):
        # The initial plan shows the hint alone; adaptive execution may still broadcast by measured size later.
        return big.join(side, "k")._jdf.queryExecution().sparkPlan().toString()

    assert "BroadcastHashJoin" in joined_plan(broadcast_if_small(small, max_rows=5))
    assert "BroadcastHashJoin" not in joined_plan(broadcast_if_small(small, max_rows=4))
    # A bounding table with more rows than the limit withholds the hint even for a small side.
    assert "BroadcastHashJoin" not in joined_plan(broadcast_if_small(small, max_rows=5, bounded_by=big))


def _first_exchange_is_after_an_aggregate(plan: str, table: str) -> bool:
    """Walking up from every scan of ``table``, a HashAggregate comes before the first Exchange."""
    lines = plan.split("\n")

    def depth(line):
        return len(line) - len(line.lstrip(" :+-"))

    found = False
    for i, line in enumerate(lines):
        if "FileScan" not in line or f"{table}.parquet" not in line:
            continue
        found = True
        level, aggregated = depth(line), False
        for above in reversed(lines[:i]):
            if depth(above) >= level:
                continue
            level = depth(above)
            if "HashAggregate" in above:
                aggregated = True
            if "Exchange" in above:
                if not aggregated:
                    return False
                break
    return found


@pytest.mark.parametrize("name,table", (("fact_subscription_payment", "payments"),
                                        ("fact_support_request", "support_requests"),
                                        ("csr_first_contact_resolution", "support_requests"),
                                        ("fact_customer_support_impact", "support_requests")))
def test_copies_collapse_before_the_first_shuffle(spark, sf_dir, name, table):
    # Many copies of one row must not travel to one task: de-duplication starts map-side.
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert _first_exchange_is_after_an_aggregate(plan, table), f"{name} shuffles raw {table} rows first"


@pytest.mark.parametrize("name", ("unique_attribution", "support_rollups", "support_by_age_group"))
def test_no_successor_search_where_nobody_reads_it(spark, sf_dir, name):
    # The search for each period's successor is a window of its own in the attribution fact.
    fact = _plan(jobs.fact_customer_support_impact(spark, sf_dir)).count("- Window [")
    assert _plan(getattr(jobs, name)(spark, sf_dir)).count("- Window [") < fact


def _nodes(df, kind: str) -> list[str]:
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if f"{kind} [" in line]


def test_successors_are_found_without_plan_texts(spark, sf_dir):
    lines = jobs.fact_subscription_outcome(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    start = next(i for i, line in enumerate(lines) if "Window [" in line)
    below = itertools.takewhile(lambda line: len(line) - len(line.lstrip(" :+-")) > lines[start].index("Window"), lines[start + 1:])
    assert not [line for line in below if "Project [" in line and "plan_description" in line]


def test_retention_counts_phones_without_comparing_their_days(spark, sf_dir):
    groups = _nodes(jobs.cohort_retention(spark, sf_dir), "Aggregate")
    assert groups and not [line for line in groups if "Aggregate [phone_id" in line]
