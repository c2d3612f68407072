"""Approximate summaries stay within their stated error of the exact values."""

from __future__ import annotations

import math

from churnscope import jobs
from tests.conftest import duck_for

EXACT_DISTINCT = """
SELECT CAST(date_trunc('month', CAST(open_time AS DATE)) AS DATE) AS m, count(*) AS requests,
       count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM support_requests) GROUP BY 1
"""

EXACT_MINUTES = """
SELECT request_type, (epoch_us(closed_time) - epoch_us(open_time)) / 60000000.0 AS m
FROM (SELECT DISTINCT * FROM support_requests) WHERE closed_time IS NOT NULL
"""


def test_distinct_customers_within_five_percent(spark, sf_dir):
    got = {r["open_month"]: r for r in jobs.approx_support_customers_by_month(spark, sf_dir).collect()}
    exact = duck_for(sf_dir).execute(EXACT_DISTINCT).fetchall()
    assert len(got) == len(exact)
    for month, requests, customers in exact:
        row = got[month]
        assert row["requests"] == requests
        assert abs(row["estimated_customers"] - customers) <= 0.05 * customers


def _exact_percentile(values: list[float], q: float) -> float:
    """Least value with at least q of the values at or below it."""
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def test_percentiles_within_one_percent(spark, sf_dir):
    got = {r["request_type"]: r for r in jobs.approx_resolution_percentiles(spark, sf_dir).collect()}
    by_type: dict[str, list[float]] = {}
    for request_type, minutes in duck_for(sf_dir).execute(EXACT_MINUTES).fetchall():
        by_type.setdefault(request_type, []).append(minutes)
    assert set(got) == set(by_type)
    for request_type, values in by_type.items():
        row = got[request_type]
        assert row["closed_requests"] == len(values)
        for column, q in (("p50_minutes", 0.5), ("p90_minutes", 0.9), ("p99_minutes", 0.99)):
            exact = _exact_percentile(values, q)
            assert abs(row[column] - exact) <= 0.01 * abs(exact) + 1e-9, (request_type, column, row[column], exact)
