"""Reference SQL for the reports, in DuckDB's dialect.

Each query with an exact result has a ``<query>.sql`` file beside the module
that computes it. The statement reads the seven raw tables as views named
after them and states what the query returns, in a formulation independent of
the Spark code (plain interval joins, lateral top-1 lookups, correlated
subqueries). The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("churnscope.operators", "churnscope.plans", "churnscope.sources", "churnscope.streaming")


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    out = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
