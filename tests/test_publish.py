"""Published versions: refreshes report what changed, and a stopped run leaves the old version as it was."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.plans import publish as pub
from churnscope.plans.publish import KEYS, read_version, versions
from churnscope.sources.tables import read_tables


def _by_key(df, key) -> dict:
    columns = [c for c in df.columns if c not in (*key, "data_end_date")]
    return {tuple(r[c] for c in key): tuple(r[c] for c in columns) for r in df.collect()}


def test_refresh_reports_what_changed(spark, odd_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "star")
    raw = read_tables(spark, odd_dir)
    early = raw.with_table("subscriptions", raw.subscriptions.where("start_date < '2024-12-01'")).with_table(
        "customers", raw.customers.withColumn("name", F.upper("name")))
    jobs.publish_version(jobs.Star(spark, early), out)
    first = jobs.refresh_star(spark, odd_dir, out)
    old, new = read_version(spark, out, 1), read_version(spark, out, 2)
    expected = {}
    for name, key in KEYS.items():
        a, b = _by_key(old[name], key), _by_key(new[name], key)
        same = sum(a[k] == b[k] for k in a.keys() & b.keys())
        expected[name] = (len(b.keys() - a.keys()), len(a.keys() - b.keys()), len(a.keys() & b.keys()) - same, same)
    assert {r[0]: tuple(r)[1:] for r in first.collect()} == expected
    assert expected["fact_subscription_outcome"][0] and expected["phone_subscription_summary"][2]

    # A run that fails half way: nobody sees its folder, and the next run starts afresh.
    with monkeypatch.context() as broken:
        broken.setattr(pub, "commit_version", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            jobs.refresh_star(spark, odd_dir, out)
    assert versions(spark, out) == [1, 2]
    again = jobs.refresh_star(spark, odd_dir, out).collect()
    assert len(again) == 11 and all(r[1:4] == (0, 0, 0) for r in map(tuple, again))
    assert versions(spark, out) == [1, 2, 3]
