"""Shuffles are dealt into more partitions when the tables are larger."""

from __future__ import annotations

from churnscope import session
from churnscope.sources.tables import read_tables


def test_larger_tables_start_with_more_partitions(spark, sf_dir, monkeypatch):
    settings = {name: spark.conf.get(name, None) for name in (session.INITIAL_PARTITIONS, session.MERGED_SIZE)}
    fixed = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 1 << 14)
    try:
        phones = read_tables(spark, sf_dir).subscriptions.groupBy("phone_id").count()
        dealt = int(spark.conf.get(session.INITIAL_PARTITIONS))
        assert dealt > fixed
        assert f", {dealt})" in phones._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
