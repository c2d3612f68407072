"""Invariants of the facts over the test tables: grain, flags, rates, reconciliations."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.jobs import Star
from churnscope.plans import metrics as mx


@pytest.fixture(scope="module")
def star(spark, sf_dir):
    return Star.read(spark, sf_dir)


def _unique(df, *keys):
    return df.groupBy(*keys).count().where("count > 1").count() == 0


def test_facts_keep_their_grain(star):
    assert _unique(star.fact_subscription_outcome(), "subscription_id")
    assert _unique(star.fact_customer_support_impact(), "request_id")
    assert _unique(star.fact_support_request(), "request_id")
    assert _unique(star.customer_request_summary(), "customer_id")
    assert _unique(star.phone_subscription_summary(), "phone_id")
    assert _unique(star.fact_subscription_payment(), "subscription_id", "payment_id")
    assert star.customer_request_summary().count() == star.raw.customers.count()
    assert star.phone_subscription_summary().count() == star.raw.phone_number.count()


def test_exactly_one_lifecycle_flag(star):
    flags = ["immediate_renewal_flag", "returned_after_gap_flag", "churn_flag", "active_at_data_end_flag"]
    total = sum(F.col(f).cast("int") for f in flags)
    assert star.fact_subscription_outcome().where(total != 1).count() == 0
    impact = star.fact_customer_support_impact()
    assert impact.where(total > 1).count() == 0
    assert impact.where(~F.col("attributable_phone_flag") & (total > 0)).count() == 0


def test_rates_sum_to_one(star):
    r = mx.lifecycle_rates(star.fact_subscription_outcome()).first()
    assert r["renewal_rate"] + r["return_rate"] + r["churn_rate"] == pytest.approx(1.0)
    for row in mx.churn_rate_by_plan(star.fact_subscription_outcome()).collect():
        if row["eligible_periods"]:
            assert row["renewal_rate"] + row["return_rate"] + row["churn_rate"] == pytest.approx(1.0)


def test_revenue_reconciles(star):
    fact = star.fact_subscription_payment()
    total = mx.revenue_totals(fact).first()["total_revenue"]
    known = star.raw.payments.distinct().join(star.raw.subscriptions.select("subscription_id"), "subscription_id",
                                              "left_semi")
    assert total == known.agg(F.sum("amount")).first()[0]
    for level in ("customer", "phone", "plan"):
        by = mx.revenue_by_entity(fact).where(F.col("level") == level).agg(F.sum("revenue")).first()[0]
        assert Decimal(by) == total


def test_phone_rollups_reconcile_with_attribution(star):
    impact = star.fact_customer_support_impact()
    attributed = impact.where(F.col("attributable_phone_flag") & F.col("phone_id_at_request").isNotNull()).count()
    phones = star.phone_subscription_summary()
    summed = phones.agg(F.sum("attributed_support_request_count")).first()[0]
    orphan_phones = impact.where(F.col("attributable_phone_flag")).join(
        star.raw.phone_number.select(F.col("phone_id").alias("phone_id_at_request")), "phone_id_at_request",
        "left_anti").where(F.col("phone_id_at_request").isNotNull()).count()
    assert summed + orphan_phones == attributed


def test_repartitioning_changes_nothing(spark, star):
    raw = star.raw
    shuffled = Star(spark, raw.with_table("subscriptions", raw.subscriptions.repartition(7))
                    .with_table("support_requests", raw.support_requests.repartition(5)), star.cutoff)
    a = sorted(tuple(r) for r in star.fact_customer_support_impact().collect())
    b = sorted(tuple(r) for r in shuffled.fact_customer_support_impact().collect())
    assert a == b


def test_published_facts_keep_their_columns(spark, sf_dir, tmp_path):
    from churnscope.plans.publish import EVENT_DATES, publish_relations

    relations = {name: df for name, df in Star.read(spark, sf_dir).relations().items() if name in EVENT_DATES}
    publish_relations(spark, relations, str(tmp_path))
    for name, fact in relations.items():
        published = spark.read.parquet(str(tmp_path / name))
        assert published.columns == fact.columns
        assert published.count() == fact.count()
