"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from churnscope.__main__ import available_jobs, main


def test_lists_jobs_and_writes_output(spark, sf_dir):
    assert "churn_rate_by_plan" in available_jobs()
    assert "fact_customer_support_impact" in available_jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "rates")
    main(["lifecycle_rates", sf_dir, "--output", out])
    row = spark.read.parquet(out).first()
    assert row["eligible_periods"] > 0
