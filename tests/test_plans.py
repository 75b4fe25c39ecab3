"""Physical plan checks: no Python in the reports, no cartesian products,
filters and pruning reaching the scans."""

import datetime as dt
import os

import pytest

from ludostat.plans import  sales, stock


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(sales.payment_by_tier(spark, os.path.join(data_dir, "sf0.001")))
    purchases_scan = [line for line in text.splitlines() if "purchases.parquet" in line
                      or "ReadSchema" in line]
    assert any("ReadSchema" in line for line in purchases_scan)
    assert "description" not in text
