"""Relations that must hold between queries over the same tables."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import as_multiset
from ludostat.operators import reports
from ludostat.operators.enrich import enrich_sales
from ludostat.plans import sales
from ludostat.sources.tables import read_table, register_views


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_revenue_adds_up(spark, root):
    total = sales.executive_summary(spark, root).first()
    monthly = sales.monthly_report(spark, root).collect()
    platforms = sales.platform_report(spark, root).collect()

    def as_cents(v):
        return round(Decimal(str(v)) * 100)

    assert sum(as_cents(r.revenue) for r in monthly) == as_cents(total.revenue)
    assert sum(as_cents(r.revenue) for r in platforms) == as_cents(total.revenue)
    assert sum(r.n_sales for r in monthly) == total.n_sales


def test_quarters_sum_their_months(spark, root):
    months = {}
    for r in sales.monthly_report(spark, root).collect():
        if r.year is not None:
            key = (r.year, (r.month - 1) // 3 + 1)
            months[key] = (months.get(key, (0, 0))[0] + r.n_sales,
                           months.get(key, (0, 0))[1] + r.units)
    quarters = {(r.year, r.quarter): (r.n_sales, r.units)
                for r in sales.quarterly_report(spark, root).collect()}
    assert quarters == months


def test_matrix_cells_add_up(spark, root):
    rows = sales.category_platform_matrix(spark, root).collect()
    cells = [r for r in rows if r.level == "cell"]
    cats = {r.category: r.n_sales for r in rows if r.level == "category"}
    for cat, n in cats.items():
        assert sum(r.n_sales for r in cells if r.category == cat) == n
    assert sum(cats.values()) == [r for r in rows if r.level == "all"][0].n_sales


def test_results_survive_repartitioning(spark, root):
    names = ["purchases", "shoppers", "games", "reviews"]
    tables = [read_table(spark, root, n) for n in names]
    base = enrich_sales(*tables)
    shuffled = enrich_sales(*[t.repartition(13) for t in tables])
    assert as_multiset(base.collect()) == as_multiset(shuffled.collect())
    assert reports.top_products(base).collect() == reports.top_products(shuffled).collect()


def test_reports_through_sql_views(spark, root):
    register_views({"ventas": sales.enriched_sales(spark, root)})
    by_sql = spark.sql("SELECT count(sale_id) AS n FROM ventas").first().n
    assert by_sql == sales.executive_summary(spark, root).first().n_sales
    assert spark.table("ventas").agg(F.countDistinct("customer_id")).first()[0] == \
        sales.executive_summary(spark, root).first().customers
