"""Approximate aggregates within their stated error bounds."""

import math
import random

from builders import sale, sales_df
from ludostat.operators import approx
from ludostat.operators.cleaning import clean_sales


def test_distinct_customers_exact_when_small_and_close_when_large(spark):
    rows = [sale(f"V{i}", sale_date="2024-01-15", customer_id=f"C{i % 80}") for i in range(400)]
    rows += [sale(f"W{i}", sale_date="2024-02-15", customer_id=f"C{i}") for i in range(30000)]
    got = {(r.year, r.month): r.customers_est for r in
           approx.approx_monthly_customers(clean_sales(sales_df(spark, rows))).collect()}
    assert got[(2024, 1)] == 80
    assert abs(got[(2024, 2)] - 30000) <= 0.05 * 30000


def test_quantiles_are_totals_within_rank_error(spark):
    rng = random.Random(4)
    rows = [sale(f"V{i}", platform=rng.choice(["PS5", "PC"]),
                 price=f"{rng.randint(100, 99999) / 100:.2f}") for i in range(5000)]
    clean = clean_sales(sales_df(spark, rows))
    totals = {}
    for r in clean.collect():
        totals.setdefault(r.platform, []).append(float(r.total))
    for r in approx.approx_ticket_quantiles(clean).collect():
        ordered = sorted(totals[r.platform])
        n = len(ordered)
        assert r.n_sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(ordered) if t == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark):
    rows = [sale(f"V{i}", product_id="HOT" if i % 3 == 0 else f"G{i}") for i in range(3000)]
    got = {r.product_id: r.sales_est for r in
           approx.heavy_hitters(clean_sales(sales_df(spark, rows))).collect()}
    assert got == {"HOT": 1000}
