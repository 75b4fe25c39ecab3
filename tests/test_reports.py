"""Enrichment and the shop reports on small built tables."""

from builders import (D, customer, customers_df, game, games_df, review, reviews_df, sale,
                      sales_df)
from ludostat.operators import inventory, reports
from ludostat.operators.enrich import enrich_sales


def enriched(spark, sales, customers=(), games=(), reviews=()):
    return enrich_sales(sales_df(spark, list(sales)), customers_df(spark, list(customers)),
                        games_df(spark, list(games)), reviews_df(spark, list(reviews)))


def test_enrichment_keeps_every_sale_and_leaves_misses_null(spark):
    out = enriched(spark,
                   [sale("V1", customer_id="C1", product_id="G1", platform="PS5"),
                    sale("V2", customer_id="C9", product_id="G1", platform="PC"),
                    sale("V3", customer_id=None, product_id="G2", platform="PS5")],
                   customers=[customer("C1")],
                   games=[game("G1", platforms=["PS5"]), game("G2", platforms=[])],
                   reviews=[review("R1", product_id="G1", score=4)])
    rows = {r.sale_id: r for r in out.collect()}
    assert len(rows) == 3
    assert rows["V1"].name == "Ana Uno" and rows["V1"].title == "Juego"
    assert rows["V2"].name is None and rows["V2"].title is None and rows["V2"].avg_score == 4.0
    assert rows["V3"].title is None and rows["V3"].review_count is None


def test_repeated_catalogue_rows_multiply_sales(spark):
    out = enriched(spark, [sale("V1")], games=[game("G1"), game("G1")])
    assert out.count() == 2


def test_top_products_breaks_ties_by_smaller_id(spark):
    sales = [sale(f"V{i}", product_id=p) for i, p in enumerate(["G3", "G2", "G1", "G1"])]
    games = [game(g, title=f"T{g}") for g in ("G1", "G2", "G3")]
    top = reports.top_products(enriched(spark, sales, games=games), n=2).collect()
    assert [r.product_id for r in top] == ["G1", "G2"]


def test_platform_stock_is_counted_once(spark):
    sales = [sale(f"V{i}", platform="PS5") for i in range(3)]
    stock = spark.createDataFrame([("PS5", 10)], "platform string, stock long")
    df = enriched(spark, sales)
    assert reports.platform_report(df, stock).first().stock == 10
    assert reports.platform_report(df, stock, stock_per_sale=True).first().stock == 30


def test_platform_without_inventory_has_zero_stock(spark):
    stock = spark.createDataFrame([("PC", 4)], "platform string, stock long")
    assert reports.platform_report(enriched(spark, [sale("V1")]), stock).first().stock == 0


def test_unit_price_and_ticket_differ(spark):
    df = enriched(spark, [sale("V1", price="10.00", quantity=2)])
    stock = spark.createDataFrame([], "platform string, stock long")
    assert reports.platform_report(df, stock).first().avg_unit_price == 10.0
    assert reports.monthly_report(df).first().avg_ticket == 20.0


def test_mean_ticket_rounds_half_up(spark):
    df = enriched(spark, [sale("V1", price="1.00"), sale("V2", price="1.01")])
    assert reports.executive_summary(df).first().avg_ticket == 1.01


def test_summary_of_no_sales_is_one_row(spark):
    row = reports.executive_summary(enriched(spark, [])).collect()
    assert len(row) == 1
    assert (row[0].n_sales, row[0].customers, row[0].games) == (0, 0, 0)
    assert row[0].revenue is None and row[0].avg_ticket is None
    assert reports.top_products(enriched(spark, [])).count() == 0


def test_low_stock_includes_equal(spark):
    current = spark.createDataFrame(
        [("G1", "PS5", "t", 2, 3, D("1.00"), None), ("G2", "PS5", "t", 3, 3, D("1.00"), None),
         ("G3", "PS5", "t", 4, 3, D("1.00"), None), ("G4", "PS5", "t", None, 3, D("1.00"), None)],
        "product_id string, platform string, title string, stock int, threshold int, "
        "price decimal(12,2), updated_on date")
    assert [r.product_id for r in inventory.low_stock(current).collect()] == ["G1", "G2"]


def test_payment_by_tier_order(spark):
    sales = [sale("V1", payment_method="Efectivo"), sale("V2", payment_method="Tarjeta"),
             sale("V3", payment_method="Tarjeta"), sale("V4", customer_id="C2")]
    df = enriched(spark, sales, customers=[customer("C1", tier="Gold"),
                                           customer("C2", tier="Básico")])
    rows = [(r.tier, r.payment_method, r.frequency)
            for r in reports.payment_by_tier(df).collect()]
    assert rows == [("Básico", "Efectivo", 1), ("Gold", "Tarjeta", 2), ("Gold", "Efectivo", 1)]


def test_monthly_report_is_chronological_with_unparsed_last(spark):
    sales = [sale("V1", sale_date="2024-02-01"), sale("V2", sale_date="bad"),
             sale("V3", sale_date="2023-12-31")]
    rows = [(r.year, r.month) for r in reports.monthly_report(enriched(spark, sales)).collect()]
    assert rows == [(2023, 12), (2024, 2), (None, None)]
