"""Sales queries over the stored tables: cleaning, the wide table and its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.operators import (basket, breakdowns, catalog, customers, documents, inventory,
                                profit, reports, text_search)
from ludostat.operators import reviews as review_ops
from ludostat.plans import inputs
from ludostat.session import work_dir
from ludostat.sinks.tables import store


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales cleaned: valid price, parsed date, calendar parts, one row per sale."""
    return inputs.sales_clean(spark, root)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with trimmed tier and district, one row per customer id."""
    return inputs.customers_clean(spark, root)


def catalog_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """One catalogue row per game and listed platform."""
    return catalog.catalog_by_platform(inputs.games(spark, root))


def review_stats(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Per game mean score, review count and helpful votes."""
    return store(
        review_ops.review_stats(inputs.reviews(spark, root)),
        path or work_dir(spark, "review_stats"))


def enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    """The wide sales table."""
    return inputs.enriched(spark, root)


def top_products(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Ten best-selling games by units."""
    return store(
        reports.top_products(inputs.enriched_with_reviews(spark, root)),
        path or work_dir(spark, "top_products"))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Ten games earning most revenue."""
    return reports.top_products(inputs.enriched_with_reviews(spark, root), by="revenue")


def category_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category with share of transactions."""
    return reports.category_report(inputs.enriched_sales_only(spark, root))


def platform_stock(spark: SparkSession, root: str) -> DataFrame:
    """Units in stock per platform from the current inventory."""
    return inventory.platform_stock(inputs.current_inventory(spark, root))


def platform_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales per platform with market share and current stock."""
    return reports.platform_report(inputs.enriched_sales_only(spark, root),
                                   platform_stock(spark, root))


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales trend."""
    return reports.monthly_report(inputs.enriched_sales_only(spark, root))


def quarterly_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly sales trend."""
    return reports.quarterly_report(inputs.enriched_sales_only(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Ten customers who spent most."""
    return reports.top_customers(inputs.enriched_with_customers(spark, root))


def payment_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Payment method use within each membership tier."""
    return reports.payment_by_tier(inputs.enriched_with_customers(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of all sales."""
    return reports.executive_summary(inputs.enriched_sales_only(spark, root))


def monthly_highlights(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report with month name, top game, category and platform."""
    return reports.monthly_highlights(inputs.enriched_sales_only(spark, root))


def tag_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales by catalogue tag."""
    return breakdowns.tag_report(inputs.enriched_sales_only(spark, root))


def district_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales by customer district and tier."""
    return breakdowns.district_report(inputs.enriched_with_customers(spark, root))


def seller_report(spark: SparkSession, root: str) -> DataFrame:
    """Performance of each shop clerk."""
    return breakdowns.seller_report(inputs.sales_clean(spark, root))


def developer_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales by game developer."""
    return breakdowns.developer_report(inputs.enriched_sales_only(spark, root))


def category_platform_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units by category and platform, with subtotals and a total."""
    return breakdowns.category_platform_matrix(inputs.enriched_sales_only(spark, root))


def top_games_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling games of each category."""
    return breakdowns.top_games_per_category(inputs.enriched_sales_only(spark, root), 3)


def top_reviews_per_game(spark: SparkSession, root: str) -> DataFrame:
    """The three most helpful reviews of each game."""
    return breakdowns.top_reviews_per_game(inputs.reviews(spark, root), 3)


def review_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies across review comments."""
    return text_search.review_term_counts(inputs.reviews(spark, root))


def title_search(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue titles matching the terms leyenda, FARO and Nébula."""
    return text_search.search_titles(inputs.games(spark, root), ["leyenda", "FARO", "Nébula"])


def co_purchased_games(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of games bought by at least two common customers."""
    return basket.co_purchased_games(inputs.sales_clean(spark, root))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue growth and year-to-date revenue."""
    monthly = (inputs.enriched_sales_only(spark, root).groupBy("year", "month")
               .agg(F.sum("total").alias("_revenue")))
    return customers.monthly_growth(monthly)


def product_documents(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue documents with nested sales and review metrics."""
    return documents.product_documents(inputs.games(spark, root), inputs.sales_clean(spark, root),
                                       review_ops.review_stats(inputs.reviews(spark, root)))


def sales_documents(spark: SparkSession, root: str) -> DataFrame:
    """Published sale documents."""
    return documents.sales_documents(inputs.enriched(spark, root))


def weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per day of the week."""
    return breakdowns.weekday_sales(inputs.sales_clean(spark, root))


def platform_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Platform share of each month's transactions."""
    return breakdowns.platform_monthly_trend(inputs.enriched_sales_only(spark, root))


def profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Gross profit per game and platform, with the number of sales below cost."""
    return profit.profit_report(inputs.sales_clean(spark, root), inputs.supply_terms(spark, root))
