"""The shop's stored source tables, read by name, and the shared derived tables."""

from pyspark.sql import DataFrame, SparkSession

from ludostat.operators.catalog import catalog_by_platform
from ludostat.operators.cleaning import clean_customers, clean_sales
from ludostat.operators.enrich import enrich_clean_sales
from ludostat.operators.inventory import inventory_current
from ludostat.operators.reviews import review_stats
from ludostat.sources.inventory_xml import flatten_inventory_entries
from ludostat.sources.shop_log import parse_shop_log
from ludostat.sources.tables import read_table


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def shoppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shoppers")


def games(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "games")


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def shop_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_log")


def stock_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_files")


def supply_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "supply_terms")


def sales_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_sales(purchases(spark, root))


def customers_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_customers(shoppers(spark, root))


def events(spark: SparkSession, root: str) -> DataFrame:
    return parse_shop_log(shop_log(spark, root))


def inventory_entries(spark: SparkSession, root: str) -> DataFrame:
    return flatten_inventory_entries(stock_files(spark, root))


def current_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory_current(inventory_entries(spark, root))


def enriched(spark: SparkSession, root: str, customers: bool = True,
             reviews_stats: bool = True) -> DataFrame:
    """The wide sales table; ``customers=False`` or ``reviews_stats=False`` leave out
    a dimension whose columns the caller does not read (its join never changes rows)."""
    return enrich_clean_sales(
        sales_clean(spark, root), customers_clean(spark, root) if customers else None,
        catalog_by_platform(games(spark, root)),
        review_stats(reviews(spark, root)) if reviews_stats else None)


def enriched_sales_only(spark: SparkSession, root: str) -> DataFrame:
    """The wide table's sale and catalogue columns, for reports that read no more."""
    return enriched(spark, root, customers=False, reviews_stats=False)


def enriched_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """The wide table without review statistics."""
    return enriched(spark, root, reviews_stats=False)


def enriched_with_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The wide table without customer columns."""
    return enriched(spark, root, customers=False)
