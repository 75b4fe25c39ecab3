"""The wide sales table: each clean sale with its customer, game and reviews."""

from pyspark.sql import DataFrame

from ludostat.operators.catalog import catalog_by_platform
from ludostat.operators.cleaning import SALE_COLUMNS, clean_customers, clean_sales
from ludostat.operators.reviews import review_stats

ENRICHED_COLUMNS = SALE_COLUMNS + [
    "name", "age", "gender", "district", "tier",
    "title", "category", "developer", "release_year", "tags",
    "avg_score", "review_count", "helpful_votes"]


CUSTOMER_FIELDS = ["name", "age", "gender", "district", "tier"]
REVIEW_FIELDS = ["avg_score", "review_count", "helpful_votes"]


def enrich_clean_sales(sales: DataFrame, customers: DataFrame | None, catalog: DataFrame,
                       stats: DataFrame | None) -> DataFrame:
    """Left-join clean sales to clean customers, per-platform catalogue and review stats.

    All joins are left outer equi-joins, so no sale is lost and null keys
    never match; a sale matching k catalogue rows appears k times.  No join
    strategy is forced: adaptive execution broadcasts a side only when its
    measured size is under the broadcast threshold and otherwise sort-merge
    joins, splitting skewed partitions of a hot game or customer.

    Customers and review statistics have one row per key, so their joins
    never change the rows; passing ``None`` for either leaves that join (and
    its columns) out, for callers that do not read them.
    """
    joined = sales
    columns = list(SALE_COLUMNS)
    if customers is not None:
        joined = joined.join(customers.select("customer_id", *CUSTOMER_FIELDS), "customer_id",
                             "left")
        columns += CUSTOMER_FIELDS
    cat = catalog.select("product_id", "platform", "title", "category", "developer",
                         "release_year", "tags")
    joined = joined.join(cat, ["product_id", "platform"], "left")
    columns += ["title", "category", "developer", "release_year", "tags"]
    if stats is not None:
        joined = joined.join(stats.select("product_id", *REVIEW_FIELDS), "product_id", "left")
        columns += REVIEW_FIELDS
    return joined.select(*columns)


def enrich_sales(sales: DataFrame, customers: DataFrame, games: DataFrame,
                 reviews: DataFrame) -> DataFrame:
    """Raw sales, customers, games and reviews to the wide sales table."""
    return enrich_clean_sales(clean_sales(sales), clean_customers(customers),
                              catalog_by_platform(games), review_stats(reviews))
