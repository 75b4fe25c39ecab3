"""Catalogue operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_BY_PLATFORM_COLUMNS = ["product_id", "platform", "title", "category", "base_price",
                               "developer", "release_year", "age_rating", "tags"]


def catalog_by_platform(games: DataFrame) -> DataFrame:
    """One catalogue row per game and listed platform.

    A null or empty platform list gives no row; the catalogue is not
    deduplicated, so repeats stay repeated.
    """
    return games.select("*", F.explode("platforms").alias("_platform")).select(
        "product_id", F.col("_platform").alias("platform"), "title", "category", "base_price",
        "developer", "release_year", "age_rating", "tags")
