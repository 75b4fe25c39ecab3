"""Review statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.functions.numeric import exact_mean


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per game: exact mean score (2 places), review count and helpful votes.

    Every row counts, including repeats and unverified reviews.  The
    aggregation is partial per task, so a game drawing a large share of all
    reviews costs one row per task in the shuffle.
    """
    return reviews.groupBy("product_id").agg(
        exact_mean(F.col("score")).alias("avg_score"),
        F.count("review_id").alias("review_count"),
        F.sum("helpful_votes").alias("helpful_votes"))
