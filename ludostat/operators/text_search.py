"""Keyword search on titles and word counts over review comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.functions.text import fold_accents
from ludostat.operators.breakdowns import distinct_reviews

_WORD = r"[\p{L}\p{Nd}]+"
_LETTERS = r"\p{L}+"


def search_titles(games: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Games whose title holds any term as a whole word, ignoring case and accents.

    ``score`` is the number of distinct folded terms matched; best first.
    """
    folded_terms = F.array_distinct(F.array(*[fold_accents(F.lit(t)) for t in terms]))
    words = F.regexp_extract_all(fold_accents(F.col("title")), F.lit(_WORD), 0)
    scored = games.filter(F.col("title").isNotNull()).select(
        "product_id", "title", F.size(F.array_intersect(F.array_distinct(words), folded_terms))
        .cast("int").alias("score"))
    return (scored.filter(F.col("score") > 0)
            .orderBy(F.col("score").desc(), F.col("product_id").asc_nulls_last()))


def review_term_counts(reviews: DataFrame, min_length: int = 3) -> DataFrame:
    """Occurrences of each lower-cased word of review comments, and reviews using it.

    Words are maximal runs of Unicode letters; shorter words are ignored.
    Counts are first taken per (review, word), so each review contributes one
    row per distinct word to the shuffle.
    """
    words = (distinct_reviews(reviews)
             .select("review_id", F.explode(F.regexp_extract_all(
                 F.lower(F.col("comment")), F.lit(_LETTERS), 0)).alias("term"))
             .filter(F.length("term") >= min_length))
    per_review = words.groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("_n"))
    return per_review.groupBy("term").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("reviews"))
