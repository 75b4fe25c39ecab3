"""Keep one row per key, deterministically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"


def ranked_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Add ``_rank``: each row's position among the rows of its key under ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(RANK, F.row_number().over(w))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order_by``.

    ``row_number() = 1`` over a window partitioned by the keys: one shuffle on
    the keys, and Spark adds a partial group limit before it, so repeated keys
    are thinned map-side.  With a total order the survivor does not depend on
    partitioning.
    """
    return ranked_per_key(df, keys, order_by).filter(F.col(RANK) == 1).drop(RANK)


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]
