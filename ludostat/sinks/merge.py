"""Stored tables that are brought up to date in part: only partitions that change are rewritten."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludostat.operators.dedupe import first_per_key
from ludostat.session import discard_tables, folder_exists, materialize


def bucket_of(key: str, buckets: int) -> Column:
    """The part of a table that a key belongs to, spread evenly whatever the keys are."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; no rows if nothing has been written there yet."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def rewrite_partitions(rows: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet",
                       whole: bool = False, **options: str) -> None:
    """Replace those partitions of the table at ``path`` that ``rows`` has; others keep their files.

    With ``whole``, partitions that ``rows`` doesn't have go.
    """
    (rows.write.mode("overwrite").format(fmt).options(**options)
     .option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(*by).save(path))


def changed_rows(batch: DataFrame, stored: DataFrame, keys: Sequence[str], latest_first: Sequence[Column]
                 ) -> DataFrame:
    """The rows that a merge of ``batch`` adds to ``stored`` or puts in place of a row there."""
    old = stored.join(batch.select(*keys).distinct(), list(keys), "left_semi")
    both = batch.withColumn("_new", F.lit(True)).unionByName(old.withColumn("_new", F.lit(False)))
    return first_per_key(both, keys, [*latest_first, F.col("_new")]).filter("_new").drop("_new")


def merge_rows(batch: DataFrame, path: str, keys: Sequence[str], latest_first: Sequence[Column],
               by: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Merge ``batch`` into the table at ``path``, of which the first row per key stays.

    ``latest_first`` orders the rows of a key, stored ones included, so the
    result depends neither on how rows are split into batches nor on their order,
    and a batch merged again changes nothing.  The table is partitioned by the
    column ``by``, which follows from the keys.  Only partitions in which a row
    changes are rewritten.  ``finish`` adds columns that depend on the other rows of a partition.
    """
    spark = batch.sparkSession
    with discard_tables(spark):
        stored = read_stored(spark, path, finish(batch).schema).select(batch.columns)
        changed = materialize(changed_rows(batch, stored, keys, latest_first), "changed-rows")
        parts = [r[0] for r in changed.select(by).distinct().collect()]
        if parts:
            kept = stored.filter(F.col(by).isin(parts)).join(changed.select(*keys), list(keys), "left_anti")
            merged = finish(kept.unionByName(changed)).repartition(by)
            rewrite_partitions(merged, path, [by])
