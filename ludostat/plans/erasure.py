"""Erase customers from the stored tables and from everything published from them."""

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.operators.erasure import CHANGED, erase_from_log, erase_reference
from ludostat.plans.refresh import refresh_from_tables
from ludostat.session import discard_tables, materialize
from ludostat.sinks.replace import finish_replacements, put_in_place, stage
from ludostat.sources.tables import read_table, table_path

_ERASE: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "purchases": erase_reference,
    "reviews": erase_reference,
    "shop_log": erase_from_log,
    "shoppers": lambda rows, ids: rows.join(ids, "customer_id", "left_anti").select(
        *rows.columns, F.lit(False).alias(CHANGED)),
}


def erase_customers(spark: SparkSession, root: str, ids: DataFrame, out_root: str, run_at: datetime,
                    run_name: str = "ludostat", version: str = "1.0") -> DataFrame:
    """Remove the customers in ``ids`` from the tables under ``root``; their sales and reviews stay.

    Then the wide sales table, reports and collections under ``out_root`` are built
    anew.  Returns each table's rows and how many were removed or changed.  After a
    stop, run it again with the same ids before anything else writes to the
    tables: it finishes what was under way.  Erasing again changes nothing.
    """
    journal = os.path.join(root, "_replacements")
    finish_replacements(spark, journal, CHANGED)
    counts = []
    with discard_tables(spark):
        ids = materialize(ids.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct(), "erased-ids")
        for name, erase in _ERASE.items():
            rows = read_table(spark, root, name)
            before, copy = rows.count(), stage(erase(rows, ids), name)
            after, changed = spark.read.parquet(copy).agg(F.count("*"), F.count_if(CHANGED)).first()
            put_in_place(spark, copy, table_path(root, name), journal, CHANGED)
            counts.append((name, after, before - after + changed))
    refresh_from_tables(spark, root, out_root, run_at, run_name, version)
    return spark.createDataFrame(counts, "source string, row_count long, erased long")
