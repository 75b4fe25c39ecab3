"""The report job: eight reports over the wide sales table and current inventory.

Each report is written as its own Parquet table under ``out_root``,
replacing the previous one; the job returns each report's written row
count, read back from the written tables.
"""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.operators import inventory, reports
from ludostat.plans.etl import read_enriched, read_inventory
from ludostat.sinks.tables import write_table

REPORTS = ["top_products", "category_report", "platform_report", "monthly_report",
           "top_customers", "payment_by_tier", "low_stock", "executive_summary"]


def build_reports(enriched: DataFrame, current: DataFrame) -> dict[str, DataFrame]:
    """The eight shop reports, lazily, by name."""
    return {
        "top_products": reports.top_products(enriched),
        "category_report": reports.category_report(enriched),
        "platform_report": reports.platform_report(enriched, inventory.platform_stock(current)),
        "monthly_report": reports.monthly_report(enriched),
        "top_customers": reports.top_customers(enriched),
        "payment_by_tier": reports.payment_by_tier(enriched),
        "low_stock": inventory.low_stock(current),
        "executive_summary": reports.executive_summary(enriched),
    }


def run_reports(spark: SparkSession, etl_root: str, out_root: str) -> DataFrame:
    """Write every report; returns ``(report, row_count)`` per written table."""
    built = build_reports(read_enriched(spark, etl_root), read_inventory(spark, etl_root))
    for name, df in built.items():
        # Small reports are written as one file; order is kept for sorted ones.
        write_table(df.coalesce(1), os.path.join(out_root, name))
    counts = [spark.read.parquet(os.path.join(out_root, name))
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report"), "row_count") for name in REPORTS]
    return reduce(DataFrame.unionByName, counts)


def read_report(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_root, name))
