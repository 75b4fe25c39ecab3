"""Stored Parquet tables addressed by name under a root folder."""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register DataFrames as session temp views, so reports can use SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
