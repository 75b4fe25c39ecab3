"""Load the shop's own export files into the tables that the jobs read."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat import schemas
from ludostat.sinks.tables import write_table
from ludostat.sources import files
from ludostat.sources.tables import read_table, table_path


def column_profile(table: DataFrame, source: str) -> DataFrame:
    """For each column its name in the shop's files, and its rows, filled and different values.

    Values are counted per task before they are shuffled, so a frequent value costs little.
    """
    names = schemas.SHOP_NAMES[source]
    value = lambda c: F.when(F.col(c).isNotNull(), F.to_json(F.struct(F.col(c).alias("v"))))
    cells = table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.lit(shop).alias("shop_field"), value(c).alias("value"))
        for c, shop in names.items()])).alias("c")).select("c.*")
    counted = cells.groupBy("field", "shop_field", "value").agg(F.count("*").alias("n"))
    return counted.groupBy("field", "shop_field").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
        .alias("filled"), F.count("value").alias("distinct_values")).select(F.lit(source).alias("source"), "*")


def import_shop_exports(spark: SparkSession, sales_csv: str, customers_csv: str, catalog_json: str,
                        reviews_json: str, out_root: str) -> DataFrame:
    """Write ``purchases``, ``shoppers``, ``games`` and ``reviews`` under ``out_root``; profile them.

    Fields are found by name, the shop's or the tables' own, in whatever order a file has them.
    """
    loaded = {"purchases": files.read_sales_csv(spark, sales_csv),
              "shoppers": files.read_customers_csv(spark, customers_csv),
              "games": files.read_catalog_json(spark, catalog_json),
              "reviews": files.read_reviews_json(spark, reviews_json)}
    for name, table in loaded.items():
        write_table(table, table_path(out_root, name))
    return reduce(DataFrame.unionByName, [column_profile(read_table(spark, out_root, n), n) for n in loaded])
