"""The nightly run: bring all outputs up to date with the files delivered since the last run.

Every delivery has a name and is applied once.  Sales and customers are merged
into stored tables of their own; catalogue, reviews, inventory files and log counts are kept
by delivery.  From these a run finds the months in which a stored sale, its customer,
its game or the game's reviews changed, and rewrites only those months of the wide table and of
the published sales.  Reports are computed from the wide table.

A run notes the months before it changes anything, and the deliveries after
everything is written.  After a stop, the next run applies the same deliveries
again, which changes nothing twice, and rewrites the months of both.
"""

import os
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludostat import schemas
from ludostat.operators.catalog import catalog_by_platform
from ludostat.operators.cleaning import (CUSTOMER_ORDER, SALE_COLUMNS, SALE_ORDER, clean_customers,
                                         valid_price, with_sale_fields)
from ludostat.operators.dedupe import ascending_nulls_last
from ludostat.operators.documents import sales_documents
from ludostat.operators.enrich import enrich_clean_sales
from ludostat.operators.inventory import inventory_current
from ludostat.operators.logs import log_purchases
from ludostat.operators.manifest import SOURCE_FORMATS, run_manifest
from ludostat.operators.reviews import review_stats
from ludostat.plans.etl import RawSources, read_enriched, table
from ludostat.plans.publish import REPORT_COLLECTIONS, publish_frames
from ludostat.plans.report_job import read_report, run_reports
from ludostat.session import discard_tables, materialize
from ludostat.sinks.documents import PACKED
from ludostat.sinks.merge import bucket_of, changed_rows, merge_rows, read_stored, rewrite_partitions
from ludostat.sinks.tables import write_csv, write_table
from ludostat.sources import files
from ludostat.sources.inventory_xml import flatten_inventory_entries
from ludostat.sources.shop_log import parse_shop_log

_READERS = {
    "purchases": ("sales_csv", lambda spark, path: files.read_sales_csv(spark, path, keep_bad=True)),
    "shoppers": ("customers_csv", files.read_customers_csv),
    "games": ("catalog_json", files.read_catalog_json),
    "reviews": ("reviews_json", files.read_reviews_json),
    "shop_log": ("log_text", lambda spark, path: files.read_log_text(spark, path, numbered=False)),
    "stock_files": ("inventory_xml", files.read_xml_files),
}
_DELIVERY = T.StructField("delivery", T.StringType())
_BUCKET = T.StructField("_bucket", T.IntegerType())
_REVIEWS = T.StructType([f for f in schemas.REVIEWS if f.name in (
    "review_id", "product_id", "score", "helpful_votes")])
_COUNTS = T.StructType([T.StructField("file", T.StringType()), T.StructField("records", T.LongType())])
_RUN = T.StructField("run", T.IntegerType())
_MONTHS = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()), _RUN])
_APPLIED = T.StructType([_DELIVERY, _RUN])
_BUCKETS = 64


def _by_delivery(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, _DELIVERY])


def _read(spark: SparkSession, waiting: dict[str, RawSources]) -> dict[str, DataFrame]:
    """What the deliveries hold of each source, with the name of the delivery."""
    found = {}
    for name, (place, read) in _READERS.items():
        parts = [read(spark, getattr(source, place)).withColumn("delivery", F.lit(delivery))
                 for delivery, source in sorted(waiting.items()) if getattr(source, place)]
        if parts:
            found[name] = reduce(DataFrame.unionByName, parts)
    return found


class _Store:
    """The tables that runs keep for the next ones, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_stored(self.spark, table(self.root, name), schema)

    def keep(self, name: str, rows: DataFrame) -> None:
        """Store rows under their delivery, in place of what an unfinished run left there."""
        rewrite_partitions(rows, table(self.root, name), ["delivery"])

    def sales(self) -> DataFrame:
        return self.read("sales", T.StructType([*schemas.CLEAN_SALES.fields, _BUCKET]))

    def customers(self) -> DataFrame:
        return self.read("customers", T.StructType([*schemas.CUSTOMERS.fields, _BUCKET]))

    def games(self) -> DataFrame:
        return self.read("games", _by_delivery(schemas.CATALOG))

    def review_stats(self) -> DataFrame:
        return review_stats(self.read("reviews", _by_delivery(_REVIEWS)))


def _note_months(store: _Store, run: int, sales: DataFrame | None, customers: DataFrame | None,
                 products: list[DataFrame]) -> None:
    """Write down the months of all sales that the new rows change, stored and new ones."""
    stored, months = store.sales(), []
    if sales is not None:
        changed = materialize(changed_rows(sales, stored, ["sale_id"], ascending_nulls_last(SALE_ORDER)), "changed-sales")
        months += [changed, stored.join(changed.select("sale_id"), "sale_id", "left_semi")]
    if customers is not None:
        changed = changed_rows(customers, store.customers(), ["customer_id"], ascending_nulls_last(CUSTOMER_ORDER))
        months.append(stored.join(changed.select("customer_id"), "customer_id", "left_semi"))
    months += [stored.join(p.select("product_id").distinct(), "product_id", "left_semi") for p in products]
    if months:
        found = reduce(DataFrame.union, [m.select("year", "month").distinct() for m in months]).distinct()
        found.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(table(store.root, "months"))


def _apply(store: _Store, raw: dict[str, DataFrame], run: int) -> None:
    """Merge the deliveries into the stored tables."""
    counts = []
    if "purchases" in raw:
        good, bad = files.split_bad_records(raw["purchases"])
        counts.append(("purchases", good.select("delivery").union(bad.select("delivery"))))
        store.keep("rejected_sales", bad)
        raw["purchases"] = with_sale_fields(valid_price(good)).withColumn("_bucket", bucket_of("sale_id", _BUCKETS))
    if "shoppers" in raw:
        counts.append(("shoppers", raw["shoppers"]))
        raw["shoppers"] = clean_customers(raw["shoppers"]).withColumn("_bucket", bucket_of("customer_id", _BUCKETS))
    _note_months(store, run, raw.get("purchases"), raw.get("shoppers"),
                 [raw[name] for name in ("games", "reviews") if name in raw])

    for name, target, key, order in [("purchases", "sales", "sale_id", SALE_ORDER),
                                     ("shoppers", "customers", "customer_id", CUSTOMER_ORDER)]:
        if name in raw:
            merge_rows(raw[name], table(store.root, target), [key], ascending_nulls_last(order), "_bucket")
    if "stock_files" in raw:
        counts.append(("stock_files", flatten_inventory_entries(raw["stock_files"]).join(
            raw["stock_files"].select("file_name", "delivery").distinct(), "file_name")))
        store.keep("stock_files", raw["stock_files"])
    if "shop_log" in raw:
        by_delivery = [(r.delivery, raw["shop_log"].filter(F.col("delivery") == r.delivery))
                       for r in raw["shop_log"].select("delivery").distinct().collect()]
        for delivery, lines in by_delivery:
            store.keep("log_purchases", log_purchases(parse_shop_log(lines)).withColumn("delivery", F.lit(delivery)))
    if "reviews" in raw:
        store.keep("reviews", raw["reviews"].select(*_REVIEWS.fieldNames(), "delivery"))
    if "games" in raw:
        store.keep("games", raw["games"])
    counts += [(name, raw[name]) for name in ("games", "reviews", "shop_log") if name in raw]
    store.keep("counts", reduce(DataFrame.unionByName, [
        rows.groupBy("delivery").agg(F.count("*").alias("records")).select(F.lit(name).alias("file"), "records", "delivery")
        for name, rows in counts]).coalesce(1))


def _in_months(months: set[tuple]) -> Column:
    return reduce(Column.__or__, [F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m))
                                  for y, m in sorted(months, key=str)], F.lit(False))


def _write_sales(store: _Store, run: int, etl_root: str, collections_root: str) -> None:
    """Rewrite the noted months of the wide table and of the published sales.

    Where a month has lost all of its sales, everything is written anew, as
    Spark replaces partitions but doesn't remove single ones.
    """
    pairs = lambda rows: {(r.year, r.month) for r in rows.select("year", "month").distinct().collect()}
    noted, there = pairs(store.read("months", _MONTHS).filter(F.col("run") == run)), pairs(store.sales())
    whole = bool(noted - there) or not there
    sales = store.sales().select(*SALE_COLUMNS)
    wide = enrich_clean_sales(sales if whole else sales.filter(_in_months(noted)), store.customers(),
                              catalog_by_platform(store.games()), store.review_stats())
    if noted or whole:
        wide = materialize(wide, "changed-months").repartitionByRange("year", "month", "sale_id")
        rewrite_partitions(wide, table(etl_root, "enriched_sales"), ["year", "month"], whole=whole)
        docs = sales_documents(wide).withColumns({"_year": F.col("year"), "_month": F.col("month")})
        rewrite_partitions(docs, os.path.join(collections_root, "ventas_procesadas"), ["_year", "_month"], "json", whole,
                           ignoreNullFields="false", encoding="UTF-8", **PACKED)


def incremental_refresh(spark: SparkSession, deliveries: dict[str, RawSources], out_root: str, run_at: datetime,
                        run_name: str = "ludostat", version: str = "1.0") -> DataFrame:
    """Apply all ``deliveries`` that earlier runs have not applied; return the wide sales table.

    Afterwards the wide table, reports, collections and manifest equal those of
    :func:`ludostat.plans.refresh.full_refresh` over all deliveries so far, however
    rows were split and in whatever order they came.  ``out_root`` belongs to this
    job alone, one run at a time.
    """
    store = _Store(spark, os.path.join(out_root, "store"))
    etl_root, reports_root, collections_root = (os.path.join(out_root, d) for d in ("etl", "reports", "collections"))
    applied = {r.delivery: r.run for r in store.read("deliveries", _APPLIED).collect()}
    waiting = {name: source for name, source in deliveries.items() if name not in applied}
    if waiting:
        run = max(applied.values(), default=-1) + 1
        with discard_tables(spark):
            _apply(store, _read(spark, waiting), run)
            _write_sales(store, run, etl_root, collections_root)
        stock = flatten_inventory_entries(store.read("stock_files", _by_delivery(schemas.STOCK_FILES)))
        write_table(inventory_current(stock), table(etl_root, "inventory_current"))
        write_table(store.review_stats(), table(etl_root, "review_stats"))
        write_csv(store.read("log_purchases", _by_delivery(schemas.LOG_PURCHASES)).groupBy("customer_id").agg(
            F.sum("purchases").alias("purchases")), table(etl_root, "log_purchases"))
        run_reports(spark, etl_root, reports_root).collect()
        totals = {r.file: r.n for r in store.read("counts", _by_delivery(_COUNTS)).groupBy("file").agg(
            F.sum("records").alias("n")).collect()}
        counts = spark.createDataFrame([(f, kind, totals.get(f, 0)) for f, kind in SOURCE_FORMATS.items()],
                                       "file string, format string, records long")
        publish_frames(spark, None, {r: read_report(spark, reports_root, r) for r in REPORT_COLLECTIONS.values()},
                       run_manifest(counts, run_name, version, run_at), collections_root)
        spark.createDataFrame([(name, run) for name in waiting], _APPLIED).coalesce(1).write.mode(
            "append").parquet(table(store.root, "deliveries"))
    return read_enriched(spark, etl_root)
