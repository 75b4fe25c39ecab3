"""Streaming jobs over arriving sales.

``run_sales_dedup`` turns a folder of arriving raw sales files into an
append-only table of clean sales, each sale id once.  The other jobs read
that table as a stream, keep small aggregated state (per day, per month
and customer, per game and day) and recompute their result from it after
every batch, so late sales update their own day or month.
"""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludostat import schemas
from ludostat.functions.numeric import money_double, ratio_round
from ludostat.operators.cleaning import SALE_COLUMNS, valid_price, with_sale_fields
from ludostat.operators.dedupe import first_per_key
from ludostat.session import folder_exists
from ludostat.sinks.documents import write_collection
from ludostat.streaming.common import ORDER, overwrite_table, read_stream, run_available, start


def _slice(out: str, batch_id: int) -> str:
    return os.path.join(out, f"slice-{batch_id:09d}")


def run_sales_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each new valid sale once to the table at ``out``; returns the table.

    First arrival wins: within a batch the earliest row in read order (files by
    name, rows in file order), and never a sale id that an earlier batch wrote.
    Each batch is a slice of its own.  A batch repeated after a restart leaves a
    finished slice as it is, so streams that follow this table see each sale once.  Files count by name only within a batch; leave
    ``max_files_per_trigger`` unset to take all waiting files together.
    """
    raw = read_stream(spark, source, schemas.SALES, max_files_per_trigger)
    cleaned = with_sale_fields(valid_price(raw), keep=(ORDER,))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if folder_exists(batch.sparkSession, os.path.join(_slice(out, batch_id), "_SUCCESS")):
            return
        new = first_per_key(batch, ["sale_id"], [F.col(ORDER)])
        if batch_id:
            written = batch.sparkSession.read.schema(schemas.CLEAN_SALES).parquet(
                *(_slice(out, i) for i in range(batch_id)))
            new = new.join(written.select("sale_id"), "sale_id", "left_anti")
        new.select(*SALE_COLUMNS).write.mode("overwrite").parquet(_slice(out, batch_id))

    run_available(start(cleaned, checkpoint, "append", foreach_batch=apply))
    return (spark.read.schema(schemas.CLEAN_SALES).option("recursiveFileLookup", True)
            .parquet(out).select(*SALE_COLUMNS))


def _sales_stream(spark: SparkSession, dedup_table: str) -> DataFrame:
    return (spark.readStream.schema(schemas.CLEAN_SALES).option("recursiveFileLookup", True)
            .parquet(dedup_table))


def run_live_daily_sales(spark: SparkSession, dedup_table: str, out: str, checkpoint: str
                         ) -> DataFrame:
    """Day totals kept up to date as sales arrive; late sales update their own day.

    No watermark, so no row is dropped as late; the state is one row per day.
    """
    days = (_sales_stream(spark, dedup_table).filter(F.col("sale_date").isNotNull())
            .groupBy(F.col("sale_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("quantity").alias("units"),
                 F.sum("total").alias("revenue_exact")))
    run_available(start(days, checkpoint, "complete", foreach_batch=overwrite_table(out)))
    return spark.read.parquet(out).select(
        "day", "n_sales", "units", money_double(F.col("revenue_exact")).alias("revenue"))


def run_streaming_monthly_report(spark: SparkSession, dedup_table: str, out: str,
                                 checkpoint: str, collections_root: str | None = None
                                 ) -> DataFrame:
    """The monthly report maintained over arriving sales, exact distinct customers.

    State is kept per (year, month, customer), which makes the distinct count
    exact (a stream cannot count distinct values directly); after each batch
    the months are recomputed from it and published to reportes_mensuales.
    """
    pairs = (_sales_stream(spark, dedup_table)
             .filter(F.col("year").isNotNull() & F.col("month").isNotNull())
             .groupBy("year", "month", "customer_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_units"),
                  F.sum("total").alias("_revenue"), F.count("total").alias("_n_total")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = _monthly_report(batch)
        report.write.mode("overwrite").parquet(out)
        if collections_root:
            write_collection(spark.read.parquet(out), collections_root, "reportes_mensuales")

    run_available(start(pairs, checkpoint, "complete", foreach_batch=publish))
    return spark.read.parquet(out)


def _monthly_report(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("year", "month").agg(
        F.sum("_n").alias("n_sales"), F.sum("_units").alias("units"),
        money_double(F.sum("_revenue")).alias("revenue"),
        ratio_round(F.sum("_revenue"), F.sum("_n_total"), 2).alias("avg_ticket"),
        F.count("customer_id").alias("customers"))


def daily_units(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Units per key and day, a null quantity counting 0."""
    return (stream.filter(F.col("sale_date").isNotNull())
            .groupBy(*keys, "sale_date")
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("units")))


def anomaly_days(daily: DataFrame, window_days: int = 28, min_units: int = 5,
                 sigmas: int = 3) -> DataFrame:
    """Days when a game sells above mean + ``sigmas`` std of the previous ``window_days``.

    Missing days count as 0 units.  The test is exact in integers:
    ``(w*u - S)^2 > sigmas^2 * (w*Q - S^2)`` with S and Q the window's sum and
    sum of squares.  Windows are per game over one row per selling day, so a
    hot game costs its number of days, not its number of sales.
    """
    w = window_days
    day_no = F.datediff(F.col("sale_date"), F.lit("1970-01-01"))
    by_game = Window.partitionBy("product_id")
    frame = by_game.orderBy("_day").rangeBetween(-w, -1)
    d = (daily.withColumn("_day", day_no)
         .withColumn("_first", F.min("_day").over(by_game))
         .withColumn("_s", F.coalesce(F.sum("units").over(frame), F.lit(0)))
         .withColumn("_q", F.coalesce(F.sum(F.col("units") * F.col("units")).over(frame),
                                      F.lit(0))))
    lead = F.col("units") * w - F.col("_s")
    spread = F.col("_q") * w - F.col("_s") * F.col("_s")
    hit = ((F.col("units") >= min_units) & (F.col("_day") >= F.col("_first") + w)
           & (lead > 0) & (lead * lead > spread * (sigmas * sigmas)))
    return d.filter(hit).select(
        "product_id", F.col("sale_date").alias("day"), "units",
        (F.col("_s") / w).alias("baseline_mean"),
        (F.sqrt(F.greatest(spread, F.lit(0)).cast("double")) / w).alias("baseline_std"))


def run_sales_anomaly_days(spark: SparkSession, dedup_table: str, out: str, checkpoint: str
                           ) -> DataFrame:
    """Anomalous game days over arriving sales; each anomaly appears once in ``out``."""
    daily = daily_units(_sales_stream(spark, dedup_table)
                        .filter(F.col("product_id").isNotNull()), ["product_id"])

    def detect(batch: DataFrame, batch_id: int) -> None:
        anomaly_days(batch).write.mode("overwrite").parquet(out)

    run_available(start(daily, checkpoint, "complete", foreach_batch=detect))
    return spark.read.parquet(out)


def restock_alerts(governed: DataFrame) -> DataFrame:
    """First day each inventory entry's projected stock falls to its threshold.

    ``governed`` has units per (entry, sale day) for the days the entry governs.
    """
    w = Window.partitionBy("product_id", "platform", "inventory_date").orderBy("sale_date")
    projected = governed.withColumn(
        "projected_stock",
        (F.col("stock") - F.sum("units").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .cast("long"))
    hits = projected.filter(F.col("projected_stock") <= F.col("threshold"))
    first = Window.partitionBy("product_id", "platform", "inventory_date").orderBy("sale_date")
    return (hits.withColumn("_r", F.row_number().over(first)).filter("_r = 1")
            .select("product_id", "platform", "inventory_date",
                    F.col("sale_date").alias("alert_date"), "projected_stock", "threshold"))


def run_restock_alerts(spark: SparkSession, dedup_table: str, entries: DataFrame, out: str,
                       checkpoint: str, collections_root: str | None = None) -> DataFrame:
    """Restock alerts as sales stream in: a stream-static join to inventory entries.

    ``entries`` has one stock statement per (product_id, platform, updated_on)
    with stock and threshold; each governs the days after its date and before
    the pair's next statement.  Units are aggregated per (entry, day) in the
    stream state; after each batch the alerts are recomputed and published.
    """
    nxt = F.lead("updated_on").over(Window.partitionBy("product_id", "platform")
                                    .orderBy("updated_on"))
    spans = entries.select("product_id", "platform", F.col("updated_on").alias("inventory_date"),
                           nxt.alias("_next"), "stock", "threshold")
    sales = _sales_stream(spark, dedup_table).filter(F.col("sale_date").isNotNull())
    joined = sales.join(spans, ["product_id", "platform"]).filter(
        (F.col("sale_date") > F.col("inventory_date"))
        & (F.col("_next").isNull() | (F.col("sale_date") < F.col("_next"))))
    governed = (joined.groupBy("product_id", "platform", "inventory_date", "stock", "threshold",
                               "sale_date")
                .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("units")))

    def alert(batch: DataFrame, batch_id: int) -> None:
        restock_alerts(batch).write.mode("overwrite").parquet(out)
        if collections_root:
            write_collection(spark.read.parquet(out), collections_root, "alertas_inventario")

    run_available(start(governed, checkpoint, "complete", foreach_batch=alert))
    return spark.read.parquet(out)

