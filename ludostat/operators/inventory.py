"""Inventory: current stock, stock history, stock per platform and restock alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.functions.numeric import ratio_round
from ludostat.operators.dedupe import first_per_key
from ludostat.sinks.merge import bucket_of, merge_rows, read_stored

CURRENT_COLUMNS = ["product_id", "platform", "title", "stock", "threshold", "price",
                   "updated_on"]

# Among statements of one entry: latest date, then greatest file name, then
# last in document order.
def _latest_first():
    return [F.col("updated_on").desc_nulls_last(), F.col("file_name").desc(),
            F.col("game_pos").desc(), F.col("platform_pos").desc()]


def _keyed(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("product_id").isNotNull() & F.col("platform").isNotNull())


def inventory_current(entries: DataFrame) -> DataFrame:
    """One row per (product_id, platform): the latest statement wins.

    ``entries`` are flattened inventory entries with their document order
    (:func:`ludostat.sources.inventory_xml.flatten_inventory_entries`).  A file
    sent twice restates the same values, so applying it again changes nothing.
    """
    return first_per_key(_keyed(entries), ["product_id", "platform"], _latest_first()).select(
        *CURRENT_COLUMNS)


_VERSION = ["product_id", "platform", "updated_on"]
HISTORY_COLUMNS = ["product_id", "platform", "valid_from", "valid_to", "title", "stock", "threshold",
                   "price", "is_current"]


def _with_periods(versions: DataFrame) -> DataFrame:
    """Each version with the date of the next one; the latest is current."""
    nxt = F.lead("updated_on").over(Window.partitionBy("product_id", "platform").orderBy("updated_on"))
    return (versions.withColumn("valid_from", F.col("updated_on")).withColumn("valid_to", nxt)
            .withColumn("is_current", F.col("valid_to").isNull()))


def inventory_history(entries: DataFrame) -> DataFrame:
    """Every stock statement per entry and date, with the period it was valid.

    One version per (product_id, platform, updated_on), chosen by the same rule
    as :func:`inventory_current`; ``valid_to`` is the next statement's date.
    """
    dated = _keyed(entries).filter(F.col("updated_on").isNotNull())
    return _with_periods(first_per_key(dated, _VERSION, _latest_first())).select(*HISTORY_COLUMNS)


def merge_inventory_history(entries: DataFrame, path: str, buckets: int = 16) -> DataFrame:
    """Merge the entries of new inventory files into the history table at ``path``; return it.

    A file that comes late takes its place between earlier and later statements,
    whose periods follow.  A file sent again changes nothing.  The table is
    split by game, and only the parts in which something changes are rewritten.
    """
    dated = _keyed(entries).filter(F.col("updated_on").isNotNull()).withColumn(
        "_bucket", bucket_of("product_id", buckets))
    merge_rows(dated, path, _VERSION, _latest_first(), "_bucket", _with_periods)
    return read_stored(entries.sparkSession, path, _with_periods(dated).schema).select(*HISTORY_COLUMNS)


def stock_statements(entries: DataFrame) -> DataFrame:
    """One statement per (product_id, platform, updated_on) with known stock and threshold.

    Entries without stock or threshold are left out first; among the rest of
    one date the usual rule picks the statement.
    """
    known = _keyed(entries).filter(F.col("updated_on").isNotNull() & F.col("stock").isNotNull()
                                   & F.col("threshold").isNotNull())
    return first_per_key(known, ["product_id", "platform", "updated_on"], _latest_first()).select(
        "product_id", "platform", "updated_on", "stock", "threshold")


def platform_stock(current: DataFrame) -> DataFrame:
    """Total units in stock per platform; negative stock counts, nulls do not."""
    return current.groupBy("platform").agg(
        F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("stock"))


def low_stock(current: DataFrame) -> DataFrame:
    """Restock alerts: entries with stock at or below their threshold, lowest first."""
    return (current.filter(F.col("stock") <= F.col("threshold"))
            .select("product_id", "title", "platform", "stock", "threshold",
                    F.col("price").cast("double").alias("price"))
            .orderBy(F.col("stock").asc(), F.col("product_id").asc_nulls_last(),
                     F.col("platform").asc_nulls_last()))


def stock_coverage(current: DataFrame, clean: DataFrame, days: int = 90) -> DataFrame:
    """Days of sales the current stock covers, from the last ``days`` days' rate.

    The window ends at the latest sale date, a scalar subquery; sales are
    aggregated per (game, platform) before joining the inventory.
    """
    last_day = clean.agg(F.max("sale_date")).scalar()
    recent = (clean.filter(F.col("sale_date").between(F.date_sub(last_day, days - 1), last_day))
              .groupBy("product_id", "platform").agg(F.sum("quantity").alias("_u")))
    stocked = current.filter(F.col("stock").isNotNull())
    out = stocked.join(recent, ["product_id", "platform"], "left")
    units = F.coalesce(F.col("_u"), F.lit(0)).cast("long")
    return out.select(
        "product_id", "platform", "stock", "threshold", units.alias("units_90d"),
        F.when(units > 0, ratio_round(F.col("stock") * days, units, 1)).alias("days_cover"))
