"""Stock against sales: what each count should have found, and what to order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.operators.dedupe import first_per_key

_ENTRY = ["product_id", "platform"]


def stock_reconciliation(history: DataFrame, clean: DataFrame) -> DataFrame:
    """Each stock count against the previous one less the units sold since.

    ``difference`` is below 0 where units are missing and above 0 where units came in
    unrecorded; ``value`` is it times the count's price.  Sales are summed per
    day first, and running totals give the units between two counts, so no
    sale is joined to any count and a game costs its days, not its sales.
    """
    counts = history.filter(F.col("stock").isNotNull()).select(
        *_ENTRY, F.col("valid_from").alias("day"), F.lit(0).cast("long").alias("units"),
        F.struct("stock", "price").alias("count"))
    sold = (clean.filter(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull() & F.col("platform").isNotNull())
            .groupBy(*_ENTRY, F.col("sale_date").alias("day"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
            .withColumn("count", F.lit(None).cast(counts.schema["count"].dataType)))
    days = counts.unionByName(sold).groupBy(*_ENTRY, "day").agg(
        F.sum("units").alias("units"), F.max("count").alias("count"))
    in_order = Window.partitionBy(*_ENTRY).orderBy("day")
    counted = (days.withColumn("total", F.sum("units").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
               .filter(F.col("count").isNotNull())
               .withColumn("before", F.lag(F.struct("day", "count", "total")).over(in_order))
               .filter(F.col("before").isNotNull())
               .withColumn("units_sold", F.col("total") - F.col("before.total")))
    left = F.col("before.count.stock").cast("long") - F.col("units_sold")
    difference = F.col("count.stock").cast("long") - left
    return counted.select(
        *_ENTRY, F.col("day").alias("counted_on"), F.col("before.day").alias("previous_on"),
        F.col("before.count.stock").alias("previous_stock"), "units_sold", F.col("count.stock").alias("stock"),
        difference.alias("difference"),
        (difference.cast("decimal(19,0)") * F.col("count.price")).cast("decimal(28,2)").alias("value"))


def restock_recommendations(current: DataFrame, terms: DataFrame, forecast: DataFrame) -> DataFrame:
    """Units to order per inventory entry so that stock outlasts the delivery above its threshold.

    The supplier with the shortest valid delivery time is taken, then the cheaper unit, then
    the smaller ``term_id``.  Demand until delivery is the month's forecast times days / 30.
    All figures are exact.  Without stock or delivery time there is no order
    to state, and an order of 0 units costs nothing.
    """
    supplier = first_per_key(terms.filter("lead_time_days >= 0"), _ENTRY, [
        F.col("lead_time_days").asc(), F.col("unit_cost").asc_nulls_last(), F.col("term_id").asc()])
    expected = forecast.select(*_ENTRY, F.col("forecast_units").cast("decimal(12,2)").alias("forecast_units"))
    joined = (current.select(*_ENTRY, "stock", "threshold")
              .join(supplier, _ENTRY, "left").join(expected, _ENTRY, "left")
              .withColumn("forecast_units", F.coalesce("forecast_units", F.lit(0).cast("decimal(12,2)"))))
    hundredths = (F.col("forecast_units") * 100).cast("long") * F.col("lead_time_days")
    short = F.coalesce("threshold", F.lit(0)).cast("long") - F.col("stock") + F.call_function(
        "div", hundredths, F.lit(3000).cast("long")) + 1
    order = F.when(short.isNotNull(), F.greatest(short, F.lit(0).cast("long")))
    cost = (F.col("units_to_order").cast("decimal(19,0)") * F.col("unit_cost") + F.col("order_cost")).cast("decimal(28,2)")
    return joined.withColumn("units_to_order", order).select(
        *_ENTRY, "stock", "threshold", "supplier", "lead_time_days", "forecast_units", "units_to_order",
        F.when(F.col("units_to_order") == 0, F.lit(0).cast("decimal(28,2)")).otherwise(cost).alias("cost"))
