"""What the shop earns on each game after paying its supplier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.functions.numeric import ratio_round

_ENTRY = ["product_id", "platform"]


def unit_costs(terms: DataFrame) -> DataFrame:
    """``unit_cost`` per game and platform from the supplier who delivers soonest, then cheapest."""
    offer = F.struct("lead_time_days", F.col("unit_cost").isNull().alias("unpriced"), "unit_cost")
    return (terms.filter("lead_time_days >= 0").groupBy(*_ENTRY)
            .agg(F.min(offer)["unit_cost"].alias("unit_cost")))


def profit_report(clean: DataFrame, terms: DataFrame) -> DataFrame:
    """Gross profit per game and platform, and the sales made below cost.

    Sales without game, platform or quantity are left out.  Without a known
    unit cost, all figures that need one are null.  Sales are summed per price
    before they meet the costs, so a best-seller joins as a few rows.
    """
    sold = (clean.filter(F.col("product_id").isNotNull() & F.col("platform").isNotNull() & F.col("quantity").isNotNull())
            .groupBy(*_ENTRY, "price").agg(
                F.count("*").alias("sales"), F.sum("quantity").alias("units"), F.sum("total").alias("revenue")))
    per = sold.join(unit_costs(terms), _ENTRY, "left").groupBy(*_ENTRY).agg(
        F.sum("units").alias("units"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.first("unit_cost").alias("unit_cost"),
        F.sum(F.when(F.col("price") < F.col("unit_cost"), F.col("sales")).when(F.col("unit_cost").isNotNull(), 0))
        .alias("loss_sales"))
    cost = (F.col("units").cast("decimal(19,0)") * F.col("unit_cost")).cast("decimal(28,2)")
    return (per.withColumn("cost", cost)
            .withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(28,2)"))
            .select(*_ENTRY, "units", "revenue", "unit_cost", "cost", "profit",
                    ratio_round(F.col("profit") * 100, F.col("revenue"), 1, 2).alias("margin_pct"), "loss_sales"))
