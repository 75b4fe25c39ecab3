"""Web-shop carts that did not lead to a purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.operators.logs import SYSTEM_ACTOR


def abandoned_carts(events: DataFrame, clean: DataFrame) -> DataFrame:
    """Games that a customer put in the cart and has not bought on that day or later.

    One row per customer and game with the latest time, the platform and price
    stated then, and how many different times it was carted.  Both sides are reduced
    to a row per pair before they meet, so an account that writes much of the
    log costs no more than its games.
    """
    pair = ["customer_id", "product_id"]
    added = events.filter((F.col("action") == "ADD_CART") & F.col("ts").isNotNull() & F.col("subject").isNotNull()
                          & F.col("actor").isNotNull() & (F.col("actor") != SYSTEM_ACTOR))
    times = added.groupBy(F.col("actor").alias("customer_id"), F.col("subject").alias("product_id"), "ts").agg(
        F.max(F.struct("line_no", F.col("attrs")["plataforma"].alias("platform"),
                       F.col("attrs")["precio"].alias("price"))).alias("stated"))
    carts = times.groupBy(*pair).agg(F.max(F.struct("ts", "stated")).alias("last"), F.count("*").alias("times_carted"))
    bought = clean.filter(F.col("sale_date").isNotNull()).groupBy(*pair).agg(F.max("sale_date").alias("bought_on"))
    kept = carts.join(bought, pair, "left").filter(
        F.col("bought_on").isNull() | (F.col("bought_on") < F.to_date("last.ts")))
    return kept.select(*pair, F.col("last.ts").alias("carted_at"), F.col("last.stated.platform").alias("platform"),
                       F.col("last.stated.price").try_cast("decimal(12,2)").alias("price"), "times_carted")
