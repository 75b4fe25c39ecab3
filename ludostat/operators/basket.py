"""Games bought together by the same customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.session import materialize


def co_purchased_games(clean: DataFrame, min_customers: int = 2, chunk_size: int = 256,
                       pairs_per_task: int = 1_000_000) -> DataFrame:
    """Unordered pairs of games and the number of customers who bought both.

    Each basket is the distinct games of one customer.  Pairs are counted by
    joining the basket with itself, but a basket is first cut into chunks of
    at most ``chunk_size`` games, and the self-join runs per (customer, chunk,
    chunk) key: one task handles at most ``chunk_size**2`` pairs however big a
    basket is (a kiosk account that buys everything is spread over many
    tasks).  Pair counts are combined map-side before the final shuffle, for
    which a task holds its different pairs in memory; so if there are more than
    ``pairs_per_task``, they are counted in as many tasks as that takes, and in no
    fewer than the session has shuffle partitions.
    """
    baskets = materialize(clean.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
                          .select("customer_id", "product_id").distinct(), "baskets")
    sizes = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_size"))
    n_pairs = sizes.agg(F.sum(F.col("_size") * (F.col("_size") - 1))).first()[0] or 0
    tasks = n_pairs // 2 // pairs_per_task + 1
    chunked = (baskets.join(sizes, "customer_id")
               .withColumn("_chunks", F.ceil(F.col("_size") / chunk_size).cast("int"))
               .withColumn("_chunk", F.pmod(F.xxhash64("product_id"), F.col("_chunks"))
                           .cast("int")))
    left = chunked.select(
        "customer_id", F.col("product_id").alias("_a"), F.col("_chunk").alias("_ci"),
        F.explode(F.sequence(F.col("_chunk"), F.col("_chunks") - 1)).alias("_cj"))
    right = chunked.select(
        "customer_id", F.col("product_id").alias("_b"), F.col("_chunk").alias("_cj"),
        F.explode(F.sequence(F.lit(0), F.col("_chunk"))).alias("_ci"))
    keys = ["customer_id", "_ci", "_cj"]
    if tasks > 1:
        tasks = max(tasks, int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        left, right = left.repartition(tasks, *keys), right.repartition(tasks, *keys)
    pairs = (left.join(right, keys)
             .filter((F.col("_ci") < F.col("_cj")) | (F.col("_a") < F.col("_b"))))
    counted = pairs.groupBy(F.least("_a", "_b").alias("game_a"),
                            F.greatest("_a", "_b").alias("game_b")).agg(
        F.count(F.lit(1)).alias("customers"))
    return counted.filter(F.col("customers") >= min_customers)
