"""Approximate aggregates: sketches whose state stays small whatever the data size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_monthly_customers(clean: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Distinct customers per month from theta sketches.

    A sketch keeps at most ``2**lg_nominal_entries`` hashes, so it is exact up
    to that many customers and within about 1/sqrt(k) relative error above;
    sketches merge map-side, so the shuffle moves one sketch per month and task.
    """
    return (clean.filter(F.col("year").isNotNull() & F.col("month").isNotNull()
                         & F.col("customer_id").isNotNull())
            .groupBy("year", "month")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_nominal_entries))
                 .alias("customers_est")))


def approx_ticket_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of the line total per platform.

    ``percentile_approx`` returns values of the data with rank error at most
    N / ``accuracy``.
    """
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    agg = (clean.filter(F.col("total").isNotNull()).groupBy("platform")
           .agg(F.count(F.lit(1)).alias("n_sales"), q.alias("_q")))
    return agg.select("platform", "n_sales",
                      *[F.get("_q", i).cast("double").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitters(clean: DataFrame, key: str = "product_id", share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counting per key with map-side partial aggregation costs one entry per
    distinct game per task, so it is cheaper than a sketch and exact; N is a
    scalar subquery.
    """
    rows = clean.filter(F.col(key).isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("sales_est"))
    return counts.filter(F.col("sales_est") >= total * share)
