"""Which customers will buy again soon: a model that never looks ahead of its day."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["recency", "buying_days", "tenure", "last_30", "last_90", "last_180", "pace"]


def features_as_of(days: DataFrame, as_of: date, horizon: int) -> DataFrame:
    """Per customer with a sale up to ``as_of``: habits until then, and ``bought`` in the ``horizon`` after.

    ``days`` has one row per customer and day with sales.
    """
    past, gone = F.col("day") <= as_of, F.datediff(F.lit(as_of), F.col("day"))
    recent = lambda n: F.log1p(F.count_if(past & (gone < n)).cast("double"))
    known = days.groupBy("customer_id").agg(
        F.log1p(F.min(F.when(past, gone)).cast("double")).alias("recency"),
        F.log1p(F.count_if(past).cast("double")).alias("buying_days"),
        F.log1p(F.max(F.when(past, gone)).cast("double")).alias("tenure"),
        recent(30).alias("last_30"), recent(90).alias("last_90"), recent(180).alias("last_180"),
        F.coalesce(F.max(~past & (gone >= -horizon)), F.lit(False)).alias("bought"))
    return known.filter(F.col("recency").isNotNull()).withColumn("pace", F.col("buying_days") - F.col("tenure"))


def _fit(taught: DataFrame) -> Column:
    """The chance of a purchase as an expression of the features."""
    total = taught.agg(F.count("*").alias("n"), F.count_if("bought").alias("bought")).first()
    if total.bought in (0, total.n):
        return F.lit((total.bought + 1) / (total.n + 2))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        taught.withColumn("label", F.col("bought").cast("double")))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        odds = odds + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-odds))


def repeat_purchase_model(clean: DataFrame, horizon: int = 90) -> DataFrame:
    """The chance that each customer buys within ``horizon`` days, for a test day and for today.

    Today is the latest sale's day, the test day ``horizon`` days before.  The model
    for a day learns from the customers of ``horizon`` days earlier and what they bought
    until that day, so later sales change no prediction.  ``bought`` is null for
    today, whose outcome is not known yet.  Without dated sales there are no rows.
    """
    days = (clean.filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
            .select("customer_id", F.col("sale_date").alias("day")).distinct())
    today = days.agg(F.max("day")).first()[0] or date(1970, 1, 1)
    scored = []
    for as_of in (today - timedelta(horizon), today):
        chance = _fit(features_as_of(days.filter(F.col("day") <= as_of), as_of - timedelta(horizon), horizon))
        bought = F.lit(None).cast("boolean") if as_of == today else F.col("bought")
        scored.append(features_as_of(days, as_of, horizon).select(
            "customer_id", F.lit(as_of).alias("as_of"), bought.alias("bought"), chance.alias("probability")))
    return scored[0].unionByName(scored[1])
