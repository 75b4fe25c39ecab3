"""Customer analytics: RFM scores, cohorts, 360 profiles and identity groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.functions.numeric import exact_mean, money_double, pct, ratio_round
from ludostat.operators.ranking import strictly_less_lookup


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, scored 1 to 5.

    A score is ``1 + floor(5 * k / N)`` where k counts customers with a
    strictly worse value, so equal values always get equal scores.  ``D``
    (latest sale date) and ``N`` (customers) are scalar subqueries.
    """
    dated = clean.filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    last_day = dated.agg(F.max("sale_date")).scalar()
    per = dated.groupBy("customer_id").agg(
        F.max("sale_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total").alias("_monetary"))
    per = per.withColumn("recency_days", F.datediff(last_day, F.col("_last")))
    n_customers = per.agg(F.count(F.lit(1))).scalar()
    lookups = [("frequency", strictly_less_lookup(per, "frequency", "_f_below")),
               ("_monetary", strictly_less_lookup(per, "_monetary", "_m_below")),
               ("recency_days", strictly_less_lookup(per, "recency_days", "_r_above",
                                                     descending=True))]
    ranked = per
    for value, lookup in lookups:
        ranked = ranked.join(lookup, value, "left")
    ranked = ranked.fillna(0, ["_f_below", "_m_below", "_r_above"])

    def score(below: str):
        return (F.call_function("div", F.col(below) * 5, n_customers) + 1).cast("int")

    return ranked.select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
        money_double(F.col("_monetary")).alias("monetary"),
        score("_r_above").alias("r_score"), score("_f_below").alias("f_score"),
        score("_m_below").alias("m_score"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active k months later.

    Sales are first reduced to distinct (customer, month) pairs, so the
    cohort join and counts move one row per active customer-month.
    """
    months = (clean.filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
              .select("customer_id", F.trunc("sale_date", "month").alias("_month"))
              .distinct())
    first = months.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    active = months.join(first, "customer_id").withColumn(
        "month_offset", F.months_between("_month", "_cohort").cast("int"))
    counts = active.groupBy("_cohort", "month_offset").agg(
        F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort"), "month_offset", "cohort_size",
        "active", pct(F.col("active"), F.col("cohort_size")).alias("retention_pct"))


def customer_360(customers: DataFrame, clean: DataFrame, reviews: DataFrame,
                 activity: DataFrame) -> DataFrame:
    """One profile per clean customer: purchases, spend, reviews and web activity.

    ``activity`` has ``customer_id``, ``sessions`` and ``purchases`` from the
    web log.  Every side is aggregated to one row per customer id before the
    joins, which are all on customer id.
    """
    bought = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_spend"),
        F.min("sale_date").alias("first_purchase"), F.max("sale_date").alias("last_purchase"))
    per_review = reviews.groupBy("customer_id", "review_id").agg(F.max("score").alias("_s"))
    wrote = per_review.groupBy("customer_id").agg(
        F.count("review_id").alias("_reviews"), exact_mean(F.col("_s")).alias("avg_score_given"))
    out = (customers.select("customer_id", "name", "tier")
           .join(bought, "customer_id", "left")
           .join(wrote, "customer_id", "left")
           .join(activity, "customer_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "customer_id", "name", "tier",
        F.coalesce(F.col("_n"), zero).alias("n_purchases"),
        F.coalesce(money_double(F.col("_spend")), F.lit(0.0)).alias("spend"),
        "first_purchase", "last_purchase",
        F.coalesce(F.col("_reviews"), zero).alias("reviews"), "avg_score_given",
        F.coalesce(F.col("sessions"), zero).alias("log_sessions"),
        F.coalesce(F.col("purchases"), zero).alias("log_purchases"))


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month revenue change and year-to-date revenue.

    ``monthly`` has ``year``, ``month`` and exact ``_revenue``; the previous
    calendar month is found by an equi-join on its (year, month), so a gap
    gives null rather than the last month present.
    """
    m = monthly.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    prev = m.select(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, 1).otherwise(F.col("month") + 1).alias("month"),
        F.col("_revenue").alias("_prev"))
    ytd = F.sum("_revenue").over(Window.partitionBy("year").orderBy("month")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    out = m.join(prev, ["year", "month"], "left").withColumn("_ytd", ytd)
    return out.select(
        "year", "month", money_double(F.col("_revenue")).alias("revenue"),
        money_double(F.col("_prev")).alias("prev_revenue"),
        ratio_round((F.col("_revenue") - F.col("_prev")) * 100, F.col("_prev"), 1, 2)
        .alias("mom_pct"),
        money_double(F.col("_ytd")).alias("ytd_revenue"))
