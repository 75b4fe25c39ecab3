"""Reports over the wide sales table.

Each report is a filter, an aggregation with map-side partial aggregation,
and a sort.  Shares use a window over the already aggregated rows, whose
number is bounded by the grouping's domain (categories, platforms), never
by the number of sales.  Money is summed exactly as decimals; means and
percentages round half away from zero (:mod:`ludostat.functions.numeric`).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludostat.functions.numeric import exact_mean, money_double, pct, ratio_round

MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre"]


def _sales_measures() -> list[Column]:
    return [F.count("sale_id").alias("n_sales"),
            F.sum("quantity").alias("units"),
            F.sum("total").alias("_revenue")]


def with_share(df: DataFrame, measure: str, name: str, places: int = 1) -> DataFrame:
    """Add each row's percentage of ``measure`` over all rows of ``df``.

    Apply to aggregated rows only: the window has no partition key.
    """
    whole = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(name, pct(F.col(measure), whole, places))


def top_k(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` (a distributed top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def _product_groups(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("title").isNotNull())
            .groupBy("product_id", "title", "category")
            .agg(F.sum("quantity").alias("units"),
                 F.count("sale_id").alias("n_sales"),
                 F.sum("total").alias("_revenue"),
                 exact_mean(F.col("avg_score").cast("decimal(10,2)")).alias("rating")))


def top_products(enriched: DataFrame, n: int = 10, by: str = "units") -> DataFrame:
    """Best-selling games by units (or ``by="revenue"``), ties to the smaller id."""
    measure = {"units": F.col("units"), "revenue": F.col("_revenue")}[by]
    order = [measure.desc_nulls_last(), F.col("product_id").asc_nulls_last(),
             F.col("title").asc_nulls_last(), F.col("category").asc_nulls_last()]
    return top_k(_product_groups(enriched), order, n).select(
        "product_id", "title", "category", "units", "n_sales",
        money_double(F.col("_revenue")).alias("revenue"), "rating")


def category_report(enriched: DataFrame) -> DataFrame:
    """Sales per category: transactions, units, revenue, mean unit price, share."""
    agg = (enriched.filter(F.col("category").isNotNull()).groupBy("category")
           .agg(*_sales_measures(), exact_mean(F.col("price")).alias("avg_unit_price")))
    return (with_share(agg, "n_sales", "pct_sales")
            .select("category", "n_sales", "units",
                    money_double(F.col("_revenue")).alias("revenue"), "avg_unit_price",
                    "pct_sales", "_revenue")
            .orderBy(F.col("_revenue").desc_nulls_last(), F.col("category").asc())
            .drop("_revenue"))


def platform_report(enriched: DataFrame, stock: DataFrame,
                    stock_per_sale: bool = False) -> DataFrame:
    """Sales per platform with market share and current stock (0 without inventory).

    ``stock`` is :func:`ludostat.operators.inventory.platform_stock`.  Sales are
    aggregated before the join, so each platform's stock counts once;
    ``stock_per_sale=True`` instead multiplies it by the platform's sales.
    """
    agg = enriched.groupBy("platform").agg(
        *_sales_measures(), exact_mean(F.col("price")).alias("avg_unit_price"))
    shared = with_share(agg, "n_sales", "share_pct")
    joined = shared.join(stock.withColumnRenamed("stock", "_stock"), "platform", "left")
    stock_col = F.coalesce(F.col("_stock"), F.lit(0)).cast("long")
    if stock_per_sale:
        stock_col = stock_col * F.col("n_sales")
    return (joined.select("platform", "n_sales", "units",
                          money_double(F.col("_revenue")).alias("revenue"), "avg_unit_price",
                          "share_pct", stock_col.alias("stock"), "_revenue")
            .orderBy(F.col("_revenue").desc_nulls_last(), F.col("platform").asc_nulls_last())
            .drop("_revenue"))


def _period_report(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *_sales_measures(), exact_mean(F.col("total")).alias("avg_ticket"),
        F.count_distinct("customer_id").alias("customers"))


def monthly_report(enriched: DataFrame) -> DataFrame:
    """Per (year, month): transactions, units, revenue, mean ticket, customers."""
    return (_period_report(enriched, ["year", "month"])
            .select("year", "month", "n_sales", "units",
                    money_double(F.col("_revenue")).alias("revenue"), "avg_ticket",
                    "customers")
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def quarterly_report(enriched: DataFrame) -> DataFrame:
    """Per (year, quarter) with a parsed date: the monthly measures by quarter."""
    dated = enriched.filter(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    return (_period_report(dated, ["year", "quarter"])
            .select("year", "quarter", "n_sales", "units",
                    money_double(F.col("_revenue")).alias("revenue"), "avg_ticket",
                    "customers")
            .orderBy("year", "quarter"))


def top_customers(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Customers who spent most, ranked by rounded spend, ties to the smaller id."""
    agg = (enriched.filter(F.col("name").isNotNull())
           .groupBy("customer_id", "name", "tier", "district")
           .agg(F.count("sale_id").alias("n_purchases"),
                money_double(F.sum("total")).alias("spend"),
                exact_mean(F.col("total")).alias("avg_ticket"),
                F.max("sale_date").alias("last_purchase")))
    order = [F.col("spend").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("customer_id", "name", "tier", "district")]
    return top_k(agg, order, n)


def payment_by_tier(enriched: DataFrame) -> DataFrame:
    """Use of every payment method within each tier, most used first."""
    return (enriched.filter(F.col("tier").isNotNull())
            .groupBy("tier", "payment_method").agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(F.col("tier").asc(), F.col("frequency").desc(),
                     F.col("payment_method").asc_nulls_last()))


def executive_summary(enriched: DataFrame) -> DataFrame:
    """One row over all sales, even when there are none."""
    return enriched.agg(
        F.count("sale_id").alias("n_sales"),
        F.sum("quantity").alias("units"),
        money_double(F.sum("total")).alias("revenue"),
        exact_mean(F.col("total")).alias("avg_ticket"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("games"))


def _top_value_per_month(enriched: DataFrame, column: str, alias: str) -> DataFrame:
    units = (enriched.filter(F.col(column).isNotNull())
             .groupBy("year", "month", column).agg(F.sum("quantity").alias("_u")))
    w = Window.partitionBy("year", "month").orderBy(F.col("_u").desc_nulls_last(),
                                                    F.col(column).asc())
    return (units.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("year", "month", F.col(column).alias(alias)))


def monthly_highlights(enriched: DataFrame) -> DataFrame:
    """Monthly report plus month name, top game, category and platform by units,
    and the percentage above the mean revenue of that year's months."""
    dated = enriched.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    base = _period_report(dated, ["year", "month"])
    games = (dated.filter(F.col("title").isNotNull())
             .groupBy("year", "month", "product_id", "title").agg(F.sum("quantity").alias("_u")))
    gw = Window.partitionBy("year", "month").orderBy(
        F.col("_u").desc_nulls_last(), F.col("product_id").asc_nulls_last(),
        F.col("title").asc())
    top_game = (games.withColumn("_r", F.row_number().over(gw)).filter("_r = 1")
                .select("year", "month", F.col("title").alias("top_game")))
    top_cat = _top_value_per_month(dated, "category", "top_category")
    top_plat = _top_value_per_month(dated, "platform", "top_platform")
    year = Window.partitionBy("year")
    # Mean revenue of the year's months, kept exact as (sum of revenue, months).
    year_sum = F.sum("_revenue").over(year)
    months = F.count(F.lit(1)).over(year)
    diff = F.col("_revenue") * F.col("_months") - F.col("_year_sum")
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    out = (base.withColumn("_year_sum", year_sum).withColumn("_months", months)
           .join(top_game, ["year", "month"], "left")
           .join(top_cat, ["year", "month"], "left")
           .join(top_plat, ["year", "month"], "left"))
    return out.select(
        "year", "month", F.get(names, F.col("month") - 1).alias("month_name"),
        "n_sales", "units", money_double(F.col("_revenue")).alias("revenue"), "avg_ticket",
        "customers", "top_game", "top_category", "top_platform",
        ratio_round(diff * 100, F.col("_year_sum"), 1, denom_scale=2).alias("pct_vs_mean"),
    ).orderBy("year", "month")
