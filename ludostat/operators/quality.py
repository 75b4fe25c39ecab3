"""Data-quality checks: document rules, key uniqueness, problem counts,
and cross-source comparisons (till vs. inventory, web log vs. sales,
age ratings vs. customer ages)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.operators.catalog import catalog_by_platform
from ludostat.operators.cleaning import SALE_COLUMNS, ranked_sales
from ludostat.operators.dedupe import RANK
from ludostat.operators.logs import SYSTEM_ACTOR

REQUIRED_CATALOG_FIELDS = ["product_id", "title", "category", "base_price"]

QUALITY_REASONS = ["invalid_price", "duplicate_sale_id", "unparsed_date", "invalid_quantity",
                   "unknown_customer", "unknown_game", "unlisted_platform"]


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _bad_price():
    return ~F.coalesce(F.col("price") > 0, F.lit(False))


def validate_documents(df: DataFrame, required: list[str], key: str) -> DataFrame:
    """Rows missing a required field, with ``missing:FIELD`` per null field in order.

    An empty string is present; rows without violations are absent.
    """
    checks = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in required]))
    return (df.select(key, checks.alias("violations"))
            .filter(F.size("violations") > 0))


def validate_catalog(games: DataFrame) -> DataFrame:
    """Catalogue rows breaking the required-field rule of the catalogue documents."""
    return validate_documents(games, REQUIRED_CATALOG_FIELDS, "product_id")


def duplicate_keys(df: DataFrame, key: str, collection: str) -> DataFrame:
    """Non-null key values held by more than one row, with their number of copies."""
    return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(collection).alias("collection"), "key_value", "copies"))


def sales_quarantine(sales: DataFrame) -> DataFrame:
    """Raw sales that cleaning drops, each with its reason.

    ``invalid_price``: null price or not above 0.  ``duplicate_sale_id``:
    passed the price filter but is not the row kept for its sale id (the
    same ranking as cleaning uses).  Columns are the raw sale columns, with
    the date as text, plus ``reason``.
    """
    raw_cols = ["sale_id", "sale_date", "customer_id", "product_id", "platform", "price",
                "quantity", "payment_method", "seller"]
    invalid = (sales.filter(_bad_price()).select(*raw_cols)
               .withColumn("reason", F.lit("invalid_price")))
    dated = sales.withColumn("_written", F.col("sale_date"))
    dupes = (ranked_sales(dated, keep=("_written",)).filter(F.col(RANK) > 1)
             .withColumn("sale_date", F.col("_written")).select(*raw_cols)
             .withColumn("reason", F.lit("duplicate_sale_id")))
    return invalid.unionByName(dupes)


def sales_quality_counts(sales: DataFrame, customers: DataFrame, games: DataFrame) -> DataFrame:
    """Seven rows, one per data-quality reason, with the number of rows affected.

    Raw rows are counted for the two dropping reasons; clean rows (one per
    sale id) for the five others, which may overlap.  Problem flags come from
    left joins to the distinct keys of clean customers, games and per-platform
    catalogue rows; all counts are taken in one aggregation and unpivoted.
    """
    ranked = ranked_sales(sales)
    clean = ranked.filter(F.col(RANK) == 1).select(*SALE_COLUMNS)
    known_customers = customers.select("customer_id").distinct().withColumn("_cust", F.lit(1))
    known_games = games.select("product_id").distinct().withColumn("_game", F.lit(1))
    listed = (catalog_by_platform(games).select("product_id", "platform").distinct()
              .withColumn("_listed", F.lit(1)))
    flagged = (clean.join(known_customers, "customer_id", "left")
               .join(known_games, "product_id", "left")
               .join(listed, ["product_id", "platform"], "left"))
    invalid_price = sales.agg(_count_if(_bad_price())).scalar()
    duplicates = ranked.agg(_count_if(F.col(RANK) > 1)).scalar()
    wide = flagged.agg(
        _count_if(F.col("sale_date").isNull()).alias("unparsed_date"),
        _count_if(F.col("quantity").isNull() | (F.col("quantity") <= 0))
        .alias("invalid_quantity"),
        _count_if(F.col("_cust").isNull()).alias("unknown_customer"),
        _count_if(F.col("_game").isNull()).alias("unknown_game"),
        _count_if(F.col("_game").isNotNull() & F.col("_listed").isNull())
        .alias("unlisted_platform"),
    ).select(invalid_price.alias("invalid_price"), duplicates.alias("duplicate_sale_id"), "*")
    return wide.unpivot([], QUALITY_REASONS, "reason", "row_count")


def underage_sales(clean: DataFrame, customers: DataFrame, games: DataFrame) -> DataFrame:
    """Sales to customers younger than the game's minimum age rating.

    A game's rating is the largest non-null rating among its catalogue rows.
    """
    ratings = (games.filter(F.col("age_rating").isNotNull()).groupBy("product_id")
               .agg(F.max("age_rating").alias("age_rating")))
    ages = customers.filter(F.col("age").isNotNull()).select("customer_id", "age")
    return (clean.join(ages, "customer_id").join(ratings, "product_id")
            .filter(F.col("age") < F.col("age_rating"))
            .select("sale_id", "sale_date", "customer_id", "age", "product_id", "age_rating"))


def price_discrepancies(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Per game and platform: till prices against the current inventory price.

    Sales are first reduced to one row per (game, platform, price) with its
    count, so the join and final aggregation move one row per distinct price.
    """
    by_price = (clean.groupBy("product_id", "platform", "price")
                .agg(F.count(F.lit(1)).alias("_n")))
    listed = (current.filter(F.col("price").isNotNull())
              .select("product_id", "platform", F.col("price").alias("_list")))
    joined = by_price.join(listed, ["product_id", "platform"])
    return joined.groupBy("product_id", "platform").agg(
        F.first("_list").cast("double").alias("list_price"),
        F.sum("_n").alias("n_sales"),
        F.coalesce(F.sum(F.when(~F.col("price").eqNullSafe(F.col("_list")), F.col("_n"))),
                   F.lit(0)).alias("n_off_price"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"))


def log_sales_reconciliation(events: DataFrame, clean: DataFrame) -> DataFrame:
    """Purchase events of the web log matched to recorded sales by sale id."""
    purchases = events.filter((F.col("action") == "PURCHASE")
                              & (F.col("actor") != SYSTEM_ACTOR)
                              & F.col("subject").isNotNull())
    per_sale = purchases.groupBy(F.col("subject").alias("sale_id")).agg(
        F.count(F.lit(1)).alias("log_lines"),
        F.min_by(F.col("attrs")["total"], F.col("line_no")).alias("_total_text"))
    totals = clean.select("sale_id", F.col("total").alias("sale_total"))
    joined = per_sale.join(totals, "sale_id", "left")
    log_total = F.col("_total_text").try_cast("decimal(12,2)")
    out = joined.select("sale_id", "log_lines", log_total.alias("log_total"), "sale_total")
    status = (F.when(F.col("sale_total").isNull(), "missing_sale")
              .when(F.col("log_total").isNull() | (F.col("log_total") != F.col("sale_total")),
                    "mismatch")
              .otherwise("matched"))
    return out.withColumn("status", status)


def till_corrections(sales: DataFrame, read_order: Sequence[str]) -> DataFrame:
    """Sales recorded again with other content: what changed, by whom, and the money it moved.

    ``sales`` are raw sales with the columns ``read_order``, by which rows follow each
    other.  Equal rows count once, at their first place, so rows sent
    again change nothing.  ``changed_fields`` lists the columns whose values differ, null
    being a value.  A sale is ``voided`` if its last version has no price above 0.
    Rows without a ``sale_id`` are left out.
    """
    fields = [c for c in sales.columns if c not in read_order]
    versions = (sales.filter(F.col("sale_id").isNotNull()).groupBy(*fields)
                .agg(F.min(F.struct(*read_order)).alias("_place"))
                .withColumn("_total", (F.col("price") * F.col("quantity")).cast("decimal(28,2)")))
    differs = [F.when((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count("*"))), F.lit(c))
               for c in fields if c != "sale_id"]
    end = F.struct("_place", "seller", "_total", "price")
    per = versions.groupBy("sale_id").agg(
        F.count("*").alias("versions"), F.array_compact(F.array(*differs)).alias("changed_fields"),
        F.min(end).alias("_first"), F.max(end).alias("_last")).filter("versions > 1")
    return per.select(
        "sale_id", "versions", "changed_fields",
        F.col("_first.seller").alias("first_seller"), F.col("_last.seller").alias("last_seller"),
        F.col("_first._total").alias("first_total"), F.col("_last._total").alias("last_total"),
        (F.col("_last._total") - F.col("_first._total")).cast("decimal(28,2)").alias("difference"),
        (~F.coalesce(F.col("_last.price") > 0, F.lit(False))).alias("voided"))
