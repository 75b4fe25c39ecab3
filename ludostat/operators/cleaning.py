"""Cleaning of raw sales and customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.functions.text import strict_date, trim_spaces
from ludostat.operators.dedupe import RANK, ascending_nulls_last, first_per_key, ranked_per_key

SALE_COLUMNS = ["sale_id", "sale_date", "customer_id", "product_id", "platform", "price",
                "quantity", "payment_method", "seller", "year", "month", "quarter", "total"]
CUSTOMER_COLUMNS = ["customer_id", "name", "age", "gender", "district", "email",
                    "registered_on", "tier"]

# Order that picks the surviving row among sales sharing a sale id.
SALE_ORDER = ["sale_date", "customer_id", "product_id", "platform", "price", "quantity",
               "payment_method", "seller"]
CUSTOMER_ORDER = ["name", "age", "gender", "district", "email", "registered_on", "tier"]


def with_sale_fields(sales: DataFrame, keep: tuple = ()) -> DataFrame:
    """Parse the date and add calendar parts and the line total; no row is dropped.

    The date parses only from exact ``yyyy-MM-dd`` text; ``total`` is
    ``price * quantity`` rounded half away from zero to cents.  Columns in
    ``keep`` are carried along.
    """
    dated = sales.withColumn("sale_date", strict_date(F.col("sale_date")))
    return dated.select(
        "sale_id", "sale_date", "customer_id", "product_id", "platform", "price", "quantity",
        "payment_method", "seller",
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        F.quarter("sale_date").alias("quarter"),
        F.round(F.col("price") * F.col("quantity"), 2).try_cast("decimal(12,2)").alias("total"),
        *keep)


def valid_price(sales: DataFrame) -> DataFrame:
    """Rows whose price is above 0; a null price fails too."""
    return sales.filter(F.col("price") > 0)


def ranked_sales(sales: DataFrame, keep: tuple = ()) -> DataFrame:
    """Sales that pass the price filter, prepared, with ``_rank`` within their sale id.

    Rank 1 is the row cleaning keeps; higher ranks are duplicates.  Columns in
    ``keep`` are carried along.
    """
    return ranked_per_key(with_sale_fields(valid_price(sales), keep), ["sale_id"],
                          ascending_nulls_last(SALE_ORDER))


def clean_sales(sales: DataFrame) -> DataFrame:
    """Raw sales to clean sales: price filter first, then one row per sale id.

    Text columns are kept exactly as given.  A row with an unparseable date
    stays, with null date parts.
    """
    return ranked_sales(sales).filter(F.col(RANK) == 1).select(*SALE_COLUMNS)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trim spaces around tier and district, then keep one row per customer id."""
    trimmed = customers.withColumns({
        "tier": trim_spaces(F.col("tier")),
        "district": trim_spaces(F.col("district")),
    })
    return first_per_key(trimmed, ["customer_id"], ascending_nulls_last(CUSTOMER_ORDER)).select(
        *CUSTOMER_COLUMNS)
