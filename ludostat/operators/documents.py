"""Document-shaped outputs: published sales, catalogue documents with metrics,
and the conversion of any DataFrame to document-safe types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludostat.functions.numeric import money_double

SALES_DOCUMENT_COLUMNS = [
    "sale_id", "sale_date", "month", "year", "quarter", "customer_id", "name", "age", "gender",
    "district", "tier", "product_id", "title", "category", "platform", "price", "quantity",
    "total", "payment_method", "seller", "avg_score", "review_count"]


def document_type(t: T.DataType) -> T.DataType:
    """The document-safe form of a type: decimals to double, dates and times to text."""
    if isinstance(t, T.DecimalType):
        return T.DoubleType()
    if isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return T.StringType()
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, document_type(f.dataType), f.nullable)
                             for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(document_type(t.elementType), t.containsNull)
    if isinstance(t, T.MapType):
        return T.MapType(t.keyType, document_type(t.valueType), t.valueContainsNull)
    return t


def to_documents(df: DataFrame) -> DataFrame:
    """Cast every column, at any depth, to its document-safe type.

    The schema is walked once on the driver; the data moves through a single
    ``select`` of casts (dates become ``yyyy-MM-dd`` text).
    """
    cols = []
    for f in df.schema.fields:
        target = document_type(f.dataType)
        c = F.col(f"`{f.name}`")
        cols.append((c if target == f.dataType else c.cast(target)).alias(f.name))
    return df.select(*cols)


def sales_documents(enriched: DataFrame) -> DataFrame:
    """The published sale: 22 columns of the wide table, document-safe."""
    return to_documents(enriched.select(*SALES_DOCUMENT_COLUMNS))


def product_documents(games: DataFrame, clean: DataFrame, stats: DataFrame) -> DataFrame:
    """Each catalogue row with nested sales and review metrics of its game id."""
    sold = clean.groupBy("product_id").agg(F.sum("quantity").alias("_units"),
                                           F.sum("total").alias("_revenue"))
    joined = (games.join(sold, "product_id", "left")
              .join(stats.select("product_id", "avg_score", "review_count"), "product_id",
                    "left"))
    metrics = F.struct(
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(money_double(F.col("_revenue")), F.lit(0.0)).alias("revenue"),
        F.col("avg_score").alias("avg_score"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"))
    return joined.select(
        "product_id", "title", "category", "platforms",
        F.col("base_price").cast("double").alias("base_price"), "developer", "publisher",
        "release_year", "age_rating", "description", "tags", metrics.alias("metrics"))
