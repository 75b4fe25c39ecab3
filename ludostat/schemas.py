"""Declared schemas of the shop's raw sources and published tables.

Raw files are always read with these schemas instead of inference, so a
column's type never depends on which rows a file happens to contain.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SALES = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("seller", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("registered_on", T.DateType()),
    T.StructField("tier", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("platforms", T.ArrayType(T.StringType())),
    T.StructField("base_price", MONEY),
    T.StructField("developer", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("age_rating", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("headline", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("helpful_votes", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
])

#: The fields' names in the shop's own export files, in the order of the schemas.
SHOP_NAMES = {name: dict(zip(schema.fieldNames(), shop.split())) for name, schema, shop in [
    ("purchases", SALES, "venta_id fecha cliente_id juego_id plataforma precio cantidad metodo_pago vendedor"),
    ("shoppers", CUSTOMERS, "cliente_id nombre edad genero distrito email fecha_registro nivel_membresia"),
    ("games", CATALOG, "juego_id titulo categoria plataformas precio_base desarrollador publicador "
                       "anio_lanzamiento pegi descripcion tags"),
    ("reviews", REVIEWS, "resena_id juego_id cliente_id puntuacion titulo comentario fecha util_votos verificada")]}

LOG_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STOCK_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("xml", T.StringType()),
])

# One inventory XML document: root attributes become `_`-prefixed fields and
# leaf values are read as text, so padding and placeholders survive parsing
# and are converted explicitly afterwards.
INVENTORY_XML = (
    "_fecha_actualizacion STRING, "
    "juego ARRAY<STRUCT<_id: STRING, titulo: STRING, plataformas: STRUCT<"
    "plataforma: ARRAY<STRUCT<_nombre: STRING, stock: STRING, precio: STRING, "
    "umbral_reposicion: STRING>>>>>"
)

CLEAN_SALES = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("total", MONEY),
])

ENRICHED_SALES = T.StructType(CLEAN_SALES.fields + [
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("developer", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("avg_score", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("helpful_votes", T.LongType()),
])

SALES_DOCUMENT = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("avg_score", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
])

FUNNEL = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("viewed", T.LongType()),
    T.StructField("carted", T.LongType()),
    T.StructField("purchased", T.LongType()),
])

LOG_PURCHASES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("purchases", T.LongType()),
])

PLATFORM_SHARE_DOCUMENT = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("n_sales", T.LongType()),
    T.StructField("share_pct", T.DoubleType()),
])

RUN_MANIFEST = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("run_at", T.StringType()),
    T.StructField("sources", T.ArrayType(T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("records", T.LongType())]))),
    T.StructField("collections", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
])
