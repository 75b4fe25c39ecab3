"""Sales upserts: later versions of a sale replace earlier ones.

The sales table is split into buckets by sale id, and a batch rewrites only the
buckets in which it changes something.  Deleted sales stay in the table with the
price that deletes them, so that an older version arriving again does not bring
them back; :func:`current_sales` leaves them out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludostat import schemas
from ludostat.operators.cleaning import SALE_COLUMNS, with_sale_fields
from ludostat.sinks.merge import bucket_of, merge_rows, read_stored
from ludostat.streaming.common import ORDER, read_stream, run_available, start

_STORED = T.StructType([
    *schemas.CLEAN_SALES.fields,
    T.StructField(ORDER, T.StructType([T.StructField("file", T.StringType()), T.StructField("row", T.LongType())])),
    T.StructField("_bucket", T.IntegerType())])


def run_sales_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Merge every arrived batch of raw sales into ``table``; return the current sales.

    The last row of a sale id in read order (files by name, rows in file order)
    counts.  ``buckets`` must stay the same for the life of the table.
    """
    raw = read_stream(spark, source, schemas.SALES, max_files_per_trigger)
    changes = with_sale_fields(raw, keep=(ORDER,)).withColumn("_bucket", bucket_of("sale_id", buckets))

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch, table, ["sale_id"], [F.col(ORDER).desc()], "_bucket")

    run_available(start(changes, checkpoint, "append", foreach_batch=apply))
    return current_sales(spark, table)


def current_sales(spark: SparkSession, table: str) -> DataFrame:
    """The sales whose last version has a price above 0."""
    return read_stored(spark, table, _STORED).filter(F.col("price") > 0).select(*SALE_COLUMNS)
