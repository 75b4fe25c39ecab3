"""Stream sources, read order and query running."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

ORDER = "_read_order"
_PARTS = "spark.sql.shuffle.partitions"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (searched recursively), with read order.

    ``_read_order`` is (file path, row index in file): files by name, rows in
    file order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                   F.col("_metadata.row_index").alias("row")).alias(ORDER))


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with an ``availableNow`` trigger has caught up."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(df: DataFrame, checkpoint: str, output_mode: str = "append",
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          path: str | None = None, once: bool = True) -> StreamingQuery:
    """Start ``df`` with its checkpoint, writing to Parquet ``path`` or ``foreach_batch``.

    Every batch saves each piece of a stream's state, so there are two pieces for each core, or as
    many as the session has shuffle partitions if those are fewer.  The number stays with the checkpoint.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="30 seconds")
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
    if output_mode == "append":
        return writer.start()
    spark = df.sparkSession
    parts = spark.conf.get(_PARTS)
    spark.conf.set(_PARTS, min(int(parts), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(_PARTS, parts)


def overwrite_table(path: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that replaces the table at ``path`` with each complete result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


