"""Table and CSV sinks.  Every write replaces its target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the Parquet table at ``path``, optionally partitioned.

    With partitions, the whole table is replaced, so partitions that no
    longer have rows disappear.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return what is stored there."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Read a written Parquet table with its declared schema (partition columns included)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder of UTF-8 CSV files with a header line.

    Text is written as is (no trimming); null and empty text both become an
    empty field.
    """
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "").option("escape", "\"")
     .csv(path))
