"""Tables of labelled vectors: choose the usable ones, store them, read them as matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat.session import work_dir


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def store_vectors(table: DataFrame, name: str, block: int = 4096) -> DataFrame:
    """One row per ``vec_id`` of ``table``, written in files of about ``block`` rows.

    Work on vectors grows with their number and not with their bytes, so many
    small files let all cores share a table that is small.  A row that is there
    more than once counts once; of several vectors with one id the smallest counts.
    """
    files = table.count() // block + 1
    rest = [c for c in table.columns if c != "vec_id"]
    path = work_dir(table.sparkSession, name)
    (table.filter(F.col("vec_id").isNotNull()).repartition(files, "vec_id")
     .groupBy("vec_id").agg(F.min(F.struct(*rest)).alias("_row")).select("vec_id", "_row.*")
     .write.parquet(path))
    return table.sparkSession.read.parquet(path)


def to_matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """One row per vector; a vector shorter than ``width`` is followed by zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width), kind)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows
