"""Run a Python function over the texts of a table in Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_texts(table: DataFrame, prepare: Callable[[], Callable[[list[str | None]], list]],
              fields: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and, for every row, the columns ``fields`` computed from its text.

    ``prepare`` runs once for each task and returns the function that turns a
    list of texts into one list of values per field.  Spark bounds the batches
    by rows and bytes, so a task holds a few megabytes of text at a time.
    """
    schema = StructType([table.schema[key], *StructType.fromDDL(fields)])
    added = list(to_arrow_schema(schema))[1:]

    def run(batches):
        compute = prepare()
        for batch in batches:
            columns = compute(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, added))],
                names=schema.names)

    return table.select(key, text).mapInArrow(run, schema)
