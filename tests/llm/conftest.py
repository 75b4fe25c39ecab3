import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from texts, with ids from 1 and a column whose name clashes with results."""
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                         StructField("n_words", StringType()), StructField("score", StringType())])

    def make(*texts, start=1):
        return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts, start)], schema)

    return make
