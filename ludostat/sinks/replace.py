"""Replace stored tables by rows computed from themselves, so that a stop loses nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ludostat.session import delete_folder, work_dir
from ludostat.sinks.merge import read_stored
from ludostat.sinks.tables import write_table

_STEPS = T.StructType([T.StructField("path", T.StringType()), T.StructField("copy", T.StringType()),
                       T.StructField("in_place", T.BooleanType())])


def _note(spark: SparkSession, journal: str, path: str, copy: str, in_place: bool) -> None:
    spark.createDataFrame([(path, copy, in_place)], _STEPS).coalesce(1).write.mode("append").parquet(journal)


def finish_replacements(spark: SparkSession, journal: str, marker: str) -> None:
    """Put in place what a stopped run had ready, without the column ``marker``.

    Call it before anything else reads or writes the tables.
    """
    steps = [tuple(r) for r in read_stored(spark, journal, _STEPS).collect()]
    done = {copy for _, copy, in_place in steps if in_place}
    for path, copy, _ in steps:
        if copy not in done:
            write_table(spark.read.parquet(copy).drop(marker), path)
            _note(spark, journal, path, copy, True)
            done.add(copy)


def stage(rows: DataFrame, name: str) -> str:
    """Write ``rows`` to a new folder in the shared work folder and return its path."""
    copy = work_dir(rows.sparkSession, name)
    write_table(rows, copy)
    return copy


def put_in_place(spark: SparkSession, copy: str, path: str, journal: str, marker: str) -> None:
    """Replace the table at ``path`` by a staged copy without the column ``marker``.

    The copy is noted in ``journal`` first and removed only after the table is complete.
    """
    _note(spark, journal, path, copy, False)
    write_table(spark.read.parquet(copy).drop(marker), path)
    _note(spark, journal, path, copy, True)
    delete_folder(spark, copy)
