"""Where jobs keep their intermediate and output tables.

On a cluster, shared storage is named by ``spark.checkpoint.dir``; jobs that
need a scratch or output location take it from there.  A local session with
no such setting gets a fresh temporary folder, which is then recorded as its
checkpoint directory so later jobs in the session agree on it.
"""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders to remove at the end of each open ``discard_tables`` block, innermost last.
_discarded: ContextVar[tuple[list[str], ...]] = ContextVar("discarded", default=())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="ludostat-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, keep: bool = False, **options: str | int) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    The result has no lineage to recompute after a lost executor, and unlike
    an uncached ``checkpoint()`` the plan runs once.  With ``keep``, the table
    outlives the innermost :func:`discard_tables` block.  ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    for paths in _discarded.get()[:-1 if keep else None][-1:]:
        paths.append(path)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on whatever file system it is."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this job has made itself."""
    files, place = _file_system(spark, path)
    files.delete(place, True)


@contextmanager
def discard_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes in this block when it ends.

    What the block returns must not read them: materialize it with ``keep``.
    """
    paths: list[str] = []
    token = _discarded.set((*_discarded.get(), paths))
    try:
        yield
    finally:
        _discarded.reset(token)
        for path in paths:
            delete_folder(spark, path)
