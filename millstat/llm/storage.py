"""Tables that a job writes half way, so that later steps neither recompute nor lose them."""

from __future__ import annotations

import contextlib
import gc
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from millstat.session import checkpoint_dir

_NOTES: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    folder = checkpoint_dir(spark)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millstat-"))
    return spark.sparkContext.getCheckpointDir()


def new_path(spark: SparkSession, label: str) -> str:
    """A path for a new table in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that ran on it.
    The reader also knows the table's true size, so that Spark itself decides
    whether a join may broadcast it.
    """
    path = new_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    for paths in _NOTES:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def noting_tables(paths: list[str]) -> Iterator[None]:
    """Add to ``paths`` what ``stored`` writes in the meantime, for ``delete_tables``."""
    _NOTES.append(paths)
    try:
        yield
    finally:
        _NOTES.remove(paths)


def delete_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that ``stored`` wrote in this run, once no result that reads them is still to be computed.

    Spark deletes the shuffle files behind them when their last reference is gone,
    which the driver notices only when it collects garbage.
    """
    jvm = spark.sparkContext._jvm
    while paths:
        path = jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    gc.collect()
    jvm.System.gc()
