"""Exactly-once micro-batch output for file-stream jobs.

Every job here reads arriving files with Structured Streaming and handles each
micro-batch in ``foreachBatch``. A batch writes its results under
``<table>/batch_id=<n>`` with overwrite, so a batch replayed after a failure
replaces its own earlier output instead of adding to it; together with the
query checkpoint this gives exactly-once tables without a transactional sink.
Current state is then an aggregate over the written batches, which keeps the
driver out of the data path and lets any batch be re-run safely.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millstat.session import checkpoint_dir


def stream_files(spark: SparkSession, folder: str, schema: StructType | str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """All rows written by the batches of a job (empty when none has run)."""
    try:
        return spark.read.schema(schema).parquet(table_dir).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, and wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def job_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the cluster's shared checkpoint folder.

    A local session without such a folder gets a temporary one.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millstat-"))
        base = checkpoint_dir(spark)
    return os.path.join(base.replace("file:", ""), name, uuid.uuid4().hex)
