"""Streaming jobs run over the stored tables of a folder.

Each job treats the folder as a landing area, processes the table's files
available now into a fresh output folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``), and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstat.operators import rollups
from millstat.sources import Tables
from millstat.sources.sinks import is_folder, path_exists
from millstat.sources.tables import table_path
from millstat.streaming import jobs
from millstat.streaming.batches import job_root


def landing(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Where a table's files arrive, and their names: a table is a folder of part files or a single file."""
    path = table_path(tables_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def slice_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_root(spark, "slice_stream_merge")
    folder, names = landing(spark, tables_dir, "shift_entries")
    jobs.run_slice_merge(spark, folder, out, glob=names)
    return jobs.slice_state(spark, out)


def weekly_total_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each weekly machine total since the first delivery."""
    out = job_root(spark, "weekly_total_history")
    folder, names = landing(spark, tables_dir, "shift_entries")
    jobs.run_delivery_sums(spark, folder, out, glob=names)
    return rollups.total_history(jobs.sums_state(spark, out))


def workbook_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_root(spark, "workbook_stream_ingest")
    folder, names = landing(spark, tables_dir, "sheet_rows")
    jobs.run_workbook_ingest(spark, folder, Tables(spark, tables_dir).machines, out, glob=names)
    return jobs.workbook_state(spark, out)


def report_stream_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_root(spark, "report_stream_routing")
    folder, names = landing(spark, tables_dir, "report_attachments")
    jobs.run_report_routing(spark, folder, out, glob=names)
    return jobs.routing_state(spark, out)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the production table from the stored deliveries as a stream; return the per-batch gate log.

    The maintained table itself is ``jobs.production_state`` of the same output folder.
    """
    t = Tables(spark, tables_dir)
    out = job_root(spark, "incremental_refresh")
    folder, names = landing(spark, tables_dir, "shift_entries")
    jobs.run_incremental_refresh(spark, folder, t.product_lookup, t.payroll_rows, t.roster, out, glob=names)
    return jobs.refresh_log(spark, out)
