"""Streaming jobs: slice tracking, workbook ingest, report routing, incremental table refresh.

Each ``run_*`` function processes the files available in a landing folder and
can be called again later (or after a crash) with the same output folder: the
query checkpoint records which files were taken, and batch outputs are
written idempotently (see ``batches``). Each ``*_state`` function reads the
current result from the output folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstat.operators import current as cur
from millstat.operators import ingest as ig
from millstat.operators import production as prod
from millstat.operators import quality as q
from millstat.operators import rollups
from millstat.sources.results import delete_results, free_shuffles, written_once
from millstat.sources.sinks import read_or_empty, replace_partitions
from millstat.sources.tables import SCHEMAS
from millstat.streaming.batches import read_batches, run_available, stream_files, write_batch

DELIVERY_SCHEMA = ("site STRING, line STRING, week_start DATE, shift STRING, source_path STRING, "
                   "delivered_at TIMESTAMP, rows BIGINT")


# --- per-slice current delivery -------------------------------------------------------------

def run_slice_merge(spark: SparkSession, landing: str, out_dir: str, glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> None:
    """Record every delivery (slice, path) with its row count; late files of any age count."""
    stream = stream_files(spark, landing, SCHEMAS["shift_entries"], glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_file = (batch.groupBy(*cur.SLICE_KEYS, "source_path")
                    .agg(F.max("delivered_at").alias("delivered_at"), F.count("*").alias("rows")))
        write_batch(per_file, os.path.join(out_dir, "deliveries"), batch_id)

    run_available(stream.writeStream.foreachBatch(handle), os.path.join(out_dir, "_checkpoint"))


def slice_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per slice: current path (latest delivered_at, then greatest path), deliveries, rows."""
    d = read_batches(spark, os.path.join(out_dir, "deliveries"), DELIVERY_SCHEMA)
    files = d.groupBy(*cur.SLICE_KEYS, "source_path").agg(F.max("delivered_at").alias("delivered_at"),
                                                           F.sum("rows").alias("rows"))
    per = files.groupBy(*cur.SLICE_KEYS).agg(
        F.max(F.struct("delivered_at", "source_path", "rows")).alias("_c"),
        F.count("*").alias("deliveries"), F.max("delivered_at").alias("last_delivered_at"))
    return per.select(*cur.SLICE_KEYS, F.col("_c.source_path").alias("current_path"), "deliveries",
                      F.col("_c.rows").alias("rows"), "last_delivered_at")


# --- sums per delivered workbook ---------------------------------------------------------------

def run_delivery_sums(spark: SparkSession, landing: str, out_dir: str, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> None:
    """Reduce arriving workbook rows to sums per workbook, machine and day; late ones of any age count."""
    stream = stream_files(spark, landing, SCHEMAS["shift_entries"], glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(rollups.delivery_sums(batch), os.path.join(out_dir, "sums"), batch_id)

    run_available(stream.writeStream.foreachBatch(handle), os.path.join(out_dir, "_checkpoint"))


def sums_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sums of all workbooks so far; a workbook may have come in several files and batches."""
    return read_batches(spark, os.path.join(out_dir, "sums"), rollups.SUMS_SCHEMA)


# --- workbook ingest -----------------------------------------------------------------------

def run_workbook_ingest(spark: SparkSession, landing: str, machines: DataFrame, out_dir: str,
                        glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Type each arriving workbook's rows; workbooks with no rows go to a rejects table."""
    stream = stream_files(spark, landing, SCHEMAS["sheet_rows"], glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = ig.workbook_rows_typed(batch, machines)
        write_batch(typed, os.path.join(out_dir, "typed"), batch_id)
        write_batch(ig.workbook_rejects(batch, typed), os.path.join(out_dir, "rejects"), batch_id)

    run_available(stream.writeStream.foreachBatch(handle), os.path.join(out_dir, "_checkpoint"))


TYPED_SCHEMA = ("path STRING, sheet STRING, row_idx INT, shift STRING, week_start DATE, week_end DATE, "
                "run_date DATE, machine_name STRING, machine_hours DOUBLE, man_hours DOUBLE, input_item STRING, "
                "actual_input DOUBLE, output_product STRING, actual_output DOUBLE, operator STRING, comment STRING")


def workbook_state(spark: SparkSession, out_dir: str) -> DataFrame:
    typed = read_batches(spark, os.path.join(out_dir, "typed"), TYPED_SCHEMA)
    return typed.dropDuplicates(["path", "sheet", "row_idx"])


def workbook_rejects_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "rejects"), "path STRING, reason STRING").distinct()


# --- report routing --------------------------------------------------------------------------

ROUTED_SCHEMA = ("attachment_id STRING, message_id STRING, received_at TIMESTAMP, shift STRING, "
                 "week_start DATE, week_end DATE, target_name STRING")


def run_report_routing(spark: SparkSession, landing: str, out_dir: str, glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> None:
    stream = stream_files(spark, landing, SCHEMAS["report_attachments"], glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(ig.route_reports(batch), os.path.join(out_dir, "routed"), batch_id)

    run_available(stream.writeStream.foreachBatch(handle), os.path.join(out_dir, "_checkpoint"))


def routing_state(spark: SparkSession, out_dir: str, held: DataFrame | None = None) -> DataFrame:
    """One accepted attachment per normalised target name, earliest first, over every batch."""
    routed = read_batches(spark, os.path.join(out_dir, "routed"), ROUTED_SCHEMA)
    out = ig.first_per_target(routed)
    if held is not None:
        keys = held.select(ig.normalized_name("target_name").alias("_key")).distinct()
        out = out.withColumn("_key", ig.normalized_name("target_name")).join(keys, "_key", "left_anti").drop("_key")
    return out


# --- incremental production refresh --------------------------------------------------------

def run_incremental_refresh(spark: SparkSession, landing: str, lookup: DataFrame, payroll: DataFrame,
                            roster: DataFrame, out_dir: str, as_of: dt.date = q.DEFAULT_AS_OF,
                            glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Keep the production table current as deliveries arrive.

    Per batch: store the delivered rows, run the publish gate on all stored deliveries of the sites concerned, rebuild
    the (week_start, shift) partitions the batch touches (later files replace
    their slices), and overwrite those partitions of the published table for
    sites that pass. Blocked sites keep their published rows, and their partitions
    are noted and tried again with every later batch until the site passes. Every
    batch logs one row per site it touched.
    """
    stream = stream_files(spark, landing, SCHEMAS["shift_entries"], glob, max_files_per_trigger)
    entries_dir = os.path.join(out_dir, "entries")
    table_dir = os.path.join(out_dir, "production")
    pending_dir = os.path.join(out_dir, "pending")
    log_dir = os.path.join(out_dir, "log")
    slices = ["site", "week_start", "shift"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, entries_dir, batch_id)
        batch = spark.read.schema(SCHEMAS["shift_entries"]).parquet(os.path.join(entries_dir, f"batch_id={batch_id}"))
        held = read_or_empty(spark, pending_dir, "site STRING, week_start DATE, shift STRING, batch_id BIGINT")
        held = held.filter(F.col("batch_id") == batch_id - 1).select(*slices)
        touched = batch.select(*slices).unionByName(held).distinct().checkpoint()
        if touched.isEmpty():
            return
        # A row that was delivered twice equals its copy, so the table keeps one of them.
        stored = (read_batches(spark, entries_dir, SCHEMAS["shift_entries"])
                  .join(F.broadcast(touched.select("site").distinct()), "site", "left_semi"))
        paths: list[str] = []
        kept = written_once(prod.kept_rows(stored, lookup), "kept_rows", paths)
        gate = prod.publish_gate(kept, lookup, payroll, roster, stored.select("site"), as_of=as_of).checkpoint()
        blocked = gate.filter("blocked").select("site")
        write_batch(touched.join(blocked, "site", "left_semi"), pending_dir, batch_id)
        free_shuffles(spark)
        replace_partitions(prod.as_production(kept), touched.join(blocked, "site", "left_anti"), table_dir, ["week_start", "shift"])
        counts = (kept.groupBy(*slices).agg(F.count("*").alias("n")).join(touched, slices, "left_semi")
                  .groupBy("site").agg(F.sum("n").alias("candidate_rows")))
        log = (gate.join(counts, "site", "left")
               .select("site", "blocked", "reasons",
                       F.coalesce("candidate_rows", F.lit(0)).cast("bigint").alias("candidate_rows"),
                       F.when(F.col("blocked"), F.lit(0)).otherwise(F.coalesce("candidate_rows", F.lit(0)))
                       .cast("bigint").alias("published_rows")))
        write_batch(log, log_dir, batch_id)
        delete_results(spark, paths)

    run_available(stream.writeStream.foreachBatch(handle), os.path.join(out_dir, "_checkpoint"))


REFRESH_LOG_SCHEMA = ("batch_id BIGINT, site STRING, blocked BOOLEAN, reasons ARRAY<STRING>, "
                      "candidate_rows BIGINT, published_rows BIGINT")


def refresh_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per micro-batch and site: gate decision, candidate rows and rows published.

    Each batch's log lies in its own ``batch_id=<n>`` folder, read back as a column.
    """
    log = read_or_empty(spark, os.path.join(out_dir, "log"), REFRESH_LOG_SCHEMA)
    return log.select("batch_id", "site", "blocked", "reasons", "candidate_rows", "published_rows")


def _production_schema(spark: SparkSession) -> str:
    return ("entry_id BIGINT, site STRING, line STRING, run_date DATE, week_end DATE, machine_name STRING, input_item STRING, "
            "actual_input DOUBLE, output_product STRING, actual_output DOUBLE, machine_hours DOUBLE, "
            "man_hours DOUBLE, operator STRING, comment STRING, labor_cost DOUBLE, total_expense DOUBLE, "
            "output_per_hour DOUBLE, cost_per_pound DOUBLE, quality_score INT, date_corrected BOOLEAN, "
            "source_path STRING, source_row INT, week_start DATE, shift STRING")


def production_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "production"), _production_schema(spark)).select(
        *prod.PRODUCTION_COLUMNS)

