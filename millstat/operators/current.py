"""Current deliveries of shift rows and the derived row-level columns.

A slice (site, line, week_start, shift) may be delivered again in a later
workbook that replaces it. Only rows of the latest delivery of their slice
are current: the file with the greatest delivered_at, ties by greater path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstat.functions import columns as C

SLICE_KEYS = ["site", "line", "week_start", "shift"]
CREW_KEYS = ["site", "line", "shift"]
MEASURES = ["actual_input", "actual_output", "machine_hours", "man_hours"]
LABOR_RATE = 25.0


def latest_deliveries(entries: DataFrame) -> DataFrame:
    """One row per slice with the path of its latest delivery.

    Rows first collapse to one record per delivered file with a hash
    aggregate (a timestamp buffer, combined map-side), so the ordering by
    (delivered_at, source_path) only runs over the small per-file table.
    """
    files = entries.groupBy(*SLICE_KEYS, "source_path").agg(F.max("delivered_at").alias("delivered_at"))
    return (files.groupBy(*SLICE_KEYS)
            .agg(F.max(F.struct("delivered_at", "source_path")).alias("latest"))
            .select(*SLICE_KEYS, F.col("latest.source_path").alias("source_path")))


def current_entries(entries: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each slice (a semi join to the per-slice winners).

    The winners table has one row per slice and grows with the deliveries, so
    every task holds its own part of it in a hash table. The delivered rows stream
    past and are never sorted; those of an oversized slice can be split.
    """
    return entries.join(latest_deliveries(entries).hint("shuffle_hash"), SLICE_KEYS + ["source_path"], "left_semi")


def latest_by_crew(entries: DataFrame) -> DataFrame:
    """One row per site, line and shift, with a map from each of its weeks to the path of the latest delivery."""
    paths = F.map_from_entries(F.collect_list(F.struct("week_start", "source_path"))).alias("_paths")
    latest = latest_deliveries(entries).filter(F.col("week_start").isNotNull())
    return latest.groupBy(*CREW_KEYS).agg(paths).withColumnsRenamed({k: f"_{k}" for k in CREW_KEYS}).hint("shuffle_hash")


def same_crew() -> Column:
    """Joins delivered rows to ``latest_by_crew``."""
    return (F.col("site") == F.col("_site")) & (F.col("line") == F.col("_line")) & (F.col("shift") == F.col("_shift"))


def is_latest() -> Column:
    """Whether a row belongs to the latest delivery of its slice, next to its row of ``latest_by_crew``."""
    return F.coalesce(F.try_element_at("_paths", F.col("week_start")) == F.col("source_path"), F.lit(False))


def current_entries_by_crew(entries: DataFrame) -> DataFrame:
    """``current_entries``, with all rows of a site's line and shift in one task.

    Whoever groups them further by these keys moves every row once only.
    """
    return entries.join(latest_by_crew(entries), same_crew() & is_latest(), "left_semi")


def versioned_entries(entries: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The rows that are current now or were so before ``cutoff``, marked ``is_new`` and ``is_old``, from one pass."""
    early = F.col("delivered_at") < F.lit(cutoff)
    files = entries.groupBy(*SLICE_KEYS, "source_path").agg(F.max("delivered_at").alias("_now"), F.max(F.when(early, F.col("delivered_at"))).alias("_before"))
    slices = files.groupBy(*SLICE_KEYS).agg(
        F.max(F.struct("_now", "source_path"))["source_path"].alias("_new_path"),
        F.max(F.when(F.col("_before").isNotNull(), F.struct("_before", "source_path")))["source_path"].alias("_old_path"))
    marked = entries.join(slices, SLICE_KEYS).withColumns({
        "is_new": F.col("source_path") == F.col("_new_path"),
        "is_old": F.coalesce(early & (F.col("source_path") == F.col("_old_path")), F.lit(False))})
    return marked.filter("is_new or is_old").drop("_new_path", "_old_path")


def with_run_date(df: DataFrame) -> DataFrame:
    """Add run_date (the tab's day in the file's week range) and its Monday week."""
    return (df.withColumn("run_date", C.tab_date("week_start", "week_end", "sheet"))
            .withColumn("monday_week", C.monday_of("run_date")))


def with_measures(df: DataFrame) -> DataFrame:
    """Read NULL measures as 0."""
    return df.withColumns({m: C.num0(m) for m in MEASURES})


def is_active():
    """Any of the four measures is positive (measures already NULL-free)."""
    return ((F.col("actual_input") > 0) | (F.col("actual_output") > 0)
            | (F.col("machine_hours") > 0) | (F.col("man_hours") > 0))


def current_rows(entries: DataFrame) -> DataFrame:
    """Current rows with NULL measures as 0, run_date and monday_week."""
    return with_run_date(with_measures(current_entries(entries)))


def support_output(df: DataFrame) -> DataFrame:
    """Guillotine rows with unweighed output (0) and a positive input count the input as output."""
    use_input = (F.upper(F.col("machine_name")).contains("GUILLOTINE")
                 & (F.col("actual_output") == 0) & (F.col("actual_input") > 0))
    return df.withColumn("actual_output",
                         F.when(use_input, F.col("actual_input")).otherwise(F.col("actual_output")))


def with_quality(df: DataFrame) -> DataFrame:
    return df.withColumn("quality", C.quality_score("machine_hours", "man_hours", "actual_output"))


# DuckDB form of the current-rows rule, shared by the reference SQL of the queries.
CURRENT_ROWS_SQL = """
latest AS (
  SELECT site, line, week_start, shift, source_path FROM (
    SELECT site, line, week_start, shift, source_path,
           row_number() OVER (PARTITION BY site, line, week_start, shift
                              ORDER BY delivered_at DESC, source_path DESC) AS rn
    FROM (SELECT DISTINCT site, line, week_start, shift, source_path, delivered_at FROM shift_entries)
  ) WHERE rn = 1
),
cur_raw AS (
  SELECT e.* FROM shift_entries e
  JOIN latest l ON e.site = l.site AND e.line = l.line AND e.week_start = l.week_start
               AND e.shift = l.shift AND e.source_path = l.source_path
),
cur AS (
  SELECT * REPLACE (coalesce(actual_input, 0.0) AS actual_input, coalesce(actual_output, 0.0) AS actual_output,
                    coalesce(machine_hours, 0.0) AS machine_hours, coalesce(man_hours, 0.0) AS man_hours),
         CAST(week_start + CAST((CASE sheet WHEN 'Sun' THEN 0 WHEN 'Mon' THEN 1 WHEN 'Tue' THEN 2 WHEN 'Wed' THEN 3
                   WHEN 'Thu' THEN 4 WHEN 'Fri' THEN 5 WHEN 'Sat' THEN 6 END - dayofweek(week_start) + 7) % 7 AS INTEGER)
              AS DATE) AS run_date
  FROM cur_raw
),
curd AS (
  SELECT *, CAST(date_trunc('week', run_date) AS DATE) AS monday_week,
         (CASE WHEN machine_hours > 0 THEN 25 ELSE 0 END + CASE WHEN man_hours > 0 THEN 25 ELSE 0 END
          + CASE WHEN actual_output > 0 THEN 40 ELSE 0 END
          + CASE WHEN (machine_hours > 0) = (actual_output > 0) THEN 10 ELSE 0 END) AS quality
  FROM cur
)
"""

# Batch form of the per-slice delivery state kept by the slice stream.
SLICE_STATE_SQL = """
WITH f AS (SELECT site, line, week_start, shift, source_path, max(delivered_at) AS delivered_at, count(*) AS n
           FROM shift_entries GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY site, line, week_start, shift
                                   ORDER BY delivered_at DESC, source_path DESC) AS rn,
             count(*) OVER (PARTITION BY site, line, week_start, shift) AS deliveries,
             max(delivered_at) OVER (PARTITION BY site, line, week_start, shift) AS last_delivered_at
      FROM f)
SELECT site, line, week_start, shift, source_path AS current_path, deliveries, n AS rows, last_delivered_at
FROM r WHERE rn = 1
"""
