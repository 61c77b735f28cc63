"""Weekly and daily totals kept as partial sums per delivered workbook.

A workbook is reduced once, when it arrives, to its sums per machine and day. A
later workbook of the same slice takes the place of the earlier one, so current
totals add up the sums of the latest deliveries, and past totals those that were
the latest then. Neither goes back to the delivered rows. A workbook is delivered
at one moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstat.functions import columns as C
from millstat.operators import current as cur
from millstat.operators import weekly as wk

PART_KEYS = [*cur.SLICE_KEYS, "source_path", "machine_name", "run_date"]
WEEK = ["site", "machine_name", "week_start"]
# Sums over all rows of a machine's day, whether active or not.
DAY_SUMS = {"day_output": "actual_output", "day_machine_hours": "machine_hours", "day_man_hours": "man_hours"}
SUMS_SCHEMA = ("site STRING, line STRING, week_start DATE, shift STRING, source_path STRING, machine_name STRING, run_date DATE, "
               "delivered_at TIMESTAMP, rows BIGINT, active_rows BIGINT, output DOUBLE, machine_hours DOUBLE, man_hours DOUBLE, "
               "_out_mh DOUBLE, _out_man DOUBLE, _exp_out DOUBLE, _pos_out DOUBLE, day_output DOUBLE, day_machine_hours DOUBLE, "
               "day_man_hours DOUBLE, quality BIGINT")


def delivery_sums(entries: DataFrame) -> DataFrame:
    """The sums of every delivered workbook per machine and day; also days without active rows have one."""
    rows = cur.with_quality(cur.with_run_date(cur.with_measures(entries)))
    active = cur.is_active()
    return rows.groupBy(*PART_KEYS).agg(
        F.max("delivered_at").alias("delivered_at"), F.count("*").alias("rows"), F.count_if(active).alias("active_rows"),
        *[F.sum(F.when(active, value).otherwise(0.0)).alias(name) for name, value in wk.weekly_measures().items()],
        *[F.sum(column).alias(name) for name, column in DAY_SUMS.items()], F.sum("quality").alias("quality"))


def weekly_totals(sums: DataFrame) -> DataFrame:
    """The weekly rollup from the sums of the latest deliveries."""
    weekly = cur.current_entries(sums).filter("active_rows > 0").groupBy(*WEEK).agg(*[F.sum(m).alias(m) for m in wk.weekly_measures()])
    return wk.with_weekly_rates(weekly).select(*WEEK, *wk.WEEKLY_METRICS)


def daily_totals(sums: DataFrame) -> DataFrame:
    """Output, hours and mean quality per machine and day from the sums of the latest deliveries."""
    daily = cur.current_entries(sums).groupBy("site", "run_date", "machine_name").agg(
        *[F.sum(name).alias(column.removeprefix("actual_")) for name, column in DAY_SUMS.items()],
        (F.sum("quality") / F.sum("rows")).alias("mean_quality"))
    return daily.withColumns({"monday_week": C.monday_of("run_date"), "month": F.trunc("run_date", "month")})


def total_history(sums: DataFrame) -> DataFrame:
    """Every version of each weekly machine total, with the time for which it held.

    A slice shows one workbook from its delivery until the next one of the slice.
    A total gets a new version whenever a workbook with active rows of the machine
    comes or goes, even if the sums stay the same; it is 0 once nothing is left.
    """
    files = sums.groupBy(*cur.SLICE_KEYS, "delivered_at").agg(F.max("source_path").alias("source_path"))
    following = F.lead("delivered_at").over(Window.partitionBy(*cur.SLICE_KEYS).orderBy("delivered_at"))
    shown = files.withColumn("replaced_at", following)
    parts = sums.filter("active_rows > 0").groupBy(*cur.SLICE_KEYS, "source_path", "delivered_at", "machine_name").agg(
        *[F.sum(c).alias(c) for c in ("active_rows", "output", "man_hours")]).join(shown, [*cur.SLICE_KEYS, "source_path", "delivered_at"])
    # A machine's week has few workbooks, so its moments of change fit in a list.
    moments = parts.groupBy(*WEEK).agg(F.array_compact(F.array_distinct(F.flatten(F.collect_list(F.array("delivered_at", "replaced_at"))))).alias("_moments"))
    held = F.filter("_moments", lambda m: (m >= F.col("delivered_at")) & (F.col("replaced_at").isNull() | (m < F.col("replaced_at"))))
    covered = parts.join(moments, WEEK).select(*WEEK, F.explode(held).alias("valid_from"), "active_rows", "output", "man_hours")
    nothing = moments.select(*WEEK, F.explode("_moments").alias("valid_from"), F.lit(0).cast("bigint").alias("active_rows"),
                             F.lit(0.0).alias("output"), F.lit(0.0).alias("man_hours"))
    versions = covered.unionByName(nothing).groupBy(*WEEK, "valid_from").agg(
        F.sum("active_rows").alias("rows"), F.sum("output").alias("output"), F.sum("man_hours").alias("man_hours"))
    order = Window.partitionBy(*WEEK).orderBy("valid_from")
    return versions.select(*WEEK, F.row_number().over(order).alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                           "rows", "output", "man_hours")


WEEKLY_TOTAL_HISTORY_SQL = """
WITH f AS (SELECT site, line, week_start, shift, delivered_at, max(source_path) AS source_path FROM shift_entries GROUP BY ALL),
s AS (SELECT *, lead(delivered_at) OVER (PARTITION BY site, line, week_start, shift ORDER BY delivered_at) AS until FROM f),
e AS (SELECT e.site, e.machine_name, e.week_start, s.delivered_at AS since, s.until,
        coalesce(actual_output, 0.0) AS output, coalesce(man_hours, 0.0) AS man_hours
      FROM shift_entries e JOIN s USING (site, line, week_start, shift, delivered_at, source_path)
      WHERE greatest(actual_input, actual_output, machine_hours, man_hours) > 0),
m AS (SELECT site, machine_name, week_start, since AS valid_from FROM e
      UNION SELECT site, machine_name, week_start, until FROM e WHERE until IS NOT NULL),
v AS (SELECT m.*, count(e.since) AS rows, coalesce(sum(e.output), 0.0) AS output, coalesce(sum(e.man_hours), 0.0) AS man_hours
      FROM m LEFT JOIN e ON e.site = m.site AND e.machine_name = m.machine_name AND e.week_start = m.week_start
                        AND e.since <= m.valid_from AND (e.until IS NULL OR m.valid_from < e.until)
      GROUP BY ALL)
SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to FROM v
WINDOW w AS (PARTITION BY site, machine_name, week_start ORDER BY valid_from)
"""
