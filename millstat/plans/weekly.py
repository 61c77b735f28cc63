"""Weekly KPI jobs: each reads the stored tables of a folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstat.operators import current as cur
from millstat.operators import quality as q
from millstat.operators import weekly as wk
from millstat.sources import Tables
from millstat.sources.results import written_once


def _weekly(spark: SparkSession, tables_dir: str, support: bool = False, **kw) -> DataFrame:
    rows = cur.current_rows(Tables(spark, tables_dir).shift_entries)
    return wk.weekly_rollup(rows, support=support, **kw)


def weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, machine and file week: totals and hour-matched rates."""
    return _weekly(spark, tables_dir)


def weekly_rollup_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly rollup with unweighed guillotine output taken from its input."""
    return _weekly(spark, tables_dir, support=True)


def shift_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cur.current_rows(Tables(spark, tables_dir).shift_entries)
    return wk.shift_rollup(rows)


def running_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wk.running_averages(_weekly(spark, tables_dir))


def utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wk.utilization(_weekly(spark, tables_dir), Tables(spark, tables_dir).machines)


def target_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wk.target_vs_actual(_weekly(spark, tables_dir, support=True), Tables(spark, tables_dir).machines)


def target_scorecard(spark: SparkSession, tables_dir: str, lookback: int = 8) -> DataFrame:
    return wk.target_scorecard(_weekly(spark, tables_dir, support=True), Tables(spark, tables_dir).machines,
                               lookback=lookback)


def output_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wk.output_forecast(target_vs_actual(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wk.monthly_summary(_weekly(spark, tables_dir))


def recent_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wk.recent_trends(monthly_summary(spark, tables_dir))


def latest_vs_baseline(spark: SparkSession, tables_dir: str, cost_threshold: float = 0.10) -> DataFrame:
    return wk.latest_vs_baseline(written_once(_weekly(spark, tables_dir), "weekly_rollup"), cost_threshold=cost_threshold)


def last_n_weeks(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return wk.last_n_weeks(_weekly(spark, tables_dir), n=n)


def site_comparison(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    return wk.site_comparison(written_once(_weekly(spark, tables_dir, keep_numerators=True), "weekly_rollup"), n=n)


def site_week_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per site and machine for the site's latest week: totals, running
    mean, target status and data-quality counts."""
    t = Tables(spark, tables_dir)
    rows = cur.current_rows(t.shift_entries)
    weekly = wk.weekly_rollup(rows)
    latest = weekly.join(weekly.groupBy("site").agg(F.max("week_start").alias("week_start")),
                         ["site", "week_start"], "left_semi")
    ra = wk.running_averages(weekly).select("site", "machine_name", "week_start", "output_ra")
    support = wk.weekly_rollup(rows, support=True)
    tva = wk.target_vs_actual(support, t.machines).select("site", "machine_name", "week_start", "target", "hit")
    score = wk.target_scorecard(support, t.machines).select("site", "machine_name", "misses")
    products = q.with_product_category(rows, t.product_lookup)
    counts = (products.groupBy("site", "machine_name", "week_start").agg(
        F.count_if(q.blank_operator()).alias("blank_operator_rows"),
        F.count_if(F.col("product").isNotNull() & F.col("category").isNull()).alias("unmapped_product_rows")))
    keys = ["site", "machine_name", "week_start"]
    out = (latest.join(ra, keys, "left").join(tva, keys, "left").join(score, ["site", "machine_name"], "left")
           .join(counts, keys, "left"))
    return out.select("site", "machine_name", "week_start", "output", "output_per_machine_hour",
                      "cost_per_pound", "output_ra", "target", "hit", "misses",
                      F.coalesce("blank_operator_rows", F.lit(0)).cast("bigint").alias("blank_operator_rows"),
                      F.coalesce("unmapped_product_rows", F.lit(0)).cast("bigint").alias("unmapped_product_rows"))
