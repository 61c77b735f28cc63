"""Data-quality, gate and table-maintenance jobs over the stored tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millstat.operators import current as cur
from millstat.operators import findings as fd
from millstat.operators import production as prod
from millstat.operators import quality as q
from millstat.operators import roster as ros
from millstat.operators import sharing
from millstat.sources import Tables
from millstat.sources.results import written_once


def _rows(t: Tables) -> DataFrame:
    return cur.current_rows(t.shift_entries)


def _raw_rows(t: Tables) -> DataFrame:
    """Current rows with measures as stored (NULL kept), for the duplicate key."""
    return cur.with_run_date(cur.current_entries(t.shift_entries))


def product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.product_categories(_rows(t), t.product_lookup)


def unmapped_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.unmapped_products(_rows(t), t.product_lookup)


def missing_weeks(spark: SparkSession, tables_dir: str, acknowledged: DataFrame | None = None) -> DataFrame:
    return q.missing_weeks(_rows(Tables(spark, tables_dir)), acknowledged)


def missing_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.missing_shifts(_rows(Tables(spark, tables_dir)))


def output_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.output_anomalies(_rows(Tables(spark, tables_dir)))


def missing_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.missing_operators(_rows(Tables(spark, tables_dir)))


def weekday_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.weekday_mismatches(_rows(Tables(spark, tables_dir)))


def freshness(spark: SparkSession, tables_dir: str, as_of: dt.date = q.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.freshness(_rows(t), t.payroll_rows, as_of=as_of)


def unattributed_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unattributed_output(_rows(Tables(spark, tables_dir)))


def output_without_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses the stored machine hours (NULL kept) so missing hours count as implausible."""
    return q.output_without_hours(_rows(Tables(spark, tables_dir)))


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_audit(_raw_rows(Tables(spark, tables_dir)))


def value_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.value_rules(_rows(Tables(spark, tables_dir)))


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.completeness(_rows(Tables(spark, tables_dir)))


def production_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prod.production_table(t.shift_entries, t.product_lookup)


def shareable_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production table without names of persons and without costs."""
    t = Tables(spark, tables_dir)
    table = written_once(production_table(spark, tables_dir).select(*sharing.SHARED_COLUMNS, "operator", "comment"), "shared_rows")
    return sharing.shareable_production(table, table.select("site", "operator").distinct(), t.payroll_rows)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prod.rejected_rows(t.shift_entries, t.product_lookup)


def growth_guard(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 12, 1)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prod.growth_guard(t.shift_entries, t.product_lookup, cutoff=cutoff)


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return written_once(fd.checked_rows(t.shift_entries, t.product_lookup), "checked_rows")


def row_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows that break a check, each with all its findings."""
    return fd.row_findings(_checked(spark, tables_dir))


def validation_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = q.DEFAULT_AS_OF) -> DataFrame:
    return prod.validation_counts(_checked(spark, tables_dir), Tables(spark, tables_dir).roster, as_of=as_of)


def validation_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prod.validation_deltas(validation_counts(spark, tables_dir), t.check_history)


def publish_gate(spark: SparkSession, tables_dir: str, as_of: dt.date = q.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prod.publish_gate(prod.kept_rows(t.shift_entries, t.product_lookup), t.product_lookup, t.payroll_rows, t.roster,
                             t.shift_entries.select("site"), as_of=as_of)


def weekly_total_changes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 12, 1)) -> DataFrame:
    """Weekly machine totals that deliveries since ``cutoff`` would change in the production table."""
    t = Tables(spark, tables_dir)
    return prod.weekly_total_changes(t.shift_entries, t.product_lookup, cutoff)


def product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly output, labour cost per pound and share of output of each product category."""
    return prod.product_mix(production_table(spark, tables_dir), Tables(spark, tables_dir).product_lookup)


def changed_files(spark: SparkSession, tables_dir: str, last_write: dt.datetime | None = None,
                  margin_days: int = 3, full: bool = False) -> DataFrame:
    return prod.changed_files(Tables(spark, tables_dir).shift_entries, last_write, margin_days, full)


def unrostered_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ros.unrostered_employees(t.payroll_rows, t.roster)


def unclassified_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ros.unclassified_roster(Tables(spark, tables_dir).roster)


def roster_check_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ros.roster_check_status(t.payroll_rows, t.roster)


def roster_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ros.roster_with_defaults(Tables(spark, tables_dir).roster)


def unmatched_operators(spark: SparkSession, tables_dir: str, as_of: dt.date = q.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ros.unmatched_operators(_rows(t), t.roster, as_of=as_of)
