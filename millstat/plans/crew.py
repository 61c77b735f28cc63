"""Crew KPI jobs over the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstat.operators import crew as cw
from millstat.operators import current as cur
from millstat.operators import operator_index as index
from millstat.operators.production import production_table
from millstat.sources import Tables
from millstat.sources.results import written_once


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.current_rows(Tables(spark, tables_dir).shift_entries)


def _alloc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cw.crew_allocation(_rows(spark, tables_dir))


def crew_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _alloc(spark, tables_dir).select(*cw.ALLOCATION_COLUMNS)


def top_operators(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return cw.top_operators(_alloc(spark, tables_dir), n)


def operator_productivity(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return cw.operator_productivity(_alloc(spark, tables_dir), n)


def operator_machine_matrix(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    hours = cw.operator_machine_hours(_alloc(spark, tables_dir))
    return cw.operator_machine_matrix(written_once(hours, "operator_machine_hours"), Tables(spark, tables_dir).machines, n)


def operator_trend(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return cw.operator_trend(_alloc(spark, tables_dir), n)


def operator_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cw.operator_profiles(_rows(spark, tables_dir))


def approx_crew_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cw.approx_crew_reach(_rows(spark, tables_dir))


def labor_efficiency(spark: SparkSession, tables_dir: str, weeks: int = 26) -> DataFrame:
    return cw.labor_efficiency(_rows(spark, tables_dir), weeks=weeks)


def operator_capture(spark: SparkSession, tables_dir: str, weeks: int = 12) -> DataFrame:
    return cw.operator_capture(_rows(spark, tables_dir), weeks=weeks)


def blank_signatures(spark: SparkSession, tables_dir: str, weeks: int = 12) -> DataFrame:
    return cw.blank_signatures(_rows(spark, tables_dir), weeks=weeks)


def operator_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every operator's output against the normal rate of the same machines and products."""
    t = Tables(spark, tables_dir)
    return index.operator_index(production_table(t.shift_entries, t.product_lookup))
