"""Payroll, reconciliation and profit jobs over the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstat.operators import crew as cw
from millstat.operators import current as cur
from millstat.operators import payroll as pr
from millstat.operators import profit as pf
from millstat.operators import roster as ros
from millstat.sources import Tables
from millstat.sources.results import written_once


def payroll_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.payroll_upsert(Tables(spark, tables_dir).payroll_rows)


def pay_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.pay_periods(Tables(spark, tables_dir).payroll_rows)


def latest_pay_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.latest_pay_period(pr.payroll_upsert(Tables(spark, tables_dir).payroll_rows))


def period_crew_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pr.period_crew_hours(cur.current_rows(t.shift_entries), t.payroll_rows)


def alias_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pr.alias_hours(period_crew_hours(spark, tables_dir), t.payroll_rows, t.roster)


def payroll_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pr.payroll_reconciliation(pr.payroll_upsert(t.payroll_rows), t.roster, alias_hours(spark, tables_dir))


def gap_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.gap_ranking(payroll_reconciliation(spark, tables_dir))


def payroll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.payroll_summary(payroll_reconciliation(spark, tables_dir))


def hour_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.hour_waterfall(payroll_summary(spark, tables_dir))


def machine_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.machine_attribution(payroll_reconciliation(spark, tables_dir), Tables(spark, tables_dir).roster)


def labor_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.labor_uplift(payroll_reconciliation(spark, tables_dir))


def pseudonymized_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.pseudonymized_periods(payroll_reconciliation(spark, tables_dir))


def period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    recon = payroll_reconciliation(spark, tables_dir)
    return pr.period_report(recon, pr.machine_attribution(recon, Tables(spark, tables_dir).roster))


def match_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    profiles = cw.operator_profiles(cur.current_rows(t.shift_entries))
    return ros.match_names(t.payroll_rows, written_once(profiles.select("site", "crew_name"), "crew_names"))


def roster_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = cur.current_rows(t.shift_entries).select("site", "machine_name", "man_hours", "operator")
    return ros.roster_bootstrap(t.payroll_rows, written_once(rows, "crew_rows"))


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profit_base(cur.current_rows(Tables(spark, tables_dir).shift_entries))


def profit_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir)


def last_n_per_series(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return pf.last_n_per_series(_base(spark, tables_dir), n)


def profit_scenarios(spark: SparkSession, tables_dir: str, scenarios=None, use_uplift: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    uplift = labor_uplift(spark, tables_dir) if use_uplift else None
    return pf.profit_scenarios(_base(spark, tables_dir), t.machines, uplift, scenarios)


def profit_summary(spark: SparkSession, tables_dir: str, scenarios=None, n: int = 20) -> DataFrame:
    base = _base(spark, tables_dir)
    t = Tables(spark, tables_dir)
    rows = pf.profit_scenarios(base, t.machines, labor_uplift(spark, tables_dir), scenarios)
    return pf.profit_summary(rows, base, n)


def profit_by_machine(spark: SparkSession, tables_dir: str, prices: tuple = pf.DEFAULT_PRICES,
                      n: int = 20) -> DataFrame:
    return pf.profit_by_machine(_base(spark, tables_dir), labor_uplift(spark, tables_dir), prices, n)
