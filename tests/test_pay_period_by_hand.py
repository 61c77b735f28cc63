"""One small plant worked out by hand: crew hours, pay periods, names and feeds, through the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from millstat.plans import checks, crew, payroll, weekly
from millstat.sources.tables import SCHEMAS, table_path
from tests.builders import entries

D = dt.date
START, END = D(2026, 4, 13), D(2026, 4, 26)

# Made up for the tests: Ann also works a second shift that her roster entry does not count, Cy is in no roster,
# and one row names nobody.
SHIFTS = [
    {"sheet": "Mon", "operator": "Ann, Bob", "man_hours": 20.0, "actual_output": 600.0},
    {"sheet": "Tue", "operator": "Ann", "man_hours": 12.0, "actual_output": 240.0, "machine_name": "GRINDER"},
    {"sheet": "Wed", "operator": "Ann", "man_hours": 5.0, "actual_output": 50.0, "shift": "2nd"},
    {"sheet": "Thu", "operator": "Cy", "man_hours": 8.0, "actual_output": 110.0},
    {"sheet": "Fri", "operator": None, "man_hours": 4.0, "actual_output": 50.0},
]
# Name, first name, regular hours, overtime, vacation.
PAID = [("Able, Ann", "Ann", 40.0, 2.0, 8.0), ("Best, Bobby", "Bobby", 30.0, 0.0, 0.0), ("Dale, Dee", "Dee", 10.0, 0.0, 0.0)]
ROSTER = [(1, "site-a", "Able, Ann", "machine_operator", ["Ann"], "GRINDER", ["BALER 1"], "1st", 20.0),
          (2, "site-a", "Best, Bobby", "hybrid_sr", ["Bob"], "BALER 1", [], None, None)]


def _store(spark, folder, **tables):
    for name, rows in tables.items():
        frame = rows if hasattr(rows, "write") else spark.createDataFrame(rows, SCHEMAS[name])
        frame.write.parquet(table_path(str(folder), name))
    return str(folder)


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory):
    paid = [(i, "site-a", name, first, name.split(",")[0], "100", reg, over, 0.0, vac, 0.0, 0.0, 0.0, reg + over + vac, START, END,
             "pay.pdf", dt.datetime(2026, 4, 28)) for i, (name, first, reg, over, vac) in enumerate(PAID)]
    return _store(spark, tmp_path_factory.mktemp("plant"), shift_entries=entries(spark, SHIFTS), payroll_rows=paid, roster=ROSTER)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_crew_hours_are_split_and_follow_aliases(spark, plant):
    assert _rows(payroll.period_crew_hours(spark, plant), "crew_name", "shift", "man_hours", "output") == [
        ("Ann", "1st", 22.0, 540.0), ("Ann", "2nd", 5.0, 50.0), ("Bob", "1st", 10.0, 300.0), ("Cy", "1st", 8.0, 110.0)]
    assert _rows(payroll.alias_hours(spark, plant), "employee_name", "production_hours") == [
        ("Able, Ann", 22.0), ("Best, Bobby", 10.0), ("Dale, Dee", 0.0)]


def test_waterfall_runs_from_clock_to_gap(spark, plant):
    got = payroll.hour_waterfall(spark, plant).orderBy("step").collect()
    assert [(r.label, r.amount, r.running) for r in got] == [
        ("clock", 90.0, 90.0), ("pto", -8.0, 82.0), ("available", 82.0, 82.0), ("shipping", -20.0, 62.0),
        ("maintenance", 0.0, 62.0), ("supervision", 0.0, 62.0), ("production", -32.0, 30.0), ("gap", 30.0, 30.0)]


def test_hours_by_machine_by_site_and_without_names(spark, plant):
    assert _rows(payroll.machine_attribution(spark, plant), "machine_name", "production_hours", "clock_hours", "workers") == [
        ("BALER 1", 10.0, 30.0, ["Best, Bobby"]), ("GRINDER", 22.0, 50.0, ["Able, Ann"])]
    assert _rows(payroll.labor_uplift(spark, plant), "available", "uplift", "gap_hours", "production_hours", "periods") == [
        (True, 0.9375, 30.0, 32.0, 1)]
    assert _rows(payroll.pseudonymized_periods(spark, plant), "label", "clock_total", "production_hours", "gap_hours") == [
        ("Employee 01", 50.0, 22.0, 20.0), ("Employee 02", 30.0, 10.0, 0.0), ("Employee 03", 10.0, 0.0, 10.0)]


def test_names_match_exactly_or_by_prefix(spark, plant):
    assert _rows(payroll.match_names(spark, plant), "employee_name", "crew_name", "tier") == [
        ("Able, Ann", "Ann", "exact"), ("Best, Bobby", "Bob", "prefix"), (None, "Cy", "unmatched")]
    # Hours of a crew count in full for each of its members here.
    got = _rows(payroll.roster_bootstrap(spark, plant), "employee_name", "role", "production_aliases", "primary_machine", "secondary_machines")
    assert got == [("Able, Ann", "machine_operator", ["Ann"], "BALER 1", ["GRINDER"]),
                   ("Best, Bobby", "machine_operator", ["Bob"], "BALER 1", []), ("Dale, Dee", "shipping_receiving", [], None, [])]
    assert _rows(checks.unmatched_operators(spark, plant), "crew_name", "last_seen", "rows", "active") == [("Cy", D(2026, 4, 16), 1, False)]


def test_feeds_age_and_blank_operators(spark, plant):
    assert _rows(checks.freshness(spark, plant), "feed", "latest", "age_days", "stale", "status") == [
        ("payroll", END, 260, True, "stale"), ("production_date", D(2026, 4, 17), 269, True, "stale"),
        ("production_week", START, 273, True, "stale")]
    assert _rows(crew.operator_capture(spark, plant), "shift", "blank_output", "total_output", "blank_pct", "blank_rows", "rows", "band") == [
        ("1st", 50.0, 1000.0, 5.0, 1, 4, "amber"), ("2nd", 0.0, 50.0, 0.0, 0, 1, "green")]


def test_labor_efficiency_is_relative_to_the_best(spark, tmp_path):
    # Three rows of 20 man hours each per shift; the other machine has too few hours to be ranked.
    rows = [{"shift": s, "sheet": day, "man_hours": 20.0, "actual_output": out} for s, out in (("1st", 400.0), ("2nd", 200.0))
            for day in ("Mon", "Tue", "Wed")] + [{"shift": "3rd", "machine_name": "GRINDER", "man_hours": 20.0}]
    got = crew.labor_efficiency(spark, _store(spark, tmp_path, shift_entries=entries(spark, rows)))
    assert _rows(got, "kind", "group_name", "lbs_per_man_hour", "pct_of_best", "rank") == [
        ("machine", "BALER 1", 15.0, 100.0, 1), ("shift", "1st", 20.0, 100.0, 1), ("shift", "2nd", 10.0, 50.0, 2)]
    assert _rows(got.where("kind = 'shift'"), "dollars_per_lb") == [(1.25,), (2.5,)]


def test_latest_week_against_the_four_before(spark, tmp_path):
    weeks = [START + dt.timedelta(days=7 * i) for i in range(6)]
    rows = [{"week_start": w, "week_end": w + dt.timedelta(days=5), "source_path": f"{w}.xlsx", "actual_output": out, "man_hours": 4.0}
            for w, out in zip(weeks, (9000.0, 100.0, 200.0, 300.0, 400.0, 500.0))]
    got = weekly.latest_vs_baseline(spark, _store(spark, tmp_path, shift_entries=entries(spark, rows)))
    assert _rows(got, "week_start", "output", "baseline_output", "output_dev_pct", "cost_alert") == [(weeks[-1], 500.0, 250.0, 100.0, True)]
