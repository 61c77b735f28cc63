"""Weekly KPIs against reference SQL over the stored tables, and small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millstat.operators import current as cur
from millstat.operators import weekly as wk
from millstat.plans import weekly as plan
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", ["weekly_rollup", "shift_rollup", "monthly_summary", "utilization",
                                  "running_averages"])
def test_weekly_against_sql(spark, sf_dir, duck, name):
    df = getattr(plan, name)(spark, sf_dir)
    assert_same_rows(df, duck, getattr(wk, f"{name.upper()}_SQL"))


ROLLUP_SCHEMA = ("site string, machine_name string, week_start date, actual_input double, actual_output double, "
                 "machine_hours double, man_hours double")


def _rollup(spark, rows):
    df = spark.createDataFrame(rows, ROLLUP_SCHEMA)
    return {r["machine_name"]: r for r in wk.weekly_rollup(df).collect()}


def test_rollup_counts_output_without_hours(spark):
    d = dt.date(2026, 4, 13)
    r = _rollup(spark, [("s", "A", d, 0.0, 34646.0, 8.0, 8.0), ("s", "A", d, 0.0, 39135.0, 0.0, 0.0)])["A"]
    assert r["output"] == 73781.0
    assert r["output_per_machine_hour"] == pytest.approx(34646.0 / 8)


def test_rollup_hours_above_a_day_count_zero(spark):
    d = dt.date(2026, 4, 13)
    rows = [("s", "A", d, 0.0, 17323.0, 20.0, 0.0), ("s", "A", d, 0.0, 17323.0, 20.0, 0.0),
            ("s", "A", d, 0.0, 13287.0, 713.25, 0.0)]
    r = _rollup(spark, rows)["A"]
    assert r["output"] == 47933.0 and r["machine_hours"] == 40.0
    assert r["output_per_machine_hour"] == pytest.approx(866.15)
    assert r["cost_per_pound"] is None or r["cost_per_pound"] == 0.0


def test_rollup_exact_day_and_no_hours(spark):
    d = dt.date(2026, 4, 13)
    r = _rollup(spark, [("s", "A", d, 0.0, 2400.0, 24.0, 0.0), ("s", "B", d, 0.0, 12000.0, 0.0, 0.0)])
    assert r["A"]["output_per_machine_hour"] == 100.0
    assert r["B"]["output"] == 12000.0 and r["B"]["output_per_machine_hour"] is None
    assert r["B"]["output_per_man_hour"] is None


def test_cost_per_pound_uses_rows_with_output(spark):
    d = dt.date(2026, 4, 13)
    r = _rollup(spark, [("s", "A", d, 0.0, 5000.0, 1.0, 20.0), ("s", "A", d, 0.0, 0.0, 0.0, 4.0)])["A"]
    assert r["cost_per_pound"] == pytest.approx(500.0 / 5000.0)


def test_support_view_uses_input_on_guillotine(spark):
    d = dt.date(2026, 4, 13)
    df = spark.createDataFrame([("s", "GUILLOTINE", d, 700.0, 0.0, 2.0, 2.0), ("s", "BALER", d, 700.0, 0.0, 2.0, 2.0)],
                               ROLLUP_SCHEMA)
    got = {r["machine_name"]: r["output"] for r in wk.weekly_rollup(df, support=True).collect()}
    assert got == {"GUILLOTINE": 700.0, "BALER": 0.0}


def test_scorecard_counts_idle_week_as_miss(spark):
    weeks = [dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 1, 19)]
    weekly = spark.createDataFrame(
        [("s", "EXTRUDER", weeks[0], 120000.0), ("s", "EXTRUDER", weeks[1], 100000.0),
         ("s", "BALER", weeks[2], 5.0)], "site string, machine_name string, week_start date, output double")
    machines = spark.createDataFrame([("EXTRUDER", 100.0, 100000.0), ("BALER", 80.0, None)],
                                     "machine_name string, capacity_hours double, weekly_target_lbs double")
    r = wk.target_scorecard(weekly, machines).collect()
    assert len(r) == 1 and r[0]["hits"] == [True, True, False] and r[0]["misses"] == 1
    assert r[0]["status"] == "on_target"


def test_forecast_extends_four_weeks(spark):
    base = dt.date(2026, 1, 5)
    rows = [("s", "ALL", base + dt.timedelta(days=7 * i), 100.0 + 10 * i) for i in range(5)]
    series = spark.createDataFrame(rows, "site string, machine_name string, week_start date, output double")
    got = sorted(wk.output_forecast(series).collect(), key=lambda r: r["week_start"])
    assert len(got) == 9
    assert got[-1]["forecast"] == pytest.approx(180.0)


def test_current_rows_keep_latest_delivery(spark):
    d = dt.date(2026, 4, 13)
    t1, t2 = dt.datetime(2026, 4, 20), dt.datetime(2026, 5, 1)
    schema = ("site string, line string, week_start date, shift string, source_path string, "
              "delivered_at timestamp, v int")
    df = spark.createDataFrame([("s", "L", d, "1st", "a", t1, 1), ("s", "L", d, "1st", "b", t2, 2),
                                ("s", "L", d, "2nd", "c", t1, 3)], schema)
    assert sorted(r["v"] for r in cur.current_entries(df).collect()) == [2, 3]
    assert F is not None
