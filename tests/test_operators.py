"""Operator semantics on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millstat.functions import columns as C
from millstat.operators import crew, current as cur, payroll, production, profit, quality, runlog
from millstat.sources.tables import SCHEMAS
from tests.builders import entries, lookup

D = dt.date


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_title_case_capitalises_each_letter_run(spark):
    df = spark.createDataFrame([("mary-ann",), ("o'BRIEN",), ("jo",)], "n string")
    got = [r[0] for r in df.select(C.title_case("n")).collect()]
    assert got == ["Mary-Ann", "O'Brien", "Jo"]


def test_crew_allocation_splits_and_drops_blank_crews(spark):
    e = entries(spark, [{"operator": " ann,, bob ,", "actual_output": 120.0, "man_hours": 8.0, "actual_input": 50.0},
                        {"operator": None}, {"operator": "  "}])
    got = crew.crew_allocation(cur.current_rows(e)).orderBy("position").collect()
    assert [(r["operator_name"], r["output"], r["man_hours"], r["actual_input"]) for r in got] == [
        ("Ann", 60.0, 4.0, 50.0), ("Bob", 60.0, 4.0, 50.0)]
    assert got[0]["labor_cost"] == 100.0


def test_latest_delivery_replaces_slice(spark):
    e = entries(spark, [{"source_path": "old.xlsx", "actual_output": 1000.0},
                        {"source_path": "new.xlsx", "delivered_at": dt.datetime(2026, 6, 1), "actual_output": 2500.0},
                        {"shift": "2nd", "source_path": "other.xlsx", "actual_output": 2000.0}])
    got = sorted(r["actual_output"] for r in cur.current_rows(e).collect())
    assert got == [2000.0, 2500.0]


def _weekly_series(spark, outputs):
    rows = []
    for i, out in enumerate(outputs):
        ws = D(2026, 1, 5) + dt.timedelta(days=7 * i)
        rows.append({"week_start": ws, "week_end": ws + dt.timedelta(days=5), "sheet_date": ws,
                     "actual_output": out, "source_path": f"w{i}.xlsx"})
    return cur.current_rows(entries(spark, rows))


def test_output_anomaly_flags_outlier_only(spark):
    base = [8000.0, 12000.0, 9000.0, 11500.0, 10000.0, 8500.0, 11000.0, 10000.0]
    assert len(quality.output_anomalies(_weekly_series(spark, base + [1000.0])).collect()) == 1
    assert quality.output_anomalies(_weekly_series(spark, base + [10300.0])).count() == 0
    assert quality.output_anomalies(_weekly_series(spark, base + [12500.0])).count() == 0


def test_duplicates_count_extra_copies(spark):
    e = entries(spark, [{}, {}, {}, {"operator": "Bob"}])
    raw = cur.with_run_date(cur.current_entries(e))
    row = one(quality.duplicate_audit(raw))
    assert (row["extra_copies"], row["groups"]) == (2, 1)
    table = production.production_table(e, lookup(spark))
    assert sorted(r["entry_id"] for r in table.collect()) == [1, 4]
    rejected = production.rejected_rows(e, lookup(spark)).collect()
    assert sorted((r["entry_id"], r["reason"]) for r in rejected) == [(2, "duplicate"), (3, "duplicate")]


def test_production_table_drops_templates_and_empties(spark):
    e = entries(spark, [{"input_item": " Totals "}, {"input_item": None}, {"input_item": "  "},
                        {"actual_input": None, "actual_output": 0.0, "machine_hours": None, "man_hours": 0.0,
                         "operator": " "},
                        {"output_product": " PP Resin ", "machine_hours": None}])
    rows = production.production_table(e, lookup(spark)).collect()
    assert len(rows) == 1 and rows[0]["output_product"] == "PP resin" and rows[0]["machine_hours"] == 0.0
    assert rows[0]["quality_score"] == 25 + 40
    reasons = sorted(r["reason"] for r in production.rejected_rows(e, lookup(spark)).collect())
    assert reasons == ["empty", "template", "template", "template"]


def _gate(spark, e, payroll_rows=None, roster_rows=None, as_of=D(2027, 1, 11)):
    pay = spark.createDataFrame(payroll_rows or [], SCHEMAS["payroll_rows"])
    ros = spark.createDataFrame(roster_rows or [], SCHEMAS["roster"])
    kept = production.kept_rows(e, lookup(spark))
    return one(production.publish_gate(kept, lookup(spark), pay, ros, e.select("site"), as_of=as_of))


def test_gate_blocks_on_five_unmapped_rows(spark):
    five = [{"output_product": "Mystery", "operator": f"op{i}"} for i in range(5)]
    assert _gate(spark, entries(spark, five))["reasons"] == ["unmapped_products"]
    assert _gate(spark, entries(spark, five[:3]))["blocked"] is False


def test_gate_passes_rows_typed_twice_and_wrong_dates(spark):
    e = entries(spark, [{}, {}, {"sheet": "Tue", "sheet_date": D(2026, 4, 16)}])
    assert tuple(_gate(spark, e, as_of=D(2026, 4, 20))) == ("site-a", False, [])


def test_gate_stops_a_faulty_candidate(spark):
    kept = production.kept_rows(entries(spark, [{}, {"machine_name": "GRINDER"}]), lookup(spark))
    faulty = kept.unionByName(kept.filter("machine_name = 'GRINDER'")).withColumn("sheet", F.lit("Tue"))
    pay, ros = (spark.createDataFrame([], SCHEMAS[n]) for n in ("payroll_rows", "roster"))
    row = one(production.publish_gate(faulty, lookup(spark), pay, ros, kept.select("site"), as_of=D(2026, 4, 20)))
    assert row["blocked"] and row["reasons"] == ["duplicates", "weekday_mismatch"]


def test_product_mix_by_hand(spark):
    rows = [{"output_product": "PP Resin", "actual_output": 300.0, "man_hours": 4.0},
            {"output_product": "PP resin", "actual_output": 100.0, "man_hours": 2.0, "operator": "Bob"},
            {"output_product": "PP resin", "actual_output": 0.0, "man_hours": 9.0},
            {"output_product": " ", "actual_output": 600.0, "man_hours": 0.0},
            {"output_product": "Cardboard Bales", "actual_output": 0.0, "man_hours": 1.0},
            {"site": "site-b", "actual_output": 0.0, "man_hours": 1.0}]
    got = production.product_mix(production.production_table(entries(spark, rows), lookup(spark)), lookup(spark))
    april = D(2026, 4, 1)
    assert sorted(map(tuple, got.collect())) == [
        ("site-a", april, "Other", 600.0, 1.0, 0.6, 0.0), ("site-a", april, "PP - Resin", 400.0, 15.0, 0.4, 0.375),
        ("site-b", april, "Fiber - Bales", 0.0, 1.0, None, None)]


def test_weekly_total_changes_by_hand(spark):
    late = {"delivered_at": dt.datetime(2026, 12, 2), "source_path": "reports/b.xlsx"}
    rows = [{}, {"shift": "2nd"}, {"machine_name": "GRINDER"}, {"machine_name": "GRINDER", "line": "L2"},
            # The first shift is sent again without the grinder's row and with one of a new machine; line 2 as it was.
            late | {"actual_output": 150.0}, late | {"machine_name": "SHREDDER"}, late | {"machine_name": "GRINDER", "line": "L2"}]
    got = production.weekly_total_changes(entries(spark, rows), lookup(spark)).collect()
    week = D(2026, 4, 13)
    assert sorted(map(tuple, got)) == [
        ("site-a", "BALER 1", week, "changed", 2, 2, 200.0, 250.0, 4.0, 4.0), ("site-a", "GRINDER", week, "changed", 2, 1, 200.0, 100.0, 4.0, 2.0),
        ("site-a", "SHREDDER", week, "added", 0, 1, 0.0, 100.0, 0.0, 2.0)]
    assert production.weekly_total_changes(entries(spark, rows), lookup(spark), dt.datetime(2027, 1, 1)).count() == 0


def test_reconciliation_buckets_and_costs(spark):
    recon_in = spark.createDataFrame(
        [("s", "Doe, Ann", D(2026, 1, 5), D(2026, 1, 18), 80.0, 4.0, 2.0, 8.0, 0.0, 0.0, 0.0)],
        "site string, employee_name string, period_start date, period_end date, reg double, ot1 double, "
        "ot2 double, vac double, hol double, sick double, other double")
    latest = payroll.with_hour_totals(recon_in)
    ros = spark.createDataFrame([(1, "s", "Doe, Ann", "machine_operator", ["Ann"], None, [], None, 25.0)],
                                SCHEMAS["roster"])
    credited = spark.createDataFrame([("s", "Doe, Ann", D(2026, 1, 5), D(2026, 1, 18), 60.0)],
                                     "site string, employee_name string, period_start date, period_end date, "
                                     "production_hours double")
    row = one(payroll.payroll_reconciliation(latest, ros, credited))
    assert row["gap_hours"] == 26.0
    assert row["labor_cost_clock"] == 2450.0 and row["labor_cost_production"] == 1500.0


def test_profit_scenario_with_uplift(spark):
    base = spark.createDataFrame([("s", "EXTRUDER", D(2026, 1, 5), 10000.0, 10000.0, 10.0, 16.0, 400.0)],
                                 "site string, machine_name string, week_start date, output double, input double, "
                                 "machine_hours double, man_hours double, labor double")
    machines = spark.createDataFrame([("EXTRUDER", 0, 1, 1.0, None, 0.0, 0.0, 0.0)], SCHEMAS["machines"])
    uplift = spark.createDataFrame([("s", True, 0.25)], "site string, available boolean, uplift double")
    rows = profit.profit_scenarios(base, machines, uplift, scenarios=[("default", 0.20, 0.05, 0.03)])
    row = one(rows.filter(F.col("scenario") == "default"))
    assert row["revenue"] == pytest.approx(2000.0) and row["profit"] == pytest.approx(700.0)
    assert row["margin_pct"] == pytest.approx(35.0)


def test_run_sessions_with_and_without_milliseconds(spark):
    lines = ["2026-01-05 06:00:00,100 INFO ==== START weekly update ====",
             "2026-01-05 06:00:30,000 WARNING slow fetch",
             "2026-01-05 06:01:01,100 INFO ==== END weekly update ====",
             "2026-01-12 06:00:00 INFO ==== START weekly update ====",
             "2026-01-12 06:00:51 INFO ==== END weekly update ====",
             "2026-01-12 06:00:52 INFO trailing line"]
    log = spark.createDataFrame([("logs/s/weekly_update.log", i + 1, t) for i, t in enumerate(lines)]
                                + [("logs/s/weekly_update.log", 0, "2026-01-01 00:00:00 INFO before any run")],
                                SCHEMAS["run_log"])
    got = sorted(runlog.run_sessions(log).collect(), key=lambda r: r["run_no"])
    assert [r["runtime_s"] for r in got] == [pytest.approx(61.0), pytest.approx(51.0)]
    assert [r["lines"] for r in got] == [3, 3] and got[0]["warnings"] == 1


def test_sessionize_across_blocks(spark):
    rows = [("src", i, "START" if i in (3, 9) else "x") for i in range(1, 15)]
    df = spark.createDataFrame(rows, "source string, line_no long, line string")
    got = runlog.sessionize(df, "source", "line_no", F.col("line") == "START", block=4).orderBy("line_no").collect()
    assert [r["session_no"] for r in got] == [None, None] + [1] * 6 + [2] * 6


def test_validation_deltas_report_moved_counters(spark):
    counts = spark.createDataFrame([("s", "blank_operator_rows", 368), ("s", "total_rows", 10)],
                                   "site string, metric string, value bigint")
    hist = spark.createDataFrame(
        [("s", dt.datetime(2026, 1, 5), "blank_operator_rows", 356, False),
         ("s", dt.datetime(2026, 1, 5), "total_rows", 10, False),
         ("s", dt.datetime(2026, 1, 12), "blank_operator_rows", 1, True)], SCHEMAS["check_history"])
    row = one(production.validation_deltas(counts, hist))
    assert (row["metric"], row["previous"], row["current"], row["delta"]) == ("blank_operator_rows", 356, 368, 12)


def test_latest_delivery_ties_on_time_go_to_greater_path(spark):
    same = dt.datetime(2026, 5, 1)
    e = entries(spark, [{"source_path": "reports/a.xlsx", "delivered_at": same, "actual_output": 1.0},
                        {"source_path": "reports/b.xlsx", "delivered_at": same, "actual_output": 2.0},
                        {"source_path": "reports/b.xlsx", "delivered_at": same, "actual_output": 3.0, "sheet": "Tue"}])
    got = sorted(r["actual_output"] for r in cur.current_entries(e).collect())
    assert got == [2.0, 3.0]


def test_crew_allocation_ignores_blank_crews_of_every_shape(spark):
    e = entries(spark, [{"operator": ","}, {"operator": " ,\t, "}, {"operator": ""}, {"operator": None},
                        {"operator": "\tann\t", "actual_output": 10.0}])
    got = [(r["operator_name"], r["crew"], r["output"]) for r in crew.crew_allocation(cur.current_rows(e)).collect()]
    assert got == [("Ann", 1, 10.0)]


def test_half_even_rounding_on_decimal_value(spark):
    df = spark.createDataFrame([(19.59 * 61.5,), (2.675,), (0.125,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(C.round_half_even("x", 2)).collect()]
    assert got == [1204.78, 2.68, 0.12, -1.0]
