"""Weekly production KPIs per site and machine.

Weekly figures group by the file's week_start (which may be a Sunday), not by
the Monday of the run date. All inputs are current rows (see ``current``).
Every window here runs on weekly or monthly rows, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstat.functions import columns as C
from millstat.operators.current import CURRENT_ROWS_SQL, LABOR_RATE, is_active, support_output

WEEKLY_METRICS = ["output", "machine_hours", "man_hours", "labor_cost", "total_expense",
                  "output_per_machine_hour", "output_per_man_hour", "cost_per_pound"]


def weekly_measures(labor_rate: float = LABOR_RATE) -> dict[str, Column]:
    """What an active row adds to its week: totals, and numerators of only the rows that have the matching hours."""
    ok_mh, out = C.hours_in_day("machine_hours"), F.col("actual_output")
    return {
        "output": out,
        "machine_hours": F.when(ok_mh, F.col("machine_hours")).otherwise(0.0),
        "man_hours": F.col("man_hours"),
        "_out_mh": F.when(ok_mh, out).otherwise(0.0),
        "_out_man": F.when(F.col("man_hours") > 0, out).otherwise(0.0),
        "_exp_out": F.when(out > 0, F.col("man_hours") * labor_rate).otherwise(0.0),
        "_pos_out": F.when(out > 0, out).otherwise(0.0),
    }


def with_weekly_rates(weekly: DataFrame, labor_rate: float = LABOR_RATE) -> DataFrame:
    """Costs and rates from weekly sums of the measures; a zero denominator gives NULL."""
    return weekly.withColumn("labor_cost", F.col("man_hours") * labor_rate).withColumns({
        "total_expense": F.col("labor_cost"),
        "output_per_machine_hour": C.safe_div("_out_mh", "machine_hours"),
        "output_per_man_hour": C.safe_div("_out_man", "man_hours"),
        "cost_per_pound": C.safe_div("_exp_out", "_pos_out"),
    })


def weekly_rollup(rows: DataFrame, labor_rate: float = LABOR_RATE, support: bool = False,
                  keep_numerators: bool = False) -> DataFrame:
    """Per (site, machine_name, week_start) over active current rows.

    Machine hours outside (0, 24] count as 0; each rate divides only the output
    of rows that have the matching hours, and a zero denominator gives NULL.
    With ``support`` the guillotine substitution is applied first.
    """
    active = rows.filter(is_active())
    if support:
        active = support_output(active)
    weekly = active.groupBy("site", "machine_name", "week_start").agg(
        *[F.sum(value).alias(name) for name, value in weekly_measures(labor_rate).items()])
    cols = ["site", "machine_name", "week_start"] + WEEKLY_METRICS
    if keep_numerators:
        cols.append("_out_mh")
    return with_weekly_rates(weekly, labor_rate).select(*cols)


def shift_rollup(rows: DataFrame, labor_rate: float = LABOR_RATE,
                 shifts: tuple[str, ...] = ("1st", "2nd", "3rd")) -> DataFrame:
    """Weekly totals per (machine, shift) and per shift over all machines ('ALL').

    Raw machine hours, no matched numerators. Both levels come from one
    grouping-sets aggregate over a single scan.
    """
    base = rows.filter(is_active() & F.col("shift").isin(list(shifts)))
    agg = (base.groupingSets(
        [["site", "week_start", "shift", "machine_name"], ["site", "week_start", "shift"]],
        "site", "week_start", "shift", "machine_name")
        .agg(F.sum("actual_output").alias("output"), F.sum("machine_hours").alias("machine_hours"),
             F.sum("man_hours").alias("man_hours"), F.grouping("machine_name").alias("_g")))
    return (agg.withColumn("machine_name", F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("machine_name")))
            .withColumn("total_expense", F.col("man_hours") * labor_rate)
            .withColumn("output_per_hour", C.safe_div("output", "machine_hours"))
            .withColumn("cost_per_pound", C.safe_div("total_expense", "output"))
            .select("site", "machine_name", "week_start", "shift", "output", "machine_hours",
                    "man_hours", "total_expense", "output_per_hour", "cost_per_pound"))


def running_averages(weekly: DataFrame, window: int = 4) -> DataFrame:
    """<metric>_ra: mean of the non-NULL values among this and the preceding
    ``window - 1`` observed weeks of the same machine series."""
    w = (Window.partitionBy("site", "machine_name").orderBy("week_start")
         .rowsBetween(-(window - 1), 0))
    return weekly.select("site", "machine_name", "week_start",
                         *[F.avg(m).over(w).alias(f"{m}_ra") for m in WEEKLY_METRICS])


def tracked_machines(machines: DataFrame) -> DataFrame:
    return (machines.filter(F.col("weekly_target_lbs").isNotNull())
            .select("machine_name", F.col("weekly_target_lbs").alias("target"), "capacity_hours"))


def _latest_week_per_site(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("site").agg(F.max("week_start").alias("week_start"))


def utilization(weekly: DataFrame, machines: DataFrame) -> DataFrame:
    """Latest-week utilisation of tracked machines against weekly capacity, with bands."""
    latest = weekly.join(_latest_week_per_site(weekly), ["site", "week_start"], "left_semi")
    cap = tracked_machines(machines)
    pct = F.when(F.col("capacity_hours") > 0,
                 C.round_half_up(F.lit(100.0) * F.col("machine_hours") / F.col("capacity_hours"), 1)
                 ).otherwise(F.lit(0.0))
    out = (latest.join(cap, "machine_name").withColumn("utilization_pct", pct)
           .withColumn("band", F.when(F.col("utilization_pct") >= 90, "high")
                       .when(F.col("utilization_pct") >= 70, "good")
                       .when(F.col("utilization_pct") >= 50, "fair").otherwise("low")))
    return out.select("site", "machine_name", "week_start", "machine_hours", "capacity_hours",
                      "utilization_pct", "band")


def target_vs_actual(weekly_support: DataFrame, machines: DataFrame) -> DataFrame:
    """Tracked machines' weekly output against target, plus an 'ALL' row per week.

    The 'ALL' target is the sum of every configured target, while its output
    sums the tracked machines only.
    """
    tracked = tracked_machines(machines).select("machine_name", "target")
    per_machine = weekly_support.select("site", "machine_name", "week_start", "output").join(tracked, "machine_name")
    total_target = machines.select(F.sum("weekly_target_lbs")).scalar()
    all_rows = (per_machine.groupBy("site", "week_start").agg(F.sum("output").alias("output"))
                .withColumn("machine_name", F.lit("ALL")).withColumn("target", total_target))
    both = per_machine.unionByName(all_rows)
    return (both.withColumn("hit", F.col("output") >= F.col("target"))
            .withColumn("gap", F.col("output") - F.col("target"))
            .select("site", "machine_name", "week_start", "output", "target", "hit", "gap"))


def last_site_weeks(weekly: DataFrame, n: int) -> DataFrame:
    """(site, week_start, rank) for the n latest distinct observed weeks per site (rank 1 = latest)."""
    weeks = weekly.select("site", "week_start").distinct()
    w = Window.partitionBy("site").orderBy(F.col("week_start").desc())
    return weeks.withColumn("week_rank", F.row_number().over(w)).filter(F.col("week_rank") <= n)


def target_scorecard(weekly_support: DataFrame, machines: DataFrame, lookback: int = 8) -> DataFrame:
    """Hits and misses of tracked machines over the site's last ``lookback`` observed weeks.

    A week in which the machine has no row counts as a miss.
    """
    tracked = tracked_machines(machines).select("machine_name", "target")
    weeks = last_site_weeks(weekly_support, lookback).select("site", "week_start")
    seen = weekly_support.select("site", "machine_name").distinct().join(tracked, "machine_name")
    # At most `lookback` weeks per tracked machine of a site: a bounded expansion.
    grid = seen.join(weeks, "site")
    outputs = weekly_support.select("site", "machine_name", "week_start", "output")
    scored = (grid.join(outputs, ["site", "machine_name", "week_start"], "left")
              .withColumn("hit", F.coalesce(F.col("output") >= F.col("target"), F.lit(False))))
    agg = (scored.groupBy("site", "machine_name")
           .agg(F.array_sort(F.collect_list(F.struct("week_start", "hit"))).alias("_h")))
    hits = F.transform("_h", lambda s: s["hit"])
    misses = F.size(F.filter(hits, lambda h: ~h))
    return (agg.select("site", "machine_name", hits.alias("hits"), misses.cast("int").alias("misses"))
            .withColumn("status", F.when(F.col("misses") <= 1, "on_target")
                        .when(F.col("misses") <= 3, "needs_attention").otherwise("below_target")))


def output_forecast(series: DataFrame, fit_points: int = 8, min_points: int = 4, ahead: int = 4) -> DataFrame:
    """Least-squares line through each series' last points, evaluated weekly from
    its first fitted week to ``ahead`` weeks past the fitted count."""
    keys = ["site", "machine_name"]
    w = Window.partitionBy(*keys).orderBy(F.col("week_start").desc())
    ranked = (series.select(*keys, "week_start", "output")
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("_count", F.count("*").over(Window.partitionBy(*keys))))
    pts = ranked.filter((F.col("_rn") <= fit_points) & (F.col("_count") >= min_points))
    first = F.min("week_start").over(Window.partitionBy(*keys))
    pts = pts.withColumn("_first", first).withColumn("_x", F.datediff("week_start", "_first").cast("double"))
    fit = pts.groupBy(*keys, "_first").agg(
        F.regr_slope("output", "_x").alias("_b"), F.regr_intercept("output", "_x").alias("_a"),
        F.count("*").cast("int").alias("_n"))
    steps = fit.select(*keys, "_first", "_a", "_b",
                       F.explode(F.sequence(F.lit(0), F.col("_n") + F.lit(ahead - 1))).alias("_i"))
    return steps.select(*keys, F.date_add("_first", F.col("_i") * 7).alias("week_start"),
                        (F.col("_a") + F.col("_b") * (F.col("_i") * 7.0)).alias("forecast"))


def monthly_summary(weekly: DataFrame) -> DataFrame:
    """Per site and month of week_start, with change against the previous observed month."""
    monthly = (weekly.groupBy("site", F.trunc("week_start", "month").alias("month"))
               .agg(F.sum("output").alias("output"), F.sum("total_expense").alias("total_expense"),
                    F.sum("machine_hours").alias("machine_hours")))
    w = Window.partitionBy("site").orderBy("month")
    prev_out, prev_exp = F.lag("output").over(w), F.lag("total_expense").over(w)
    return monthly.select(
        "site", "month", "output", "total_expense", "machine_hours",
        (F.col("total_expense") / F.greatest(F.col("output"), F.lit(1.0))).alias("cost_per_pound"),
        _pct_change(F.col("output"), prev_out).alias("output_change_pct"),
        _pct_change(F.col("total_expense"), prev_exp).alias("expense_change_pct"))


def _pct_change(cur, prev):
    return F.when(prev != 0, F.lit(100.0) * (cur - prev) / prev)


def recent_trends(monthly: DataFrame) -> DataFrame:
    """The last observed month of each site against the previous one (sites with two or more months)."""
    w = Window.partitionBy("site").orderBy(F.col("month").desc())
    ranked = monthly.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    cur = ranked.filter(F.col("_r") == 1).drop("_r")
    prev = ranked.filter(F.col("_r") == 2).select(
        "site", F.col("month").alias("previous_month"),
        *[F.col(c).alias(f"previous_{c}") for c in ["output", "total_expense", "machine_hours", "cost_per_pound"]])
    j = cur.join(prev, "site")
    return j.select(
        "site", "month", "previous_month",
        "output", "previous_output", _pct_change(F.col("output"), F.col("previous_output")).alias("output_change_pct"),
        "total_expense", "previous_total_expense",
        _pct_change(F.col("total_expense"), F.col("previous_total_expense")).alias("expense_change_pct"),
        "machine_hours", "previous_machine_hours",
        _pct_change(F.col("machine_hours"), F.col("previous_machine_hours")).alias("hours_change_pct"),
        "cost_per_pound", "previous_cost_per_pound",
        _pct_change(F.col("cost_per_pound"), F.col("previous_cost_per_pound")).alias("cost_change_pct"))


def latest_vs_baseline(weekly: DataFrame, baseline_weeks: int = 4, cost_threshold: float = 0.10) -> DataFrame:
    """Latest-week machine metrics against means over the preceding site-wide observed weeks."""
    ranks = last_site_weeks(weekly, baseline_weeks + 1)
    ranked = weekly.join(ranks, ["site", "week_start"])
    latest = ranked.filter(F.col("week_rank") == 1)
    base = (ranked.filter(F.col("week_rank") > 1).groupBy("site", "machine_name")
            .agg(F.avg("output").alias("baseline_output"),
                 F.avg("cost_per_pound").alias("baseline_cost_per_pound")))
    j = latest.join(base, ["site", "machine_name"], "left")
    return j.select(
        "site", "machine_name", "week_start", "output", "cost_per_pound", "baseline_output",
        "baseline_cost_per_pound",
        F.when(F.col("baseline_output") > 0,
               F.lit(100.0) * (F.col("output") - F.col("baseline_output")) / F.col("baseline_output")
               ).alias("output_dev_pct"),
        F.coalesce(F.col("cost_per_pound") > cost_threshold, F.lit(False)).alias("cost_alert"))


def last_n_weeks(weekly: DataFrame, n: int = 20, series_weeks: int = 12) -> DataFrame:
    """Weekly machine rows in each site's last n observed weeks, with the site's weekly output."""
    ranks = last_site_weeks(weekly, max(n, series_weeks))
    site_out = weekly.groupBy("site", "week_start").agg(F.sum("output").alias("site_week_output"))
    j = (weekly.join(ranks.filter(F.col("week_rank") <= n), ["site", "week_start"])
         .join(site_out, ["site", "week_start"]))
    return j.select("site", "machine_name", "week_start", "output", "site_week_output",
                    (F.col("week_rank") <= series_weeks).alias("in_last_12"))


def site_comparison(weekly_with_numerators: DataFrame, n: int = 12) -> DataFrame:
    """Rank sites per machine by output per plausible machine hour over a common window."""
    wk = weekly_with_numerators
    start = wk.select(F.date_sub(F.max("week_start"), 7 * (n - 1))).scalar()
    agg = (wk.filter(F.col("week_start") >= start).groupBy("machine_name", "site")
           .agg(F.sum("output").alias("output"), F.sum("machine_hours").alias("machine_hours"),
                F.sum("_out_mh").alias("_out_mh")))
    agg = agg.withColumn("rate", C.safe_div("_out_mh", "machine_hours"))
    w = Window.partitionBy("machine_name").orderBy(F.col("rate").desc_nulls_last(), F.col("site"))
    return agg.select("machine_name", "site", "output", "machine_hours", "rate",
                      F.row_number().over(w).alias("rank"))


WEEKLY_ROLLUP_SQL = f"""
WITH {CURRENT_ROWS_SQL},
act AS (SELECT * FROM curd WHERE actual_input > 0 OR actual_output > 0 OR machine_hours > 0 OR man_hours > 0)
SELECT site, machine_name, week_start,
  sum(actual_output) AS output,
  sum(CASE WHEN machine_hours > 0 AND machine_hours <= 24 THEN machine_hours ELSE 0 END) AS machine_hours,
  sum(man_hours) AS man_hours,
  25 * sum(man_hours) AS labor_cost,
  25 * sum(man_hours) AS total_expense,
  sum(CASE WHEN machine_hours > 0 AND machine_hours <= 24 THEN actual_output ELSE 0 END)
    / nullif(sum(CASE WHEN machine_hours > 0 AND machine_hours <= 24 THEN machine_hours ELSE 0 END), 0)
    AS output_per_machine_hour,
  sum(CASE WHEN man_hours > 0 THEN actual_output ELSE 0 END) / nullif(sum(man_hours), 0) AS output_per_man_hour,
  sum(CASE WHEN actual_output > 0 THEN 25 * man_hours ELSE 0 END)
    / nullif(sum(CASE WHEN actual_output > 0 THEN actual_output ELSE 0 END), 0) AS cost_per_pound
FROM act GROUP BY site, machine_name, week_start
"""

SHIFT_ROLLUP_SQL = f"""
WITH {CURRENT_ROWS_SQL},
act AS (SELECT * FROM curd WHERE (actual_input > 0 OR actual_output > 0 OR machine_hours > 0 OR man_hours > 0)
        AND shift IN ('1st', '2nd', '3rd')),
g AS (
  SELECT site, machine_name, week_start, shift, sum(actual_output) AS output, sum(machine_hours) AS machine_hours,
         sum(man_hours) AS man_hours FROM act GROUP BY site, machine_name, week_start, shift
  UNION ALL
  SELECT site, 'ALL', week_start, shift, sum(actual_output), sum(machine_hours), sum(man_hours)
  FROM act GROUP BY site, week_start, shift
)
SELECT site, machine_name, week_start, shift, output, machine_hours, man_hours, 25 * man_hours AS total_expense,
       CASE WHEN machine_hours > 0 THEN output / machine_hours END AS output_per_hour,
       CASE WHEN output > 0 THEN 25 * man_hours / output END AS cost_per_pound
FROM g
"""

MONTHLY_SUMMARY_SQL = f"""
WITH w AS ({WEEKLY_ROLLUP_SQL}),
m AS (SELECT site, CAST(date_trunc('month', week_start) AS DATE) AS month, sum(output) AS output,
             sum(total_expense) AS total_expense, sum(machine_hours) AS machine_hours FROM w GROUP BY ALL),
l AS (SELECT *, lag(output) OVER (PARTITION BY site ORDER BY month) AS po,
             lag(total_expense) OVER (PARTITION BY site ORDER BY month) AS pe FROM m)
SELECT site, month, output, total_expense, machine_hours, total_expense / greatest(output, 1) AS cost_per_pound,
       CASE WHEN po <> 0 THEN 100 * (output - po) / po END AS output_change_pct,
       CASE WHEN pe <> 0 THEN 100 * (total_expense - pe) / pe END AS expense_change_pct
FROM l
"""

UTILIZATION_SQL = f"""
WITH w AS ({WEEKLY_ROLLUP_SQL}),
lw AS (SELECT site, max(week_start) AS week_start FROM w GROUP BY site)
SELECT w.site, w.machine_name, w.week_start, w.machine_hours, m.capacity_hours,
  CASE WHEN m.capacity_hours > 0 THEN round(CAST(100 * w.machine_hours / m.capacity_hours AS DECIMAL(38,10)), 1)
       ELSE 0 END::DOUBLE AS utilization_pct,
  CASE WHEN (CASE WHEN m.capacity_hours > 0 THEN round(CAST(100 * w.machine_hours / m.capacity_hours AS DECIMAL(38,10)), 1) ELSE 0 END) >= 90 THEN 'high'
       WHEN (CASE WHEN m.capacity_hours > 0 THEN round(CAST(100 * w.machine_hours / m.capacity_hours AS DECIMAL(38,10)), 1) ELSE 0 END) >= 70 THEN 'good'
       WHEN (CASE WHEN m.capacity_hours > 0 THEN round(CAST(100 * w.machine_hours / m.capacity_hours AS DECIMAL(38,10)), 1) ELSE 0 END) >= 50 THEN 'fair'
       ELSE 'low' END AS band
FROM w JOIN lw USING (site, week_start) JOIN machines m ON m.machine_name = w.machine_name
WHERE m.weekly_target_lbs IS NOT NULL
"""

RUNNING_AVERAGES_SQL = f"""
WITH w AS ({WEEKLY_ROLLUP_SQL})
SELECT site, machine_name, week_start,
""" + ",\n".join(
    f"  avg({m}) OVER (PARTITION BY site, machine_name ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS {m}_ra"
    for m in WEEKLY_METRICS) + "\nFROM w\n"

WEEKLY_ROLLUP_SUPPORT_SQL = WEEKLY_ROLLUP_SQL.replace(
    "act AS (SELECT * FROM curd WHERE",
    "act AS (SELECT * REPLACE (CASE WHEN upper(machine_name) LIKE '%GUILLOTINE%' AND actual_output = 0 "
    "AND actual_input > 0 THEN actual_input ELSE actual_output END AS actual_output) FROM curd WHERE")

TARGET_VS_ACTUAL_SQL = f"""
WITH w AS ({WEEKLY_ROLLUP_SUPPORT_SQL}),
t AS (SELECT machine_name, weekly_target_lbs AS target FROM machines WHERE weekly_target_lbs IS NOT NULL),
pm AS (SELECT w.site, w.machine_name, w.week_start, w.output, t.target FROM w JOIN t USING (machine_name)),
al AS (SELECT site, 'ALL' AS machine_name, week_start, sum(output) AS output,
              (SELECT sum(weekly_target_lbs) FROM machines) AS target FROM pm GROUP BY site, week_start),
b AS (SELECT * FROM pm UNION ALL SELECT * FROM al)
SELECT site, machine_name, week_start, output, target, output >= target AS hit, output - target AS gap FROM b
"""

_SITE_WEEK_RANKS_SQL = """
r AS (SELECT site, week_start, row_number() OVER (PARTITION BY site ORDER BY week_start DESC) AS rk
      FROM (SELECT DISTINCT site, week_start FROM w))
"""

LATEST_VS_BASELINE_SQL = f"""
WITH w AS ({WEEKLY_ROLLUP_SQL}), {_SITE_WEEK_RANKS_SQL},
lt AS (SELECT w.* FROM w JOIN r USING (site, week_start) WHERE rk = 1),
b AS (SELECT w.site, w.machine_name, avg(w.output) AS bo, avg(w.cost_per_pound) AS bc
      FROM w JOIN r USING (site, week_start) WHERE rk BETWEEN 2 AND 5 GROUP BY ALL)
SELECT lt.site, lt.machine_name, lt.week_start, lt.output, lt.cost_per_pound, b.bo AS baseline_output,
       b.bc AS baseline_cost_per_pound, CASE WHEN b.bo > 0 THEN 100 * (lt.output - b.bo) / b.bo END AS output_dev_pct,
       coalesce(lt.cost_per_pound > 0.10, false) AS cost_alert
FROM lt LEFT JOIN b USING (site, machine_name)
"""

LAST_N_WEEKS_SQL = f"""
WITH w AS ({WEEKLY_ROLLUP_SQL}), {_SITE_WEEK_RANKS_SQL},
so AS (SELECT site, week_start, sum(output) AS site_week_output FROM w GROUP BY ALL)
SELECT w.site, w.machine_name, w.week_start, w.output, so.site_week_output, r.rk <= 12 AS in_last_12
FROM w JOIN r USING (site, week_start) JOIN so USING (site, week_start) WHERE r.rk <= 20
"""

RECENT_TRENDS_SQL = f"""
WITH m AS ({MONTHLY_SUMMARY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY month DESC) AS rk FROM m)
SELECT c.site, c.month, p.month AS previous_month,
  c.output, p.output AS previous_output, CASE WHEN p.output <> 0 THEN 100 * (c.output - p.output) / p.output END
    AS output_change_pct,
  c.total_expense, p.total_expense AS previous_total_expense,
  CASE WHEN p.total_expense <> 0 THEN 100 * (c.total_expense - p.total_expense) / p.total_expense END
    AS expense_change_pct,
  c.machine_hours, p.machine_hours AS previous_machine_hours,
  CASE WHEN p.machine_hours <> 0 THEN 100 * (c.machine_hours - p.machine_hours) / p.machine_hours END
    AS hours_change_pct,
  c.cost_per_pound, p.cost_per_pound AS previous_cost_per_pound,
  CASE WHEN p.cost_per_pound <> 0 THEN 100 * (c.cost_per_pound - p.cost_per_pound) / p.cost_per_pound END
    AS cost_change_pct
FROM r c JOIN r p ON c.site = p.site AND c.rk = 1 AND p.rk = 2
"""

SITE_COMPARISON_SQL = f"""
WITH {CURRENT_ROWS_SQL},
act AS (SELECT * FROM curd WHERE actual_input > 0 OR actual_output > 0 OR machine_hours > 0 OR man_hours > 0),
f AS (SELECT * FROM act WHERE week_start >= (SELECT max(week_start) - 77 FROM act)),
g AS (SELECT machine_name, site, sum(actual_output) AS output,
             sum(CASE WHEN machine_hours > 0 AND machine_hours <= 24 THEN machine_hours ELSE 0 END) AS mh,
             sum(CASE WHEN machine_hours > 0 AND machine_hours <= 24 THEN actual_output ELSE 0 END) AS omh
      FROM f GROUP BY ALL)
SELECT machine_name, site, output, mh AS machine_hours, CASE WHEN mh > 0 THEN omh / mh END AS rate,
  CAST(row_number() OVER (PARTITION BY machine_name ORDER BY CASE WHEN mh > 0 THEN omh / mh END DESC NULLS LAST, site)
       AS INTEGER) AS rank
FROM g
"""

TARGET_SCORECARD_SQL = f"""
WITH w AS ({WEEKLY_ROLLUP_SUPPORT_SQL}), {_SITE_WEEK_RANKS_SQL},
t AS (SELECT machine_name, weekly_target_lbs AS target FROM machines WHERE weekly_target_lbs IS NOT NULL),
seen AS (SELECT DISTINCT w.site, w.machine_name, t.target FROM w JOIN t USING (machine_name)),
g AS (SELECT seen.site, seen.machine_name, r.week_start, coalesce(w.output >= seen.target, false) AS hit
      FROM seen JOIN r ON r.site = seen.site AND r.rk <= 8
      LEFT JOIN w ON w.site = seen.site AND w.machine_name = seen.machine_name AND w.week_start = r.week_start),
s AS (SELECT site, machine_name, list(hit ORDER BY week_start) AS hits,
             CAST(count(*) FILTER (WHERE NOT hit) AS INTEGER) AS misses FROM g GROUP BY site, machine_name)
SELECT site, machine_name, hits, misses,
  CASE WHEN misses <= 1 THEN 'on_target' WHEN misses <= 3 THEN 'needs_attention' ELSE 'below_target' END AS status
FROM s
"""

OUTPUT_FORECAST_SQL = f"""
WITH s AS ({TARGET_VS_ACTUAL_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY site, machine_name ORDER BY week_start DESC) AS rn,
             count(*) OVER (PARTITION BY site, machine_name) AS cnt FROM s),
p AS (SELECT * FROM r WHERE rn <= 8 AND cnt >= 4),
f AS (SELECT site, machine_name, min(week_start) AS first_week FROM p GROUP BY ALL),
x AS (SELECT p.site, p.machine_name, f.first_week, CAST(p.week_start - f.first_week AS DOUBLE) AS x, p.output
      FROM p JOIN f USING (site, machine_name)),
fit AS (SELECT site, machine_name, first_week, regr_slope(output, x) AS b, regr_intercept(output, x) AS a,
               count(*) AS n FROM x GROUP BY ALL),
steps AS (SELECT site, machine_name, first_week, a, b, unnest(generate_series(0, n + 3)) AS i FROM fit)
SELECT site, machine_name, CAST(first_week + CAST(7 * i AS INTEGER) AS DATE) AS week_start, a + b * (7.0 * i) AS forecast
FROM steps
"""

SITE_WEEK_REPORT_SQL = f"""
WITH w AS ({WEEKLY_ROLLUP_SQL}),
ra AS ({RUNNING_AVERAGES_SQL}),
tva AS ({TARGET_VS_ACTUAL_SQL}),
sc AS ({TARGET_SCORECARD_SQL}),
{CURRENT_ROWS_SQL},
p AS (SELECT site, machine_name, week_start, operator,
             nullif(regexp_replace(output_product, '^\\s+|\\s+$', '', 'g'), '') AS tp FROM curd),
f AS (SELECT p.*, coalesce(t.target, p.tp) AS product
      FROM p LEFT JOIN product_lookup t ON t.kind = 'typo' AND t.name = p.tp),
cnt AS (SELECT f.site, f.machine_name, f.week_start,
               count(*) FILTER (WHERE f.operator IS NULL OR regexp_replace(f.operator, '\\s+', '', 'g') = '')
                 AS blank_operator_rows,
               count(*) FILTER (WHERE f.product IS NOT NULL AND c.name IS NULL) AS unmapped_product_rows
        FROM f LEFT JOIN product_lookup c ON c.kind = 'category' AND c.name = f.product
        GROUP BY f.site, f.machine_name, f.week_start),
lt AS (SELECT w.* FROM w JOIN (SELECT site, max(week_start) AS week_start FROM w GROUP BY site) m USING (site, week_start))
SELECT lt.site, lt.machine_name, lt.week_start, lt.output, lt.output_per_machine_hour, lt.cost_per_pound,
  ra.output_ra, tva.target, tva.hit, sc.misses,
  coalesce(cnt.blank_operator_rows, 0) AS blank_operator_rows, coalesce(cnt.unmapped_product_rows, 0) AS unmapped_product_rows
FROM lt
LEFT JOIN ra USING (site, machine_name, week_start)
LEFT JOIN tva USING (site, machine_name, week_start)
LEFT JOIN sc USING (site, machine_name)
LEFT JOIN cnt USING (site, machine_name, week_start)
"""
