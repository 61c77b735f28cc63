"""Crew KPIs: allocation of each row among its named crew, and operator rankings.

Crew text is split on commas; names are trimmed and empty parts dropped.
Allocation title-cases names; profiles and matching keep the case as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstat.functions import columns as C
from millstat.operators.current import CURRENT_ROWS_SQL, LABOR_RATE, is_active, support_output
from millstat.operators.quality import blank_operator
from millstat.operators.weekly import last_site_weeks


def crew_allocation(rows: DataFrame, labor_rate: float = LABOR_RATE, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (entry, name position), with output, hours and labour divided by crew size.

    ``carry`` names further columns of the row to keep.

    Keeps ``row_man_hours`` (the source row's man hours) for the operator KPIs,
    which only count rows with man hours.
    """
    names = F.transform(C.crew_names("operator"), lambda n: C.title_case(n))
    # A crew has a name exactly when the text holds a character that is neither a
    # comma nor white space; this one test drops blank crews before any parsing.
    df = (rows.filter(F.col("operator").rlike(r"[^,\s]"))
          .withColumn("_names", names).withColumn("crew", F.size("_names")))
    df = df.select("*", F.posexplode("_names").alias("_pos", "operator_name"))
    crew = F.col("crew")
    return df.select(
        "entry_id", (F.col("_pos") + 1).cast("int").alias("position"), "site", "week_start", "shift",
        "machine_name", "operator_name", crew.cast("int").alias("crew"), "actual_input",
        (F.col("actual_output") / crew).alias("output"), (F.col("machine_hours") / crew).alias("machine_hours"),
        (F.col("man_hours") / crew).alias("man_hours"),
        (F.col("man_hours") * labor_rate / crew).alias("labor_cost"),
        F.col("man_hours").alias("row_man_hours"), *carry)


ALLOCATION_COLUMNS = ["entry_id", "position", "site", "week_start", "shift", "machine_name", "operator_name",
                      "crew", "actual_input", "output", "machine_hours", "man_hours", "labor_cost"]


def _worked(alloc: DataFrame) -> DataFrame:
    return alloc.filter(F.col("row_man_hours") > 0)


def top_operators(alloc: DataFrame, n: int = 20) -> DataFrame:
    per_op = _worked(alloc).groupBy("site", "operator_name").agg(F.sum("man_hours").alias("man_hours"))
    w = Window.partitionBy("site").orderBy(F.col("man_hours").desc(), "operator_name")
    return (per_op.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("site", "operator_name", "man_hours", F.col("rank").cast("int").alias("rank")))


def _top_rows(alloc: DataFrame, n: int) -> DataFrame:
    top = top_operators(alloc, n).select("site", "operator_name")
    return _worked(alloc).join(top, ["site", "operator_name"], "left_semi")


def operator_productivity(alloc: DataFrame, n: int = 20) -> DataFrame:
    agg = _top_rows(alloc, n).groupBy("site", "operator_name").agg(
        F.sum("output").alias("output"), F.sum("man_hours").alias("man_hours"))
    return agg.withColumn("output_per_man_hour", C.div_or_zero("output", "man_hours"))


def operator_machine_hours(alloc: DataFrame) -> DataFrame:
    """Worked hours and output of every operator on each machine, as allocation rows of a smaller table."""
    return _worked(alloc).groupBy("site", "operator_name", "machine_name").agg(
        F.sum("output").alias("output"), F.sum("man_hours").alias("man_hours"), F.sum("row_man_hours").alias("row_man_hours"))


def operator_machine_matrix(alloc: DataFrame, machines: DataFrame, n: int = 20) -> DataFrame:
    """Top operators x every configured machine, zero-filled.

    ``alloc`` holds allocated crew rows or their sums by operator and machine.

    The machine list is a scalar subquery over the machine dimension, exploded
    per operator, so the grid is bounded by n x machines per site.
    """
    per = _top_rows(alloc, n).groupBy("site", "operator_name", "machine_name").agg(F.sum("output").alias("output"))
    top = top_operators(alloc, n).select("site", "operator_name")
    names = machines.select(F.sort_array(F.collect_set("machine_name"))).scalar()
    grid = top.select("site", "operator_name", F.explode(names).alias("machine_name"))
    j = grid.join(per, ["site", "operator_name", "machine_name"], "left").withColumn(
        "output", F.coalesce("output", F.lit(0.0)))
    totals = j.groupBy("site", "operator_name").agg(F.sum("output").alias("operator_total"))
    w = Window.partitionBy("site").orderBy(F.col("operator_total").desc(), "operator_name")
    order = totals.withColumn("row_order", F.row_number().over(w).cast("int"))
    return j.join(order, ["site", "operator_name"]).select("site", "operator_name", "machine_name", "output",
                                                            "operator_total", "row_order")


def operator_trend(alloc: DataFrame, n: int = 20, window: int = 4) -> DataFrame:
    weekly = (_top_rows(alloc, n).groupBy("site", "operator_name", "week_start")
              .agg(F.sum("output").alias("_o"), F.sum("man_hours").alias("_h"))
              .withColumn("output_per_man_hour", C.div_or_zero("_o", "_h")))
    w = Window.partitionBy("site", "operator_name").orderBy("week_start").rowsBetween(-(window - 1), 0)
    return weekly.select("site", "operator_name", "week_start", "output_per_man_hour",
                         F.avg("output_per_man_hour").over(w).alias("ra"))


def crew_mentions(rows: DataFrame) -> DataFrame:
    """One row per name occurrence in a row's crew, case kept."""
    return rows.select("*", F.explode(C.crew_names("operator")).alias("crew_name"))


def operator_profiles(rows: DataFrame) -> DataFrame:
    return (crew_mentions(rows).groupBy("site", "crew_name")
            .agg(F.array_sort(F.collect_set("machine_name")).alias("machines"),
                 F.sum("man_hours").alias("man_hours")))


def approx_crew_reach(rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct crew names per site and machine from a HyperLogLog++ sketch."""
    return (crew_mentions(rows).groupBy("site", "machine_name")
            .agg(F.approx_count_distinct("crew_name", rsd).alias("crew_names")))


def recent_support_rows(rows: DataFrame, weeks: int) -> DataFrame:
    """Active support-view rows within each site's last ``weeks`` observed file weeks."""
    active = support_output(rows.filter(is_active()))
    keep = last_site_weeks(active, weeks).select("site", "week_start")
    return active.join(keep, ["site", "week_start"], "left_semi")


def labor_efficiency(rows: DataFrame, weeks: int = 26, min_shift_hours: float = 50.0,
                     min_machine_hours: float = 100.0, labor_rate: float = LABOR_RATE) -> DataFrame:
    recent = recent_support_rows(rows, weeks)
    grouped = (recent.groupingSets([["site", "shift"], ["site", "machine_name"]], "site", "shift", "machine_name")
               .agg(F.sum("actual_output").alias("output"), F.sum("man_hours").alias("man_hours"),
                    F.grouping("shift").alias("_gs")))
    grouped = grouped.select(
        "site", F.when(F.col("_gs") == 0, "shift").otherwise("machine").alias("kind"),
        F.when(F.col("_gs") == 0, F.col("shift")).otherwise(F.col("machine_name")).alias("group_name"),
        "output", "man_hours")
    kept = grouped.filter(((F.col("kind") == "shift") & (F.col("man_hours") >= min_shift_hours))
                          | ((F.col("kind") == "machine") & (F.col("man_hours") >= min_machine_hours)))
    kept = kept.withColumns({
        "lbs_per_man_hour": F.col("output") / F.col("man_hours"),
        "dollars_per_lb": F.when(F.col("output") != 0, labor_rate * F.col("man_hours") / F.col("output")),
    })
    part = Window.partitionBy("site", "kind")
    return kept.select(
        "site", "kind", "group_name", "output", "man_hours", "lbs_per_man_hour", "dollars_per_lb",
        (F.lit(100.0) * F.col("lbs_per_man_hour") / F.max("lbs_per_man_hour").over(part)).alias("pct_of_best"),
        F.row_number().over(part.orderBy(F.col("lbs_per_man_hour").desc(), "group_name")).cast("int").alias("rank"))


def operator_capture(rows: DataFrame, weeks: int = 12) -> DataFrame:
    recent = recent_support_rows(rows, weeks)
    blank = blank_operator()
    agg = recent.groupBy("site", "shift").agg(
        F.sum(F.when(blank, F.col("actual_output")).otherwise(0.0)).alias("blank_output"),
        F.sum("actual_output").alias("total_output"), F.count_if(blank).alias("blank_rows"),
        F.count("*").alias("rows")).filter(F.col("total_output") > 0)
    pct = F.lit(100.0) * F.col("blank_output") / F.col("total_output")
    return agg.select("site", "shift", "blank_output", "total_output", pct.alias("blank_pct"),
                      F.col("blank_rows").cast("bigint").alias("blank_rows"), "rows",
                      F.when(pct < 5, "green").when(pct < 12, "amber").otherwise("red").alias("band"))


def blank_signatures(rows: DataFrame, weeks: int = 12, top: int = 10) -> DataFrame:
    recent = recent_support_rows(rows, weeks).filter(blank_operator())
    agg = recent.groupBy("site", "shift", "machine_name", "output_product").agg(
        F.count("*").alias("rows"), F.sum("actual_output").alias("output"))
    w = Window.partitionBy("site").orderBy(F.col("rows").desc(), F.col("shift").asc_nulls_first(),
                                           F.col("machine_name").asc_nulls_first(),
                                           F.col("output_product").asc_nulls_first())
    return (agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
            .select("site", "shift", "machine_name", "output_product", "rows", "output", "rank"))


OPERATOR_PROFILES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
m AS (SELECT site, machine_name, man_hours, unnest(list_filter(list_transform(string_split(coalesce(operator, ''), ','),
        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')) AS crew_name FROM curd)
SELECT site, crew_name, list_sort(list_distinct(list(machine_name))) AS machines, sum(man_hours) AS man_hours
FROM m GROUP BY site, crew_name
"""

OPERATOR_CAPTURE_SQL = f"""
WITH {CURRENT_ROWS_SQL},
a AS (SELECT * REPLACE (CASE WHEN upper(machine_name) LIKE '%GUILLOTINE%' AND actual_output = 0 AND actual_input > 0
                             THEN actual_input ELSE actual_output END AS actual_output)
      FROM curd WHERE actual_input > 0 OR actual_output > 0 OR machine_hours > 0 OR man_hours > 0),
wk AS (SELECT site, week_start FROM (SELECT site, week_start, row_number() OVER (PARTITION BY site ORDER BY week_start DESC) rn
       FROM (SELECT DISTINCT site, week_start FROM a)) WHERE rn <= 12),
r AS (SELECT a.*, (operator IS NULL OR regexp_replace(operator, '\\s+', '', 'g') = '') AS blank
      FROM a JOIN wk USING (site, week_start)),
g AS (SELECT site, shift, sum(CASE WHEN blank THEN actual_output ELSE 0 END) AS blank_output,
             sum(actual_output) AS total_output, count(*) FILTER (WHERE blank) AS blank_rows, count(*) AS rows
      FROM r GROUP BY site, shift HAVING sum(actual_output) > 0)
SELECT site, shift, blank_output, total_output, 100 * blank_output / total_output AS blank_pct, blank_rows, rows,
       CASE WHEN 100 * blank_output / total_output < 5 THEN 'green'
            WHEN 100 * blank_output / total_output < 12 THEN 'amber' ELSE 'red' END AS band
FROM g
"""

# DuckDB form of the crew split: one row per (entry, name position) with the
# source row's man hours kept for the operator rankings.
CREW_ALLOCATION_BASE_SQL = f"""
{CURRENT_ROWS_SQL},
named AS (
  SELECT *, list_filter(list_transform(string_split(coalesce(operator, ''), ','),
                                       lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS names
  FROM curd
),
exploded AS (SELECT *, unnest(generate_series(1, len(names))) AS position FROM named WHERE len(names) > 0),
alloc AS (
  SELECT entry_id, CAST(position AS INTEGER) AS position, site, week_start, shift, machine_name,
    array_to_string(list_transform(regexp_extract_all(lower(names[position]), '(\\p{{L}}+|[^\\p{{L}}]+)'),
                                   lambda x: upper(x[1]) || x[2:]), '') AS operator_name,
    CAST(len(names) AS INTEGER) AS crew, actual_input, actual_output / len(names) AS output,
    machine_hours / len(names) AS machine_hours, man_hours / len(names) AS man_hours,
    25 * man_hours / len(names) AS labor_cost, man_hours AS row_man_hours
  FROM exploded
)
"""

CREW_ALLOCATION_SQL = f"""
WITH {CREW_ALLOCATION_BASE_SQL}
SELECT * EXCLUDE (row_man_hours) FROM alloc
"""

TOP_OPERATORS_SQL = f"""
WITH {CREW_ALLOCATION_BASE_SQL},
per_op AS (SELECT site, operator_name, sum(man_hours) AS man_hours FROM alloc WHERE row_man_hours > 0 GROUP BY ALL)
SELECT site, operator_name, man_hours, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY man_hours DESC, operator_name) AS rank FROM per_op)
WHERE rank <= 20
"""

OPERATOR_PRODUCTIVITY_SQL = f"""
WITH top AS ({TOP_OPERATORS_SQL}),
{CREW_ALLOCATION_BASE_SQL}
SELECT a.site, a.operator_name, sum(a.output) AS output, sum(a.man_hours) AS man_hours,
       coalesce(sum(a.output) / nullif(sum(a.man_hours), 0), 0) AS output_per_man_hour
FROM alloc a JOIN top t ON a.site = t.site AND a.operator_name = t.operator_name
WHERE a.row_man_hours > 0 GROUP BY a.site, a.operator_name
"""

_RECENT_SUPPORT_ROWS_SQL = """
a AS (SELECT * REPLACE (CASE WHEN upper(machine_name) LIKE '%GUILLOTINE%' AND actual_output = 0 AND actual_input > 0
                             THEN actual_input ELSE actual_output END AS actual_output)
      FROM curd WHERE actual_input > 0 OR actual_output > 0 OR machine_hours > 0 OR man_hours > 0),
wk AS (SELECT site, week_start FROM (
         SELECT site, week_start, row_number() OVER (PARTITION BY site ORDER BY week_start DESC) AS rn
         FROM (SELECT DISTINCT site, week_start FROM a)) WHERE rn <= {weeks}),
r AS (SELECT a.*, (operator IS NULL OR regexp_replace(operator, '\\s+', '', 'g') = '') AS blank
      FROM a JOIN wk USING (site, week_start))
"""

LABOR_EFFICIENCY_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {_RECENT_SUPPORT_ROWS_SQL.format(weeks=26)},
g AS (SELECT site, 'shift' AS kind, shift AS group_name, sum(actual_output) AS output, sum(man_hours) AS man_hours
      FROM r GROUP BY site, shift HAVING sum(man_hours) >= 50
      UNION ALL
      SELECT site, 'machine', machine_name, sum(actual_output), sum(man_hours)
      FROM r GROUP BY site, machine_name HAVING sum(man_hours) >= 100),
e AS (SELECT *, output / man_hours AS lbs_per_man_hour,
             CASE WHEN output <> 0 THEN 25 * man_hours / output END AS dollars_per_lb FROM g)
SELECT site, kind, group_name, output, man_hours, lbs_per_man_hour, dollars_per_lb,
  100 * lbs_per_man_hour / max(lbs_per_man_hour) OVER (PARTITION BY site, kind) AS pct_of_best,
  CAST(row_number() OVER (PARTITION BY site, kind ORDER BY lbs_per_man_hour DESC, group_name) AS INTEGER) AS rank
FROM e
"""

BLANK_SIGNATURES_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {_RECENT_SUPPORT_ROWS_SQL.format(weeks=12)},
g AS (SELECT site, shift, machine_name, output_product, count(*) AS rows, sum(actual_output) AS output
      FROM r WHERE blank GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY rows DESC, shift, machine_name,
                                    output_product NULLS FIRST) AS INTEGER) AS rank FROM g)
WHERE rank <= 10
"""

OPERATOR_TREND_SQL = f"""
WITH top AS ({TOP_OPERATORS_SQL}),
{CREW_ALLOCATION_BASE_SQL},
w AS (SELECT a.site, a.operator_name, a.week_start,
             coalesce(sum(a.output) / nullif(sum(a.man_hours), 0), 0) AS output_per_man_hour
      FROM alloc a JOIN top t ON a.site = t.site AND a.operator_name = t.operator_name
      WHERE a.row_man_hours > 0 GROUP BY ALL)
SELECT site, operator_name, week_start, output_per_man_hour,
  avg(output_per_man_hour) OVER (PARTITION BY site, operator_name ORDER BY week_start
                                 ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ra
FROM w
"""

OPERATOR_MACHINE_MATRIX_SQL = f"""
WITH top AS ({TOP_OPERATORS_SQL}),
{CREW_ALLOCATION_BASE_SQL},
per AS (SELECT a.site, a.operator_name, a.machine_name, sum(a.output) AS o
        FROM alloc a JOIN top t ON a.site = t.site AND a.operator_name = t.operator_name
        WHERE a.row_man_hours > 0 GROUP BY ALL),
grid AS (SELECT t.site, t.operator_name, m.machine_name FROM top t, machines m),
j AS (SELECT g.site, g.operator_name, g.machine_name, coalesce(p.o, 0.0) AS output
      FROM grid g LEFT JOIN per p USING (site, operator_name, machine_name)),
tot AS (SELECT site, operator_name, sum(output) AS operator_total FROM j GROUP BY ALL),
ord AS (SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY operator_total DESC, operator_name) AS INTEGER)
                  AS row_order FROM tot)
SELECT j.site, j.operator_name, j.machine_name, j.output, ord.operator_total, ord.row_order
FROM j JOIN ord USING (site, operator_name)
"""
