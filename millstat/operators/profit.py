"""Profit work: weekly machine economics under price scenarios.

Scenarios are parameters (a short list), attached to each weekly row by
exploding them as an array literal, so no join against a scenario table is
needed; the machine presets are an equi-join to the machine dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstat.operators.current import CURRENT_ROWS_SQL, LABOR_RATE
from millstat.operators.payroll import LABOR_UPLIFT_SQL

DEFAULT_PRICES = (0.20, 0.05, 0.03)


def profit_base(rows: DataFrame, labor_rate: float = LABOR_RATE) -> DataFrame:
    """Weekly sums per machine and per site ('ALL') over raw current rows."""
    agg = (rows.groupingSets([["site", "week_start", "machine_name"], ["site", "week_start"]],
                             "site", "week_start", "machine_name")
           .agg(F.sum("actual_output").alias("output"), F.sum("actual_input").alias("input"),
                F.sum("machine_hours").alias("machine_hours"), F.sum("man_hours").alias("man_hours"),
                F.grouping("machine_name").alias("_g")))
    return agg.select("site", F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("machine_name"))
                      .alias("machine_name"), "week_start", "output", "input", "machine_hours", "man_hours",
                      (F.col("man_hours") * labor_rate).alias("labor"))


def last_n_per_series(base: DataFrame, n: int = 20) -> DataFrame:
    w = Window.partitionBy("site", "machine_name").orderBy(F.col("week_start").desc())
    return (base.withColumn("pos", F.row_number().over(w).cast("int")).filter(F.col("pos") <= n)
            .select("site", "machine_name", "week_start", "output", "pos"))


def _uplift_by_site(uplift: DataFrame | None) -> DataFrame | None:
    if uplift is None:
        return None
    return uplift.select("site", F.when(F.col("available"), F.col("uplift")).otherwise(0.0).alias("_uplift"))


def _economics(df: DataFrame) -> DataFrame:
    revenue = F.col("output") * F.col("_sale")
    material = F.col("input") * F.col("_buy")
    overhead = F.col("output") * F.col("_over")
    hidden = F.col("labor") * F.col("_uplift")
    cost = material + F.col("labor") + hidden + overhead
    return df.select(
        "scenario", "site", "machine_name", "week_start", revenue.alias("revenue"), material.alias("material"),
        "labor", hidden.alias("hidden_labor"), overhead.alias("overhead"), cost.alias("cost"),
        (revenue - cost).alias("profit"),
        F.when(revenue != 0, F.lit(100.0) * (revenue - cost) / revenue).otherwise(0.0).alias("margin_pct"))


def profit_scenarios(base: DataFrame, machines: DataFrame, uplift: DataFrame | None = None,
                     scenarios: list[tuple[str, float, float, float]] | None = None) -> DataFrame:
    """Weekly revenue, cost and profit per machine under the preset prices and any given scenarios.

    ``uplift`` (site, available, uplift) adds hidden labour; None disables it.
    """
    rows = base.filter(F.col("machine_name") != "ALL")
    prices = machines.select("machine_name", "sale_price", "buy_price", "overhead_per_lb")
    rows = rows.join(prices, "machine_name", "left")
    options = [F.struct(F.lit("preset").alias("scenario"), F.col("sale_price").alias("_sale"),
                        F.col("buy_price").alias("_buy"), F.col("overhead_per_lb").alias("_over"))]
    for name, sale, buy, over in scenarios or []:
        options.append(F.struct(F.lit(name).alias("scenario"), F.lit(float(sale)).alias("_sale"),
                                F.lit(float(buy)).alias("_buy"), F.lit(float(over)).alias("_over")))
    rows = rows.select("*", F.inline(F.array(*options)))
    u = _uplift_by_site(uplift)
    if u is not None:
        rows = rows.join(u, "site", "left").withColumn("_uplift", F.coalesce("_uplift", F.lit(0.0)))
    else:
        rows = rows.withColumn("_uplift", F.lit(0.0))
    return _economics(rows)


def profit_summary(scenario_rows: DataFrame, base: DataFrame, n: int = 20) -> DataFrame:
    keep = last_n_per_series(base, n).select("site", "machine_name", "week_start")
    rows = scenario_rows.join(keep, ["site", "machine_name", "week_start"], "left_semi")
    parts = ["material", "labor", "hidden_labor", "overhead"]
    agg = rows.groupBy("scenario", "site").agg(
        *[F.sum(c).alias(c) for c in ["revenue", "cost", "profit"] + parts],
        F.count_distinct("week_start").alias("weeks"))
    total_abs = sum((F.abs(F.col(p)) for p in parts[1:]), F.abs(F.col(parts[0])))
    shares = [F.when(total_abs != 0, F.lit(100.0) * F.abs(F.col(p)) / total_abs).otherwise(0.0).alias(f"{p}_share")
              for p in parts]
    return agg.select(
        "scenario", "site", "revenue", "cost", "profit",
        F.when(F.col("revenue") != 0, F.lit(100.0) * F.col("profit") / F.col("revenue")).otherwise(0.0)
        .alias("margin_pct"), "weeks", (F.col("profit") / F.col("weeks")).alias("mean_weekly_profit"), *shares)


def profit_by_machine(base: DataFrame, uplift: DataFrame | None = None, prices: tuple = DEFAULT_PRICES,
                      n: int = 20) -> DataFrame:
    sale, buy, over = prices
    rows = base.filter(F.col("machine_name") != "ALL")
    keep = last_n_per_series(rows, n).select("site", "machine_name", "week_start")
    rows = rows.join(keep, ["site", "machine_name", "week_start"], "left_semi")
    rows = rows.withColumns({"scenario": F.lit("common"), "_sale": F.lit(float(sale)), "_buy": F.lit(float(buy)),
                             "_over": F.lit(float(over))})
    u = _uplift_by_site(uplift)
    if u is not None:
        rows = rows.join(u, "site", "left").withColumn("_uplift", F.coalesce("_uplift", F.lit(0.0)))
    else:
        rows = rows.withColumn("_uplift", F.lit(0.0))
    return (_economics(rows).groupBy("site", "machine_name")
            .agg(F.sum("profit").alias("profit"), F.count("*").alias("weeks")))


PROFIT_BASE_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT site, machine_name, week_start, sum(actual_output) AS output, sum(actual_input) AS input,
       sum(machine_hours) AS machine_hours, sum(man_hours) AS man_hours, 25 * sum(man_hours) AS labor
FROM curd GROUP BY site, machine_name, week_start
UNION ALL
SELECT site, 'ALL', week_start, sum(actual_output), sum(actual_input), sum(machine_hours), sum(man_hours),
       25 * sum(man_hours)
FROM curd GROUP BY site, week_start
"""

LAST_N_PER_SERIES_SQL = f"""
WITH b AS ({PROFIT_BASE_SQL})
SELECT site, machine_name, week_start, output, pos FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site, machine_name ORDER BY week_start DESC) AS INTEGER) AS pos
  FROM b) WHERE pos <= 20
"""


PROFIT_SCENARIOS_SQL = f"""
WITH b AS ({PROFIT_BASE_SQL}),
u AS ({LABOR_UPLIFT_SQL}),
p AS (
  SELECT 'preset' AS scenario, b.site, b.machine_name, b.week_start, b.output * m.sale_price AS revenue,
         b.input * m.buy_price AS material, b.labor,
         b.labor * coalesce(CASE WHEN u.available THEN u.uplift ELSE 0.0 END, 0.0) AS hidden_labor,
         b.output * m.overhead_per_lb AS overhead
  FROM b LEFT JOIN machines m USING (machine_name) LEFT JOIN u USING (site)
  WHERE b.machine_name <> 'ALL'
),
c AS (SELECT *, material + labor + hidden_labor + overhead AS cost FROM p)
SELECT scenario, site, machine_name, week_start, revenue, material, labor, hidden_labor, overhead, cost,
       revenue - cost AS profit, CASE WHEN revenue <> 0 THEN 100 * (revenue - cost) / revenue ELSE 0.0 END AS margin_pct
FROM c
"""

PROFIT_SUMMARY_SQL = f"""
WITH s AS ({PROFIT_SCENARIOS_SQL}),
k AS ({LAST_N_PER_SERIES_SQL}),
a AS (SELECT s.scenario, s.site, sum(revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit,
             sum(material) AS material, sum(labor) AS labor, sum(hidden_labor) AS hidden_labor,
             sum(overhead) AS overhead, count(DISTINCT s.week_start) AS weeks
      FROM s JOIN k USING (site, machine_name, week_start) GROUP BY s.scenario, s.site),
t AS (SELECT *, abs(material) + abs(labor) + abs(hidden_labor) + abs(overhead) AS tot FROM a)
SELECT scenario, site, revenue, cost, profit, CASE WHEN revenue <> 0 THEN 100 * profit / revenue ELSE 0.0 END AS margin_pct,
  weeks, profit / weeks AS mean_weekly_profit,
  CASE WHEN tot <> 0 THEN 100 * abs(material) / tot ELSE 0.0 END AS material_share,
  CASE WHEN tot <> 0 THEN 100 * abs(labor) / tot ELSE 0.0 END AS labor_share,
  CASE WHEN tot <> 0 THEN 100 * abs(hidden_labor) / tot ELSE 0.0 END AS hidden_labor_share,
  CASE WHEN tot <> 0 THEN 100 * abs(overhead) / tot ELSE 0.0 END AS overhead_share
FROM t
"""

# Default common prices of profit_by_machine: sale, buy and overhead in $/lb.
PROFIT_BY_MACHINE_SQL = f"""
WITH b AS ({PROFIT_BASE_SQL}),
u AS ({LABOR_UPLIFT_SQL}),
k AS (SELECT site, machine_name, week_start FROM (
        SELECT site, machine_name, week_start,
               row_number() OVER (PARTITION BY site, machine_name ORDER BY week_start DESC) AS rn
        FROM b WHERE machine_name <> 'ALL') WHERE rn <= 20)
SELECT b.site, b.machine_name,
  sum(b.output * {DEFAULT_PRICES[0]} - (b.input * {DEFAULT_PRICES[1]} + b.labor
      + b.labor * coalesce(CASE WHEN u.available THEN u.uplift ELSE 0.0 END, 0.0) + b.output * {DEFAULT_PRICES[2]}))
    AS profit,
  count(*) AS weeks
FROM b JOIN k USING (site, machine_name, week_start) LEFT JOIN u USING (site)
GROUP BY b.site, b.machine_name
"""
