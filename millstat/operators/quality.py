"""Data-quality checks over current production rows.

Each check returns a DataFrame of findings. Checks read current rows as
stored (no activity filter, no guillotine substitution). Per-site anchors such
as the latest run date are computed as small grouped tables and joined back,
never as windows over raw rows, so a site holding a large share of the rows
never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstat.functions import columns as C
from millstat.operators.current import CURRENT_ROWS_SQL

DEFAULT_AS_OF = dt.date(2027, 1, 11)
DUPLICATE_KEY = ["line", "run_date", "shift", "machine_name", "output_product", "actual_output", "operator",
                 "machine_hours", "man_hours", "input_item", "actual_input"]


VALUE_RULES = ["output_over_50000", "machine_hours_over_24", "man_hours_per_person_over_16", "rate_over_5000"]


def blank_operator():
    return C.is_blank("operator")


def with_product_category(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``product`` (trimmed, one typo hop) and ``category`` (NULL when unmapped).

    Matching is exact and case-sensitive. The lookup is a small rules table and
    is broadcast behind a row-count check.
    """
    rules = lookup.select("name", "kind", "target")
    typos = rules.filter(F.col("kind") == "typo").select(F.col("name").alias("_tn"), F.col("target").alias("_tt"))
    cats = rules.filter(F.col("kind") == "category").select(F.col("name").alias("_cn"),
                                                            F.col("target").alias("category"))
    df = rows.withColumn("_p", C.blank_to_null("output_product"))
    df = (df.join(typos, df["_p"] == typos["_tn"], "left")
          .withColumn("product", F.coalesce(F.col("_tt"), F.col("_p"))).drop("_p", "_tn", "_tt"))
    df = df.join(cats, df["product"] == cats["_cn"], "left").drop("_cn")
    return df


def product_categories(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    df = with_product_category(rows, lookup)
    return df.select("entry_id", "product", F.coalesce("category", F.lit("Other")).alias("category"))


def unmapped_products(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    df = with_product_category(rows, lookup)
    return (df.filter(F.col("product").isNotNull() & F.col("category").isNull())
            .groupBy("site", "product").agg(F.count("*").alias("rows")))


def _site_max(rows: DataFrame, column: str, alias: str) -> DataFrame:
    return rows.groupBy("site").agg(F.max(column).alias(alias))


def missing_weeks(rows: DataFrame, acknowledged: DataFrame | None = None) -> DataFrame:
    """Monday weeks between each site's first and last run date with no rows."""
    span = rows.groupBy("site").agg(C.monday_of(F.min("run_date")).alias("_a"),
                                    C.monday_of(F.max("run_date")).alias("_b"))
    weeks = span.select("site", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("monday_week"))
    seen = rows.select("site", "monday_week").distinct()
    out = weeks.join(seen, ["site", "monday_week"], "left_anti")
    if acknowledged is not None:
        out = out.join(acknowledged.select("site", "monday_week"), ["site", "monday_week"], "left_anti")
    return out


def missing_shifts(rows: DataFrame, expected: tuple[str, ...] = ("1st", "2nd", "3rd")) -> DataFrame:
    latest = rows.groupBy("site").agg(C.monday_of(F.max("run_date")).alias("monday_week"))
    wanted = latest.select("site", "monday_week", F.explode(F.array(*[F.lit(s) for s in expected])).alias("shift"))
    present = rows.select("site", "monday_week", "shift").distinct()
    return wanted.join(present, ["site", "monday_week", "shift"], "left_anti")


def output_anomalies(rows: DataFrame, window: int = 8, sigma: float = 3.0, recent_days: int = 56) -> DataFrame:
    """Machine Monday-weeks more than ``sigma`` sample deviations from the mean of
    the ``window`` preceding observed weeks of the series."""
    weekly = rows.groupBy("site", "machine_name", "monday_week").agg(F.sum("actual_output").alias("output"))
    w = Window.partitionBy("site", "machine_name").orderBy("monday_week").rowsBetween(-window, -1)
    stats = weekly.select("*", F.avg("output").over(w).alias("mean"),
                          F.stddev_samp("output").over(w).alias("stddev"),
                          F.count("output").over(w).alias("_n"))
    latest = weekly.groupBy("site").agg(F.max("monday_week").alias("_latest"))
    flagged = stats.filter((F.col("_n") == window) & (F.col("stddev") > 0)
                           & (F.abs(F.col("output") - F.col("mean")) > sigma * F.col("stddev")))
    return (flagged.join(latest, "site")
            .filter(F.col("monday_week") >= F.date_sub("_latest", recent_days))
            .select("site", "machine_name", "monday_week", "output", "mean", "stddev",
                    ((F.col("output") - F.col("mean")) / F.col("stddev")).alias("z")))


def missing_operators(rows: DataFrame) -> DataFrame:
    return (rows.filter(blank_operator()).groupBy("site", "machine_name")
            .agg(F.count("*").alias("rows")))


def weekday_mismatches(rows: DataFrame) -> DataFrame:
    bad = rows.filter(weekday_mismatch())
    return bad.groupBy("site", "sheet_date", "sheet").agg(F.count("*").alias("rows"),
                                                          F.sum("actual_output").alias("output"))


def freshness(rows: DataFrame, payroll: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age of the production and payroll feeds per site at ``as_of``."""
    prod = rows.groupBy("site").agg(F.max("run_date").alias("production_date"),
                                    F.max("week_start").alias("production_week"))
    pay = payroll.groupBy("site").agg(
        F.max("period_end").alias("payroll"),
        F.count_distinct("period_start", "period_end").alias("_periods"))
    sites = prod.select("site").union(pay.select("site")).distinct()
    j = sites.join(prod, "site", "left").join(pay, "site", "left")
    feeds = F.explode(F.array(
        F.struct(F.lit("production_date").alias("feed"), F.col("production_date").alias("latest"),
                 F.lit(9).alias("limit_days"), F.lit(None).cast("bigint").alias("periods")),
        F.struct(F.lit("production_week").alias("feed"), F.col("production_week").alias("latest"),
                 F.lit(13).alias("limit_days"), F.lit(None).cast("bigint").alias("periods")),
        F.struct(F.lit("payroll").alias("feed"), F.col("payroll").alias("latest"), F.lit(21).alias("limit_days"),
                 F.col("_periods").alias("periods")),
    ))
    out = j.select("site", feeds.alias("f")).select("site", "f.*")
    age = F.datediff(F.lit(as_of), F.col("latest"))
    return out.select(
        "site", "feed", "latest", age.cast("int").alias("age_days"), "limit_days",
        (age > F.col("limit_days")).alias("stale"),
        F.when(F.col("latest").isNull(), "missing_data").when(age > F.col("limit_days"), "stale")
        .otherwise("ok").alias("status"),
        "periods")


def _recent(rows: DataFrame, days: int) -> DataFrame:
    anchor = _site_max(rows, "run_date", "_max_run")
    return rows.join(anchor, "site").filter(F.col("run_date") >= F.date_sub("_max_run", days)).drop("_max_run")


def unattributed_output(rows: DataFrame, recent_days: int = 84) -> DataFrame:
    recent = _recent(rows, recent_days)
    agg = (recent.rollup("site", "shift").agg(
        F.sum(F.when(blank_operator(), F.col("actual_output")).otherwise(0.0)).alias("blank_output"),
        F.sum("actual_output").alias("total_output"),
        F.grouping("site").alias("_gs"), F.grouping("shift").alias("_g")))
    agg = agg.filter((F.col("_gs") == 0) & ((F.col("_g") == 1) | (F.col("total_output") > 0)))
    return agg.select("site", F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("shift")).alias("shift"),
                      "blank_output", "total_output",
                      C.div_or_zero(F.lit(100.0) * F.col("blank_output"), F.col("total_output")).alias("pct"))


def output_without_hours(rows: DataFrame, recent_days: int = 56) -> DataFrame:
    recent = _recent(rows, recent_days).filter(F.col("actual_output") > 0)
    bad = ~C.hours_in_day("machine_hours")
    per_shift = recent.groupBy("site", "shift").agg(
        F.count_if(bad).alias("_bad_rows"),
        F.sum(F.when(bad, F.col("actual_output")).otherwise(0.0)).alias("_bad_out"),
        F.sum("actual_output").alias("_out"))
    agg = per_shift.groupBy("site").agg(
        F.sum("_bad_rows").alias("bad_rows"), F.sum("_bad_out").alias("bad_output"),
        F.sum("_out").alias("_total"),
        F.min(F.struct((-F.col("_bad_out")).alias("k"), F.col("shift").alias("s"),
                       F.col("_bad_out").alias("o"))).alias("_worst"))
    return (agg.filter(F.col("bad_rows") > 0)
            .select("site", F.col("bad_rows").cast("bigint").alias("bad_rows"), "bad_output",
                    (F.lit(100.0) * F.col("bad_output") / F.col("_total")).alias("pct"),
                    F.col("_worst.s").alias("worst_shift"), F.col("_worst.o").alias("worst_shift_output")))


def duplicate_groups(raw_rows: DataFrame) -> DataFrame:
    """Key groups of more than one row on the duplicate key (NULLs compare equal)."""
    return (raw_rows.groupBy("site", *DUPLICATE_KEY).agg(F.count("*").alias("_n"))
            .filter(F.col("_n") > 1))


def duplicate_audit(raw_rows: DataFrame) -> DataFrame:
    """Extra copies per site; ``raw_rows`` keeps measures as stored."""
    return (duplicate_groups(raw_rows).groupBy("site")
            .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("extra_copies"),
                 F.count("*").alias("groups")))


def rule_checks() -> F.Column:
    """The plausibility rules of a row as an array of (rule, broken, value) structs."""
    crew = F.size(C.crew_names("operator"))
    rate = F.when(F.col("machine_hours") > 0, F.col("actual_output") / F.col("machine_hours"))
    per_person = F.col("man_hours") / F.greatest(crew, F.lit(1))
    return F.array(
        F.struct(F.lit("output_over_50000").alias("rule"), (F.col("actual_output") > 50000).alias("broken"),
                 F.col("actual_output").alias("value")),
        F.struct(F.lit("machine_hours_over_24").alias("rule"), (F.col("machine_hours") > 24).alias("broken"),
                 F.col("machine_hours").alias("value")),
        F.struct(F.lit("man_hours_per_person_over_16").alias("rule"), (per_person > 16).alias("broken"),
                 per_person.alias("value")),
        F.struct(F.lit("rate_over_5000").alias("rule"),
                 F.coalesce((F.col("machine_hours") >= 2) & (rate > 5000), F.lit(False)).alias("broken"),
                 rate.alias("value")),
    )


def value_rules(rows: DataFrame) -> DataFrame:
    """One finding per row and broken plausibility rule, from one scan."""
    return (rows.select("entry_id", "site", F.explode(F.filter(rule_checks(), lambda r: r["broken"])).alias("r"))
            .select("entry_id", "site", F.col("r.rule").alias("rule"), F.col("r.value").alias("value")))


def weekday_mismatch():
    return F.col("sheet_date").isNotNull() & (C.weekday_label("sheet_date") != F.col("sheet"))


def completeness(rows: DataFrame, n_weeks: int = 4) -> DataFrame:
    weekly = rows.groupBy("site", "monday_week").agg(
        F.count("*").alias("rows"), F.count_distinct("machine_name").alias("machines"),
        F.avg(C.quality_score("machine_hours", "man_hours", "actual_output")).alias("_q"))
    w = Window.partitionBy("site").orderBy(F.col("monday_week").desc())
    return (weekly.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n_weeks)
            .select("site", "monday_week", "rows", "machines", C.round_half_up("_q", 2).alias("mean_quality")))


UNMAPPED_PRODUCTS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
p AS (SELECT site, nullif(regexp_replace(output_product, '^\\s+|\\s+$', '', 'g'), '') AS p0 FROM curd),
t AS (SELECT p.site, coalesce(l.target, p.p0) AS product FROM p
      LEFT JOIN product_lookup l ON l.kind = 'typo' AND l.name = p.p0)
SELECT site, product, count(*) AS rows FROM t
WHERE product IS NOT NULL AND product NOT IN (SELECT name FROM product_lookup WHERE kind = 'category')
GROUP BY site, product
"""

MISSING_OPERATORS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT site, machine_name, count(*) AS rows FROM curd
WHERE operator IS NULL OR regexp_replace(operator, '\\s+', '', 'g') = ''
GROUP BY site, machine_name
"""

WEEKDAY_MISMATCHES_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT site, sheet_date, sheet, count(*) AS rows, sum(actual_output) AS output FROM curd
WHERE sheet_date IS NOT NULL AND strftime(sheet_date, '%a') <> sheet
GROUP BY site, sheet_date, sheet
"""

DUPLICATE_AUDIT_SQL = f"""
WITH {CURRENT_ROWS_SQL},
g AS (SELECT e.site, count(*) AS n FROM cur_raw e
      GROUP BY e.site, e.line, CAST(e.week_start + CAST((CASE e.sheet WHEN 'Sun' THEN 0 WHEN 'Mon' THEN 1 WHEN 'Tue' THEN 2
               WHEN 'Wed' THEN 3 WHEN 'Thu' THEN 4 WHEN 'Fri' THEN 5 WHEN 'Sat' THEN 6 END
               - dayofweek(e.week_start) + 7) % 7 AS INTEGER) AS DATE),
               e.shift, e.machine_name, e.output_product, e.actual_output, e.operator, e.machine_hours,
               e.man_hours, e.input_item, e.actual_input
      HAVING count(*) > 1)
SELECT site, CAST(sum(n - 1) AS BIGINT) AS extra_copies, count(*) AS groups FROM g GROUP BY site
"""

VALUE_RULES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
c AS (SELECT *, len(list_filter(list_transform(string_split(coalesce(operator, ''), ','),
                 lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')) AS crew FROM curd)
SELECT entry_id, site, 'output_over_50000' AS rule, actual_output AS value FROM c WHERE actual_output > 50000
UNION ALL SELECT entry_id, site, 'machine_hours_over_24', machine_hours FROM c WHERE machine_hours > 24
UNION ALL SELECT entry_id, site, 'man_hours_per_person_over_16', man_hours / greatest(crew, 1) FROM c
  WHERE man_hours / greatest(crew, 1) > 16
UNION ALL SELECT entry_id, site, 'rate_over_5000', actual_output / machine_hours FROM c
  WHERE machine_hours >= 2 AND actual_output / machine_hours > 5000
"""

COMPLETENESS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
w AS (SELECT site, monday_week, count(*) AS rows, count(DISTINCT machine_name) AS machines, avg(quality) AS q
      FROM curd GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY monday_week DESC) AS rn FROM w)
SELECT site, monday_week, rows, machines, round(CAST(q AS DECIMAL(38,10)), 2)::DOUBLE AS mean_quality
FROM r WHERE rn <= 4
"""

MISSING_SHIFTS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
l AS (SELECT site, CAST(date_trunc('week', max(run_date)) AS DATE) AS monday_week FROM curd GROUP BY site),
x AS (SELECT site, monday_week, s.shift FROM l, (VALUES ('1st'), ('2nd'), ('3rd')) s(shift))
SELECT x.site, x.monday_week, x.shift FROM x
WHERE NOT EXISTS (SELECT 1 FROM curd c WHERE c.site = x.site AND c.monday_week = x.monday_week AND c.shift = x.shift)
"""

OUTPUT_ANOMALIES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
w AS (SELECT site, machine_name, monday_week, sum(actual_output) AS output FROM curd GROUP BY ALL),
s AS (SELECT *, avg(output) OVER win AS mean, stddev_samp(output) OVER win AS stddev, count(output) OVER win AS n
      FROM w WINDOW win AS (PARTITION BY site, machine_name ORDER BY monday_week
                            ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)),
l AS (SELECT site, max(monday_week) AS lw FROM w GROUP BY site)
SELECT s.site, machine_name, monday_week, output, mean, stddev, (output - mean) / stddev AS z
FROM s JOIN l USING (site)
WHERE n = 8 AND stddev > 0 AND abs(output - mean) > 3 * stddev AND monday_week >= lw - INTERVAL 56 DAY
"""

FRESHNESS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
p AS (SELECT site, max(run_date) AS pd, max(week_start) AS pw FROM curd GROUP BY site),
y AS (SELECT site, max(period_end) AS pe, count(DISTINCT (period_start, period_end)) AS n
      FROM payroll_rows GROUP BY site),
s AS (SELECT site FROM p UNION SELECT site FROM y),
f AS (SELECT s.site, 'production_date' AS feed, p.pd AS latest, 9 AS limit_days, CAST(NULL AS BIGINT) AS periods
      FROM s LEFT JOIN p USING (site)
      UNION ALL SELECT s.site, 'production_week', p.pw, 13, NULL FROM s LEFT JOIN p USING (site)
      UNION ALL SELECT s.site, 'payroll', y.pe, 21, y.n FROM s LEFT JOIN y USING (site))
SELECT site, feed, latest, CAST(DATE '{DEFAULT_AS_OF}' - latest AS INTEGER) AS age_days, limit_days,
  (DATE '{DEFAULT_AS_OF}' - latest) > limit_days AS stale,
  CASE WHEN latest IS NULL THEN 'missing_data' WHEN DATE '{DEFAULT_AS_OF}' - latest > limit_days THEN 'stale'
       ELSE 'ok' END AS status,
  periods
FROM f
"""

UNATTRIBUTED_OUTPUT_SQL = f"""
WITH {CURRENT_ROWS_SQL},
m AS (SELECT site, max(run_date) AS mx FROM curd GROUP BY site),
r AS (SELECT c.site, c.shift, c.actual_output,
             CASE WHEN c.operator IS NULL OR regexp_replace(c.operator, '\\s+', '', 'g') = '' THEN c.actual_output
                  ELSE 0.0 END AS bo
      FROM curd c JOIN m USING (site) WHERE c.run_date >= m.mx - 84),
g AS (SELECT site, 'ALL' AS shift, sum(bo) AS blank_output, sum(actual_output) AS total_output FROM r GROUP BY site
      UNION ALL
      SELECT site, shift, sum(bo), sum(actual_output) FROM r GROUP BY site, shift HAVING sum(actual_output) > 0)
SELECT site, shift, blank_output, total_output,
       CASE WHEN total_output <> 0 THEN 100 * blank_output / total_output ELSE 0.0 END AS pct
FROM g
"""

MISSING_WEEKS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
sp AS (SELECT site, min(monday_week) AS a, max(monday_week) AS b FROM curd GROUP BY site),
wk AS (SELECT site, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS monday_week FROM sp)
SELECT site, monday_week FROM wk
WHERE NOT EXISTS (SELECT 1 FROM curd c WHERE c.site = wk.site AND c.monday_week = wk.monday_week)
"""

PRODUCT_CATEGORIES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
p AS (SELECT entry_id, nullif(regexp_replace(output_product, '^\\s+|\\s+$', '', 'g'), '') AS tp FROM cur_raw),
f AS (SELECT p.entry_id, coalesce(t.target, p.tp) AS product
      FROM p LEFT JOIN product_lookup t ON t.kind = 'typo' AND t.name = p.tp)
SELECT f.entry_id, f.product, coalesce(c.target, 'Other') AS category
FROM f LEFT JOIN product_lookup c ON c.kind = 'category' AND c.name = f.product
"""

OUTPUT_WITHOUT_HOURS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
m AS (SELECT site, max(run_date) AS mx FROM curd GROUP BY site),
r AS (SELECT c.site, c.shift, c.actual_output, NOT (c.machine_hours > 0 AND c.machine_hours <= 24) AS bad
      FROM curd c JOIN m USING (site) WHERE c.run_date >= m.mx - 56 AND c.actual_output > 0),
ps AS (SELECT site, shift, count(*) FILTER (WHERE bad) AS br,
              coalesce(sum(actual_output) FILTER (WHERE bad), 0.0) AS bo, sum(actual_output) AS o
       FROM r GROUP BY site, shift),
w AS (SELECT site, shift, bo FROM (
        SELECT *, row_number() OVER (PARTITION BY site ORDER BY bo DESC, shift) AS rn FROM ps) WHERE rn = 1),
s AS (SELECT site, sum(br) AS bad_rows, sum(bo) AS bad_output, sum(o) AS total FROM ps GROUP BY site)
SELECT s.site, CAST(s.bad_rows AS BIGINT) AS bad_rows, s.bad_output, 100 * s.bad_output / s.total AS pct,
       w.shift AS worst_shift, w.bo AS worst_shift_output
FROM s JOIN w USING (site) WHERE s.bad_rows > 0
"""
