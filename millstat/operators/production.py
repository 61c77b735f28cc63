"""The canonical production table, its quarantine, and the checks that gate publishing it.

Building the table: keep the latest delivery of each slice, drop template and
empty rows, repair the run date and product, drop duplicates (first source
row wins), then derive costs, rates and a quality score. Deduplication is a
grouped min over a struct led by source_row, so a key repeated across a huge
share of the rows is reduced map-side rather than sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstat.functions import columns as C
from millstat.operators import current as cur
from millstat.operators import daily, quality, roster as ros

DEDUP_KEY = ["site", "line", "run_date", "shift", "machine_name", "output_product", "actual_output", "operator",
             "machine_hours", "man_hours", "input_item", "actual_input"]
PRODUCTION_COLUMNS = ["entry_id", "site", "line", "run_date", "week_start", "week_end", "shift", "machine_name", "input_item",
                      "actual_input", "output_product", "actual_output", "machine_hours", "man_hours", "operator",
                      "comment", "labor_cost", "total_expense", "output_per_hour", "cost_per_pound",
                      "quality_score", "date_corrected", "source_path", "source_row"]


def is_template():
    item = C.strip_ws("input_item")
    return F.coalesce(item == "", F.lit(True)) | F.upper(F.coalesce(item, F.lit(""))).contains("TOTALS")


def is_empty():
    zero = None
    for m in cur.MEASURES:
        z = F.coalesce(F.col(m), F.lit(0.0)) == 0
        zero = z if zero is None else zero & z
    return zero & C.is_blank("operator")


def with_repairs(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Run date, date-corrected flag, and the product after one typo hop."""
    df = cur.with_run_date(rows)
    df = df.withColumn("date_corrected", ~F.coalesce(F.col("run_date") == F.col("sheet_date"), F.lit(False)))
    df = quality.with_product_category(df, lookup).drop("category")
    return df.withColumn("output_product", F.col("product")).drop("product")


def candidates(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Current, non-template, non-empty rows with repairs applied (measures still raw)."""
    current = cur.current_entries_by_crew(entries)
    return with_repairs(current.filter(~is_template() & ~is_empty()), lookup)


def dedup_winners(cands: DataFrame) -> DataFrame:
    """One row per duplicate key (NULLs equal): the smallest source_row, then entry id."""
    rest = [c for c in cands.columns if c not in DEDUP_KEY and c not in ("source_row", "entry_id")]
    best = cands.groupBy(*DEDUP_KEY).agg(F.min(F.struct("source_row", "entry_id", *rest)).alias("_w"))
    return best.select(*DEDUP_KEY, "_w.*")


def kept_rows(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """The rows that the production table keeps, with their measures as delivered."""
    return dedup_winners(candidates(entries, lookup))


def derive_metrics(df: DataFrame, labor_rate: float = cur.LABOR_RATE) -> DataFrame:
    df = cur.with_measures(df)
    return df.withColumns({
        "labor_cost": F.col("man_hours") * labor_rate,
        "total_expense": F.col("man_hours") * labor_rate,
        "output_per_hour": C.safe_div("actual_output", "machine_hours"),
        "cost_per_pound": C.safe_div(F.col("man_hours") * labor_rate, "actual_output"),
        "quality_score": C.quality_score("machine_hours", "man_hours", "actual_output"),
    })


def as_production(kept: DataFrame) -> DataFrame:
    return derive_metrics(kept).select(*PRODUCTION_COLUMNS)


def production_table(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    return as_production(kept_rows(entries, lookup))


def rejected_rows(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every delivered row the production table leaves out, with the first reason that applies."""
    marked = entries.join(cur.latest_by_crew(entries), cur.same_crew(), "left")
    early = F.when(~cur.is_latest(), "superseded").when(is_template(), "template").when(is_empty(), "empty")
    rows = with_repairs(marked.withColumn("_early", early), lookup)
    # Rows left out earlier compete among themselves. A duplicate key has few rows: they lie on one line's tabs of one day.
    first = F.first("entry_id").over(Window.partitionBy(*DEDUP_KEY, "_early").orderBy("source_row", "entry_id"))
    copy = F.coalesce(F.col("entry_id") != first, F.lit(True))
    reason = F.coalesce("_early", F.when(copy, "duplicate"))
    return rows.select("entry_id", "site", "source_path", "source_row", reason.alias("reason")).filter("reason IS NOT NULL")


def _versioned_keys(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per duplicate key of either version of the table, from rows marked ``is_old`` and ``is_new``.

    ``old_week`` and ``new_week`` are the file weeks of the rows that the versions keep.
    """
    usable = with_repairs(rows.filter(~is_template() & ~is_empty()), lookup)

    def first(flag: str) -> Column:
        return F.min(F.when(F.col(flag), F.struct("source_row", "entry_id", "week_start")))["week_start"]

    keys = usable.groupBy(*DEDUP_KEY).agg(first("is_old").alias("old_week"), first("is_new").alias("new_week"))
    return keys.withColumns({"is_old": F.col("old_week").isNotNull(), "is_new": F.col("new_week").isNotNull()})


def weekly_total_changes(entries: DataFrame, lookup: DataFrame, cutoff: dt.datetime = dt.datetime(2026, 12, 1),
                         tolerance: float = 0.01) -> DataFrame:
    """The weekly machine totals that a new build of the table changes against the one built before ``cutoff``.

    Both versions come from one pass: every row is marked for those it belongs to.
    """
    keys = _versioned_keys(cur.versioned_entries(entries, cutoff), lookup)
    weeks = keys.select("site", "machine_name", C.num0("actual_output").alias("output"), C.num0("man_hours").alias("man_hours"), F.inline(F.array(
        F.struct(F.lit("old").alias("version"), F.col("old_week").alias("week_start")),
        F.struct(F.lit("new").alias("version"), F.col("new_week").alias("week_start")))))
    of = {v: F.col("version") == v for v in ("old", "new")}
    totals = weeks.filter(F.col("week_start").isNotNull()).groupBy("site", "machine_name", "week_start").agg(
        *[F.count_if(of[v]).alias(f"{v}_rows") for v in of],
        *[F.sum(F.when(of[v], F.col(c)).otherwise(0.0)).alias(f"{v}_{c}") for c in ("output", "man_hours") for v in of])
    moved = [F.abs(F.col(f"new_{c}") - F.col(f"old_{c}")) > tolerance for c in ("output", "man_hours")]
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return totals.filter((F.col("old_rows") != F.col("new_rows")) | moved[0] | moved[1]).select(
        "site", "machine_name", "week_start", change.alias("change"), "old_rows", "new_rows", "old_output", "new_output",
        "old_man_hours", "new_man_hours")


def product_mix(production: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly output, hours, cost per pound and share of output of each product category."""
    names = lookup.filter("kind = 'category'").select(F.col("name").alias("output_product"), F.col("target").alias("category"))
    sold = F.col("actual_output") > 0
    mix = (production.join(names, "output_product", "left")
           .groupBy("site", F.trunc("run_date", "month").alias("month"), F.coalesce("category", F.lit("Other")).alias("category"))
           .agg(F.sum("actual_output").alias("output"), F.sum("man_hours").alias("man_hours"),
                F.sum(F.when(sold, F.col("labor_cost"))).alias("_cost"), F.sum(F.when(sold, F.col("actual_output"))).alias("_sold")))
    # One row per category is left of a site's month here.
    month = F.sum("output").over(Window.partitionBy("site", "month"))
    return mix.select("site", "month", "category", "output", "man_hours", F.when(month != 0, F.col("output") / month).alias("share"),
                      C.safe_div("_cost", "_sold").alias("cost_per_pound"))


def growth_guard(entries: DataFrame, lookup: DataFrame, cutoff: dt.datetime = dt.datetime(2026, 12, 1),
                 min_ratio: float = 0.9, notes_min_ratio: float = 0.5) -> DataFrame:
    """Compare the candidate tables with the ones built from deliveries before ``cutoff``."""
    rows = cur.versioned_entries(entries, cutoff)

    def counts(df: DataFrame, kind: str) -> DataFrame:
        return df.groupBy("site").agg(F.count_if("is_old").alias("old_rows"), F.count_if("is_new").alias("new_rows"),
                                      F.lit(kind).alias("kind"))

    notes = daily.notes_table(cur.with_run_date(cur.with_measures(rows)), extra=("is_old", "is_new"))
    both = counts(_versioned_keys(rows, lookup), "production").unionByName(counts(notes, "notes"))
    # Both kinds for every site of either version: a site without notes has 0 of them.
    kinds = ("production", "notes")
    sites = both.groupBy("site").agg(*[F.sum(F.when(F.col("kind") == k, F.col(c))).alias(f"{k}_{c}")
                                       for k in kinds for c in ("old_rows", "new_rows")])
    j = sites.select("site", F.inline(F.array(*[F.struct(
        F.lit(k).alias("kind"), F.col(f"{k}_old_rows").alias("old_rows"), F.col(f"{k}_new_rows").alias("new_rows")) for k in kinds])))
    old = F.coalesce("old_rows", F.lit(0)).cast("bigint")
    new = F.coalesce("new_rows", F.lit(0)).cast("bigint")
    ratio = F.when(old != 0, new / old)
    need = F.when(F.col("kind") == "notes", F.lit(notes_min_ratio)).otherwise(F.lit(min_ratio))
    return j.select("site", "kind", old.alias("old_rows"), new.alias("new_rows"), ratio.alias("ratio"),
                    ((old == 0) | (ratio >= need)).alias("passed"))


VALIDATION_METRICS = ["total_rows", "unmapped_products", "blank_operator_rows", "duplicate_rows",
                      "value_rule_findings", "output_anomalies", "unmatched_operators",
                      "active_unmatched_operators", "weekday_mismatches"]


def validation_counts(checked: DataFrame, roster: DataFrame, as_of: dt.date = quality.DEFAULT_AS_OF) -> DataFrame:
    """Nine counters per site from its checked rows (see ``findings``); a counter with no findings is 0."""
    has = {m: F.count_if(F.array_contains("findings", f)) for m, f in (
        ("unmapped_products", "unmapped_product"), ("blank_operator_rows", "blank_operator"), ("duplicate_rows", "duplicate"),
        ("weekday_mismatches", "weekday_mismatch"))}
    broken = F.size(F.array_intersect("findings", F.array(*[F.lit(r) for r in quality.VALUE_RULES])))
    per_row = checked.groupBy("site").agg(F.count("*").alias("total_rows"), F.sum(broken).alias("value_rule_findings"),
                                          *[count.alias(metric) for metric, count in has.items()])
    anomalies = quality.output_anomalies(checked).groupBy("site").agg(F.count("*").alias("output_anomalies"))
    unmatched = ros.unmatched_operators(checked, roster, as_of=as_of).groupBy("site").agg(
        F.count("*").alias("unmatched_operators"), F.count_if("active").alias("active_unmatched_operators"))
    all_counts = per_row.join(anomalies, "site", "left").join(unmatched, "site", "left")
    return all_counts.select("site", F.inline(F.array(*[F.struct(
        F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("value")) for m in VALIDATION_METRICS])))


def validation_deltas(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Signed change of each counter against the site's latest unblocked run."""
    unblocked = history.filter(~F.col("blocked"))
    last = unblocked.groupBy("site").agg(F.max("run_at").alias("run_at"))
    base = unblocked.join(last, ["site", "run_at"], "left_semi").groupBy("site", "metric").agg(
        F.max("value").alias("previous"))
    j = counts.join(base, ["site", "metric"]).filter(F.col("previous") != F.col("value"))
    return j.select("site", "metric", "previous", F.col("value").alias("current"),
                    (F.col("value") - F.col("previous")).alias("delta"))


def publish_gate(kept: DataFrame, lookup: DataFrame, payroll: DataFrame, roster: DataFrame, sites: DataFrame,
                 as_of: dt.date = quality.DEFAULT_AS_OF, unmapped_limit: int = 5, mismatch_days: int = 30) -> DataFrame:
    """Per site: whether its candidate tables must not be published, and the sorted reasons.

    ``kept`` holds the candidate's rows (see ``kept_rows``). Rows typed twice and
    wrong typed dates are gone from it, so duplicates and misdated rows point to a
    faulty build.
    """
    known = lookup.filter("kind = 'category'").select(F.col("name").alias("output_product"), F.lit(True).alias("_known")).distinct()
    misdated = (F.col("run_date") >= F.date_sub(F.lit(as_of), mismatch_days)) & (C.weekday_label("run_date") != F.col("sheet"))
    unmapped = ~C.is_blank("output_product") & F.col("_known").isNull()
    keys = kept.join(known, "output_product", "left").groupBy(*DEDUP_KEY).agg(
        F.count("*").alias("_copies"), F.count_if(unmapped).alias("_unmapped"), F.count_if(misdated).alias("_misdated"))
    found = keys.groupBy("site").agg(*[f(c).alias(c) for f, c in ((F.max, "_copies"), (F.sum, "_unmapped"), (F.sum, "_misdated"))])
    unrostered = ros.unrostered_employees(payroll, roster).select("site", F.lit(True).alias("_unrostered")).distinct()
    reasons = F.array_compact(F.array(
        F.when(F.col("_copies") > 1, "duplicates"), F.when(F.col("_unmapped") >= unmapped_limit, "unmapped_products"),
        F.when(F.col("_unrostered"), "unrostered"), F.when(F.col("_misdated") > 0, "weekday_mismatch")))
    out = sites.select("site").distinct().join(found, "site", "left").join(unrostered, "site", "left")
    return out.select("site", (F.size(reasons) > 0).alias("blocked"), reasons.alias("reasons"))


def changed_files(entries: DataFrame, last_write: dt.datetime | None = None, margin_days: int = 3,
                  full: bool = False) -> DataFrame:
    """Workbook deliveries to reprocess: all when rebuilding, else those delivered
    strictly after the last table write minus a safety margin."""
    files = entries.groupBy("source_path").agg(F.min("site").alias("site"),
                                               F.max("delivered_at").alias("delivered_at"))
    if full or last_write is None:
        return files.withColumn("mode", F.lit("full"))
    since = last_write - dt.timedelta(days=margin_days)
    return files.filter(F.col("delivered_at") > F.lit(since)).withColumn("mode", F.lit("incremental"))


# DuckDB form of the canonical-table rules: every delivered row with the first
# reason it is left out (NULL when it survives to deduplication), and the
# deduplication rank of the survivors (1 = kept).
PRODUCTION_RANKED_SQL = """
latest AS (
  SELECT site, line, week_start, shift, source_path FROM (
    SELECT site, line, week_start, shift, source_path,
           row_number() OVER (PARTITION BY site, line, week_start, shift
                              ORDER BY delivered_at DESC, source_path DESC) AS rn
    FROM (SELECT site, line, week_start, shift, source_path, max(delivered_at) AS delivered_at
          FROM shift_entries GROUP BY ALL)
  ) WHERE rn = 1
),
marked AS (
  SELECT e.*,
    CASE WHEN l.source_path IS NULL THEN 'superseded'
         WHEN coalesce(regexp_replace(e.input_item, '^\\s+|\\s+$', '', 'g'), '') = ''
              OR upper(e.input_item) LIKE '%TOTALS%' THEN 'template'
         WHEN coalesce(e.actual_input, 0) = 0 AND coalesce(e.actual_output, 0) = 0
              AND coalesce(e.machine_hours, 0) = 0 AND coalesce(e.man_hours, 0) = 0
              AND coalesce(regexp_replace(e.operator, '\\s+', '', 'g'), '') = '' THEN 'empty' END AS reason,
    CAST(e.week_start + CAST((CASE e.sheet WHEN 'Sun' THEN 0 WHEN 'Mon' THEN 1 WHEN 'Tue' THEN 2 WHEN 'Wed' THEN 3
         WHEN 'Thu' THEN 4 WHEN 'Fri' THEN 5 WHEN 'Sat' THEN 6 END - dayofweek(e.week_start) + 7) % 7 AS INTEGER)
         AS DATE) AS run_date,
    nullif(regexp_replace(e.output_product, '^\\s+|\\s+$', '', 'g'), '') AS trimmed_product
  FROM shift_entries e
  LEFT JOIN latest l ON e.site = l.site AND e.line = l.line AND e.week_start = l.week_start
                    AND e.shift = l.shift AND e.source_path = l.source_path
),
repaired AS (
  SELECT m.*, coalesce(t.target, m.trimmed_product) AS product
  FROM marked m LEFT JOIN product_lookup t ON t.kind = 'typo' AND t.name = m.trimmed_product
  WHERE m.reason IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY site, line, run_date, shift, machine_name, product, actual_output, operator, machine_hours,
                 man_hours, input_item, actual_input
    ORDER BY source_row, entry_id) AS dup_rank
  FROM repaired
)
"""

PRODUCTION_TABLE_SQL = f"""
WITH {PRODUCTION_RANKED_SQL}
SELECT entry_id, site, line, run_date, week_start, week_end, shift, machine_name, input_item,
  coalesce(actual_input, 0.0) AS actual_input, product AS output_product,
  coalesce(actual_output, 0.0) AS actual_output, coalesce(machine_hours, 0.0) AS machine_hours,
  coalesce(man_hours, 0.0) AS man_hours, operator, comment,
  25 * coalesce(man_hours, 0.0) AS labor_cost, 25 * coalesce(man_hours, 0.0) AS total_expense,
  CASE WHEN machine_hours > 0 THEN coalesce(actual_output, 0.0) / machine_hours END AS output_per_hour,
  CASE WHEN actual_output > 0 THEN 25 * coalesce(man_hours, 0.0) / actual_output END AS cost_per_pound,
  CAST(CASE WHEN machine_hours > 0 THEN 25 ELSE 0 END + CASE WHEN man_hours > 0 THEN 25 ELSE 0 END
       + CASE WHEN actual_output > 0 THEN 40 ELSE 0 END
       + CASE WHEN coalesce(machine_hours > 0, false) = coalesce(actual_output > 0, false) THEN 10 ELSE 0 END
       AS INTEGER) AS quality_score,
  (sheet_date IS NULL OR sheet_date <> run_date) AS date_corrected, source_path, source_row
FROM ranked WHERE dup_rank = 1
"""

PUBLISH_GATE_SQL = f"""
WITH {PRODUCTION_RANKED_SQL},
kept AS (SELECT * FROM ranked WHERE dup_rank = 1),
reasons AS (
  SELECT site, 'unmapped_products' AS reason FROM kept
  WHERE product IS NOT NULL AND product NOT IN (SELECT name FROM product_lookup WHERE kind = 'category')
  GROUP BY site HAVING count(*) >= 5
  UNION
  SELECT site, 'duplicates' FROM kept
  GROUP BY site, line, run_date, shift, machine_name, product, actual_output, operator, machine_hours, man_hours,
           input_item, actual_input HAVING count(*) > 1
  UNION
  SELECT site, 'unrostered' FROM payroll_rows p
  WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.site = p.site AND r.employee_name = p.employee_name)
  UNION
  SELECT site, 'weekday_mismatch' FROM kept
  WHERE run_date >= DATE '{quality.DEFAULT_AS_OF}' - 30 AND strftime(run_date, '%a') <> sheet
),
sites AS (SELECT DISTINCT site FROM shift_entries)
SELECT s.site, count(r.reason) > 0 AS blocked,
       coalesce(list_sort(list(r.reason) FILTER (WHERE r.reason IS NOT NULL)), []::VARCHAR[]) AS reasons
FROM sites s LEFT JOIN reasons r USING (site) GROUP BY s.site
"""

REJECTED_ROWS_SQL = f"""
WITH {PRODUCTION_RANKED_SQL}
SELECT entry_id, site, source_path, source_row, reason FROM marked WHERE reason IS NOT NULL
UNION ALL
SELECT entry_id, site, source_path, source_row, 'duplicate' FROM ranked WHERE dup_rank > 1
"""

WEEKLY_TOTAL_CHANGES_SQL = f"""
WITH old_entries AS (SELECT * FROM shift_entries WHERE delivered_at < TIMESTAMP '2026-12-01 00:00:00'),
o AS (SELECT site, machine_name, week_start, count(*) AS n, sum(actual_output) AS w, sum(man_hours) AS h
      FROM ({PRODUCTION_TABLE_SQL.replace("shift_entries", "old_entries")}) GROUP BY ALL),
c AS (SELECT site, machine_name, week_start, count(*) AS n, sum(actual_output) AS w, sum(man_hours) AS h
      FROM ({PRODUCTION_TABLE_SQL}) GROUP BY ALL)
SELECT site, machine_name, week_start,
  CASE WHEN o.n IS NULL THEN 'added' WHEN c.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
  coalesce(o.n, 0) AS old_rows, coalesce(c.n, 0) AS new_rows, coalesce(o.w, 0) AS old_output, coalesce(c.w, 0) AS new_output,
  coalesce(o.h, 0) AS old_man_hours, coalesce(c.h, 0) AS new_man_hours
FROM o FULL JOIN c USING (site, machine_name, week_start)
WHERE coalesce(o.n, 0) <> coalesce(c.n, 0) OR abs(coalesce(o.w, 0) - coalesce(c.w, 0)) > 0.01
   OR abs(coalesce(o.h, 0) - coalesce(c.h, 0)) > 0.01
"""

PRODUCT_MIX_SQL = f"""
WITH p AS ({PRODUCTION_TABLE_SQL}),
m AS (SELECT p.site, CAST(date_trunc('month', p.run_date) AS DATE) AS month, coalesce(l.target, 'Other') AS category,
        sum(actual_output) AS output, sum(man_hours) AS man_hours,
        sum(labor_cost) FILTER (WHERE actual_output > 0) / sum(actual_output) FILTER (WHERE actual_output > 0) AS cost_per_pound
      FROM p LEFT JOIN product_lookup l ON l.kind = 'category' AND l.name = p.output_product GROUP BY ALL)
SELECT *, output / nullif(sum(output) OVER (PARTITION BY site, month), 0) AS share FROM m
"""

CHANGED_FILES_SQL = """
SELECT source_path, min(site) AS site, max(delivered_at) AS delivered_at, 'full' AS mode
FROM shift_entries GROUP BY source_path
"""

VALIDATION_COUNTS_SQL = f"""
WITH {cur.CURRENT_ROWS_SQL},
um AS ({quality.UNMAPPED_PRODUCTS_SQL}),
mo AS ({quality.MISSING_OPERATORS_SQL}),
da AS ({quality.DUPLICATE_AUDIT_SQL}),
vr AS ({quality.VALUE_RULES_SQL}),
oa AS ({quality.OUTPUT_ANOMALIES_SQL}),
uo AS ({ros.UNMATCHED_OPERATORS_SQL}),
wm AS ({quality.WEEKDAY_MISMATCHES_SQL}),
f AS (
  SELECT site, 'total_rows' AS metric, count(*) AS value FROM curd GROUP BY site
  UNION ALL SELECT site, 'unmapped_products', sum(rows) FROM um GROUP BY site
  UNION ALL SELECT site, 'blank_operator_rows', sum(rows) FROM mo GROUP BY site
  UNION ALL SELECT site, 'duplicate_rows', sum(extra_copies) FROM da GROUP BY site
  UNION ALL SELECT site, 'value_rule_findings', count(*) FROM vr GROUP BY site
  UNION ALL SELECT site, 'output_anomalies', count(*) FROM oa GROUP BY site
  UNION ALL SELECT site, 'unmatched_operators', count(*) FROM uo GROUP BY site
  UNION ALL SELECT site, 'active_unmatched_operators', count(*) FILTER (WHERE active) FROM uo GROUP BY site
  UNION ALL SELECT site, 'weekday_mismatches', sum(rows) FROM wm GROUP BY site
),
g AS (SELECT s.site, m.metric FROM (SELECT DISTINCT site FROM curd) s,
        (VALUES {", ".join(f"('{m}')" for m in VALIDATION_METRICS)}) m(metric))
SELECT g.site, g.metric, CAST(coalesce(f.value, 0) AS BIGINT) AS value FROM g LEFT JOIN f USING (site, metric)
"""

VALIDATION_DELTAS_SQL = f"""
WITH c AS ({VALIDATION_COUNTS_SQL}),
lr AS (SELECT site, max(run_at) AS run_at FROM check_history WHERE NOT blocked GROUP BY site),
b AS (SELECT h.site, h.metric, max(h.value) AS previous FROM check_history h JOIN lr USING (site, run_at)
      WHERE NOT h.blocked GROUP BY h.site, h.metric)
SELECT c.site, c.metric, b.previous, c.value AS current, c.value - b.previous AS delta
FROM c JOIN b USING (site, metric) WHERE b.previous <> c.value
"""

GROWTH_GUARD_SQL = f"""
WITH old_entries AS (SELECT * FROM shift_entries WHERE delivered_at < TIMESTAMP '2026-12-01 00:00:00'),
po AS ({PRODUCTION_TABLE_SQL.replace("shift_entries", "old_entries")}),
pn AS ({PRODUCTION_TABLE_SQL}),
no AS ({daily.NOTES_TABLE_SQL.replace("shift_entries", "old_entries")}),
nn AS ({daily.NOTES_TABLE_SQL}),
o AS (SELECT site, 'production' AS kind, count(*) AS n FROM po GROUP BY site
      UNION ALL SELECT site, 'notes', count(*) FROM no GROUP BY site),
w AS (SELECT site, 'production' AS kind, count(*) AS n FROM pn GROUP BY site
      UNION ALL SELECT site, 'notes', count(*) FROM nn GROUP BY site),
k AS (SELECT * FROM (SELECT site FROM o UNION SELECT site FROM w) CROSS JOIN (VALUES ('production'), ('notes')) v(kind)),
j AS (SELECT site, kind, coalesce(o.n, 0) AS old_rows, coalesce(w.n, 0) AS new_rows
      FROM k LEFT JOIN o USING (site, kind) LEFT JOIN w USING (site, kind))
SELECT site, kind, old_rows, new_rows, CASE WHEN old_rows <> 0 THEN new_rows / old_rows END AS ratio,
  old_rows = 0 OR new_rows / old_rows >= CASE kind WHEN 'notes' THEN 0.5 ELSE 0.9 END AS passed
FROM j
"""
