"""Payroll history, reconciliation of clock hours with production hours, and period views.

Pay periods are handled all at once: production rows meet periods through an
equi-join on (site, day) against the periods' days, so no per-period loop and
no range join are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstat.functions import columns as C
from millstat.operators.crew import crew_mentions
from millstat.operators.current import CURRENT_ROWS_SQL

DEFAULT_RATE = 25.0
PERIOD_KEYS = ["site", "period_start", "period_end"]
EMPLOYEE_KEYS = ["site", "employee_name", "period_start", "period_end"]
PAYROLL_COLUMNS = ["payroll_row_id", "site", "employee_name", "first_name", "last_name", "department", "reg",
                   "ot1", "ot2", "vac", "hol", "sick", "other", "total", "period_start", "period_end",
                   "source_path", "parsed_at"]


def with_hour_totals(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "worked_hours": F.col("reg") + F.col("ot1") + F.col("ot2"),
        "pto_hours": F.col("vac") + F.col("hol") + F.col("sick") + F.col("other"),
    })


def payroll_upsert(payroll: DataFrame) -> DataFrame:
    """Keep the latest parse per (site, employee, period): latest parsed_at, then
    greater source_path, then greater payroll_row_id.

    A grouped max over a struct led by the ordering fields; partial aggregation
    keeps a document parsed many times from piling into one task.
    """
    order = ["parsed_at", "source_path", "payroll_row_id"]
    rest = [c for c in PAYROLL_COLUMNS if c not in order and c not in EMPLOYEE_KEYS]
    best = (payroll.groupBy(*EMPLOYEE_KEYS)
            .agg(F.max(F.struct(*order, *rest)).alias("_b")))
    out = best.select(*EMPLOYEE_KEYS, *[F.col(f"_b.{c}").alias(c) for c in order + rest])
    return with_hour_totals(out.select(*PAYROLL_COLUMNS))


def pay_periods(payroll: DataFrame) -> DataFrame:
    periods = payroll.select(*PERIOD_KEYS).distinct()
    label = F.concat(F.date_format("period_start", "MM/dd"), F.lit(" - "),
                     F.date_format("period_end", "MM/dd/yyyy"))
    w = Window.partitionBy("site").orderBy("period_start", "period_end")
    return periods.select(*PERIOD_KEYS, label.alias("label"), F.row_number().over(w).cast("int").alias("seq"))


def period_crew_hours(rows: DataFrame, payroll: DataFrame) -> DataFrame:
    """Production man hours and output per crew name, shift and pay period, split among the crew.

    Rows are first reduced to (site, day, name, shift); each period is expanded
    to its days, so the interval test becomes an equi-join on (site, day).
    """
    mentions = crew_mentions(rows).withColumn("_crew", F.size(C.crew_names("operator")))
    daily = (mentions.groupBy("site", F.col("run_date").alias("day"), "crew_name", "shift")
             .agg(F.sum(F.col("man_hours") / F.col("_crew")).alias("man_hours"),
                  F.sum(F.col("actual_output") / F.col("_crew")).alias("output")))
    periods = payroll.select(*PERIOD_KEYS).distinct()
    days = periods.select(*PERIOD_KEYS, F.explode(F.sequence("period_start", "period_end")).alias("day"))
    return (daily.join(days, ["site", "day"])
            .groupBy(*PERIOD_KEYS, "crew_name", "shift")
            .agg(F.sum("man_hours").alias("man_hours"), F.sum("output").alias("output")))


def roster_defaults(roster: DataFrame) -> DataFrame:
    """Roster with role, aliases, shift filter and rate defaults applied."""
    aliases = F.array_distinct(F.filter(F.transform("production_aliases", lambda a: C.strip_ws(a)),
                                        lambda a: a != ""))
    return roster.select(
        "employee_id", "site", "employee_name", F.coalesce("role", F.lit("unknown")).alias("role"),
        aliases.alias("production_aliases"), "primary_machine", "secondary_machines",
        C.blank_to_null("shift_filter").alias("shift_filter"),
        F.coalesce("pay_rate", F.lit(DEFAULT_RATE)).alias("pay_rate"))


def alias_hours(crew_hours: DataFrame, payroll: DataFrame, roster: DataFrame) -> DataFrame:
    """Man hours credited to each payroll employee and period through roster aliases.

    Aliases match crew names exactly; a shared alias credits every employee
    holding it and a repeated alias counts once.
    """
    employees = payroll.select(*EMPLOYEE_KEYS).distinct()
    aliases = (roster.select("site", "employee_name", C.blank_to_null("shift_filter").alias("shift_filter"),
                             F.explode(F.array_distinct("production_aliases")).alias("crew_name"))
               .filter(~C.is_blank("crew_name")).distinct())
    credited = (employees.join(aliases, ["site", "employee_name"])
                .join(crew_hours, ["site", "period_start", "period_end", "crew_name"])
                .filter(F.col("shift_filter").isNull() | (F.col("shift") == F.col("shift_filter")))
                .groupBy(*EMPLOYEE_KEYS).agg(F.sum("man_hours").alias("production_hours")))
    # Sums of crew shares (thirds, sevenths) differ in the last bits with the
    # order rows arrive in; rounding to 1e-9 hours keeps threshold tests on the
    # gap (more than 10 hours) independent of that order.
    hours = F.round(F.coalesce("production_hours", F.lit(0.0)), 9)
    return employees.join(credited, EMPLOYEE_KEYS, "left").select(*EMPLOYEE_KEYS, hours.alias("production_hours"))


def payroll_reconciliation(latest_payroll: DataFrame, roster: DataFrame, credited: DataFrame) -> DataFrame:
    """Clock versus production hours per employee and period, with role buckets and costs."""
    r = roster.select("site", "employee_name", "role", C.blank_to_null("shift_filter").alias("shift_filter"),
                      "pay_rate").dropDuplicates(["site", "employee_name"])
    j = (latest_payroll.join(r, ["site", "employee_name"], "left")
         .join(credited, EMPLOYEE_KEYS, "left")
         .withColumn("role", F.coalesce("role", F.lit("unknown")))
         .withColumn("pay_rate", F.coalesce("pay_rate", F.lit(DEFAULT_RATE)))
         .withColumn("production_hours", F.coalesce("production_hours", F.lit(0.0)))
         .withColumn("clock_total", F.col("worked_hours") + F.col("pto_hours"))
         .withColumn("_rest", F.greatest(F.lit(0.0), F.col("worked_hours") - F.col("production_hours"))))
    role = F.col("role")
    zero = F.lit(0.0)
    sr = (F.when(role == "shipping_receiving", F.col("worked_hours"))
          .when(role == "hybrid_sr", F.col("_rest")).otherwise(zero))
    maint = F.when(role == "maintenance", F.col("worked_hours")).otherwise(zero)
    sup = F.when(role == "supervisor", F.col("_rest")).otherwise(zero)
    gap = F.when(role.isin("shipping_receiving", "maintenance", "hybrid_sr", "supervisor"), zero).otherwise(
        F.col("_rest"))
    clock_cost = F.col("pay_rate") * (F.col("reg") + 1.5 * F.col("ot1") + 2.0 * F.col("ot2") + F.col("pto_hours"))
    return j.select(
        *EMPLOYEE_KEYS, "role", "shift_filter", "pay_rate", "clock_total", "worked_hours", "pto_hours",
        "production_hours", sr.alias("sr_hours"), maint.alias("maintenance_hours"), sup.alias("supervisor_hours"),
        gap.alias("gap_hours"), C.round_half_even(clock_cost, 2).alias("labor_cost_clock"),
        C.round_half_even(F.col("pay_rate") * F.col("production_hours"), 2).alias("labor_cost_production"))


def gap_ranking(recon: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PERIOD_KEYS).orderBy(F.col("gap_hours").desc(), "employee_name")
    return recon.select(*PERIOD_KEYS, "employee_name", "gap_hours", F.row_number().over(w).cast("int").alias("rank"),
                        F.when(F.col("gap_hours") > 10, "high").when(F.col("gap_hours") > 0, "medium")
                        .otherwise("none").alias("severity"))


SUMMED = ["clock_total", "worked_hours", "pto_hours", "production_hours", "sr_hours", "maintenance_hours",
          "supervisor_hours", "gap_hours", "labor_cost_clock", "labor_cost_production"]


def payroll_summary(recon: DataFrame) -> DataFrame:
    agg = recon.groupBy(*PERIOD_KEYS).agg(F.count("*").alias("employees"), *[F.sum(c).alias(c) for c in SUMMED])
    capture = C.div_or_zero(F.lit(100.0) * F.col("production_hours"), F.col("worked_hours"))
    return agg.select(
        *PERIOD_KEYS, "employees", "clock_total", "worked_hours", "pto_hours",
        (F.col("clock_total") - F.col("pto_hours")).alias("available_hours"), "production_hours", "sr_hours",
        "maintenance_hours", "supervisor_hours", "gap_hours", "labor_cost_clock", "labor_cost_production",
        capture.alias("capture_pct"),
        F.when(capture >= 70, "good").when(capture >= 50, "fair").otherwise("poor").alias("band"),
        (F.col("labor_cost_clock") - F.col("labor_cost_production")).alias("hidden_overhead"))


def hour_waterfall(summary: DataFrame) -> DataFrame:
    """Eight ordered steps from clock hours to the unexplained gap, with running totals.

    Buckets are clamped per employee, so the running value before 'gap' need
    not equal the gap total; both are emitted.
    """
    def step(n, label, amount, total):
        return F.struct(F.lit(n).alias("step"), F.lit(label).alias("label"), amount.alias("amount"),
                        F.lit(total).alias("is_total"))

    steps = F.array(
        step(1, "clock", F.col("clock_total"), False), step(2, "pto", -F.col("pto_hours"), False),
        step(3, "available", F.col("available_hours"), True), step(4, "shipping", -F.col("sr_hours"), False),
        step(5, "maintenance", -F.col("maintenance_hours"), False),
        step(6, "supervision", -F.col("supervisor_hours"), False),
        step(7, "production", -F.col("production_hours"), False), step(8, "gap", F.col("gap_hours"), True),
    )
    rows = summary.select(*PERIOD_KEYS, F.inline(steps))
    w = Window.partitionBy(*PERIOD_KEYS).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.when(~F.col("is_total"), F.col("amount")).otherwise(0.0)).over(w)
    return rows.select(*PERIOD_KEYS, "step", "label", "amount",
                       F.when(F.col("is_total"), F.col("amount")).otherwise(running).alias("running"))


def machine_attribution(recon: DataFrame, roster: DataFrame) -> DataFrame:
    """Production and clock hours per machine, credited wholly to each employee's primary machine."""
    r = roster.select("site", "employee_name", "primary_machine", "secondary_machines")
    machines = (r.select("site", F.explode(F.array_union(
        F.filter(F.array(F.col("primary_machine")), lambda m: m.isNotNull()),
        F.coalesce(F.col("secondary_machines"), F.array().cast("array<string>")))).alias("machine_name"))
        .filter(F.col("machine_name").isNotNull()).distinct())
    periods = recon.select(*PERIOD_KEYS).distinct()
    grid = periods.join(machines, "site")
    credited = (recon.join(r.dropDuplicates(["site", "employee_name"]), ["site", "employee_name"])
                .filter(F.col("primary_machine").isNotNull())
                .groupBy(*PERIOD_KEYS, F.col("primary_machine").alias("machine_name"))
                .agg(F.sum("production_hours").alias("production_hours"),
                     F.sum("clock_total").alias("clock_hours"),
                     F.array_sort(F.collect_list("employee_name")).alias("workers")))
    j = grid.join(credited, PERIOD_KEYS + ["machine_name"], "left")
    return j.select(*PERIOD_KEYS, "machine_name", F.coalesce("production_hours", F.lit(0.0)).alias("production_hours"),
                    F.coalesce("clock_hours", F.lit(0.0)).alias("clock_hours"),
                    F.coalesce("workers", F.array().cast("array<string>")).alias("workers"))


def labor_uplift(recon: DataFrame) -> DataFrame:
    agg = recon.groupBy("site").agg(F.sum("gap_hours").alias("_g"), F.sum("production_hours").alias("_p"),
                                    F.count_distinct("period_start", "period_end").alias("_n"))
    ok = F.col("_p") != 0
    return agg.select(
        "site", ok.alias("available"),
        F.when(ok, C.round_half_up(F.col("_g") / F.col("_p"), 4)).otherwise(0.0).alias("uplift"),
        F.when(ok, C.round_half_up("_g", 1)).otherwise(0.0).alias("gap_hours"),
        F.when(ok, C.round_half_up("_p", 1)).otherwise(0.0).alias("production_hours"),
        F.when(ok, F.col("_n")).otherwise(F.lit(0)).cast("bigint").alias("periods"))


def name_labels(recon: DataFrame) -> DataFrame:
    """(site, employee_name, label): sorted distinct names become 'Employee 01', 'Employee 02', ..."""
    names = recon.select("site", "employee_name").distinct()
    w = Window.partitionBy("site").orderBy("employee_name")
    return names.withColumn("label", F.format_string("Employee %02d", F.row_number().over(w)))


def pseudonymized_periods(recon: DataFrame) -> DataFrame:
    labels = name_labels(recon)
    return (recon.join(labels, ["site", "employee_name"])
            .select(*PERIOD_KEYS, "label", "clock_total", "production_hours", "gap_hours"))


def period_report(recon: DataFrame, attribution: DataFrame) -> DataFrame:
    emps = recon.groupBy(*PERIOD_KEYS).agg(F.array_sort(F.collect_list(
        F.struct("employee_name", "clock_total"))).alias("employees"))
    machines = attribution.groupBy(*PERIOD_KEYS).agg(F.array_sort(F.collect_list(
        F.struct(F.col("machine_name").alias("machine"), F.array_sort("workers").alias("workers")))).alias("machines"))
    return (emps.join(machines, PERIOD_KEYS, "left")
            .select(*PERIOD_KEYS, "employees",
                    F.coalesce("machines", F.array().cast(
                        "array<struct<machine:string,workers:array<string>>>")).alias("machines")))


def latest_pay_period(latest_payroll: DataFrame) -> DataFrame:
    latest = latest_payroll.groupBy("site").agg(F.max("period_start").alias("period_start"))
    rows = latest_payroll.join(latest, ["site", "period_start"], "left_semi")
    agg = rows.groupBy("site", "period_start").agg(
        F.count("*").alias("rows"), F.sum(F.col("worked_hours") + F.col("pto_hours")).alias("_c"),
        F.sum("worked_hours").alias("_w"), F.sum("pto_hours").alias("_p"))
    return agg.select("site", "period_start", "rows", C.round_half_up("_c", 1).alias("clock_hours"),
                      C.round_half_up("_w", 1).alias("worked_hours"), C.round_half_up("_p", 1).alias("pto_hours"))


PAYROLL_UPSERT_SQL = """
SELECT * EXCLUDE (rn), reg + ot1 + ot2 AS worked_hours, vac + hol + sick + other AS pto_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY site, employee_name, period_start, period_end
                               ORDER BY parsed_at DESC, source_path DESC, payroll_row_id DESC) AS rn
  FROM payroll_rows) WHERE rn = 1
"""

PAY_PERIODS_SQL = """
SELECT site, period_start, period_end, strftime(period_start, '%m/%d') || ' - ' || strftime(period_end, '%m/%d/%Y') AS label,
       CAST(row_number() OVER (PARTITION BY site ORDER BY period_start, period_end) AS INTEGER) AS seq
FROM (SELECT DISTINCT site, period_start, period_end FROM payroll_rows)
"""

LATEST_PAY_PERIOD_SQL = f"""
WITH u AS ({PAYROLL_UPSERT_SQL}),
l AS (SELECT site, max(period_start) AS period_start FROM u GROUP BY site)
SELECT site, period_start, count(*) AS rows,
       round(CAST(sum(worked_hours + pto_hours) AS DECIMAL(38,10)), 1)::DOUBLE AS clock_hours,
       round(CAST(sum(worked_hours) AS DECIMAL(38,10)), 1)::DOUBLE AS worked_hours,
       round(CAST(sum(pto_hours) AS DECIMAL(38,10)), 1)::DOUBLE AS pto_hours
FROM u JOIN l USING (site, period_start) GROUP BY site, period_start
"""

# DuckDB forms of the period and reconciliation rules.
PERIOD_CREW_HOURS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
named AS (
  SELECT *, list_filter(list_transform(string_split(coalesce(operator, ''), ','),
                                       lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS names
  FROM curd
),
mentions AS (SELECT site, run_date, shift, man_hours / len(names) AS mh, actual_output / len(names) AS o,
                    unnest(names) AS crew_name FROM named WHERE len(names) > 0),
periods AS (SELECT DISTINCT site, period_start, period_end FROM payroll_rows)
SELECT p.site, p.period_start, p.period_end, m.crew_name, m.shift, sum(m.mh) AS man_hours, sum(m.o) AS output
FROM mentions m JOIN periods p ON m.site = p.site AND m.run_date BETWEEN p.period_start AND p.period_end
GROUP BY ALL
"""

ALIAS_HOURS_SQL = f"""
WITH pch AS ({PERIOD_CREW_HOURS_SQL}),
e AS (SELECT DISTINCT site, employee_name, period_start, period_end FROM payroll_rows),
al AS (SELECT DISTINCT site, employee_name, shift_filter, crew_name FROM (
         SELECT site, employee_name, nullif(regexp_replace(shift_filter, '^\\s+|\\s+$', '', 'g'), '') AS shift_filter,
                unnest(production_aliases) AS crew_name FROM roster)
       WHERE coalesce(regexp_replace(crew_name, '\\s+', '', 'g'), '') <> ''),
c AS (SELECT e.site, e.employee_name, e.period_start, e.period_end, sum(pch.man_hours) AS h
      FROM e JOIN al ON al.site = e.site AND al.employee_name = e.employee_name
             JOIN pch ON pch.site = e.site AND pch.period_start = e.period_start AND pch.period_end = e.period_end
                     AND pch.crew_name = al.crew_name
      WHERE al.shift_filter IS NULL OR pch.shift = al.shift_filter
      GROUP BY ALL)
SELECT e.site, e.employee_name, e.period_start, e.period_end, round(coalesce(c.h, 0.0), 9) AS production_hours
FROM e LEFT JOIN c USING (site, employee_name, period_start, period_end)
"""

PAYROLL_RECONCILIATION_SQL = f"""
WITH u AS ({PAYROLL_UPSERT_SQL}),
ah AS ({ALIAS_HOURS_SQL}),
k AS (
  SELECT u.site, u.employee_name, u.period_start, u.period_end, u.reg, u.ot1, u.ot2, u.worked_hours, u.pto_hours,
         coalesce(r.role, 'unknown') AS role, nullif(regexp_replace(r.shift_filter, '^\\s+|\\s+$', '', 'g'), '')
         AS shift_filter, coalesce(r.pay_rate, 25.0) AS pay_rate, coalesce(ah.production_hours, 0.0) AS production_hours
  FROM u LEFT JOIN roster r ON r.site = u.site AND r.employee_name = u.employee_name
         LEFT JOIN ah ON ah.site = u.site AND ah.employee_name = u.employee_name
                     AND ah.period_start = u.period_start AND ah.period_end = u.period_end
)
SELECT site, employee_name, period_start, period_end, role, shift_filter, pay_rate,
  worked_hours + pto_hours AS clock_total, worked_hours, pto_hours, production_hours,
  CASE role WHEN 'shipping_receiving' THEN worked_hours
            WHEN 'hybrid_sr' THEN greatest(0.0, worked_hours - production_hours) ELSE 0.0 END AS sr_hours,
  CASE role WHEN 'maintenance' THEN worked_hours ELSE 0.0 END AS maintenance_hours,
  CASE role WHEN 'supervisor' THEN greatest(0.0, worked_hours - production_hours) ELSE 0.0 END AS supervisor_hours,
  CASE WHEN role IN ('shipping_receiving', 'maintenance', 'hybrid_sr', 'supervisor') THEN 0.0
       ELSE greatest(0.0, worked_hours - production_hours) END AS gap_hours,
  round_even(CAST(pay_rate * (reg + 1.5 * ot1 + 2 * ot2 + pto_hours) AS DECIMAL(38, 10)), 2)::DOUBLE
    AS labor_cost_clock,
  round_even(CAST(pay_rate * production_hours AS DECIMAL(38, 10)), 2)::DOUBLE AS labor_cost_production
FROM k
"""

GAP_RANKING_SQL = f"""
WITH rc AS ({PAYROLL_RECONCILIATION_SQL})
SELECT site, period_start, period_end, employee_name, gap_hours,
  CAST(row_number() OVER (PARTITION BY site, period_start, period_end ORDER BY gap_hours DESC, employee_name)
       AS INTEGER) AS rank,
  CASE WHEN gap_hours > 10 THEN 'high' WHEN gap_hours > 0 THEN 'medium' ELSE 'none' END AS severity
FROM rc
"""

PAYROLL_SUMMARY_SQL = f"""
WITH rc AS ({PAYROLL_RECONCILIATION_SQL}),
s AS (SELECT site, period_start, period_end, count(*) AS employees, sum(clock_total) AS clock_total,
             sum(worked_hours) AS worked_hours, sum(pto_hours) AS pto_hours, sum(production_hours) AS production_hours,
             sum(sr_hours) AS sr_hours, sum(maintenance_hours) AS maintenance_hours,
             sum(supervisor_hours) AS supervisor_hours, sum(gap_hours) AS gap_hours,
             sum(labor_cost_clock) AS labor_cost_clock, sum(labor_cost_production) AS labor_cost_production
      FROM rc GROUP BY ALL),
c AS (SELECT *, CASE WHEN worked_hours <> 0 THEN 100 * production_hours / worked_hours ELSE 0.0 END AS capture_pct FROM s)
SELECT site, period_start, period_end, employees, clock_total, worked_hours, pto_hours,
  clock_total - pto_hours AS available_hours, production_hours, sr_hours, maintenance_hours, supervisor_hours,
  gap_hours, labor_cost_clock, labor_cost_production, capture_pct,
  CASE WHEN capture_pct >= 70 THEN 'good' WHEN capture_pct >= 50 THEN 'fair' ELSE 'poor' END AS band,
  labor_cost_clock - labor_cost_production AS hidden_overhead
FROM c
"""

LABOR_UPLIFT_SQL = f"""
WITH rc AS ({PAYROLL_RECONCILIATION_SQL}),
s AS (SELECT site, sum(gap_hours) AS g, sum(production_hours) AS p,
             count(DISTINCT (period_start, period_end)) AS n FROM rc GROUP BY site)
SELECT site, p <> 0 AS available,
  CASE WHEN p <> 0 THEN round(CAST(g / p AS DECIMAL(38, 10)), 4)::DOUBLE ELSE 0.0 END AS uplift,
  CASE WHEN p <> 0 THEN round(CAST(g AS DECIMAL(38, 10)), 1)::DOUBLE ELSE 0.0 END AS gap_hours,
  CASE WHEN p <> 0 THEN round(CAST(p AS DECIMAL(38, 10)), 1)::DOUBLE ELSE 0.0 END AS production_hours,
  CASE WHEN p <> 0 THEN n ELSE 0 END AS periods
FROM s
"""

HOUR_WATERFALL_SQL = f"""
WITH s AS ({PAYROLL_SUMMARY_SQL}),
st AS (
  SELECT site, period_start, period_end, 1 AS step, 'clock' AS label, clock_total AS amount, false AS t FROM s
  UNION ALL SELECT site, period_start, period_end, 2, 'pto', -pto_hours, false FROM s
  UNION ALL SELECT site, period_start, period_end, 3, 'available', available_hours, true FROM s
  UNION ALL SELECT site, period_start, period_end, 4, 'shipping', -sr_hours, false FROM s
  UNION ALL SELECT site, period_start, period_end, 5, 'maintenance', -maintenance_hours, false FROM s
  UNION ALL SELECT site, period_start, period_end, 6, 'supervision', -supervisor_hours, false FROM s
  UNION ALL SELECT site, period_start, period_end, 7, 'production', -production_hours, false FROM s
  UNION ALL SELECT site, period_start, period_end, 8, 'gap', gap_hours, true FROM s
)
SELECT site, period_start, period_end, step, label, amount,
  CASE WHEN t THEN amount ELSE sum(CASE WHEN t THEN 0 ELSE amount END) OVER (
    PARTITION BY site, period_start, period_end ORDER BY step ROWS UNBOUNDED PRECEDING) END AS running
FROM st
"""

PSEUDONYMIZED_PERIODS_SQL = f"""
WITH rc AS ({PAYROLL_RECONCILIATION_SQL}),
n AS (SELECT site, employee_name,
             printf('Employee %02d', row_number() OVER (PARTITION BY site ORDER BY employee_name)) AS label
      FROM (SELECT DISTINCT site, employee_name FROM rc))
SELECT rc.site, rc.period_start, rc.period_end, n.label, rc.clock_total, rc.production_hours, rc.gap_hours
FROM rc JOIN n USING (site, employee_name)
"""

MACHINE_ATTRIBUTION_SQL = f"""
WITH rc AS ({PAYROLL_RECONCILIATION_SQL}),
ms AS (SELECT DISTINCT site, m AS machine_name FROM (
         SELECT site, unnest(list_concat(CASE WHEN primary_machine IS NULL THEN []::VARCHAR[]
                                              ELSE [primary_machine] END,
                                         coalesce(secondary_machines, []::VARCHAR[]))) AS m FROM roster)
       WHERE m IS NOT NULL),
per AS (SELECT DISTINCT site, period_start, period_end FROM rc),
cr AS (SELECT rc.site, rc.period_start, rc.period_end, r.primary_machine AS machine_name,
              sum(rc.production_hours) AS ph, sum(rc.clock_total) AS ch, list_sort(list(rc.employee_name)) AS workers
       FROM rc JOIN roster r ON r.site = rc.site AND r.employee_name = rc.employee_name
       WHERE r.primary_machine IS NOT NULL GROUP BY ALL)
SELECT per.site, per.period_start, per.period_end, ms.machine_name, coalesce(cr.ph, 0.0) AS production_hours,
       coalesce(cr.ch, 0.0) AS clock_hours, coalesce(cr.workers, []::VARCHAR[]) AS workers
FROM per JOIN ms USING (site) LEFT JOIN cr USING (site, period_start, period_end, machine_name)
"""

PERIOD_REPORT_SQL = f"""
WITH rc AS ({PAYROLL_RECONCILIATION_SQL}),
ma AS ({MACHINE_ATTRIBUTION_SQL}),
e AS (SELECT site, period_start, period_end,
             list_sort(list({{'employee_name': employee_name, 'clock_total': clock_total}})) AS employees
      FROM rc GROUP BY ALL),
m AS (SELECT site, period_start, period_end,
             list_sort(list({{'machine': machine_name, 'workers': list_sort(workers)}})) AS machines
      FROM ma GROUP BY ALL)
SELECT e.site, e.period_start, e.period_end, e.employees,
       coalesce(m.machines, []::STRUCT(machine VARCHAR, workers VARCHAR[])[]) AS machines
FROM e LEFT JOIN m USING (site, period_start, period_end)
"""
