"""Job-log analysis: split log lines into runs and classify each run.

Runs are found with a parallel prefix scan rather than one running window per
log file: lines are cut into fixed blocks of line numbers, each block scans
its own lines, and a short scan over per-block summaries carries the open run
into the next block. No task ever holds more than one block of one file, even
when a single log holds most of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 4096
_TS = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:,(\d{1,3}))?"
_HEADER = r"^=== run (\d{4}-\d{2}-\d{2} \d{2}:\d{2}) ===$"


def line_time(line) -> F.Column:
    """Timestamp at the head of a log line, milliseconds optional."""
    base = F.regexp_extract(line, _TS, 1)
    ms = F.regexp_extract(line, _TS, 2)
    ts = F.try_to_timestamp(base, F.lit("yyyy-MM-dd HH:mm:ss"))
    micros = F.when(ms != "", F.rpad(ms, 3, "0").cast("long") * 1000).otherwise(F.lit(0))
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def sessionize(lines: DataFrame, key: str, order: str, is_start: F.Column, block: int = BLOCK_LINES) -> DataFrame:
    """Add ``session_no`` (1, 2, ... per key; NULL before the first start) and
    ``session_line`` (the order value of the line that opened the session)."""
    df = lines.withColumn("_start", is_start).withColumn("_b", F.floor(F.col(order) / block))
    inner = Window.partitionBy(key, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({
        "_in_line": F.max(F.when(F.col("_start"), F.col(order))).over(inner),
        "_in_count": F.sum(F.col("_start").cast("int")).over(inner),
    })
    blocks = df.groupBy(key, "_b").agg(F.max(F.when(F.col("_start"), F.col(order))).alias("_bl"),
                                       F.sum(F.col("_start").cast("int")).alias("_bc"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(key, "_b", F.max("_bl").over(before).alias("_carry_line"),
                          F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_carry_count"))
    df = df.join(carry, [key, "_b"], "left")
    line = F.coalesce("_in_line", "_carry_line")
    return (df.withColumn("session_line", line)
            .withColumn("session_no", F.when(line.isNotNull(), F.col("_in_count") + F.col("_carry_count")).cast("int"))
            .drop("_start", "_b", "_in_line", "_in_count", "_carry_line", "_carry_count"))


def run_sessions(log: DataFrame) -> DataFrame:
    """One row per run of each weekly_update.log: start, last END, runtime, lines and warnings."""
    lines = log.filter(F.col("source").endswith("weekly_update.log")).dropDuplicates(["source", "line_no"])
    line = F.col("line")
    lines = lines.withColumn("ts", line_time(line))
    start = line.contains("INFO") & line.contains("==== START")
    runs = sessionize(lines, "source", "line_no", start).filter(F.col("session_no").isNotNull())
    is_end = line.contains("==== END")
    agg = runs.groupBy("source", F.col("session_no").alias("run_no")).agg(
        F.max(F.when(F.col("line_no") == F.col("session_line"), F.col("ts"))).alias("started_at"),
        F.max(F.when(is_end, F.struct("line_no", "ts"))).alias("_end"),
        F.count("*").alias("lines"), F.count_if(line.contains("WARNING")).alias("warnings"))
    ended = F.col("_end.ts")
    runtime = (F.unix_micros(ended) - F.unix_micros("started_at")) / 1e6
    return agg.select("source", "run_no", "started_at", ended.alias("ended_at"), runtime.alias("runtime_s"),
                      "lines", "warnings")


def run_summaries(log: DataFrame) -> DataFrame:
    """Console summaries of stdout.log: one row per (folder, start minute)."""
    lines = log.filter(F.col("source").endswith("stdout.log")).dropDuplicates(["source", "line_no"])
    header = F.col("line").rlike(_HEADER)
    s = sessionize(lines, "source", "line_no", header).filter(F.col("session_no").isNotNull())
    body = F.col("line_no") != F.col("session_line")
    per = s.groupBy("source", "session_no").agg(
        F.max(F.when(~body, F.try_to_timestamp(F.regexp_extract("line", _HEADER, 1),
                                               F.lit("yyyy-MM-dd HH:mm")))).alias("minute"),
        F.bool_or(body & F.col("line").contains("pushed: yes")).alias("pushed"),
        F.bool_or(body & F.col("line").startswith("failed report")).alias("failed_report"))
    return (per.withColumn("folder", F.regexp_extract("source", r"^(.*)/[^/]*$", 1))
            .groupBy("folder", "minute").agg(F.bool_or("pushed").alias("pushed"),
                                             F.bool_or("failed_report").alias("failed_report")))


def run_health(log: DataFrame, slow_seconds: float = 300.0) -> DataFrame:
    runs = run_sessions(log).withColumn("folder", F.regexp_extract("source", r"^(.*)/[^/]*$", 1)).withColumn(
        "minute", F.date_trunc("minute", "started_at"))
    j = runs.join(run_summaries(log).withColumn("has_summary", F.lit(True)), ["folder", "minute"], "left")
    has = F.coalesce("has_summary", F.lit(False))
    status = (F.when(F.col("ended_at").isNull(), "failed")
              .when(~has | (F.col("pushed") & ~F.col("failed_report")), "ok").otherwise("warning"))
    return j.select("source", "run_no", "started_at", has.alias("has_summary"), status.alias("status"),
                    F.coalesce(F.col("runtime_s") > slow_seconds, F.lit(False)).alias("slow"))


RUN_SESSIONS_SQL = """
WITH l AS (SELECT DISTINCT source, line_no, line FROM run_log WHERE source LIKE '%weekly_update.log'),
t AS (
  SELECT *, try_strptime(regexp_extract(line, '^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2})', 1), '%Y-%m-%d %H:%M:%S')
            + to_microseconds(CASE WHEN regexp_extract(line, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2},(\\d{1,3})', 1) <> ''
                                   THEN CAST(rpad(regexp_extract(line, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2},(\\d{1,3})', 1),
                                                  3, '0') AS BIGINT) * 1000 ELSE 0 END) AS ts,
         line LIKE '%INFO%' AND line LIKE '%==== START%' AS is_start
  FROM l),
s AS (SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY source ORDER BY line_no
                                                             ROWS UNBOUNDED PRECEDING) AS run_no FROM t),
g AS (SELECT source, CAST(run_no AS INTEGER) AS run_no, max(ts) FILTER (WHERE is_start) AS started_at,
             (list(ts ORDER BY line_no DESC) FILTER (WHERE line LIKE '%==== END%'))[1] AS ended_at,
             count(*) AS lines, count(*) FILTER (WHERE line LIKE '%WARNING%') AS warnings
      FROM s WHERE run_no > 0 GROUP BY source, run_no)
SELECT source, run_no, started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS runtime_s,
       lines, warnings
FROM g
"""

RUN_HEALTH_SQL = f"""
WITH rs AS ({RUN_SESSIONS_SQL}),
l AS (SELECT DISTINCT source, line_no, line FROM run_log WHERE source LIKE '%stdout.log'),
h AS (SELECT *, regexp_full_match(line, '=== run [0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}} ===') AS is_h FROM l),
s AS (SELECT *, sum(CASE WHEN is_h THEN 1 ELSE 0 END) OVER (PARTITION BY source ORDER BY line_no
                                                         ROWS UNBOUNDED PRECEDING) AS sn FROM h),
per AS (SELECT source, sn,
               max(try_strptime(regexp_extract(line, '^=== run ([0-9-]+ [0-9:]+) ===$', 1), '%Y-%m-%d %H:%M'))
                 FILTER (WHERE is_h) AS minute,
               bool_or(NOT is_h AND line LIKE '%pushed: yes%') AS pushed,
               bool_or(NOT is_h AND starts_with(line, 'failed report')) AS failed_report
        FROM s WHERE sn > 0 GROUP BY source, sn),
sm AS (SELECT regexp_extract(source, '^(.*)/[^/]*$', 1) AS folder, minute, bool_or(pushed) AS pushed,
              bool_or(failed_report) AS failed_report FROM per GROUP BY ALL),
r AS (SELECT *, regexp_extract(source, '^(.*)/[^/]*$', 1) AS folder, date_trunc('minute', started_at) AS minute FROM rs)
SELECT r.source, r.run_no, r.started_at, sm.folder IS NOT NULL AS has_summary,
  CASE WHEN r.ended_at IS NULL THEN 'failed'
       WHEN sm.folder IS NULL OR (sm.pushed AND NOT sm.failed_report) THEN 'ok' ELSE 'warning' END AS status,
  coalesce(r.runtime_s > 300, false) AS slow
FROM r LEFT JOIN sm ON sm.folder = r.folder AND sm.minute = r.minute
"""
