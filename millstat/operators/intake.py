"""The ledger of received files: what became of each, why, and how many of its rows still count.

Outcomes are kept between runs. A file that was read, whatever its content, is
not read again; one that the reader could not open is tried again with the next
run. How many rows of a file count depends on later files, so the ledger keeps the
rows of each file by key and works that out when it is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstat.operators import current as cur
from millstat.operators import ingest as ig
from millstat.operators import merge
from millstat.operators import payroll as pay
from millstat.streaming.batches import read_batches, write_batch

OUTCOME_SCHEMA = "path STRING, feed STRING, status STRING, reason STRING"
HOLDING_SCHEMA = "path STRING, feed STRING, key STRING, rows BIGINT"


def workbook_outcomes(sheet_rows: DataFrame, typed: DataFrame) -> DataFrame:
    """What became of each workbook: skipped if it is no report, failed without a week or without rows."""
    files = ig.workbook_files(sheet_rows).join(typed.select("path", F.lit(True).alias("_rows")).distinct(), "path", "left")
    reason = F.when(F.col("reason") == "no_week_range", "no_range").when(F.col("_rows").isNull(), "no_rows")
    skipped = F.coalesce(F.col("reason") == "not_a_report", F.lit(False))
    status = F.when(skipped, "skipped").when(reason.isNotNull(), "failed").otherwise("processed")
    return files.select("path", F.lit("production").alias("feed"), status.alias("status"), F.when(~skipped, reason).alias("reason"))


def _holdings(rows: DataFrame, feed: str, keys: list[str]) -> DataFrame:
    # As JSON, keys compare by their exact text, and a missing date stays apart from all others.
    return rows.groupBy("path", F.lit(feed).alias("feed"), F.to_json(F.struct(*keys)).alias("key")).agg(F.count("*").alias("rows"))


def run_intake(spark: SparkSession, ledger_dir: str, sheet_rows: DataFrame, machines: DataFrame, grid: DataFrame,
               unreadable: DataFrame | None = None) -> None:
    """Read the files that the ledger in ``ledger_dir`` does not know yet and add their outcomes.

    ``unreadable`` names files (feed, path) that could not be opened this time, for
    instance after a failed download. A run that breaks off has added nothing: its
    files count as known only with the outcomes, which are written last.
    """
    known = read_batches(spark, os.path.join(ledger_dir, "outcomes"), OUTCOME_SCHEMA + ", batch_id INT")
    known = known.filter("status <> 'unreadable'").select("feed", "path").distinct().checkpoint()

    def new(rows: DataFrame, feed: str) -> DataFrame:
        for left_out in [known, *([unreadable] if unreadable is not None else [])]:
            rows = rows.join(left_out.filter(F.col("feed") == feed).select("path"), "path", "left_anti")
        return rows

    run = len(_runs(spark, ledger_dir))
    books, papers = new(sheet_rows, "production"), new(grid, "payroll")
    typed, parsed = ig.workbook_rows_typed(books, machines), ig.payroll_grid_parse(papers)
    slices = typed.withColumns({"site": merge.path_part(2), "line": merge.path_part(3)})
    people = parsed.withColumn("site", merge.path_part(2))
    write_batch(_holdings(slices, "production", cur.SLICE_KEYS).unionByName(_holdings(people, "payroll", pay.EMPLOYEE_KEYS)),
                os.path.join(ledger_dir, "holdings"), run)
    outcomes = workbook_outcomes(books, typed).unionByName(
        ig.ingest_outcomes(papers).select("path", F.lit("payroll").alias("feed"), "status", "reason"))
    if unreadable is not None:
        again = unreadable.join(known, ["feed", "path"], "left_anti").distinct()
        outcomes = outcomes.unionByName(again.select("path", "feed", F.lit("unreadable").alias("status"), F.lit(None).cast("string").alias("reason")))
    write_batch(outcomes, os.path.join(ledger_dir, "outcomes"), run)


def _runs(spark: SparkSession, ledger_dir: str) -> list:
    """The folders of all runs that ended."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(ledger_dir, "outcomes", "batch_id=*", "_SUCCESS"))
    return list(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or [])


def intake_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row per file of all runs: path, feed, status, reason, rows_read, rows_used."""
    last = read_batches(spark, os.path.join(ledger_dir, "outcomes"), OUTCOME_SCHEMA)
    # A file tried again has an earlier outcome; the one that came of it in the end counts.
    last = last.groupBy("path", "feed").agg(F.min(F.struct(F.col("status") == "unreadable", "status", "reason")).alias("_o"))
    held = read_batches(spark, os.path.join(ledger_dir, "holdings"), HOLDING_SCHEMA)
    newest = held.groupBy("feed", "key").agg(F.max("path").alias("_newest"))
    rows = held.join(newest, ["feed", "key"]).groupBy("path", "feed").agg(
        F.sum("rows").alias("rows_read"), F.sum(F.when(F.col("path") == F.col("_newest"), F.col("rows")).otherwise(0)).alias("rows_used"))
    return last.join(rows, ["path", "feed"], "left").select(
        "path", "feed", "_o.status", "_o.reason", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_used")])


INTAKE_LEDGER_SQL = f"""
WITH w AS (SELECT path, path = max(path) OVER (PARTITION BY split_part(path, '/', 2), split_part(path, '/', 3), week_start, shift) AS used,
             week_start FROM ({ig.WORKBOOK_ROWS_TYPED_SQL})),
g AS (SELECT path, path = max(path) OVER (PARTITION BY split_part(path, '/', 2), employee_name, period_start, period_end) AS used
      FROM ({ig.PAYROLL_GRID_PARSE_SQL})),
n AS (SELECT path, count(*) AS rows_read, count(*) FILTER (WHERE used) AS rows_used FROM w GROUP BY path),
m AS (SELECT path, count(*) AS rows_read, count(*) FILTER (WHERE used) AS rows_used FROM g GROUP BY path),
b AS (SELECT DISTINCT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM sheet_rows),
r AS (SELECT b.path, CASE WHEN NOT contains(lower(name), 'processing weights') OR starts_with(name, '~') THEN 'skipped'
                          WHEN n.path IS NULL THEN 'failed' ELSE 'processed' END AS status,
        regexp_matches(name, '[0-9]-[0-9]+ *to *[0-9]+-') AS dated, n.* EXCLUDE (path) FROM b LEFT JOIN n USING (path))
SELECT path, 'production' AS feed, status, CASE WHEN status = 'failed' THEN CASE WHEN dated THEN 'no_rows' ELSE 'no_range' END END AS reason,
  coalesce(rows_read, 0) AS rows_read, coalesce(rows_used, 0) AS rows_used FROM r
UNION ALL
SELECT o.path, 'payroll', o.status, o.reason, coalesce(m.rows_read, 0), coalesce(m.rows_used, 0)
FROM ({ig.INGEST_OUTCOMES_SQL}) o LEFT JOIN m USING (path)
"""
