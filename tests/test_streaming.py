"""Streaming jobs: files arriving over several runs give the same result as one batch, with no repeats."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millstat.operators import current as cur
from millstat.sources import Tables, table_path
from millstat.streaming import jobs
from tests.helpers import rows_of_spark


def _split(src: str, key: str, parts: int, landing: str) -> list[str]:
    """Write a table as several files, each holding whole groups of ``key``."""
    table = pq.read_table(src)
    buckets = [zlib.crc32(v.encode()) % parts for v in table.column(key).to_pylist()]
    names = []
    for b in range(parts):
        mask = pc.equal(pa.array(buckets), b)
        name = os.path.join(landing, f"part-{b:02d}.parquet")
        pq.write_table(table.filter(mask), name)
        names.append(name)
    return names


def _stage(files: list[str], staging: str, landing: str, take: slice):
    for f in files[take]:
        os.replace(f, os.path.join(landing, os.path.basename(f)))


def test_slice_merge_survives_restart_and_late_files(spark, small_dir, tmp_path):
    staging, landing, out = tmp_path / "staging", tmp_path / "landing", tmp_path / "out"
    staging.mkdir()
    landing.mkdir()
    files = _split(table_path(small_dir, "shift_entries"), "source_path", 6, str(staging))
    _stage(files, str(staging), str(landing), slice(0, 3))
    jobs.run_slice_merge(spark, str(landing), str(out), max_files_per_trigger=1)
    _stage(files, str(staging), str(landing), slice(3, 6))
    jobs.run_slice_merge(spark, str(landing), str(out), max_files_per_trigger=2)
    jobs.run_slice_merge(spark, str(landing), str(out))
    got = jobs.slice_state(spark, str(out))

    e = Tables(spark, small_dir).shift_entries
    per_file = e.groupBy(*cur.SLICE_KEYS, "source_path").agg(F.max("delivered_at").alias("d"),
                                                             F.count("*").alias("n"))
    want = per_file.groupBy(*cur.SLICE_KEYS).agg(
        F.max(F.struct("d", "source_path", "n")).alias("c"), F.count("*").alias("deliveries"),
        F.max("d").alias("last")).select(*cur.SLICE_KEYS, "c.source_path", "deliveries", "c.n", "last")
    assert rows_of_spark(got) == rows_of_spark(want)


def _land(spark, df, landing, name):
    staging = os.path.join(os.path.dirname(landing), "staging-" + name)
    df.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.replace(os.path.join(staging, part), os.path.join(landing, name))


def test_incremental_refresh_replaces_slices_and_respects_gate(spark, tmp_path):
    import datetime as dt

    from millstat.operators import production
    from millstat.sources.tables import SCHEMAS
    from tests.builders import entries, lookup

    landing, out = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    rules = lookup(spark)
    pay = spark.createDataFrame([], SCHEMAS["payroll_rows"])
    ros = spark.createDataFrame([], SCHEMAS["roster"])
    first = entries(spark, [{"actual_output": 1000.0, "operator": "Ann"},
                            {"shift": "2nd", "actual_output": 2000.0, "operator": "Bob"}])
    _land(spark, first, str(landing), "d1.parquet")
    jobs.run_incremental_refresh(spark, str(landing), rules, pay, ros, str(out))
    assert sorted(r["actual_output"] for r in jobs.production_state(spark, str(out)).collect()) == [1000.0, 2000.0]

    # A later file re-sends the 1st-shift slice with a corrected weight.
    resent = entries(spark, [{"source_path": "reports/a-v2.xlsx", "delivered_at": dt.datetime(2026, 5, 1),
                              "actual_output": 2500.0, "operator": "Ann"}]).withColumn("entry_id", F.lit(100).cast("long"))
    _land(spark, resent, str(landing), "d2.parquet")
    jobs.run_incremental_refresh(spark, str(landing), rules, pay, ros, str(out))
    assert sorted(r["actual_output"] for r in jobs.production_state(spark, str(out)).collect()) == [2000.0, 2500.0]

    # A delivery that would publish five unmapped products is blocked: the table stays as it was.
    bad = entries(spark, [{"source_path": "reports/a-v3.xlsx", "delivered_at": dt.datetime(2026, 6, 1),
                           "output_product": "Mystery", "operator": f"op{i}"} for i in range(5)])
    bad = bad.withColumn("entry_id", F.col("entry_id") + 200)
    _land(spark, bad, str(landing), "d3.parquet")
    jobs.run_incremental_refresh(spark, str(landing), rules, pay, ros, str(out))
    assert sorted(r["actual_output"] for r in jobs.production_state(spark, str(out)).collect()) == [2000.0, 2500.0]
    assert production is not None
    log = sorted((r["batch_id"], r["blocked"], r["published_rows"]) for r in jobs.refresh_log(spark, str(out)).collect())
    assert [b for _, b, _ in log] == [False, False, True]
    assert log[-1][2] == 0 and log[0][2] == 2

    # Once the product is known, the next delivery of the site publishes the held one as well.
    rules = lookup(spark, [("Mystery", "category", "Fiber - Bales"), ("Cardboard bales", "category", "Fiber - Bales")])
    late = entries(spark, [{"source_path": "reports/b.xlsx", "shift": "3rd", "actual_output": 700.0, "operator": "Cy"}])
    _land(spark, late.withColumn("entry_id", F.lit(300).cast("long")), str(landing), "d4.parquet")
    jobs.run_incremental_refresh(spark, str(landing), rules, pay, ros, str(out))
    got = sorted(r["actual_output"] for r in jobs.production_state(spark, str(out)).collect())
    assert got == [100.0] * 5 + [700.0, 2000.0]

    # A slice sent again with nothing but its totals leaves the table.
    gone = entries(spark, [{"source_path": "reports/c.xlsx", "shift": "3rd", "input_item": "TOTALS",
                            "delivered_at": dt.datetime(2026, 6, 2)}])
    _land(spark, gone.withColumn("entry_id", F.lit(400).cast("long")), str(landing), "d5.parquet")
    jobs.run_incremental_refresh(spark, str(landing), rules, pay, ros, str(out))
    assert sorted(r["actual_output"] for r in jobs.production_state(spark, str(out)).collect()) == [100.0] * 5 + [2000.0]
