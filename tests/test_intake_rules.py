"""Number cells, shift names, growth counts per site, and streams over tables of several files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from millstat.operators.production import growth_guard
from millstat.plans import streams
from millstat.sources import Tables


def test_growth_guard_has_both_kinds_for_every_site(spark, small_dir):
    tables = Tables(spark, small_dir)
    entries = tables.shift_entries.withColumn("comment", F.lit(None).cast("string"))
    got = growth_guard(entries, tables.product_lookup, dt.datetime(2026, 12, 1)).collect()
    assert sorted((r.site, r.kind) for r in got) == sorted((s, k) for s in {r.site for r in got} for k in ("production", "notes"))
    assert all((r.new_rows, r.passed) == (0, True) for r in got if r.kind == "notes")


def test_streams_read_tables_of_several_files(spark, small_dir, tmp_path):
    name = "report_attachments.parquet"
    spark.read.parquet(os.path.join(small_dir, name)).repartition(3).write.parquet(str(tmp_path / name))
    one, many = streams.report_stream_routing(spark, small_dir), streams.report_stream_routing(spark, str(tmp_path))
    assert one.count() == many.count() > 0
    with pytest.raises(FileNotFoundError):
        streams.workbook_stream_ingest(spark, str(tmp_path))
