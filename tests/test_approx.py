"""Sketch-based queries against their exact forms on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from millstat.plans import crew as crew_jobs


def test_crew_reach_is_within_five_percent_of_exact(spark, sf_dir):
    from millstat.operators import crew, current as cur
    from millstat.sources import Tables

    rows = cur.current_rows(Tables(spark, sf_dir).shift_entries)
    exact = (crew.crew_mentions(rows).groupBy("site", "machine_name")
             .agg(F.count_distinct("crew_name").alias("exact")))
    approx = crew_jobs.approx_crew_reach(spark, sf_dir)
    j = exact.join(approx, ["site", "machine_name"], "full").collect()
    assert j and all(r["exact"] is not None and r["crew_names"] is not None for r in j)
    assert all(abs(r["crew_names"] - r["exact"]) <= max(1, 0.05 * r["exact"]) for r in j)
