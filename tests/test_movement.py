"""How jobs treat the rows of a large table: which steps move or sort them, and what they leave on disk."""

from __future__ import annotations

import os
import re

import pytest

from millstat.operators import current as cur
from millstat.operators import production
from millstat.sources.tables import SCHEMAS
from tests.builders import entries, lookup


@pytest.fixture
def plan(spark):
    """The physical plan of a query over tables too large to be sent to every task."""
    def text(df):
        return df._jdf.queryExecution().executedPlan().toString()
    return text


def test_current_rows_are_not_sorted(spark, plan):
    found = plan(cur.current_entries(entries(spark, [{}])))
    assert "ShuffledHashJoin" in found and "SortMergeJoin" not in found


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder with one shift row and otherwise empty tables."""
    folder = tmp_path_factory.mktemp("tables")
    for name, schema in SCHEMAS.items():
        rows = entries(spark, [{}]) if name == "shift_entries" else spark.createDataFrame([], schema)
        rows.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_production_rows_move_once(spark, plan, tmp_path):
    # Spark knows how small a stored lookup is.
    lookup(spark).write.parquet(str(tmp_path / "lookup"))
    found = plan(production.production_table(entries(spark, [{}]), spark.read.parquet(str(tmp_path / "lookup"))))
    assert not re.search(r"Exchange hashpartitioning\([^)]*machine_name", found)
