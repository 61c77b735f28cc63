"""Readers for the stored plant tables.

Each table is one Parquet dataset under a folder. Readers declare the columns
the library uses, so schemas are checked at the boundary and Catalyst prunes
everything a query does not touch down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the tables the library reads.
SCHEMAS = {
    "shift_entries": (
        "entry_id BIGINT, site STRING, line STRING, source_path STRING, delivered_at TIMESTAMP, "
        "week_start DATE, week_end DATE, shift STRING, sheet STRING, source_row INT, sheet_date DATE, "
        "machine_name STRING, input_item STRING, actual_input DOUBLE, output_product STRING, "
        "actual_output DOUBLE, machine_hours DOUBLE, man_hours DOUBLE, operator STRING, comment STRING"
    ),
    "sheet_rows": "path STRING, sheet STRING, row_idx INT, n_rows INT, cells ARRAY<STRING>",
    "report_attachments": (
        "attachment_id STRING, message_id STRING, sender STRING, subject STRING, received_at TIMESTAMP, "
        "filename STRING, mime_type STRING, size_bytes BIGINT, part_depth INT"
    ),
    "payroll_grid": "path STRING, row_idx INT, cells ARRAY<STRING>",
    "payroll_rows": (
        "payroll_row_id BIGINT, site STRING, employee_name STRING, first_name STRING, last_name STRING, "
        "department STRING, reg DOUBLE, ot1 DOUBLE, ot2 DOUBLE, vac DOUBLE, hol DOUBLE, sick DOUBLE, "
        "other DOUBLE, total DOUBLE, period_start DATE, period_end DATE, source_path STRING, "
        "parsed_at TIMESTAMP"
    ),
    "roster": (
        "employee_id BIGINT, site STRING, employee_name STRING, role STRING, "
        "production_aliases ARRAY<STRING>, primary_machine STRING, secondary_machines ARRAY<STRING>, "
        "shift_filter STRING, pay_rate DOUBLE"
    ),
    "run_log": "source STRING, line_no BIGINT, line STRING",
    "check_history": "site STRING, run_at TIMESTAMP, metric STRING, value BIGINT, blocked BOOLEAN",
    "machines": (
        "machine_name STRING, block_start INT, block_end INT, capacity_hours DOUBLE, "
        "weekly_target_lbs DOUBLE, sale_price DOUBLE, buy_price DOUBLE, overhead_per_lb DOUBLE"
    ),
    "product_lookup": "name STRING, kind STRING, target STRING",
    "product_rulings": "ruling_id BIGINT, site STRING, product STRING, category STRING, ruled_at TIMESTAMP",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    declared = [part.strip().split(" ", 1) for part in _split_top_level(schema)]
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    # Columns are cast only where the stored type differs from the declared one
    # (naive timestamps are read as TIMESTAMP in a UTC session), so filters on
    # every other column still reach the Parquet scan as pushed predicates.
    return df.select(*[F.col(c) if stored.get(c) == _spark_type(t) else F.col(c).cast(t).alias(c)
                       for c, t in declared])


def _spark_type(ddl: str) -> str:
    """Declared DDL type in Spark's simple-string form (``ARRAY<STRING>`` -> ``array<string>``)."""
    return ddl.strip().lower().replace(" ", "")


def _split_top_level(schema: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur))
    return parts


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).shift_entries``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
