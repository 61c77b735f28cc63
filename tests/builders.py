"""Small hand-built inputs for operator tests. All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from millstat.sources.tables import SCHEMAS

ENTRY_DEFAULTS = {
    "entry_id": 0, "site": "site-a", "line": "L1", "source_path": "reports/a.xlsx",
    "delivered_at": dt.datetime(2026, 4, 20, 8, 0), "week_start": dt.date(2026, 4, 13),
    "week_end": dt.date(2026, 4, 18), "shift": "1st", "sheet": "Mon", "source_row": 0,
    "sheet_date": dt.date(2026, 4, 13), "machine_name": "BALER 1", "input_item": "cardboard",
    "actual_input": 100.0, "output_product": "Cardboard bales", "actual_output": 100.0,
    "machine_hours": 2.0, "man_hours": 2.0, "operator": "Ann", "comment": None,
}
ENTRY_COLUMNS = list(ENTRY_DEFAULTS)


def entries(spark, rows: list[dict]):
    data = []
    for i, r in enumerate(rows):
        full = dict(ENTRY_DEFAULTS, entry_id=i + 1, source_row=i + 1)
        full.update(r)
        data.append(tuple(full[c] for c in ENTRY_COLUMNS))
    return spark.createDataFrame(data, SCHEMAS["shift_entries"])


def lookup(spark, rules=None):
    rules = rules or [("PP Resin", "typo", "PP resin"), ("PP resin", "category", "PP - Resin"),
                      ("Cardboard bales", "category", "Fiber - Bales")]
    return spark.createDataFrame(rules, SCHEMAS["product_lookup"])
