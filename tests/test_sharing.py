"""No name of a person leaves the plant. All names are made up for the test."""

from __future__ import annotations

import datetime as dt

from millstat.operators import production, sharing
from millstat.sources.tables import SCHEMAS
from tests.builders import entries, lookup


def test_names_become_labels_and_masks(spark):
    rows = [{"operator": "zoe, Ann ,,", "comment": "Ann's belt; ZOE and Anna, mary ann doe-ann"}, {"operator": "ANN", "comment": None},
            {"operator": " ", "comment": "ask (Bob), 2Bob, A+B (c"}, {"operator": "Mary Ann, a+b (c, Zoe", "comment": "Doe"},
            {"site": "site-b", "operator": "Bob", "comment": "Ann, bob"}]
    start = dt.date(2026, 4, 13)
    pay = [(1, "site-a", "Doe, Zoe", " Zoe ", "Doe", "P", *[0.0] * 8, start, start, "p", dt.datetime(2026, 5, 1))]
    table = production.production_table(entries(spark, rows), lookup(spark))
    shared = sharing.shareable_production(table, table.select("site", "operator").distinct(), spark.createDataFrame(pay, SCHEMAS["payroll_rows"]))
    assert not {"operator", "labor_cost", "total_expense", "cost_per_pound"} & set(shared.columns)
    assert {r["entry_id"]: (r["crew"], r["comment"]) for r in shared.collect()} == {
        1: (["Operator 04", "Operator 02"], "[name]'s belt; [name] and Anna, [name] [name]-[name]"), 2: (["Operator 02"], None),
        3: ([], "ask (Bob), 2Bob, [name]"), 4: (["Operator 03", "Operator 01", "Operator 04"], "[name]"), 5: (["Operator 01"], "Ann, [name]")}
