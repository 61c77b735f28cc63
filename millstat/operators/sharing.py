"""The production table for readers outside the plant: no names of persons, no costs.

Crews become numbered labels, and names in comments are masked. Labels follow the
order of a site's crew names, so a person keeps one label in all rows; the list
that links them is never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstat.functions import columns as C

SHARED_COLUMNS = ["entry_id", "site", "run_date", "shift", "machine_name", "output_product", "actual_output", "machine_hours"]


def crew_labels(crews: DataFrame) -> DataFrame:
    """The labels of every distinct crew text: site, operator, crew. ``crews`` has one row per site and text."""
    names = crews.select("site", "operator", F.posexplode(C.crew_names("operator")).alias("nth", "name")).withColumn("name", F.lower("name"))
    rank = F.row_number().over(Window.partitionBy("site").orderBy("name"))
    labels = names.select("site", "name").distinct().withColumn("label", F.format_string("Operator %02d", rank))
    return names.join(labels, ["site", "name"]).groupBy("site", "operator").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("nth", "label"))), lambda c: c["label"]).alias("crew"))


def name_patterns(crews: DataFrame, payroll: DataFrame) -> DataFrame:
    """One pattern per site that finds the names of its crews and employees as whole words, longer ones first."""
    listed = payroll.select("site", F.explode(F.array("first_name", "last_name")).alias("name"))
    names = crews.select("site", F.explode(C.crew_names("operator")).alias("name")).union(listed)
    names = names.select("site", F.lower(C.blank_to_null("name")).alias("name")).filter("name is not null").distinct()
    quoted = F.concat(F.lit(r"\Q"), F.replace("name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.char_length("name")).alias("k"), quoted.alias("q"))))
    return names.groupBy("site").agg(F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.transform(ordered, lambda n: n["q"]), "|"), F.lit(r")(?![\p{L}\p{N}])")).alias("_names"))


def shareable_production(production: DataFrame, crews: DataFrame, payroll: DataFrame) -> DataFrame:
    """``production`` without persons and costs. ``crews`` holds its distinct pairs of site and operator."""
    named = production.join(crew_labels(crews), ["site", "operator"], "left").join(name_patterns(crews, payroll), "site", "left")
    masked = F.when(F.col("_names").isNull(), F.col("comment")).otherwise(F.regexp_replace("comment", F.col("_names"), F.lit("[name]")))
    return named.select(*SHARED_COLUMNS, F.coalesce("crew", F.array().cast("array<string>")).alias("crew"), masked.alias("comment"))
