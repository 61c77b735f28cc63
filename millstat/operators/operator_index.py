"""A fair comparison of operators who work on different machines and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstat.operators.crew import crew_allocation
from millstat.operators.production import PRODUCTION_TABLE_SQL
from millstat.operators.quality import rule_checks


def operator_index(production: DataFrame) -> DataFrame:
    """Output of every operator against what their site normally gets per man hour from the same machines and products.

    A crew's row is shared out equally. The shares of a machine and product add up
    to its rows again, so their sums also give the normal rate.
    """
    job = ["site", "machine_name", "output_product"]
    sound = ~F.exists(rule_checks(), lambda r: F.coalesce(r["broken"], F.lit(False)))
    rows = production.filter((F.col("actual_output") > 0) & (F.col("man_hours") > 0) & sound)
    shares = crew_allocation(rows, carry=("output_product",)).groupBy(*job, "operator_name").agg(
        F.sum("output").alias("output"), F.sum("man_hours").alias("man_hours"))
    normal = Window.partitionBy(*job)
    rate = F.sum("output").over(normal) / F.sum("man_hours").over(normal)
    return (shares.withColumn("expected_output", F.col("man_hours") * rate).groupBy("site", "operator_name")
            .agg(*[F.sum(c).alias(c) for c in ("output", "expected_output", "man_hours")])
            .withColumn("index", F.col("output") / F.col("expected_output")))


OPERATOR_INDEX_SQL = f"""
WITH p AS ({PRODUCTION_TABLE_SQL}),
c AS (SELECT *, list_filter(list_transform(string_split(operator, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                            lambda x: x <> '') AS crew
      FROM p WHERE actual_output > 0 AND man_hours > 0),
r AS (SELECT *, sum(actual_output) OVER w / sum(man_hours) OVER w AS rate FROM c
      WHERE len(crew) > 0 AND actual_output <= 50000 AND machine_hours <= 24 AND man_hours / len(crew) <= 16
        AND NOT (machine_hours >= 2 AND actual_output / machine_hours > 5000)
      WINDOW w AS (PARTITION BY site, machine_name, output_product)),
n AS (SELECT site, lower(unnest(crew)) AS name, actual_output / len(crew) AS o, man_hours * rate / len(crew) AS e, man_hours / len(crew) AS h FROM r)
SELECT site, array_to_string(list_transform(regexp_extract_all(name, '\\p{{L}}+|[^\\p{{L}}]+'), lambda x: upper(x[1]) || x[2:]), '') AS operator_name,
  sum(o) AS output, sum(e) AS expected_output, sum(h) AS man_hours, sum(o) / sum(e) AS index
FROM n GROUP BY site, name
"""
