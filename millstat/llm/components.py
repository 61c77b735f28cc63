"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstat.llm.storage import stored

LINKS = "a long, b long"


def _forest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by one from every node to the least node it is connected with there."""
    for frame in frames:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        rows = [(x, root(x)) for x in list(parent)]
        yield pd.DataFrame([r for r in rows if r[0] != r[1]], columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from every node: node, component, for nodes with a link.

    ``links`` has the long columns a and b. Each round hooks all neighbours of a
    node to the least of them, first the greater ones, then the lesser ones, so
    the number of rounds grows with the logarithm of the longest path. Links to
    oneself and repeated links do no harm; a null end is no link.
    """
    edges = stored(links.where("a <> b").mapInPandas(_forest, LINKS).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
