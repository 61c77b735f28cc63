"""Links vectors that point almost the same way, and finds the groups they form.

Random hyperplanes give every vector one short sign code per table; vectors with
an equal code in some table are compared by their exact cosine. The code length
follows the number of vectors and the number of tables follows from the code
length, so that a pair at the least cosine is missed in all tables with a chance
below ``MISS``. Equal vectors are compared once. A pair that meets in several
tables counts in the first of them, which both vectors' codes tell.

Defined results for odd input: vectors that are null, empty or zero, or hold a
null or non-finite component, link with nothing; vectors of different length do
not link; repeated ids keep their rows; an empty table gives no rows. Other
columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstat.llm.components import components
from millstat.llm.storage import stored

MISS, BLOCK = 1e-6, 2000


def _codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The sign code of every vector in every table."""
    planes = np.random.default_rng(20240229).standard_normal((tables * bits, vectors.shape[1]))
    signs = (vectors @ planes.T > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def vector_groups(embeddings: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (the least id reachable by links), kept."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = stored(rows.withColumn("v", F.when(sound, F.col("v"))), "vectors")
    distinct = stored(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                      "distinct-vectors")

    bits = min(max(round(math.log2(distinct.count() + 1)) - 8, 6), 24)
    together = (1 - math.acos(least_cosine) / math.pi) ** bits
    tables = math.ceil(math.log(MISS) / math.log(1 - together))

    def coded(frames):
        for frame in frames:
            for _, part in frame.groupby(frame["v"].map(len)):
                codes = _codes(np.stack(part["v"]), bits, tables)
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), tables), "code": codes.reshape(-1),
                                    "tab": np.tile(np.arange(tables), len(part)), "dim": len(part["v"].iloc[0])})

    entries = stored(distinct.select("id", "v").mapInPandas(coded, "id long, code long, tab int, dim int"), "codes")
    box = ["tab", "dim", "code"]
    sizes = entries.groupBy(*box).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = (entries.join(sizes, box).select("id", *box, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("id", *box, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        table, low, high = (int(frame[c].iloc[0]) for c in ("tab", "low", "high"))
        vectors = np.stack(frame["v"])
        units = vectors / np.abs(vectors).max(1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        codes = _codes(vectors, bits, tables)[:, :table]
        ids, copies, own = (frame[c].to_numpy() for c in ("id", "copies", "own"))
        degree, tree, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for start in range(0, len(ids), 256):
            a, b = np.nonzero(units[start:start + 256] @ units.T >= least_cosine)
            a += start
            new = (a < b) & ((own[a] != own[b]) if low != high else True)
            a, b = a[new], b[new]
            for earlier in range(table):
                new = codes[a, earlier] != codes[b, earlier]
                a, b = a[new], b[new]
            np.add.at(degree, a, copies[b])
            np.add.at(degree, b, copies[a])
            # A link is needed only where it joins two trees, however many pairs a group has.
            for one in np.unique(a[tree[a] != tree[b]]):
                near = b[np.searchsorted(a, one):np.searchsorted(a, one, "right")]
                trees, places = np.unique(tree[near], return_index=True)
                near = near[places[trees != tree[one]]]
                links.append(np.stack([np.full(len(near), ids[one]), ids[near]], 1))
                tree[np.isin(tree, trees)] = tree[one]
        pairs = np.concatenate(links) if links else np.empty((0, 2), np.int64)
        counted = np.flatnonzero(degree)
        return pd.DataFrame({"a": np.concatenate([pairs[:, 0], ids[counted]]),
                             "b": pd.array(np.concatenate([pairs[:, 1], ids[counted]]), "Int64"),
                             "n": np.concatenate([np.zeros(len(pairs), np.int64), degree[counted]])})

    found = stored(dealt.join(distinct, "id").groupBy(*box, "low", "high").applyInPandas(linked, "a long, b long, n long"), "vector-links")
    degrees = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = components(found.where("n = 0").select("a", "b"))
    known = (distinct.join(degrees, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select(F.col("v").alias("of"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "id").alias("c")))
    component = F.coalesce("c", "vec_id")
    return rows.join(known, F.col("v") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
