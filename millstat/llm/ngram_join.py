"""Finds documents that share most of their word shingles, and the groups they form.

A tree over count points alone would have to compare most of its boxes, as the
points of documents of equal length crowd together. The top level is therefore
keyed by shingles: a set is entered under its least shingle hashes, leaving out
those most common in the collection. Of the 32 least shingles of two sets that
overlap by three quarters, fewer than 8 are shared with a chance below 1e-9, so
the 7 most common can be left out and a shared one still remains. Keys with the
same members make one box, and large boxes are dealt out as pairs of blocks.

In a box each set is a point: its shingles are hashed into groups and counted.
The sum of the lesser counts of two points is never below the true overlap. The
bound is taken between leaves of the tree first, then between their points;
pairs that survive and are not connected yet are compared shingle by shingle.
So a large group of copies is never expanded into all its pairs.

Defined results for odd input: a null or blank text has no shingles and is linked
with nothing; a text shorter than a shingle is one shingle; repeated ids keep
their rows; an empty table gives no rows. Other columns of the input are ignored,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstat.llm.components import LINKS, components
from millstat.llm.shingles import mixed, shingle_set
from millstat.llm.storage import stored

KEYS, GROUPS, LEAF, BLOCK = 32, 256, 32, 3000
SETS = "doc_id long, n_shingles long, set_id binary, keys array<long>"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0), batch.column(1)):
            found = shingle_set(text.as_py())
            digest = np.array([found.sum(dtype=np.uint64), mixed(found ^ np.uint64(1)).sum(dtype=np.uint64)])
            rows.append((doc.as_py(), len(found), digest.tobytes(), found[:KEYS].view(np.int64)))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                         [pa.array([], k) for k in kinds], ["doc_id", "n_shingles", "set_id", "keys"])


def _linked_in_box(percent: int):
    """Links between the texts of one box, or of two of its blocks; connected texts need no further link."""
    def search(frame: pd.DataFrame) -> pd.DataFrame:
        ids, sets = frame["id"].tolist(), [shingle_set(t) for t in frame["text"]]
        order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
        ids, sets = [ids[i] for i in order], [sets[i] for i in order]
        sizes = np.array([len(x) for x in sets])
        points = np.stack([np.bincount((x % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for x in sets])
        points = points.astype(np.uint8 if points.max() < 256 else np.uint32)
        firsts = np.arange(0, len(ids), LEAF)
        tops = np.maximum.reduceat(points, firsts)
        parent, links = list(range(len(ids))), []

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        def room(upper: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return upper * (100 + percent) >= percent * (a + b)

        for i, first in enumerate(firsts):
            mine = slice(first, first + LEAF)
            near = firsts[i:][sizes[firsts[i:]] * percent <= 100 * sizes[mine][-1]]
            upper = np.minimum(tops[near // LEAF], tops[i]).sum(1, dtype=np.int64)
            for other in near[room(upper, sizes[first], sizes[near])]:
                theirs = slice(other, other + LEAF)
                upper = np.minimum(points[mine, None], points[None, theirs]).sum(2, dtype=np.int64)
                for a, b in np.argwhere(room(upper, sizes[mine, None], sizes[None, theirs])):
                    a, b = first + a, other + b
                    if a < b and (x := root(a)) != (y := root(b)):
                        both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                        if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                            parent[x] = y
                            links.append((ids[a], ids[b]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return search


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the least id reachable by links)."""
    texts = documents.select("doc_id", "text")
    hashed = stored(texts.mapInArrow(_sets, SETS), "shingle-sets")
    # Equal sets are compared once, by the text of their least document.
    sets = stored(hashed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "keys"), "doc_id").alias("s")).select("set_id", "s.*"), "distinct-sets")

    entries = sets.select(F.col("doc_id").alias("id"), "n_shingles", F.explode("keys").alias("key"))
    common = stored(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "common-keys")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), "key"))
    left_out = F.greatest(F.floor(F.least(F.col("n_shingles"), F.lit(KEYS)) / 4) - 1, F.lit(0))
    entries = stored(entries.join(common, "key").withColumn("rank", rank).where(F.col("rank") > left_out)
                     .select("key", "id"), "entries")
    members = entries.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
    boxes = members.where("n > 1").groupBy("n", "who").agg(F.min("key").alias("key"))

    # A large box is dealt out as pairs of blocks, so that no task gets all of it.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", "key"), blocks).cast("int")
    dealt = (entries.join(boxes, "key").select("key", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("key", "id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    dealt = stored(dealt, "boxes")
    # Boxes grow with the texts, so they are merged with them and never sent to every task.
    links = (dealt.hint("merge").join(texts.select(F.col("doc_id").alias("id"), "text"), "id").groupBy("key", "low", "high")
             .applyInPandas(_linked_in_box(percent), LINKS))
    groups = components(links)
    of_set = sets.join(groups, sets["doc_id"] == groups["node"], "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return hashed.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of every group one row stays.

    It is the one with the least id (a null one before all), of rows that share an
    id the first. Texts without words are in no group and stay.
    """
    rows = stored(documents.select(F.struct(*documents.columns).alias("row"), F.monotonically_increasing_id().alias("uid")), "rows")
    groups = near_duplicate_groups(rows.select(F.col("uid").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("uid"), "component_id")
    firsts = rows.select("uid", F.col("row.doc_id").alias("doc_id")).join(groups, "uid").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "uid")).alias("first"))
    return rows.join(firsts.select("first.uid"), "uid", "left_semi").select("row.*")
