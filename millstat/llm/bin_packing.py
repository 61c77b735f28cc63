"""Packs tokenized documents into as few training sequences as possible, without cutting any that fits.

A document longer than a sequence fills whole ones from its end; its beginning
and all shorter documents are items to pack. Bin after bin, a subset-sum search
over the lengths still there finds the combination that leaves the least slack,
and its items are removed (minimum bin slack). The same combination stays the
fullest while its lengths last, so it serves that many bins at once: the plan's
size depends on the sequence length and not on the number of documents.

Tasks number their own items of each length while they cut them. With the counts
of the tasks before, that gives every item its rank among those of its length and
so its bin: no ids are sorted, and only counts reach the driver.

Defined results for odd input: a null text is an empty one and holds the end id
alone; very long texts are cut whole, one after the other; rows with a null or
repeated id are packed like any other; equal lengths are ranked by task and place;
an empty table gives no pieces. Other columns of the input are ignored, whatever
their names.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstat.llm.storage import stored
from millstat.llm.tokens import encoded

ITEMS = pa.schema([("task", pa.int32()), ("nth", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                   ("length", pa.int32()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
ITEM_COLUMNS = "task int, nth long, doc_id long, piece int, start long, length int, ids_crc32 long, ids binary"
BATCH_IDS = 1 << 20  # ids that a task holds before it hands them on


def fullest_bin(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many items of each length fill a bin best; the longest length there is takes part.

    ``reach`` has a bit for every sum that the lengths so far can give. Counts
    enter as doubling bundles, and what each bundle added is kept to trace the
    best sum back.
    """
    first = max(counts)
    room, reach, added = capacity - first, 1, []
    limit = (2 << room) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, bundle = min(counts[length] - (length == first), room // length), 1
        while left:
            bundle = min(bundle, left)
            grown = reach | reach << length * bundle & limit
            added.append((length, bundle, grown & ~reach))
            reach, left, bundle = grown, left - bundle, 2 * bundle
        if reach >> room:
            break
    rest, best = reach.bit_length() - 1, Counter({first: 1})
    for length, bundle, new in reversed(added):
        if new >> rest & 1:
            best[length] += bundle
            rest -= length * bundle
    return dict(best)


def bin_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """The bins of all items, as runs: items ``rank`` and up of a ``length`` go ``each`` to a bin, from ``bin`` on, at ``offset``."""
    left, runs, bins = {n: c for n, c in counts.items() if c}, [], 0
    while left:
        best = fullest_bin(left, capacity)
        times, offset = min(left[n] // each for n, each in best.items()), 0
        for length, each in best.items():
            runs.append((length, counts[length] - left[length], each, bins, offset))
            offset += length * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        bins += times
    return pd.DataFrame(runs, columns=["length", "rank", "each", "bin", "offset"], dtype="int64").sort_values(["length", "rank"], ignore_index=True)


def token_items(documents: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize whole texts, cut the long ones, and number each task's items of every length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen, rows, size = TaskContext.get().partitionId(), Counter(), [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ITEMS)], schema=ITEMS)

        for batch in batches:
            texts = (value.as_py() for value in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), encoded(texts, vocabulary, end_id, plain=False)):
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    part = ids[start:stop].tobytes()
                    rows.append((task, seen[stop - start], doc, piece, start, stop - start, zlib.crc32(part), part))
                    seen[stop - start] += 1
                    size += stop - start
                    if size >= BATCH_IDS:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return documents.select("doc_id", "text").mapInArrow(cut, ITEM_COLUMNS)


def best_fit_sequences(documents: DataFrame, vocabulary: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers.
    """
    items = stored(token_items(documents, vocabulary, end_id, capacity), "token-items")
    counts = stored(items.groupBy("length", "task").agg(F.count("*").alias("n")), "item-counts")
    plan = bin_plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    span = int(plan.groupby("length")["rank"].max().max()) + 1 if len(plan) else 1
    keys = (plan["length"] * span + plan["rank"]).to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # The last run of this length that starts at or before the rank holds the item.
        run = plan.iloc[np.searchsorted(keys, length.to_numpy("int64") * span + np.minimum(rank.to_numpy(), span - 1), "right") - 1]
        nth, each = rank.to_numpy() - run["rank"].to_numpy(), run["each"].to_numpy()
        return pd.DataFrame({"sequence_id": run["bin"].to_numpy() + nth // each,
                             "offset": run["offset"].to_numpy() + nth % each * length.to_numpy("int64")})

    ranked = items.join(counts.select("length", "task", earlier.alias("earlier")), ["length", "task"])
    placed = ranked.withColumn("place", place("length", F.col("nth") + F.col("earlier")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "ids", "place.*")
