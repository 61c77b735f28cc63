"""Packs tokenized documents into training sequences of fixed length with almost no padding.

Every document is cut into full windows and a remainder. Only the number of
remainders of each length matters for a good packing, and there are fewer
lengths than tokens in a window. A subset-sum search over a bitset finds the set
of lengths that fills a window closest to its capacity (minimum bin slack); the
set is used as often as the counts allow before the next search. Tasks then look
up the place of each remainder by its length and its rank among those of equal
length, so the plan stays small while the pieces stay distributed.

Defined results for odd input: a null text is an empty one and holds the end id
alone; rows with a null or repeated id are packed like any other; an empty table
gives no pieces. Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstat.llm.storage import stored
from millstat.llm.tokens import encoded

PIECES = "task int, nth long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length fill ``capacity`` with the least slack; the longest length is always used.

    Lengths enter the subset-sum search from long to short, each up to its
    count, in binary shares. The reachable sums are the set bits of an integer.
    """
    longest = max(counts)
    base = capacity - longest
    steps, reach, full = [], 1, (1 << (base + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, share = min(counts[length] - (length == longest), base // length), 1
        while left > 0:
            take = min(share, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & full
            left, share = left - take, share * 2
        if reach >> base & 1:
            break
    at, chosen = reach.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the remainders go: for each length, runs of ranks with their first sequence and offset.

    Ranks ``low`` to ``high`` of a ``length`` lie ``each`` to a sequence, from
    sequence ``first`` on, the first of a sequence at ``offset``. Every search
    uses up at least one length, or half of it, so the plan's size depends on the
    capacity and not on the number of documents.
    """
    counts, used, rows, sequence = {k: v for k, v in counts.items() if v}, dict.fromkeys(counts, 0), [], 0
    while counts:
        fill = closest_fill(counts, capacity)
        times, offset = min(counts[k] // n for k, n in fill.items()), 0
        for length, n in fill.items():
            rows.append((length, used[length], used[length] + n * times, sequence, n, offset))
            used[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    plan = pd.DataFrame(rows, columns=["length", "low", "high", "first", "each", "offset"], dtype="int64")
    return plan.sort_values(["length", "low"], ignore_index=True)


def token_pieces(documents: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize every whole text and cut it into windows of ``capacity`` ids and a remainder."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, nth = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, size = [], 0
            texts = (value.as_py() for value in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), encoded(texts, vocabulary, end_id, plain=False)):
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((task, nth, doc, start, len(piece), zlib.crc32(piece), len(ids), piece.tobytes()))
                    nth, size = nth + 1, size + len(piece)
                if size > 1 << 21:
                    yield _piece_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _piece_batch(rows)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.int64()] * 6, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["task", "nth", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])


def packed_sequences(documents: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id, offset.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers.
    """
    pieces = stored(token_pieces(documents, vocabulary, end_id, capacity), "token-pieces")
    # Ranks among pieces of equal length: inside a task first, then shifted by the tasks before it.
    counts = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("task")
    shifts = counts.select("length", "task", (F.sum("n").over(before) - F.col("n")).alias("shift"))
    totals = {int(r["length"]): int(r["n"]) for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(totals, capacity)

    inside = Window.partitionBy("length", "task").orderBy("nth")
    ranked = (pieces.select("task", "nth", "length", (F.row_number().over(inside) - 1).alias("own"))
              .join(shifts, ["length", "task"]).select("task", "nth", "length", (F.col("own") + F.col("shift")).alias("rank")))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Length and rank as one sortable number finds the run that holds both.
        span = int(plan["high"].max()) + 1 if len(plan) else 1
        keys = plan["length"].to_numpy() * span + plan["low"].to_numpy()
        for frame in frames:
            run = plan.iloc[np.searchsorted(keys, frame["length"].to_numpy() * span + frame["rank"].to_numpy(), "right") - 1]
            nth = frame["rank"].to_numpy() - run["low"].to_numpy()
            each = run["each"].to_numpy()
            yield pd.DataFrame({"task": frame["task"], "nth": frame["nth"], "sequence_id": run["first"].to_numpy() + nth // each,
                                "offset": run["offset"].to_numpy() + nth % each * frame["length"].to_numpy()})

    placed = ranked.mapInPandas(place, "task int, nth long, sequence_id long, offset long")
    return pieces.join(placed, ["task", "nth"]).drop("task", "nth")
