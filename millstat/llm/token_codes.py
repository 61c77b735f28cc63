"""A token store with direct access: any token can be read without decoding those around it.

Ids are split into chunks of 10, 6 and 16 bits. The first level holds the low
chunk of every id; a continuation bitmap marks the ids that go on in the next
level, and a rank directory over each bitmap says where. A file holds segments
of about a million tokens, so that tasks write and read them independently.

Defined results for odd input: a null text is an empty one and holds the end
id alone; rows without a document id come first; rows with equal ids are kept,
ordered by text; an empty table gives an empty store. Other columns of the input
are ignored, whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstat.llm.tokens import encoded

WIDTHS = (10, 6, 16)
BLOCK = 512  # bits that one entry of a rank directory covers
SEGMENT_TOKENS = 1 << 20
STORE_SCHEMA = "shard int, segment int, n_tokens long, doc_ids array<long>, ends array<long>, codes binary"


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of 32-bit values, one after the other."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :-(-width // 8)], axis=1, count=width, bitorder="little")
    return np.packbits(bits.reshape(-1), bitorder="little")


def _unpacked(chunks: np.ndarray, n: int, width: int) -> np.ndarray:
    """All ``n`` values of up to 16 bits that ``_packed`` wrote; every eight of them begin at a whole byte."""
    rows = -(-n // 8)
    whole = np.zeros(rows * width + 3, np.uint8)
    whole[:len(chunks)] = chunks
    values = np.empty((rows, 8), np.uint32)
    for k in range(8):
        at, shift = divmod(k * width, 8)
        low, middle, high = (whole[at + i:at + i + rows * width:width][:rows].astype(np.uint32) << np.uint32(8 * i) for i in range(3))
        values[:, k] = (low | middle | high) >> np.uint32(shift) & np.uint32((1 << width) - 1)
    return values.reshape(-1)[:n]


def encode_ids(ids: np.ndarray) -> bytes:
    """The code of a sequence of ids below 2**32."""
    out, rest = [], ids.astype(np.uint32)
    for level, width in enumerate(WIDTHS):
        out.append(np.array([len(rest)], "<u8").tobytes())
        out.append(_packed(rest & np.uint32((1 << width) - 1), width).tobytes())
        if level < len(WIDTHS) - 1:
            higher = rest >> np.uint32(width)
            goes_on = higher > 0
            blocks = np.add.reduceat(goes_on, np.arange(0, len(rest), BLOCK), dtype=np.uint32) if len(rest) else []
            out.append(np.packbits(goes_on, bitorder="little").tobytes())
            out.append(np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype("<u4").tobytes() if len(rest) else b"")
            rest = higher[goes_on]
    return b"".join(out)


class TokenCodes:
    """Reads ids at given places from a code; only the bytes that hold them are touched."""

    def __init__(self, code: bytes):
        self._levels, self._sizes, at = [], [], 0
        for level, width in enumerate(WIDTHS):
            n = int(np.frombuffer(code, "<u8", 1, at)[0])
            at += 8
            chunks = np.frombuffer(code, np.uint8, -(-n * width // 8), at)
            at += len(chunks)
            marks = ranks = None
            if level < len(WIDTHS) - 1:
                marks = np.frombuffer(code, np.uint8, -(-n // 8), at)
                at += len(marks)
                ranks = np.frombuffer(code, "<u4", -(-n // BLOCK), at)
                at += 4 * len(ranks)
            self._levels.append((chunks, marks, ranks))
            self._sizes.append(n)
        self.size = self._sizes[0]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at ``places``, in any order."""
        places, ids, shift = np.asarray(places, np.int64), np.zeros(len(places), np.uint32), 0
        live = np.arange(len(places))
        for (chunks, marks, ranks), width in zip(self._levels, WIDTHS):
            first = places * width
            chunk = np.zeros(len(places), np.uint32)
            for i in range(width):
                bit = first + i
                chunk |= ((chunks[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(np.uint32) << np.uint32(i)
            ids[live] |= chunk << np.uint32(shift)
            shift += width
            if marks is None:
                break
            on = (marks[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
            live, places = live[on], places[on]
            if not len(places):
                break
            places = self._rank(marks, ranks, places)
        return ids

    def all(self) -> np.ndarray:
        """All ids in order, decoded level by level."""
        higher = np.zeros(0, np.uint32)
        for (chunks, marks, _), n, width in reversed([*zip(self._levels, self._sizes, WIDTHS)]):
            ids = _unpacked(chunks, n, width)
            if marks is not None:
                ids[np.flatnonzero(np.unpackbits(marks, count=len(ids), bitorder="little"))] |= higher << np.uint32(width)
            higher = ids
        return higher

    @staticmethod
    def _rank(marks: np.ndarray, ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How many marked places lie before each: the directory's entry plus the bits of its own block."""
        blocks, back = np.unique(places // BLOCK, return_inverse=True)
        size = BLOCK // 8
        held = np.zeros((len(blocks), size), np.uint8)
        spot = blocks[:, None] * size + np.arange(size)
        inside = spot < len(marks)
        held[inside] = marks[spot[inside]]
        bits = np.unpackbits(held, axis=1, bitorder="little")
        before = np.cumsum(bits, axis=1, dtype=np.uint32) - bits
        return ranks[blocks[back]].astype(np.int64) + before[back, places % BLOCK]


def write_token_store(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of every document, in ascending ``doc_id`` order, as a token store at ``path``.

    ``vocabulary`` is the text of a tokenizer file; ``end_id`` closes each document.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, segment, held, docs, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in held])
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([size], pa.int64()),
                 pa.array([docs], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                 pa.array([encode_ids(np.concatenate(held))], pa.binary())],
                ["shard", "segment", "n_tokens", "doc_ids", "ends", "codes"])

        for batch in batches:
            texts = (value.as_py() for value in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), encoded(texts, vocabulary, end_id, plain=False)):
                held.append(ids)
                docs.append(doc)
                size += len(ids)
                if size >= SEGMENT_TOKENS:
                    yield row()
                    segment, held, docs, size = segment + 1, [], [], 0
        if held:
            yield row()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, STORE_SCHEMA).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32."""
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    # One row per segment, then one per shard: only the shards' totals meet in one task.
    by_shard = Window.partitionBy("shard").orderBy("segment")
    segments = store.select("shard", "segment", "n_tokens").withColumn(
        "inner", F.sum("n_tokens").over(by_shard) - F.col("n_tokens"))
    totals = store.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    totals = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("outer"))
    starts = segments.join(totals, "shard").select("shard", "segment", (F.col("inner") + F.col("outer")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, segment, docs, ends, code in zip(*(batch.column(i) for i in range(5))):
                ids, ends = TokenCodes(code.as_py()).all().astype("<u4"), np.array(ends.as_py())
                begins = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard.as_py(), np.int32)), pa.array(np.full(n, segment.as_py(), np.int32)),
                     pa.array(docs.as_py(), pa.int64()), pa.array(begins, pa.int64()),
                     pa.array(ends - begins, pa.int64()), pa.array(sums, pa.int64())],
                    ["shard", "segment", "doc_id", "begin", "n_tokens", "ids_crc32"])

    read = store.select("shard", "segment", "doc_ids", "ends", "codes").mapInArrow(
        decode, "shard int, segment int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["shard", "segment"]).select(
        "doc_id", (F.col("first") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
