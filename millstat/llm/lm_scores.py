"""Log probabilities of whole texts: by word counts, and by an attention model over subword ids.

Texts are tokenized once and stored. The corpus gives the count of every word and
every subword id over all texts to learn from. All of them are then sorted into kinds:
in each of a few passes, every text joins the kind whose ids it resembles most, and
the kinds' counts follow. One more pass counts which id follows which in each kind.
Last, the attention weights are fitted where the texts are stored: in each round, every
task trains a copy of the model on its share of the windows of its texts, and the copies'
mean goes into the next round. Over all rounds, every window is trained on once. So all
that the model knows grows with the corpus.

Words are matched across the cluster in buckets of their hashes: a batch of texts sends
each bucket its distinct words with the texts that hold them, and gets the texts'
partial sums back.

Defined results for odd input: A-Z are read as a-z, and any white space as a
blank; a null or blank text consists of its end alone; without any text to learn
from, all words are unknown and the model is the untrained one; repeated rows are
scored one by one; an empty table gives no rows. Other columns are ignored,
whatever their names.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstat.llm.attention import KINDS, ROWS, AttentionModel
from millstat.llm.shingles import word_hashes
from millstat.llm.storage import stored
from millstat.llm.tokens import distinct_words, encoder, spans

DOCS, TOGETHER = 2000, 8_000_000  # texts of a batch at most, and characters of it that are encoded together
# Passes that sort texts into kinds, rounds of training, ids per learner and ids laid out at once.
PASSES, ROUNDS, LEARNER_IDS, SPAN = 3, 2, 3_000_000, 200_000
_PLAIN = bytes(range(0x09)) + b" " * 5 + bytes(range(0x0E, 0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))
BATCHES = ("batch long, place int, doc_id long, learnt boolean, n_tokens long, ids binary, "
           "bucket int, words binary, seen binary, holders binary, texts binary, times binary")


def _held_words(distinct: list[str], which: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that each text holds, given its ``distinct_words``: their hashes, the text and how often it holds them."""
    filled = np.array([bool(word) for word in distinct])
    hashes = np.zeros(len(distinct), np.uint64)
    hashes[filled] = word_hashes(" ".join(distinct))
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    n = len(edges) - 1
    held = (rank * n).take(which) + np.repeat(np.arange(n), np.diff(edges))
    held, times = np.unique(held[filled.take(which)], return_counts=True)
    # The end of a text is a word as well; no word's hash is likely to be 0.
    return (np.append(np.zeros(n, np.uint64), hashes[order].take(held // n)), np.append(np.arange(n), held % n),
            np.append(np.ones(n, np.int64), times))


def _batch_rows(docs: list, learnt: list, texts: list, batch: int, buckets: int, vocabulary: str, end_id: int, kept_as: str) -> list[tuple]:
    """A row for each text with its ids, then one for each bucket with the batch's words in it."""
    plain = ["" if t is None else t.encode("utf-8", "surrogatepass").translate(_PLAIN).decode("utf-8", "surrogatepass") for t in texts]
    ids, held = [], []
    for span in spans(plain, TOGETHER):
        words = distinct_words(span)
        word, text, times = _held_words(*words)
        held.append((word, text + len(ids), times))
        ids += [np.append(own, np.uint32(end_id)).astype(kept_as).tobytes() for own in encoder(vocabulary).encode_all(span, words)]
    word, text, times = map(np.concatenate, zip(*held))
    sizes = np.bincount(text, times).astype(np.int64).tolist()
    rows = [(batch, place, doc, learns, size, own, -1, None, None, None, None, None)
            for place, (doc, learns, size, own) in enumerate(zip(docs, learnt, sizes, ids))]
    order = np.argsort(word, kind="stable")
    word, times, text = word[order], times[order], text[order]
    edges = np.searchsorted((word >> np.uint64(32)).astype(np.int64), np.arange(buckets + 1) * 2 ** 32 // buckets)
    for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a < b:
            distinct, firsts, holders = np.unique(word[a:b], return_index=True, return_counts=True)
            seen = np.add.reduceat(times[a:b] * np.asarray(learnt, bool)[text[a:b]], firsts)
            rows.append((batch, None, None, None, None, None, bucket, distinct.tobytes(), seen.astype("<u4").tobytes(),
                         holders.astype("<u2").tobytes(), text[a:b].astype("<u2").tobytes(), times[a:b].astype("<u4").tobytes()))
    return rows


def _bucket_sums(frame: pd.DataFrame) -> pd.DataFrame:
    """For one bucket of words: every batch's partial sums per text, and the bucket's words and tokens learnt."""
    words = [np.frombuffer(w, np.uint64) for w in frame["words"]]
    every, back = np.unique(np.concatenate(words), return_inverse=True)
    count = np.bincount(back, np.frombuffer(b"".join(frame["seen"]), "<u4"), len(every))
    rows, at = [], 0
    for batch, own, holders, texts, times in zip(frame["batch"], words, frame["holders"], frame["texts"], frame["times"]):
        texts, times = np.frombuffer(texts, "<u2"), np.frombuffer(times, "<u4")
        of_text = np.repeat(count[back[at:at + len(own)]], np.frombuffer(holders, "<u2"))
        at += len(own)
        rows.append((batch, np.bincount(texts, times * np.log10(of_text + 0.1)),
                     np.bincount(texts, times * (of_text > 0)).astype(np.int64), 0, 0))
    rows.append((-1, None, None, int((count > 0).sum()), int(count.sum())))
    return pd.DataFrame(rows, columns=["batch", "sums", "known", "distinct", "tokens"])


def _runs(batches: Iterator[pa.RecordBatch], kept_as: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Stored texts, some ``SPAN`` ids at a time: their rows, all their ids, and where each text starts."""
    for batch in batches:
        column = batch.column("ids").cast(pa.large_binary())
        _, edges, ids = column.buffers()
        edges = np.frombuffer(edges, np.int64)[column.offset:column.offset + len(column) + 1] // np.dtype(kept_as).itemsize
        ids = np.frombuffer(ids or b"", kept_as)
        cuts = np.flatnonzero(np.diff((edges[1:] - edges[0]) // SPAN, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a), ids[edges[a]:edges[b]].astype(np.int32), edges[a:b] - edges[a]


def _total(parts: DataFrame) -> np.ndarray:
    """The sum of the arrays that tasks return, one of fixed size each."""
    return parts.rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add)


def _drawn(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A kind for each text, drawn by the checksum of its ids."""
    return np.array([zlib.crc32(own) % KINDS for own in np.split(ids.astype("<u4"), starts[1:])])


def learn_kinds(model: AttentionModel, texts: DataFrame, kept_as: str = "<u4") -> None:
    """Sort all texts into kinds, and count in each kind how often every id follows every other.

    ``kept_as`` is the number type in which the texts' ids are stored.
    """
    spark, texts = texts.sparkSession, texts.select("ids")
    for turn in range(PASSES):
        shared = spark.sparkContext.broadcast((model.rows, model) if turn else (model.rows, None))

        def counted(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            (rows, known), total = shared.value, np.zeros(ROWS * KINDS)
            for _, ids, starts in _runs(batches, kept_as):
                # Chance differences between the drawn kinds grow with each pass.
                kind = known.kind_of(ids, starts) if known else _drawn(ids, starts)
                total += np.bincount(rows.take(ids) * KINDS + np.repeat(kind, np.diff(starts, append=len(ids))), minlength=len(total))
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

        model.set_kinds(_total(texts.mapInArrow(counted, "total binary")).reshape(ROWS, KINDS))
        shared.unpersist()
    shared = spark.sparkContext.broadcast(model)

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(ROWS * ROWS * KINDS, np.int32)
        for _, ids, starts in _runs(batches, kept_as):
            rows = known.rows.take(np.append(np.int32(known.end), ids)).astype(np.int64)
            kind = np.repeat(known.kind_of(ids, starts), np.diff(starts, append=len(ids)))
            np.add.at(total, (rows[:-1] * ROWS + rows[1:]) * KINDS + kind, np.int32(1))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pairs.astype(np.int32), "n": total[pairs].astype(np.int64)})

    # There are at most ROWS * ROWS * KINDS pairs, however large the corpus.
    pairs = texts.mapInArrow(followed, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    model.set_follow(pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(np.float64))
    shared.unpersist()


def fit(model: AttentionModel, texts: DataFrame, n_ids: int, kept_as: str = "<u4") -> None:
    """Train the attention weights on every window of all texts, which hold ``n_ids`` ids."""
    parts = texts.select("ids").coalesce(max(1, n_ids // LEARNER_IDS))
    for turn in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def trained(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            learner = shared.value.learner()
            for _, ids, _ in _runs(batches, kept_as):
                # The rounds take turns at the windows.
                learner.train(np.append(np.int32(learner.end), ids), turn, ROUNDS, rate=0.01 / (turn + 1))
            yield pa.RecordBatch.from_pydict({"weighted": [learner.weighted().tobytes()]})

        model.adopt(_total(parts.mapInArrow(trained, "weighted binary")))
        shared.unpersist()


def text_scores(documents: DataFrame, learnt: str, vocabulary: str, end_id: int) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score (log10 probabilities).

    ``learnt`` is a boolean column that marks the documents to learn from.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce(F.expr(learnt), F.lit(False)).alias("learnt"), "text")
    buckets = max(32, math.ceil(rows.count() / 20_000))
    vocabulary_size = max(_vocabulary_size(vocabulary), end_id + 1)
    kept_as = "<u2" if vocabulary_size <= 1 << 16 else "<u4"

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS):
                part = batch.slice(start, DOCS)
                rows = _batch_rows(*(part.column(i).to_pylist() for i in range(3)), number, buckets, vocabulary, end_id, kept_as)
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)

    batches = stored(rows.mapInArrow(prepared, BATCHES), "text-batches")
    texts = batches.where("bucket = -1").select("batch", "place", "doc_id", "learnt", "n_tokens", "ids")
    to_learn = texts.where("learnt").select("ids")

    def id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary_size, np.int64)
        for _, ids, _ in _runs(batches, kept_as):
            total += np.bincount(ids, minlength=len(total))
        yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(vocabulary_size)
    for token, n in to_learn.mapInArrow(id_counts, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[token] = n
    model = AttentionModel(counts, end_id)
    if counts.any():
        learn_kinds(model, to_learn, kept_as)
        fit(model, to_learn, int(counts.sum()), kept_as)
    shared = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, starts in _runs(batches, kept_as):
            found = shared.value.scores(np.append(np.int32(end_id), ids)) / math.log(10)
            yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(np.add.reduceat(found, starts))], [*part.schema.names[:4], "score"])

    scores = (texts.select("batch", "place", "doc_id", "n_tokens", "ids")
              .mapInArrow(scored, "batch long, place int, doc_id long, n_tokens long, score double"))
    sums = stored(batches.where("bucket >= 0").select("bucket", "batch", "words", "seen", "holders", "texts", "times").groupBy("bucket")
                  .applyInPandas(_bucket_sums, "batch long, sums array<double>, known array<long>, distinct long, tokens long"), "word-sums")
    corpus = sums.agg(F.sum("distinct"), F.sum("tokens")).first()
    distinct, tokens = corpus[0] or 0, corpus[1] or 0
    places = (sums.where("batch >= 0").select("batch", F.posexplode(F.arrays_zip("sums", "known")).alias("place", "x"))
              .groupBy("batch", "place").agg(F.sum("x.sums").alias("sums"), F.sum("x.known").alias("n_known")))
    rest = math.log10(tokens + 0.1 * (distinct + 1))
    return scores.join(places, ["batch", "place"]).select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("sums") - F.col("n_tokens") * rest).alias("base_score"), "score")


def _vocabulary_size(vocabulary: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary).get_vocab_size()


_SCHEMA = pa.schema([("batch", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("learnt", pa.bool_()), ("n_tokens", pa.int64()),
                     ("ids", pa.binary()), ("bucket", pa.int32()), *[(name, pa.binary()) for name in ("words", "seen", "holders", "texts", "times")]])
