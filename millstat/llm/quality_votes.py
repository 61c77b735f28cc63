"""Scores the quality of documents by the votes of the most similar labelled ones.

A text's terms are pairs of its bytes and triples of character classes, counted
in hashed groups. A singular value decomposition of the labelled texts' counts
gives the latent space. The labelled vectors are few by a stated bound, so every
worker holds them all and compares each document with every one of them; the
nearest vote with their similarity as weight.

Defined results for odd input: a null, empty or one-letter text has no terms and
gets the labelled texts' average; without any labels every score is 0.5; labels
that are null or have no document are ignored; repeated rows are scored one by
one; an empty table gives no rows. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstat.llm.storage import stored

GROUPS = 512
# Character classes: letters of any script, capitals, digits, blanks and line ends; every other mark is its own.
_CLASS = np.arange(256, dtype=np.uint32)
_CLASS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_CLASS[0x41:0x5B] = 2
_CLASS[0x30:0x3A] = 3
_CLASS[[0x09, 0x20]] = 4


def terms(text: str | None) -> np.ndarray:
    """The root of each hashed term's share in the text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) < 3:
        return np.zeros(2 * GROUPS, np.float32)
    pairs = data[:-1].astype(np.uint32) * 0x9E3779B1 + data[1:] * np.uint32(0x85EBCA6B)
    kinds = _CLASS[data]
    triples = kinds[:-2] * np.uint32(0x9E3779B1) + kinds[1:-1] * np.uint32(0x85EBCA6B) + kinds[2:] * np.uint32(0xC2B2AE35)
    counts = [np.bincount((x >> np.uint32(23)).astype(np.int64), minlength=GROUPS) for x in (pairs, triples)]
    return np.sqrt(np.concatenate(counts) / len(data)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def quality_scores(documents: DataFrame, labels: DataFrame, sample: int = 6000, dimensions: int = 32,
                   neighbours: int = 25) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher for texts like those labelled 1).

    ``labels`` holds doc_id and label (0 or 1). Of these, ``sample`` rows at most
    are learnt from, chosen by a hash of their id.
    """
    chosen = stored(labels.where("label is not null").select(F.col("doc_id").alias("of"), F.col("label").cast("int").alias("label"))
                    .orderBy(F.xxhash64("of"), "of").limit(sample), "labelled")

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"of": frame["of"], "label": frame["label"], "terms": [terms(t).tobytes() for t in frame["text"]]})

    rows = documents.join(chosen, F.col("doc_id") == F.col("of")).select("of", "label", "text").mapInPandas(
        measured, "of long, label int, terms binary").orderBy("of", "terms").limit(sample).collect()
    known = np.stack([np.frombuffer(r["terms"], np.float32) for r in rows]) if rows else np.zeros((0, 2 * GROUPS), np.float32)
    votes = np.array([r["label"] for r in rows], np.float32)
    centre = known.mean(0) if rows else np.zeros(2 * GROUPS, np.float32)
    axes = np.linalg.svd(known - centre, full_matrices=False)[2][:dimensions].T.copy() if rows else np.zeros((2 * GROUPS, 1), np.float32)
    places = _unit((known - centre) @ axes)
    model = documents.sparkSession.sparkContext.broadcast((centre, axes, places, votes))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, axes, places, votes = model.value
        usual = float(votes.mean()) if len(votes) else 0.5
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = np.stack([terms(t.as_py()) for t in part.column(1)])
                score = np.full(len(found), usual)
                if len(votes):
                    near = _unit((found - centre) @ axes) @ places.T
                    top = np.argpartition(-near, min(neighbours, len(votes)) - 1, axis=1)[:, :neighbours]
                    weight = np.maximum(np.take_along_axis(near, top, 1), 0) + 1e-6
                    told = found.any(1)
                    score[told] = ((weight * votes[top]).sum(1) / weight.sum(1))[told]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.clip(score, 0, 1), pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
