"""Best-fit packing: whole documents, exact token ids, full bins."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from millstat.llm import bin_packing


def test_the_fullest_bin_matches_trying_all_subsets():
    draw = random.Random(2)
    for _ in range(60):
        items = [draw.randint(1, 30) for _ in range(8)]
        longest, rest = max(items), sorted(items)[:-1]
        sums = {sum(some) for k in range(8) for some in itertools.combinations(rest, k)}
        best = bin_packing.fullest_bin(Counter(items), 40)
        assert sum(n * c for n, c in best.items()) == longest + max(s for s in sums if s + longest <= 40)
        assert not Counter(best) - Counter(items) and best[longest]


def test_a_plan_places_every_item_once():
    draw = random.Random(3)
    counts = Counter(min(2048, int(draw.expovariate(1 / 400)) + 1) for _ in range(40_000))
    plan = bin_packing.bin_plan(dict(counts), 2048)
    filled = Counter()
    for length, runs in plan.groupby("length"):
        ends = [*runs["rank"].tolist()[1:], counts[length]]
        for run, end in zip(runs.itertuples(), ends):
            for nth in range(end - run.rank):
                filled[run.bin + nth // run.each] += length
    total = sum(n * c for n, c in counts.items())
    assert sum(filled.values()) == total and max(filled.values()) <= 2048 and len(filled) <= -(-total // 2048) + 1


def test_pieces_hold_all_ids_in_few_sequences(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    draw, model = random.Random(4), Tokenizer.from_str(vocabulary)
    texts = {i: " ".join(draw.choice(["one", "Two", "<|endoftext|>", "drei"]) for _ in range(draw.randint(0, 150))) for i in range(300)}
    texts[300] = None
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "x", 1), (5, "x", 1)], "doc_id long, text string, piece int").repartition(5)
    found = bin_packing.best_fit_sequences(rows, vocabulary, end_id=0, capacity=64).toPandas()
    for doc, text in texts.items():
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        if doc != 5:
            pieces = found[found["doc_id"] == doc].sort_values("piece")
            assert b"".join(pieces["ids"]) == ids and pieces["piece"].tolist() == list(range(len(pieces)))
            assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()][:-1] and (pieces["length"].iloc[1:] == 64).all()
            assert len(pieces) == -(-len(ids) // 256) and pieces["ids_crc32"].tolist() == [zlib.crc32(p) for p in pieces["ids"]]
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id")["length"].cumsum() - found["length"] == found["offset"]).all()
    sizes = found.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 64 and len(sizes) <= sizes.sum() / 64 * 1.05 + 1
    assert bin_packing.best_fit_sequences(rows.limit(0), vocabulary, end_id=0).count() == 0
