"""The whole pipeline on made-up documents: what must go is gone, and all the rest is packed."""

from __future__ import annotations

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_clean_documents_are_packed(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(1)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n))

    # One source alone keeps its size, so no document is left out or repeated by the mix.
    passage = prose(60)
    texts = {i: prose(80 + i) for i in range(40)}
    texts |= {40: texts[3], 41: texts[4] + " more", 42: "too short", 43: None, 44: f"{prose(70)}\n{passage}", 45: f"{passage}\n{prose(90)}"}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    for _ in range(2):
        packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
        whole = packed.drop_duplicates(["doc_id", "start"]).groupby("doc_id")["length"].sum()
        assert set(whole.index) == {*range(40), 44, 45}
        assert packed.groupby("sequence_id")["length"].sum().max() <= 4096 and whole[45] < whole[44]
