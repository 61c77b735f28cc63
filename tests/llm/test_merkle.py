"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from millstat.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The top of a tree over ``nodes`` and the siblings of each leaf, level by level."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), arity)
        for start in runs:
            for i in range(start, min(start + arity, len(nodes))):
                others = "".join(nodes[start:i]) + "".join(nodes[i + 1:start + arity])
                for leaf in owners[i]:
                    proofs[leaf].append(others)
        owners = [sum(owners[s:s + arity], []) for s in runs]
        nodes = [sha("".join(nodes[s:s + arity])) for s in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("arity, depth, sizes", [(2, 3, {None: 1, "a": 9, "b": 70, "é": 8, "z": 2}), (3, 2, {"a": 30, "b": 3, "c": 1}), (2, 8, {"a": 1})])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, arity, depth, sizes):
    monkeypatch.setattr(merkle, "DEPTH", depth)
    ids = iter(random.Random(1).sample(range(-500, 500), sum(sizes.values())))
    rows = [(next(ids), group, "x" * (i % 5) if i % 4 else None) for group, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", merkle.leaf_digest("doc_id", "lang", "text"))
    found = merkle.manifest(frame, key="doc_id", group="lang", arity=arity).select(
        "*", merkle.folded_root("leaf", "proof").alias("folded"), merkle.proof_digest("proof").alias("digest"))
    got = {r.doc_id: r for r in found.collect()}

    def part(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {g: sorted(r for r in rows if r[1] == g) if g else [r for r in rows if r[1] == g] for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))}
    trees = {g: plain_tree([sha("".join(map(part, r))) for r in members], arity) for g, members in groups.items()}
    root, tops = plain_tree([top for top, _ in trees.values()], arity)
    assert len(got) == len(rows)
    for (group, members), above in zip(groups.items(), tops):
        for row, proof in zip(members, trees[group][1]):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root, r.folded) == (sha("".join(map(part, row))), trees[group][0], root, root)
            assert r.digest == sha("".join(proof + above))


def test_changed_rows_do_not_verify(spark):
    # Equal ids and equal rows are leaves of their own; a column may be named like the method's own words.
    rows = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (None, None, None), (2, "a", 7)], "doc_id long, lang string, top long")
    found = merkle.manifest(rows.withColumn("leaf", merkle.leaf_digest("doc_id", "lang", "top")), key="doc_id", group="lang")
    assert found.columns == ["doc_id", "lang", "top", "leaf", "subroot", "root", "proof"]
    presented = merkle.leaf_digest("doc_id", "lang", F.when(F.col("doc_id") == 2, 8).otherwise(F.col("top")))
    got = found.select("doc_id", (merkle.folded_root(presented, "proof") == F.col("root")).alias("ok")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, True), (1, True), (2, False), (None, True)]


def test_an_empty_table_has_an_empty_manifest(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.manifest(rows, key="doc_id", group="lang").count() == 0
