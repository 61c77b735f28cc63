"""A Merkle manifest of a dataset: one root for all rows, and for every row the digests that prove it belongs there.

The rows of a group form a tree over their leaf digests; the groups' subroots
form another one on top. A row keeps its place in the sorted group, so on every
level the siblings of a node lie a fixed number of rows away: lag and lead
windows fetch them, masked by the node's slot in its run and by the length of
the group. The first row of a run hashes the parent.

Windows run inside blocks of ``arity ** DEPTH`` rows. The blocks' top nodes are
the rows of the next, much smaller pass, so no group lands in a single task and
the number of passes grows with the logarithm of its size.

Defined results for odd input: null values have a mark of their own in a leaf,
and rows without a group form the first group; rows with equal keys are ordered
by their leaf digests; texts of any length are hashed whole; an empty table gives
an empty manifest. Other columns stay as they are, but names that start with
``_m_`` are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstat.llm.storage import stored

DEPTH = 8  # levels computed in one pass
PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """The lower-case hexadecimal SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a row's values, each as its length in bytes and its text; null values are a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf digest and the siblings in its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(proof: str | Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place in its group, ``_m_at``, and the group's size, ``_m_n``.

    Tasks sort ranges of rows; only one count for each task and group is added up.
    """
    ordered = rows.repartitionByRange("_m_group", *order).sortWithinPartitions("_m_group", *order)
    ordered = stored(ordered.withColumn("_m_id", F.monotonically_increasing_id()), "merkle-leaves")
    task = F.shiftright("_m_id", 33)
    runs = ordered.groupBy("_m_group", task.alias("_m_task")).agg(F.min("_m_id").alias("_m_first"), F.count("*").alias("_m_own"))
    group = Window.partitionBy("_m_group")
    runs = runs.select("_m_group", "_m_task", F.sum("_m_own").over(group).alias("_m_n"),
                       (F.sum("_m_own").over(group.orderBy("_m_task")) - F.col("_m_own") - F.col("_m_first")).alias("_m_shift"))
    placed = ordered.withColumn("_m_task", task).join(runs, ["_m_group", "_m_task"])
    return placed.withColumn("_m_at", F.col("_m_id") + F.col("_m_shift")).drop("_m_id", "_m_task", "_m_shift")


def _joined(parts: list[Column]) -> Column:
    return F.concat(F.lit(""), *[F.coalesce(p, F.lit("")) for p in parts])


def _pass(nodes: DataFrame, longest: int, arity: int) -> DataFrame:
    """Climb up to ``DEPTH`` levels, as far as the longest group goes.

    This adds ``_m_proof``, the siblings met, and leaves each block's top node in the ``_m_node`` of its first row.
    """
    block = Window.partitionBy("_m_group", "_m_block").orderBy("_m_at")
    df = nodes.withColumn("_m_block", F.floor(F.col("_m_at") / arity ** DEPTH))
    levels = [level for level in range(DEPTH) if arity ** level < longest]
    # A row holds the node of a level if it is the node's first; the others have null.
    for level in levels:
        step = arity ** level
        slot, climbs = F.floor(F.col("_m_at") / step) % arity, F.col("_m_n") > step
        left = [F.when(slot >= k, F.lag("_m_node", k * step).over(block)) for k in range(arity - 1, 0, -1)]
        right = [F.when(slot + k < arity, F.lead("_m_node", k * step).over(block)) for k in range(1, arity)]
        df = df.withColumn(f"_m_step{level}", F.when(climbs & F.col("_m_node").isNotNull(), F.struct(
            _joined(left).alias("before"), _joined(right).alias("after"))))
        parent = F.when(slot == 0, digest(F.col("_m_node"), F.col(f"_m_step{level}.after")))
        df = df.withColumn("_m_node", F.when(climbs, parent).otherwise(F.col("_m_node")))
    # Down again: a node's proof is its own siblings and then its parent's proof, which the run's first row holds.
    df = df.withColumn("_m_proof", F.when(F.col("_m_node").isNotNull(), F.array().cast(PROOF)))
    for level in reversed(levels):
        step = arity ** level
        slot = F.floor(F.col("_m_at") / step) % arity
        above = F.coalesce("_m_proof", *[F.when(slot == k, F.lag("_m_proof", k * step).over(block)) for k in range(1, arity)])
        own = F.col(f"_m_step{level}")
        df = df.withColumn("_m_proof", F.when(own.isNotNull(), F.concat(F.array(own), above)).otherwise(F.col("_m_proof"))).drop(f"_m_step{level}")
    return df


def _climbed(nodes: DataFrame, longest: int, arity: int) -> DataFrame:
    """Add to placed nodes the top of their group's tree, ``_m_top``, and their proof up to it."""
    done = _pass(nodes, longest, arity)
    if longest <= arity ** DEPTH:
        top = F.first("_m_node", ignorenulls=True).over(Window.partitionBy("_m_group", "_m_block"))
        return done.withColumn("_m_top", top).drop("_m_node", "_m_block", "_m_at", "_m_n")
    done, size = stored(done, "merkle-blocks"), arity ** DEPTH
    tops = done.where(F.col("_m_at") % size == 0).select("_m_group", F.col("_m_block").alias("_m_at"), F.ceil(F.col("_m_n") / size).alias("_m_n"),
                                                         "_m_node", F.col("_m_block").alias("_m_below"))
    above = _climbed(tops, -(-longest // size), arity).withColumnsRenamed({"_m_proof": "_m_rest", "_m_below": "_m_block"})
    joined = done.drop("_m_node", "_m_at", "_m_n").join(stored(above, "merkle-tops"), ["_m_group", "_m_block"])
    return joined.withColumn("_m_proof", F.concat("_m_proof", "_m_rest")).drop("_m_rest", "_m_block")


def manifest(rows: DataFrame, key: str, group: str, leaf: str = "leaf", arity: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry a leaf digest.

    Leaves ascend by ``key`` within their ``group``; every ``arity`` consecutive
    nodes, or what is left at the end, are hashed into one until a single node
    remains. The subroots, ordered by group, give the root in the same way.
    ``proof`` holds, from the leaf to the root, the digests before and after the
    row's own node in its run; ``folded_root`` rebuilds the root from it.
    """
    named = rows.withColumns({"_m_group": F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")), "_m_node": F.col(leaf)})
    placed = _placed(named, [key, leaf])
    longest = placed.agg(F.max("_m_n")).first()[0] or 0
    trees = stored(_climbed(placed, longest, arity), "merkle-groups")
    subroots = trees.select("_m_group", F.col("_m_top").alias("_m_node")).distinct()
    subroots = _placed(subroots.withColumnsRenamed({"_m_group": "_m_own"}).withColumn("_m_group", F.lit("")), ["_m_own"])
    tops = _climbed(subroots, subroots.count(), arity).select(
        F.col("_m_own").alias("_m_group"), F.col("_m_top").alias("root"), F.col("_m_proof").alias("_m_rest"))
    joined = trees.withColumnRenamed("_m_top", "subroot").join(stored(tops, "merkle-roots"), "_m_group")
    return joined.withColumn("proof", F.concat("_m_proof", "_m_rest")).drop("_m_group", "_m_proof", "_m_rest")
