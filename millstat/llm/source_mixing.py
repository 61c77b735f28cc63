"""Draws a training mix in which every source has its target share of words.

A source's target over its size says how often each of its documents is taken:
so many whole times, and once more with a probability. The cube method turns
these probabilities into a choice: three undecided documents at a time move along
the direction that changes neither the number of words nor the number of
documents, until one of them is decided. Every block of a source leaves two
undecided documents at most; those of all blocks go through the same steps, and
the last two are decided by what comes closest to the target.

Defined results for odd input: null sources form one group, ordered last; null
and blank texts have no words, and nothing is taken from them; rows equal in id,
source and size are taken equally often; an empty table gives no rows. Other
columns of the input are kept by ``mixed_documents``, whatever their names.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstat.llm.storage import stored

WEIGHTS = (5, 2, 1)
BLOCK = 20_000
KEY = ["doc_id", "source", "size"]


def n_words(text: Column) -> Column:
    """Words of a text, parted by spaces, tabs and line ends."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """The words to take from every source: source, source_size, target.

    Weights repeat over the sources in code point order. A target stops at
    ``most`` times its source's size, and the others share the excess by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    sources = sources.select("*", weight.alias("w"), (most * F.col("source_size")).alias("cap"))
    # In order of cap by weight, the level at which all sources from here on would be filled alike.
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("w").over(after)
    levels = sources.withColumn("level", level)
    # The level rises while sources are capped and falls afterwards: its peak is the one that uses up all words.
    peak = F.max("level").over(Window.partitionBy())
    target = F.least(F.col("cap").cast("double"), peak * F.col("w"))
    return levels.select("source", "source_size", target.alias("target"))


def flight(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide all but two chances or fewer, keeping the sums of ``chance`` and of ``chance * size``."""
    chance = chance.astype(float).tolist()
    size = size.astype(float).tolist()
    hold: list[int] = []
    for i, p in enumerate(chance):
        if not 0 < p < 1:
            continue
        hold.append(i)
        if len(hold) < 3:
            continue
        a, b, c = hold
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        # As far as possible one way; the way that alternates with the document's place needs no random numbers.
        if i % 2:
            move = tuple(-m for m in move)
        step = min(((1 - chance[k]) if m > 0 else chance[k]) / abs(m) for k, m in zip(hold, move) if m)
        for k, m in zip(hold, move):
            chance[k] = min(max(chance[k] + step * m, 0.0), 1.0)
            if chance[k] < 1e-9 or chance[k] > 1 - 1e-9:
                chance[k] = float(round(chance[k]))
        hold = [k for k in hold if 0 < chance[k] < 1]
    return np.array(chance)


def landed(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide every chance: after the flight, the last ones by the words that come closest."""
    chance = flight(chance, size)
    last = np.flatnonzero((chance > 0) & (chance < 1))
    if len(last):
        aim = chance[last] @ size[last]
        chance[last] = min(itertools.product((0.0, 1.0), repeat=len(last)), key=lambda pick: abs(pick @ size[last] - aim))
    return chance


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """How often each document is taken: doc_id, source, size, rows, source_size, target, times."""
    units = stored(documents.select("doc_id", "source", n_words(F.col("text")).alias("size")).groupBy(*KEY)
                   .agg(F.count("*").alias("rows")), "sizes")
    targets = stored(source_targets(units, weights, most), "targets").withColumnRenamed("source", "of")
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    units = units.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").select(
        "*", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"))

    counts = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).withColumnRenamed("source", "of")
    dealt = units.join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "size"), F.col("blocks"))).drop("blocks")

    def decide(rule):
        def run(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
            frame["chance"] = rule(frame["chance"].to_numpy(), (frame["size"] * frame["rows"]).to_numpy(float))
            return frame
        return run

    flown = stored(dealt.groupBy("source", "block").applyInPandas(decide(flight), dealt.schema), "flight")
    open_ones = (F.col("chance") > 0) & (F.col("chance") < 1)
    last = flown.where(open_ones).groupBy("source").applyInPandas(decide(landed), dealt.schema)
    return flown.where(~open_ones).unionByName(last).select(
        *KEY, "rows", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("times"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns as they came."""
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.struct(
        F.col("doc_id"), F.col("source"), n_words(F.col("text")).alias("size")).alias("k"))
    taken = mix(documents).where("times > 0").select(F.struct(*KEY).alias("taken"), "times")
    return (rows.join(taken, F.xxhash64("k").eqNullSafe(F.xxhash64("taken")) & F.col("k").eqNullSafe(F.col("taken")))
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))
