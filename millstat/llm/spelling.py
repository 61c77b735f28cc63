"""Finds words of a corpus that are spelt almost alike, and groups rare spellings under their common form.

Two words are near if one inserted, deleted or replaced code point turns one into
the other. The pairs are those that a vocabulary acceptor accepts when it is
composed with a one-edit transducer and itself. A vocabulary too large for one
task is dealt by initial states: one edit leaves the beginning or the end of a word
alone, so every pair meets among the words that share their first or their last
half. Each such set has an initial state of its own in a task's minimised acceptor.
Sets that stay large are halved again where their words may still differ.

Defined results for odd input: a null text has no words; runs of letters of any
length are words; repeated rows count again; of equally frequent forms the first in
code-point order wins; an empty table gives an empty vocabulary. Other columns of
the input are ignored, whatever their names.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstat.llm.storage import stored

LETTERS = re.compile("[a-zÀ-ÿ]+")
HELD_WORDS = 300_000  # distinct words that a task counts before it hands them on
HELD_ROWS = 50_000  # words in one acceptor, whole sets only
LARGEST_SET = 2_000  # a set with more words is halved again
SET = ["size", "head", "tail", "first", "last"]


def lower_text(value: pa.BinaryScalar) -> str:
    """A stored text with A to Z in lower case and all other letters as they are."""
    return (value.as_py() or b"").lower().decode("utf-8", "replace")


def word_counts(documents: DataFrame) -> DataFrame:
    """How often every run of letters occurs in all texts: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for texts in batches:
            for text in texts.column(0):
                found.update(LETTERS.findall(lower_text(text)))
                if len(found) > HELD_WORDS:
                    yield batch()
                    found.clear()
        yield batch()

    counted = documents.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimised automaton for several sets of words; equal endings share their states across all sets."""

    def __init__(self) -> None:
        self.states: list[tuple[bool, dict[str, int]]] = []
        self._known: dict[tuple, int] = {}

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        number = self._known.setdefault((final, *arcs.items()), len(self.states))
        if number == len(self.states):
            self.states.append((final, arcs))
        return number

    def add(self, words: Iterable[str]) -> int:
        """Accept distinct words in ascending order; returns their initial state."""
        # States along the last word stay open, as the next word may still branch off there.
        path, last = [(False, {})], ""
        for word in itertools.chain(words, [None]):
            kept = 0
            if word is not None:
                kept = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            while len(path) > kept + 1:
                closed = self._state(*path.pop())
                path[-1][1][last[len(path) - 1]] = closed
            if word is None:
                return self._state(*path[0])
            path += [(False, {}) for _ in word[kept:]]
            path[-1] = (True, path[-1][1])
            last = word

    def shared(self, a: int, b: int, barred: str = "") -> Iterator[str]:
        """Every ending that both states accept, but for those that begin with ``barred``."""
        todo = [(a, b, "")]
        while todo:
            a, b, text = todo.pop()
            (a_final, a_arcs), (b_final, b_arcs) = self.states[a], self.states[b]
            if a_final and b_final:
                yield text
            todo += [(to, b_arcs[c], text + c) for c, to in a_arcs.items() if c in b_arcs and (text or c != barred)]

    def one_edit_pairs(self, initial: int) -> Iterator[tuple[str, str]]:
        """The pairs that acceptor, one-edit transducer and acceptor accept from an initial state, the longer word first.

        Until the edit both sides read the same letters and so are in the same
        state. The edit stands where the words first differ, so a pair comes once.
        """
        todo = [(initial, "")]
        while todo:
            state, text = todo.pop()
            arcs = self.states[state][1]
            for c, to in arcs.items():
                todo.append((to, text + c))
                yield from ((text + c + rest, text + rest) for rest in self.shared(to, state, c))
            for (c, to), (d, other) in itertools.combinations(arcs.items(), 2):
                yield from ((text + c + rest, text + d + rest) for rest in self.shared(to, other))


def _halved(sets: DataFrame) -> DataFrame:
    """Deal every word of the given sets to two: pairs that first differ in the second half of the free middle, and the others."""
    half = F.floor((F.col("size") - F.col("head") - F.col("tail")) / 2).cast("int")
    parts = F.inline(F.array(F.struct((F.col("head") + half).alias("head"), "tail"), F.struct("head", (F.col("size") - F.col("head") - half).alias("tail"))))
    dealt = sets.select("word", "n", "size", parts)
    return dealt.withColumns({"first": F.expr("left(word, head)"), "last": F.expr("right(word, tail)")})


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """All near words of every word, in both directions: word, near, near_n. ``vocabulary`` has distinct words with their counts n."""
    # A word meets those of its own length or one less, and as the shorter one those of one more.
    letters = F.char_length("word")
    sets = _halved(vocabulary.select("word", "n", F.explode(F.array(letters, letters + 1)).alias("size"), F.lit(0).alias("head"), F.lit(0).alias("tail")))
    while True:
        large = sets.groupBy(*SET).agg(F.count("*").alias("words")).where(f"words > {LARGEST_SET} and size - head - tail > 1")
        large = stored(large.drop("words"), "large-word-sets")
        if large.isEmpty():
            break
        sets = stored(sets.join(large, SET, "left_anti").unionByName(_halved(sets.join(large, SET, "left_semi"))), "word-sets")

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        held = []

        def pairs() -> pa.RecordBatch:
            acceptor, found = Acceptor(), []
            for (size, head, tail, first, last), members in held:
                counts, free = dict(members), size - head - tail
                for a, b in acceptor.one_edit_pairs(acceptor.add(sorted(w[head:len(w) - tail] for w in counts))):
                    # Pairs of two shorter words have a set of their own, and so has a longer word whose extra letter the ending repeats.
                    if len(a) == free and (len(b) == free or not (last and b == a[:-1] and a[-1] == last[0])):
                        a, b = first + a + last, first + b + last
                        found += [(a, b, counts[b]), (b, a, counts[a])]
            held.clear()
            columns = zip(*found) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

        size = 0
        for key, members in itertools.groupby(rows, key=lambda row: row[:5]):
            members = [row[5:] for row in members]
            if len(members) > 1:
                held.append((key, members))
                size += len(members)
            if size > HELD_ROWS:
                yield pairs()
                size = 0
        yield pairs()

    ordered = sets.select(*SET, "word", "n").repartition(*SET).sortWithinPartitions(*SET)
    return ordered.mapInArrow(compose, "word string, near string, near_n long")


def spelling_variants(documents: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent enough word with its common form: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word if it occurs at least ``ratio`` times
    as often, else null; ``root`` is where the forms lead to in the end.
    """
    vocabulary = stored(word_counts(documents).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
    best = near_pairs(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    common = F.col("near_n") >= ratio * F.col("n")
    words = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n")), "spellings")
    # Forms grow more frequent at every step, so they never lead back; each round doubles the steps taken.
    led = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = led.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(led.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        led = further.drop("next")
        if further.where("next is not null").isEmpty():
            break
    return words.join(led, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
