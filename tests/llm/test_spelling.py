"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from millstat.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) < len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) < 2 and (a[start + 1:] == b[start:] if len(a) > len(b) else a[start + 1:] == b[start + 1:])


def made_up_words(seed: int, n: int, letters: str, longest: int) -> list[str]:
    draw = random.Random(seed)
    return sorted({"".join(draw.choice(letters) for _ in range(draw.randint(1, longest))) for _ in range(n)})


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("abé", 6), ("abcdefgh", 4)])
def test_an_acceptor_finds_all_pairs_once(letters, longest):
    acceptor, sets = spelling.Acceptor(), [made_up_words(seed, 120, letters, longest) for seed in range(3)]
    initial = [acceptor.add(words) for words in sets]
    for words, state in zip(sets, initial):
        assert sorted(acceptor.shared(state, state)) == words
        wanted = sorted(tuple(sorted(p)) for p in itertools.combinations(words, 2) if one_edit(*p))
        assert sorted(tuple(sorted(p)) for p in acceptor.one_edit_pairs(state)) == wanted


@pytest.mark.parametrize("largest", [1, 10, 2000])
def test_near_pairs_match_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling, "LARGEST_SET", largest)
    monkeypatch.setattr(spelling, "HELD_ROWS", 100)
    words = made_up_words(7, 400, "ab", 10) + made_up_words(8, 100, "xyz", 5) + ["q" * 3000, "q" * 3001]
    found = spelling.near_pairs(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b, j) for a in words for j, b in enumerate(words) if one_edit(a, b))


def test_forms_lead_to_the_most_frequent_spelling(spark):
    # Made-up spellings: each is at least five times as frequent as the one that leads to it.
    counts = {"receive": 130, "recieve": 7, "receve": 25, "recve": 90, "receves": 5, "letters": 6, "lettersx": 6, "Étalons": 30, "talons": 5, "single": 4}
    texts = [" ".join([word.upper() if i % 2 and word.isascii() else word] * n) for i, (word, n) in enumerate(counts.items())] + [None, "", "1-2"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows).collect()}
    assert got == {
        "receive": (None, "receive", 130, 1, None), "receve": ("receive", "receive", 25, 3, 130), "receves": ("receve", "receive", 5, 1, 25),
        "recieve": (None, "recieve", 7, 1, None), "letters": (None, "letters", 6, 1, None), "lettersx": (None, "lettersx", 6, 1, None),
        "Étalons": (None, "Étalons", 30, 1, None), "talons": ("Étalons", "Étalons", 5, 1, 30)}
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_all_runs_of_letters_are_counted(spark):
    texts = ["Don't STOP: naïve, ÉTÉ x×y őz", "stop stop", None]
    got = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
