"""Text, vector and chat operators against brute force, exact round trips and known labels, on made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from millstat.llm import (chat_windows, line_dedup, lm_scores, ngram_join, packing, quality_rules, quality_votes,
                          source_mixing, token_codes, vector_dedup)
from millstat.llm.attention import NEW, AttentionModel
from millstat.llm.storage import new_path, stored
from millstat.llm.tokens import TextEncoder, encoded

WORDS = [f"w{i}" for i in range(400)]


def made_up_text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


# Made up for the tests: a text, its exact and near copies, odd rows, and a column named like a result.
BASE = made_up_text(1, 120)
ROWS = [(1, BASE, "en", "a", 5), (2, BASE, "en", "a", 5), (3, BASE + " one more", "en", "b", 5), (4, made_up_text(2, 90), "en", None, 5),
        (5, None, None, None, None), (6, "", "en", "a", 0), (7, "Two words", "en", "b", 1), (8, "two WORDS", "de", "b", 1),
        (8, "two WORDS", "de", "b", 1)]
SCHEMA = "doc_id long, text string, lang string, source string, kept long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_near_duplicate_groups(spark, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {1: (116, 1), 2: (116, 1), 3: (118, 1), 4: (86, 4), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (1, 7)}
    assert ngram_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    other = made_up_text(3, 80)
    rows = [(1, BASE), (1, BASE), (2, BASE + " more"), (3, other), (None, other), (None, other), (4, ""), (4, ""), (None, None)]
    got = ngram_join.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, BASE), (None, other), (4, ""), (4, ""), (None, None)], key=str)


def test_quality_counts_and_verdicts(docs):
    got = {r.row.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].kept) == (120, len(BASE.replace(" ", "")), True)
    assert got[5].base_failed and got[6].base_failed and not got[7].kept
    assert quality_rules.accepted_documents(docs).columns == docs.columns
    assert quality_rules.quality_verdicts(docs.limit(0)).count() == 0


def test_unusual_symbols_reject_and_chance_ones_do_not(spark):
    # Made-up texts: a few have a symbol after every third word, one has a single symbol, one a single repeated line.
    texts = {i: made_up_text(i, 60) for i in range(80)}
    noisy = {7, 27, 47}
    texts |= {i: " ".join(w + "#" * (k % 3 == 0) for k, w in enumerate(texts[i].split())) for i in noisy}
    texts |= {1: texts[1] + "#", 2: "\n".join([WORDS[0], texts[2], WORDS[0]])}
    rows = spark.createDataFrame([(i, t, "en", "ab"[i % 2]) for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    assert {r.row.doc_id for r in quality_rules.quality_verdicts(rows).where("not kept").collect()} == noisy


def test_repeated_windows_are_counted_once_per_word(spark):
    rows = spark.createDataFrame([("a b c d a b c x\nq\nq",)], "text string")
    got = quality_rules.text_counts(rows).first()
    assert (got.n_repeat_words, got.n_dup_lines, got.n_words) == (6, 1, 10)


def test_later_copies_of_long_line_runs_go(spark):
    run = "\n".join(f"line {i} " + made_up_text(i, 10) for i in range(5))
    rows = spark.createDataFrame([(1, f"own\n{run}"), (2, f"{run}\nlast"), (3, "own"), (4, None)], "doc_id long, text string")
    got = {r.row.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(rows).collect()}
    assert got == {1: (f"own\n{run}", 0), 2: ("last", 5), 3: ("own", 0), 4: (None, 0)}
    assert line_dedup.without_repeated_lines(rows.limit(0)).count() == 0


def test_every_repeated_run_goes_wherever_its_parts_came_first(spark):
    # Made-up lines of 3 to 25 words; the first three documents share a passage whose beginning came earlier.
    draw = random.Random(6)
    kinds = [made_up_text(i, 17 if i < 3 else draw.randint(3, 25)) for i in range(9)]
    texts = [kinds[:2], kinds[:3], kinds[:3]] + [[draw.choice(kinds) for _ in range(draw.randint(1, 12))] for _ in range(40)]
    first, gone = {}, set()
    for doc, lines in enumerate(texts):
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if len(" ".join(run).split()) >= 50 and first.setdefault(run, (doc, start)) != (doc, start):
                    gone |= {(doc, i) for i in range(start, stop)}
    rows = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    got = {r.row.doc_id: r.text for r in line_dedup.without_repeated_lines(rows).collect()}
    assert got[2] == "" and got == {d: "\n".join(x for i, x in enumerate(lines) if (d, i) not in gone) for d, lines in enumerate(texts)}


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + draw.normal(scale=0.15, size=16)).tolist()) for i in range(160)]
    rows += [(160, rows[0][1]), (161, None), (162, [0.0] * 16), (163, [float("nan")] * 16), (164, [1.0, None]), (165, [])]
    got = {r.vec_id: r.n_links for r in vector_dedup.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows[:161]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [got[i] for i in range(161)] == wanted.tolist() and not any(got[i] for i in range(161, 166))


def test_loosely_linked_vectors_form_whole_groups(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 8))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    wanted, least = None, np.arange(len(unit))
    while wanted is None or (wanted != least).any():
        wanted, least = least, np.where(linked, least, len(unit)).min(1)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.component_id, r.kept) for r in vector_dedup.vector_groups(rows).collect()}
    assert [got[i] for i in range(len(unit))] == [(c, c == i) for i, c in enumerate(wanted.tolist())]


def test_token_codes_give_random_access():
    draw = np.random.default_rng(5)
    for n in (0, 1, 512, 513, 3000):
        ids = draw.choice([0, 7, 1023, 1024, 65535, 65536, 2 ** 32 - 1], n).astype(np.uint32)
        places = draw.permutation(n)
        codes = token_codes.TokenCodes(token_codes.encode_ids(ids))
        assert (codes.at(places) == ids[places]).all() and (codes.all() == ids).all() and codes.size == n


def test_token_store_round_trip(spark, docs, vocabulary):
    from tokenizers import Tokenizer

    path, model = new_path(spark, "store"), Tokenizer.from_str(vocabulary)
    token_codes.write_token_store(docs, path, vocabulary, end_id=2)
    start = 0
    for row, (doc, text, *_) in zip(sorted(token_codes.read_token_store(spark, path).collect(), key=lambda r: r.start), ROWS):
        ids = model.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("plain", [True, False])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(vocabulary, name, plain):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        text = file.read()
    model, encoder = Tokenizer.from_str(text), TextEncoder(text, plain)
    model.encode_special_tokens = plain
    # Made up: marks around, inside and between words, contractions, digits, other scripts, and odd white space.
    for odd in ("Don't STOP, (now)!? it's_fine", "a1b22 c3.d", "  two  blanks \n\n\tend ", "Été naïve e\u0301 é\u0301 STRAßE, ÿØ× ÷à! 你好", "<s> </s> x<|end|>", "a  <|endoftext|> b<|endoftext|>",
                "'s 't'll", "word'", "a\u00a0b\u2003c", "", BASE):
        wanted = model.encode(odd, add_special_tokens=False).ids
        for _ in range(2):
            assert np.frombuffer(encoder.encode(odd), "<u4").tolist() == wanted


@pytest.mark.parametrize("plain", [True, False])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encode_together_as_each_does_alone(vocabulary, name, plain):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        text = file.read()
    model = Tokenizer.from_str(text)
    model.encode_special_tokens = plain
    # Made up: white space of all kinds in front of, behind and between words, and a special token.
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "the", "Été", "'s", ",", "12", "你好", "<|endoftext|>"]
    draw = random.Random(4)
    texts = [None, "", *("".join(draw.choice(parts) for _ in range(draw.randint(1, 9))) for _ in range(2000)), BASE]
    wanted = [model.encode(t or "", add_special_tokens=False).ids + [3] for t in texts]
    assert [ids.tolist() for ids in encoded(texts, text, 3, plain)] == wanted


def test_a_word_is_merged_once_whatever_marks_follow_it(vocabulary):
    encoder, merged = TextEncoder(vocabulary), []
    merge = encoder._merge
    encoder._merge = lambda word: merged.append(word) or merge(word)
    for text in ("a river, a river", "the river. A river!"):
        encoder.encode(text)
    assert len([word for word in merged if word.endswith("river")]) == 1


def test_words_met_once_are_not_held(vocabulary):
    encoder = TextEncoder(vocabulary)
    letters = "abcdefghijklmnopqrst"
    rare = [f"{a}{b}{c}" for a in letters for b in letters for c in letters]
    got = [ids.tolist() for ids in encoder.encode_all([" ".join(rare), "often and often and often"])]
    assert got == [encoder._model.encode(text, add_special_tokens=False).ids for text in (" ".join(rare), "often and often and often")]
    assert " often" in encoder and len(encoder) < 100


def test_closest_fill_is_the_best_subset():
    assert sum(k * n for k, n in packing.closest_fill({7: 1, 5: 2, 3: 1}, 12).items()) == 12
    assert packing.closest_fill({9: 3}, 10) == {9: 1}


def test_packed_pieces_cover_every_token_once(docs, vocabulary):
    rows = packing.packed_sequences(docs, vocabulary, end_id=2, capacity=64).toPandas()
    assert (rows["ids"].map(len) == 4 * rows["length"]).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    assert rows[rows.doc_id == 1]["length"].sum() == rows[rows.doc_id == 1]["doc_tokens"].iloc[0]


def test_mix_meets_targets(spark):
    rows = [(i, made_up_text(i, 5 + i % 40), "abc"[i % 3] if i % 7 else None) for i in range(600)]
    mix = source_mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    mix["taken"] = mix["size"] * mix["times"]
    for _, part in mix.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 45
    assert mix["times"].max() <= 3 and abs(mix.groupby("source", dropna=False)["target"].first().sum() - mix["size"].sum()) < 1


def test_quality_votes_tell_noise_from_prose(spark):
    texts = [(i, made_up_text(i, 60) if i % 2 else " | ".join(made_up_text(i, 40).split())) for i in range(80)] + [(80, None)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in quality_votes.quality_scores(frame, labels).collect()}
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(40, 80)) and got[80] == 0.5


# Two made-up kinds of text: in one, each of the ids 0 to 5 is followed by the next, in the other by the one before.
# Now and then comes an id that only this kind has.
def made_up_ids(seed: int, n: int = 60) -> np.ndarray:
    ids = np.arange(n) * (1 if seed % 2 else -1) % 6
    ids[np.random.default_rng(seed).random(n) < 0.1] = 6 + seed % 2
    return np.append(ids, 9).astype("<u4")


@pytest.fixture(scope="module")
def fitted_attention(spark):
    streams = [made_up_ids(seed) for seed in range(600)]
    texts = spark.createDataFrame([(bytearray(s.tobytes()),) for s in streams], "ids binary").repartition(3)
    model = AttentionModel(np.bincount(np.concatenate(streams), minlength=12).astype(float), end=9)
    before = model.scores(np.append(9, made_up_ids(1000)).astype(np.int32)).mean()
    lm_scores.learn_kinds(model, texts)
    lm_scores.fit(model, texts, 36_600)
    return model, before


def test_attention_tells_kinds_of_texts_apart(fitted_attention):
    model, before = fitted_attention
    for seed in (1000, 1001):
        stream = np.append(9, made_up_ids(seed)).astype(np.int32)
        own, common = stream >= 6, stream[1:] < 6
        known = (np.cumsum(own)[:-1] > 1) & ~own[:-1] & common
        # Pairs of ids alone leave both directions open, so they give the right one at most half.
        assert model.scores(stream)[known].mean() > np.log(0.75) > before + 1


def test_attention_scores_each_id_once_and_shares_add_up(fitted_attention):
    model, _ = fitted_attention
    stream = np.concatenate([[9], *[made_up_ids(seed, 7 * seed) for seed in range(1, 9)]]).astype(np.int32)
    found = model.scores(stream)
    assert len(found) == len(stream) - 1 and np.allclose(found, model.scores(stream, chunk=3), atol=1e-4)
    for n in (1, 5, 40, 100):
        every = [np.exp(model.scores(np.append(stream[:n], np.int32(i)))[-1]) for i in range(12)]
        assert sum(every) == pytest.approx(1, abs=1e-4)


def test_windows_laid_out_in_turns_are_all_windows():
    model = AttentionModel(np.ones(12), end=9)
    stream = np.append(9, np.random.default_rng(3).integers(0, 12, 333))
    turns = [model.windows(stream, begin=turn, every=2) for turn in range(2)]
    for every, even, odd in zip(model.windows(stream), *turns):
        assert len(every) == len(even) + len(odd)
        assert (every[::2] == even).all() and (every[1::2] == odd).all()


def test_overlapping_windows_share_their_memory():
    inputs = AttentionModel(np.ones(12), end=9).windows(np.append(9, np.arange(300) % 12))[0]
    assert np.shares_memory(inputs[0], inputs[1]) and (inputs[0, NEW:] == inputs[1, :-NEW]).all()


def test_attention_is_trained_on_every_window(spark):
    # Made up: each text has an id of its own, so weights stay as they were where a text is passed over.
    streams = [np.array([0, 1, 2, 20 + i, 3, 4, 5, 9], "<u4") for i in range(200)]
    texts = spark.createDataFrame([(bytearray(s.tobytes()),) for s in streams], "ids binary").repartition(3)
    model = AttentionModel(np.bincount(np.concatenate(streams), minlength=220).astype(float), end=9)
    lm_scores.learn_kinds(model, texts)
    before = model.weights["value"].copy()
    lm_scores.fit(model, texts, 1600)
    assert (model.weights["value"] != before).any(1)[model.rows[20:220]].all()


def test_word_scores_match_counting(spark, docs, vocabulary):
    got = {r.doc_id: r for r in lm_scores.text_scores(docs, "doc_id < 8", vocabulary, end_id=50256).collect()}
    learnt = [w for i, t, *_ in ROWS if i < 8 for w in [*re.findall(r"\S+", (t or "").lower()), None]]
    for doc, text, *_ in ROWS:
        words = [*re.findall(r"\S+", (text or "").lower()), None]
        wanted = sum(np.log10((learnt.count(w) + 0.1) / (len(learnt) + 0.1 * (len(set(learnt)) + 1))) for w in words)
        assert got[doc].n_tokens == len(words) and got[doc].base_score == pytest.approx(wanted) and got[doc].score < 0


def test_text_scores_of_no_rows_and_of_rows_without_id(spark, vocabulary):
    rows = [(None, "one two"), (2 ** 53 + 1, "one two"), (3, None)]
    got = lm_scores.text_scores(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "false", vocabulary, end_id=50256).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got} == {(None, 3, 0, 0), (2 ** 53 + 1, 3, 0, 0), (3, 1, 0, 0)}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm_scores.text_scores(none, "true", vocabulary, end_id=50256).isEmpty()


def test_chat_windows_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    rows = [(1, 0, "system", "be <s> kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "a\\<|end|> <\\\\s>"),
            (1, 3, "user", None), (1, 4, None, "x"), (1, 5, "assistant", "word " * 50), (2, None, "assistant", "")]
    windows = stored(chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 40, 15), "chat")
    got = {r.conv_id: r for r in chat_windows.read_windows(windows).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    assert got[1].loss_text == rows[2][3] + rows[5][3] and got[2].loss_text == ""
    assert windows.where("conv_id = 1").count() > 1
