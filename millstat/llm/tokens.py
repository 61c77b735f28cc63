"""Token ids of whole texts from a given vocabulary file, with words that return encoded once per worker."""

from __future__ import annotations

import functools
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as the tokenizers' patterns see it. A text is cut only where they cut it too: before a word with the
# single space that belongs to it, and before other white space.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WITH_SPACES = re.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]")
_WORDS_ONLY = re.compile(rf"[^{_WHITE}]+")
# Letters of one kind are never cut by a tokenizer's pattern, nor joined with the marks that follow them. An apostrophe
# may belong to what stands behind it, so words with one are left to the tokenizer as a whole.
_LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_PLAIN_LETTERS, _MARKS = frozenset(_LETTERS), string.punctuation.replace("'", "")
# Pieces held by a worker; at this size the memory is let go and filled anew. It changes no result.
_HELD = 300_000
# Characters of the texts that are encoded together, unless the caller names another number.
_TOGETHER = 4_000_000


def distinct_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts cut at every space: the distinct words, which of them stands at each place, and the places where texts start and end."""
    lists = pc.split_pattern(pa.array(texts, pa.string()), " ")
    words = lists.values.dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), lists.offsets.to_numpy()


class TextEncoder(dict):
    """Encodes texts as little-endian unsigned 32-bit ids; as a dict, it holds the ids of the pieces met so far."""

    def __init__(self, vocabulary: str, plain: bool = True):
        """``vocabulary`` is the text of a ``tokenizers`` JSON file.

        With ``plain``, a text that spells a special token is ordinary text;
        otherwise the token's own id stands for it, as the library has it by default.
        """
        from tokenizers import Tokenizer

        super().__init__()
        self._model = model = Tokenizer.from_str(vocabulary)
        model.encode_special_tokens = plain
        self._marks = [] if plain else [token.content for token in model.get_added_tokens_decoder().values()]
        # A vocabulary that keeps white space gives a blank text ids.
        self._pieces = _WITH_SPACES if model.encode("\n\n", add_special_tokens=False).ids else _WORDS_ONLY
        # Plain words can go straight to the merges if all that happens to them before is done letter by letter.
        def prepared(text: str) -> list[str]:
            text = model.normalizer.normalize_str(text) if model.normalizer else text
            return [piece for piece, _ in model.pre_tokenizer.pre_tokenize_str(text)] if model.pre_tokenizer else [text]

        self._letters = {ord(c): "".join(prepared(c)) for c in _LETTERS}
        whole, spaced = _LETTERS.translate(self._letters), prepared(" " + _LETTERS)
        added = any(token.content.strip().isalpha() for token in model.get_added_tokens_decoder().values())
        self._direct = prepared(_LETTERS) == [whole] and len(spaced) == 1 and spaced[0].endswith(whole) and not added
        self._blank = spaced[0][:-len(whole)] if self._direct else ""
        self._merge = model.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if len(self) > _HELD:
            self.clear()
        found = self[piece] = self._ids(piece)
        return found

    def _ids(self, piece: str) -> bytes:
        """The ids of a piece that is not held."""
        word = piece.rstrip(_MARKS) if self._direct else ""
        letters = word[1:] if word[:1] == " " else word
        if not letters or not _PLAIN_LETTERS.issuperset(letters):
            return array("I", self._model.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(word) < len(piece):
            return self[word] + self[piece[len(word):]]
        blank = self._blank if len(letters) < len(word) else ""
        return array("I", [t.id for t in self._merge(blank + letters.translate(self._letters))]).tobytes()

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(mark in text for mark in self._marks):
            return array("I", self._model.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, self._pieces.findall(text)))

    def encode_all(self, texts: list[str], words: tuple[list[str], np.ndarray, np.ndarray] | None = None) -> Iterator[np.ndarray]:
        """The ids of each text, with every distinct word of all of them looked up once.

        ``words`` are their ``distinct_words``, if the caller has them already.

        Texts are cut before each space. White space in front of a space may belong
        to it, so texts with such a place are encoded one by one.
        """
        distinct, which, edges = words or distinct_words(texts)
        which = which.copy()
        alone = np.logical_or.reduceat(np.array([not w or w[-1].isspace() for w in distinct])[which], edges[:-1])
        # No space stands before the first word of a text.
        which[edges[:-1]] = len(distinct) + np.arange(len(texts))
        space = " " if self._pieces is _WITH_SPACES else ""
        pieces = [space + w for w in distinct] + [text.split(" ", 1)[0] for text in texts]
        found = list(map(self.get, pieces))
        # Words met once are not worth holding.
        often = np.bincount(which, minlength=len(pieces)) > 1
        for i in [i for i, ids in enumerate(found) if ids is None]:
            piece = pieces[i]
            found[i] = self.encode(piece) if "\n" in piece else self[piece] if often[i] else self._ids(piece)
        found = pa.array(found, pa.large_binary())
        del distinct, pieces, words
        _, ends, ids = found.take(pa.array(which)).buffers()
        ends, ids = np.frombuffer(ends, np.int64) // 4, np.frombuffer(ids or b"", "<u4")
        for text, one_by_one, start, stop in zip(texts, alone, ends[edges[:-1]], ends[edges[1:]]):
            if one_by_one or any(mark in text for mark in self._marks):
                yield np.frombuffer(self.encode(text), "<u4")
            else:
                yield ids[start:stop]


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str, plain: bool = True) -> TextEncoder:
    """The worker's encoder for a vocabulary; it lives as long as the worker."""
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(vocabulary, plain)


def spans(texts: Iterable[str | None], together: int = _TOGETHER) -> Iterator[list[str]]:
    """Texts in runs of some ``together`` characters, null ones as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= together:
            yield held
            held, size = [], 0
    if held:
        yield held


def encoded(texts: Iterable[str | None], vocabulary: str, end_id: int, plain: bool = True) -> Iterator[np.ndarray]:
    """The ids of each text followed by ``end_id``; a null text counts as empty."""
    model, end = encoder(vocabulary, plain), np.array([end_id], "<u4")
    for span in spans(texts):
        for ids in model.encode_all(span):
            yield np.append(ids, end)
