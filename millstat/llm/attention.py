"""A small causal self-attention model over token ids, trained and run in numpy.

Texts of one kind, such as a language, continue an id alike. So the model holds, for
each of several kinds of text, how often every common id follows every other one.
Self-attention decides how much each kind counts at a position: it looks at the ids
up to there, within the text and the window, and what it finds weighs the kinds.
Less common ids share one row and are told apart by their share in the corpus.
"""

from __future__ import annotations

import copy

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

KINDS, ROWS, WIDTH, NEW, BEFORE = 8, 1024, 4, 16, 24


def _overlapping(line: np.ndarray) -> np.ndarray:
    """Windows along the last axis of an array, as views of it."""
    return sliding_window_view(line, BEFORE + NEW, axis=-1)[..., ::NEW, :]


class AttentionModel:
    """Scores streams of ids in which ``end`` opens and closes every text."""

    def __init__(self, counts: np.ndarray, end: int):
        self.end = end
        share = (counts + 0.1) / (counts + 0.1).sum()
        order = np.argsort(-share, kind="stable")
        self.rows = np.full(len(counts), ROWS - 1, np.int32)
        self.rows[order[:ROWS - 1]] = np.arange(min(ROWS - 1, len(counts)))
        self.row_share = np.maximum(np.bincount(self.rows, share, ROWS), 1e-12)
        self.inside = np.log(share / self.row_share[self.rows])
        self.kinds = np.zeros((ROWS, KINDS), np.float32)
        self.follow = np.repeat(self.row_share.astype(np.float32), KINDS).reshape(1, ROWS, KINDS).repeat(ROWS, 0).reshape(-1, KINDS)
        distance = np.arange(BEFORE, BEFORE + NEW)[:, None] - np.arange(BEFORE + NEW)
        self._causal, self._distance = distance >= 0, np.maximum(distance, 0)
        self._places = np.arange(BEFORE + NEW, dtype=np.uint8)
        self._start(np.zeros(KINDS))

    def _start(self, bias: np.ndarray) -> None:
        """Begin with even attention, whose findings add up as independent evidence for each kind."""
        draw = np.random.default_rng(7)
        self.weights = {name: w.astype(np.float32) for name, w in {
            "query": draw.normal(0, 0.1, (ROWS, WIDTH)), "key": draw.normal(0, 0.1, (ROWS, WIDTH)), "value": self.kinds,
            "near": np.zeros(BEFORE + NEW), "gain": np.arange(BEFORE + NEW + 1) * 0.7, "bias": bias}.items()}
        self._restart()

    # What the corpus gives: kinds of texts, and what follows what in each.

    def kind_of(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The likeliest kind of each text in a run of whole texts."""
        return np.add.reduceat(self.kinds.take(self.rows.take(ids), 0), starts).argmax(1)

    def set_kinds(self, counts: np.ndarray) -> None:
        """Take over how often each row occurs in each kind of text (ROWS x KINDS)."""
        share = (counts + 10 * self.row_share[:, None]) / (counts.sum(0) + 10)
        self.kinds = np.log(share / self.row_share[:, None]).astype(np.float32)

    def set_follow(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        """Take over how often pairs occur, given as (row before * ROWS + row) * KINDS + kind."""
        for kind in range(KINDS):
            mine = pairs % KINDS == kind
            before, after = np.divmod(pairs[mine] // KINDS, ROWS)
            share = np.exp(self.kinds[:, kind]) * self.row_share
            # As many unseen continuations are expected as different ones were seen.
            unseen = np.bincount(before, minlength=ROWS) + 1.0
            total = np.bincount(before, counts[mine], ROWS) + unseen
            table = (unseen / total)[:, None] * (share / share.sum())
            table[before, after] += counts[mine] / total[before]
            self.follow[:, kind] = table.reshape(-1)
        size = np.bincount(pairs % KINDS, counts, KINDS) + 1
        self._start(np.log(size / size.sum()))

    # What attention finds.

    def windows(self, stream: np.ndarray, begin: int = 0, every: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Overlapping windows of a stream: rows, and for the new positions the first place seen and the next row (-1: none).

        Only one in ``every`` windows is laid out, from window ``begin`` on.
        """
        size = len(stream) - 1
        n = -(-size // NEW)
        padded = np.full(BEFORE + n * NEW, self.end, np.int32)
        padded[BEFORE:BEFORE + size] = stream[:-1]
        opened = np.maximum.accumulate(np.where(padded == self.end, np.arange(len(padded), dtype=np.int32), np.int32(0)))
        after = np.full(n * NEW, -1, np.int32)
        after[:size] = self.rows.take(stream[1:])
        starts = np.arange(begin, n, every, dtype=np.int32)[:, None] * np.int32(NEW)
        first = np.maximum(opened[BEFORE:].reshape(n, NEW)[begin::every] - starts, 0).astype(np.uint8)
        return _overlapping(self.rows.take(padded))[begin::every], first, after.reshape(n, NEW)[begin::every]

    def _forward(self, query: np.ndarray, key: np.ndarray, value: np.ndarray, first: np.ndarray, follow: np.ndarray) -> tuple:
        """What attention finds and how it weighs the kinds; ``look`` is yet to be divided by ``total``, its sum at each position.

        Keys and values have one row for each of their columns, and arrays by kind have
        the kinds first, so that sums and steps over them run along the positions.
        """
        w = self.weights
        look = query @ key
        look += np.where(self._causal, w["near"][self._distance], np.float32(-np.inf))
        if np.abs(w["query"]).max(0) @ np.abs(w["key"]).max(0) + w["near"].max() > 30:
            np.minimum(look, np.float32(30), out=look)
        np.exp(look, out=look)
        # Few windows hold the beginning of a text.
        opening = np.flatnonzero(first.any(1))
        look[opening] *= self._places >= first[opening][:, :, None]
        seen = self._places[BEFORE:] + 1 - first
        found = np.empty((KINDS + 1, *first.shape), np.float32)
        np.matmul(value, look.transpose(0, 2, 1), out=found.transpose(1, 0, 2))
        found, total = found[:KINDS], found[KINDS]
        found /= total
        gain = w["gain"].take(seen)
        gate = found * gain
        gate += w["bias"][:, None, None]
        np.exp(np.clip(gate, -40, 40, out=gate), out=gate)
        return look, total, seen, gain, found, gate, gate * self.follow.take(follow, 0).transpose(2, 0, 1)

    def _values(self) -> np.ndarray:
        """The values with a last column of ones, which adds up the attention itself."""
        return np.append(self.weights["value"], np.ones((ROWS, 1), np.float32), 1)

    def scores(self, stream: np.ndarray, chunk: int = 512) -> np.ndarray:
        """The natural log probability of every id of the stream but the first, each from one window."""
        inputs, first, after = self.windows(stream)
        new = inputs[:, BEFORE:]
        # Windows share the keys and values of the ids they overlap in.
        line = np.append(inputs[0, :BEFORE], new)
        key, value = (_overlapping(np.ascontiguousarray(table.take(line, 0).T)).transpose(1, 0, 2) for table in (self.weights["key"], self._values()))
        query, follow, found = self.weights["query"].take(new, 0), new * ROWS + np.maximum(after, 0), np.empty(new.shape)
        for start in range(0, len(found), chunk):
            part = slice(start, start + chunk)
            gate, share = self._forward(query[part], key[part], value[part], first[part], follow[part])[-2:]
            found[part] = share.sum(0) / gate.sum(0)
        return np.log(found.reshape(-1)[:len(stream) - 1]) + self.inside.take(stream[1:])

    def train(self, stream: np.ndarray, begin: int = 0, every: int = 1, batch: int = 512, rate: float = 0.01) -> None:
        """Fit the attention weights by Adam to one in ``every`` windows of the stream, from window ``begin`` on."""
        inputs, opened, after = self.windows(stream, begin, every)
        order, w = np.random.default_rng(11).permutation(len(inputs)), self.weights
        first, second = self._moments
        for start in range(0, len(order), batch):
            self._steps += 1
            pick = order[start:start + batch]
            x, y = inputs[pick], after[pick]
            query = w["query"].take(x[:, BEFORE:], 0)
            key, value = (np.ascontiguousarray(table.take(x, 0).transpose(0, 2, 1)) for table in (w["key"], self._values()))
            look, total, seen, gain, found, gate, share = self._forward(query, key, value, opened[pick], x[:, BEFORE:] * ROWS + np.maximum(y, 0))
            self.seen += np.bincount(x.reshape(-1), minlength=ROWS)
            error = gate / gate.sum(0) - share / share.sum(0)
            # Errors next to nothing would only slow down the processor.
            error *= (np.abs(error) > 1e-12) & (y >= 0)
            error /= np.float32(y.size)
            to_found = np.empty((KINDS + 1, *y.shape), np.float32)
            np.multiply(error, gain, out=to_found[:KINDS])
            # The last row of the values takes off what the division by the total gives back.
            np.negative((to_found[:KINDS] * found).sum(0), out=to_found[KINDS])
            to_found /= total
            to_look = np.ascontiguousarray(to_found.transpose(1, 2, 0)) @ value
            to_look *= look
            slopes = {"bias": error.sum((1, 2)), "gain": np.bincount(seen.reshape(-1), (error * found).sum(0).reshape(-1), BEFORE + NEW + 1),
                      "near": np.bincount(self._distance.reshape(-1), np.ones(len(x), np.float32) @ to_look.reshape(len(x), -1), BEFORE + NEW)}
            for name, ids, left, right in (("query", x[:, BEFORE:], key, to_look.transpose(0, 2, 1)), ("key", x, query.transpose(0, 2, 1), to_look),
                                           ("value", x, to_found[:KINDS].transpose(1, 0, 2), look)):
                slope = np.empty((left.shape[1], *ids.shape), np.float32)
                np.matmul(left, right, out=slope.transpose(1, 0, 2))
                ids = ids.reshape(-1).astype(np.intp)
                slopes[name] = np.stack([np.bincount(ids, column.reshape(-1), ROWS) for column in slope], 1)
            for name, slope in slopes.items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                w[name] -= (rate * (first[name] / (1 - 0.9 ** self._steps))
                            / (np.sqrt(second[name] / (1 - 0.99 ** self._steps)) + 1e-6)).astype(np.float32)

    def learner(self) -> AttentionModel:
        """A copy to train on a part of the texts."""
        other = copy.copy(self)
        other.weights = {k: v.copy() for k, v in self.weights.items()}
        other._restart()
        return other

    def _restart(self) -> None:
        self.seen, self._steps = np.zeros(ROWS, np.int64), 0
        self._moments = [{k: np.zeros(v.shape) for k, v in self.weights.items()} for _ in range(2)]

    def _uses(self, name: str, seen: np.ndarray) -> np.ndarray:
        """How often each weight was used: vectors as often as their ids came up, the others always."""
        return seen[:, None] if self.weights[name].ndim == 2 else seen.sum()

    def weighted(self) -> np.ndarray:
        """All weights times their uses, then the uses: the sums of these of several learners give their mean."""
        return np.concatenate([*[(w * self._uses(k, self.seen)).reshape(-1) for k, w in self.weights.items()], self.seen]).astype(np.float64)

    def adopt(self, total: np.ndarray) -> None:
        """Take the mean of several learners; weights that none of them used stay."""
        seen, at = total[-ROWS:], 0
        for name, w in self.weights.items():
            uses = np.broadcast_to(self._uses(name, seen), w.shape)
            mean = total[at:at + w.size].reshape(w.shape) / np.maximum(uses, 1)
            self.weights[name] = np.where(uses > 0, mean, w).astype(np.float32)
            at += w.size
