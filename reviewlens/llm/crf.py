"""A linear-chain conditional random field over the words of many texts at once.

Each word is described by its byte trigrams (those at the ends hold the word's
boundary), its first and last three bytes, and itself as an entry of a lexicon.
All features are hashed into tables of fixed size. Labels follow each other by
learned transitions, and forward-backward gives each word's label probabilities
given its whole text.

The recursions run over all texts of a slice as one chain, in which the first
word of a text forgets what came before. The chain is cut into runs of words:
matrix products carry the state across runs, so every step handles all runs at
once and the result is exact for texts of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewlens.llm.arrowtext import BASE, Texts, Words, mixed

#: Rows of the feature table; trigrams, first bytes, last bytes and the lexicon have a quarter each.
BITS = 20


@dataclass
class Features:
    """Rows of the feature table: one for each byte of the words, and three for each word."""

    grams: np.ndarray
    firsts: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, texts: Texts, found: Words) -> Features:
        sizes = found.ends - found.starts
        first = np.cumsum(sizes) - sizes
        last = first + sizes - 1
        inside = np.zeros(len(texts.data) + 1, np.int8)
        inside[found.starts] = 1
        inside[found.ends] -= 1
        here = texts.data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)].astype(np.uint32)
        grams = here << np.uint32(8)
        grams[1:] |= here[:-1] << np.uint32(16)
        grams[:-1] |= here[1:]
        grams[first] &= np.uint32(0x00FFFF)
        grams[last] &= np.uint32(0xFFFF00)
        ends = np.stack([grams[first] * np.uint64(1 << 24) + grams[np.minimum(first + 1, last)],
                         grams[np.maximum(last - 1, first)] * np.uint64(1 << 24) + grams[last], found.hashes], 1)
        whole = (mixed(ends * np.uint64(BASE)) >> np.uint64(66 - BITS)).astype(np.int32) + (np.arange(1, 4, dtype=np.int32) << BITS - 2)
        return cls((grams * np.uint32(BASE >> 32 | 1) >> np.uint32(34 - BITS)).astype(np.int32), first, whole)


@dataclass
class Tagger:
    """Weights of the features, of label pairs, and of the labels of first words."""

    labels: list
    weights: np.ndarray
    transitions: np.ndarray
    begin: np.ndarray

    def parts(self) -> tuple:
        """The fields as plain values, which workers can load without this package."""
        return self.labels, self.weights, self.transitions, self.begin

    def scores(self, features: Features) -> np.ndarray:
        """What a word's own features say for each label."""
        if not len(features.firsts):
            return np.zeros((0, len(self.labels)))
        return np.stack([np.add.reduceat(w[features.grams], features.firsts) + w[features.whole].sum(1) for w in self.weights], 1)

    def marginals(self, scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Each word's label probabilities, given all words of its text. ``begins``: positions of first words."""
        return _forward_backward(scores, begins, self.transitions, self.begin)[0]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / x.sum(tuple(range(1, x.ndim)), keepdims=True)


def _forward_backward(scores: np.ndarray, begins: np.ndarray, transitions: np.ndarray, begin: np.ndarray,
                      pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities of all words and, if asked for, the expected numbers of label pairs."""
    n, labels = scores.shape
    if not n:
        return np.zeros((0, labels)), None
    steps = max(1, int(n ** 0.5))
    runs = -(-n // steps)
    emit = np.ones((runs * steps, labels))
    emit[:n] = np.exp(scores - scores.max(1, keepdims=True)) + 1e-12
    emit = np.ascontiguousarray(emit.reshape(runs, steps, labels).transpose(1, 0, 2))  # by step: its word of every run
    order = np.argsort(begins % steps, kind="stable")
    resets = np.split(begins[order] // steps, np.searchsorted(begins[order] % steps, np.arange(1, steps)))
    move, first = np.exp(transitions), np.exp(begin)

    def moved(state: np.ndarray, again: np.ndarray) -> np.ndarray:
        """``state`` (rows of each run) one word on; in runs ``again`` a text begins there."""
        new = (state.reshape(-1, labels) @ move).reshape(state.shape)
        if len(again):
            new[again] = state[again].sum(-1, keepdims=True) * first
        return new

    whole = np.broadcast_to(np.eye(labels), (runs, labels, labels))
    for k in range(steps):
        whole = moved(whole, resets[k]) * emit[k][:, None]
        if k % 8 == 7 or k == steps - 1:
            whole = _unit(whole)

    state, entry = np.ones(labels), np.empty((runs, labels))
    for r in range(runs):
        entry[r] = state
        state = state @ whole[r]
        state /= state.sum()
    ahead, leaving = np.ones(labels), np.empty((runs, labels))
    for r in range(runs - 1, -1, -1):
        leaving[r] = ahead
        ahead = whole[r] @ ahead
        ahead /= ahead.sum()

    forward, backward = np.empty_like(emit), np.empty_like(emit)
    for k in range(steps):
        forward[k] = entry = _unit(moved(entry, resets[k]) * emit[k])
    for k in range(steps - 1, -1, -1):
        backward[k] = leaving
        after = leaving * emit[k]
        leaving = after @ move.T
        if len(resets[k]):
            leaving[resets[k]] = (after[resets[k]] @ first)[:, None]
        leaving = _unit(leaving)

    plain = lambda x: x.transpose(1, 0, 2).reshape(-1, labels)[:n]
    given = plain(_unit((forward * backward).reshape(-1, labels)).reshape(emit.shape))
    if not pairs:
        return given, None
    inner = np.ones(n, bool)
    inner[begins] = False
    came, went = plain(forward)[:-1][inner[1:]], plain(backward * emit)[1:][inner[1:]]
    weight = 1 / ((came @ move) * went).sum(1, keepdims=True)
    return given, (came * weight).T @ went * move


def train(texts: Texts, found: Words, truth: np.ndarray, labels: list, rounds: int = 12, rate: float = 0.15,
          decay: float = 1e-6) -> Tagger:
    """A tagger fitted to words whose labels are known (``truth``: positions in ``labels``), by gradient steps."""
    n = len(labels)
    tagger = Tagger(labels, np.zeros((n, 1 << BITS), np.float32), np.zeros((n, n)), np.zeros(n))
    if not len(found) or n < 2:
        return tagger
    features, begins = Features.of(texts, found), np.unique(found.offsets[:-1][found.counts() > 0])
    sizes = found.ends - found.starts
    rows = np.unique(np.concatenate([features.grams, features.whole.ravel()]))
    grams, whole = np.searchsorted(rows, features.grams), np.searchsorted(rows, features.whole)
    known, known_pairs, known_first = np.eye(n)[truth], np.zeros((n, n)), np.bincount(truth[begins], minlength=n)
    inner = np.ones(len(truth), bool)
    inner[begins] = False
    np.add.at(known_pairs, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
    seen = [np.full(shape, (0.5 / len(truth)) ** 2) for shape in ((len(rows), n), (n, n), n)]
    for _ in range(rounds):
        given, pairs = _forward_backward(tagger.scores(features), begins, tagger.transitions, tagger.begin, pairs=True)
        miss = known - given
        change = np.stack([np.bincount(grams, np.repeat(miss[:, k], sizes), len(rows))
                           + sum(np.bincount(whole[:, j], miss[:, k], len(rows)) for j in range(whole.shape[1])) for k in range(n)], 1)
        slopes = [change / len(truth) - decay * tagger.weights[:, rows].T, (known_pairs - pairs) / len(truth), (known_first - given[begins].sum(0)) / len(truth)]
        steps = []
        for total, slope in zip(seen, slopes, strict=True):
            total += slope ** 2
            steps.append(rate * slope / np.sqrt(total))
        tagger.weights[:, rows] += steps[0].T.astype(np.float32)
        tagger.transitions += steps[1]
        tagger.begin += steps[2]
    return tagger
