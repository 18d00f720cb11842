"""Text probability by logistic mixing of context predictors, bit by bit.

Each bit of a byte is predicted from the bits before it and the last one to
five bytes, or the bytes since the last blank.  A context predicts by the zeros
and ones that followed it in the training texts.  The predictions are mixed in
the logistic domain; which weights apply depends on the bit and on how many of
the contexts were seen.  A last table corrects a mixed prediction by what
followed such predictions before.

A prediction depends on a run of six bytes only, so everything is worked out
once for each different run.  Runs are dealt into buckets by the three bytes
before the last one: all longer contexts of a run then have their exact counts
in its bucket.  Counts of the shorter ones are few and held by every task.

Weights are those under which all training bytes, each taken as if it were new,
are most probable.  Buckets add up slopes and curvatures over their runs, and
Newton's method moves the weights by the sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from tripflow.llm import words as wd

#: Contexts: so many bytes before, and (0) the bytes since the last blank.
CONTEXTS = (1, 2, 3, 4, 5, 0)
REACH = 5

#: Text bytes handled at once; each takes many times its size here.
PIECE_BYTES = 1_500_000

#: Runs whose contexts are counted at once, if they don't share their last bytes.
_PIECE_RUNS = 100_000

_GATES = 8 * (len(CONTEXTS) + 1)
_STEPS = 24
_FIRST_WEIGHT = 0.3
_BYTE = np.uint64(255)
_SIZES = (1, len(CONTEXTS), len(CONTEXTS) ** 2, _STEPS, _STEPS)

#: Shape of what ``Mixer.sums`` returns.
SUMS = (_GATES, sum(_SIZES))


def text_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts, and an end (0) behind each, with the five bytes before.

    A run is one number with the latest byte on top.  Also returns where each
    text's runs begin.  Texts are taken as their words in lower case (A-Z),
    joined by single blanks; in front stand zeros.
    """
    parts = [b" ".join((t or b"").lower().split()) for t in texts.cast(pa.binary()).to_pylist()]
    padded = bytes(7) + bytes(REACH + 1).join(parts) + b"\0"
    runs = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)) >> np.uint64(8 * (7 - REACH))
    starts = np.append(0, np.cumsum([len(p) + 1 for p in parts]))
    wanted = np.ones(len(runs), bool)
    gaps = starts[1:-1] + REACH * np.arange(len(parts) - 1)
    wanted[(gaps[:, None] + np.arange(REACH)).ravel()] = False
    return runs[wanted], starts


def add_up(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs in order, with the sums of their counts."""
    runs, which = np.unique(runs, return_inverse=True)
    return runs, np.bincount(which, counts, len(runs)).astype(np.int64)


def _last(run: np.ndarray) -> np.ndarray:
    return run >> np.uint64(8 * REACH)


def _before(run: np.ndarray, k: int) -> np.ndarray:
    """The last k bytes before the run's last one, the latest on top."""
    return (run & np.uint64((1 << 8 * REACH) - 1)) >> np.uint64(8 * (REACH - k))


def _word(run: np.ndarray) -> np.ndarray:
    """The bytes since the last blank, the latest on top and zeros behind them."""
    open_, word = np.ones(len(run), bool), np.zeros(len(run), np.uint64)
    for k in range(1, REACH + 1):
        byte = _before(run, k) & _BYTE
        open_ &= byte > 32
        word |= np.where(open_, byte, np.uint64(0)) << np.uint64(8 * (REACH - k))
    return word


def _stem(run: np.ndarray) -> np.ndarray:
    """The three bytes before the last one, all blanks alike."""
    stem = np.zeros(len(run), np.uint64)
    for k in (1, 2, 3):
        byte = _before(run, k) & _BYTE
        stem = stem << np.uint64(8) | np.where(byte > 32, byte, np.uint64(0))
    return stem


def run_buckets(run: np.ndarray, buckets: int) -> np.ndarray:
    return (wd.mixed(_stem(run)) % np.uint64(buckets)).astype(np.int64)


def near_codes(run: np.ndarray) -> np.ndarray:
    """The last byte and the two before it, as one number."""
    return run >> np.uint64(8 * (REACH - 2))


def _bit(last: np.ndarray, bit: int) -> np.ndarray:
    return (last >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)


def _bit_counts(context: np.ndarray, last: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often a 0 and a 1 stood at each bit of the last byte, after its context and first bits."""
    key = context << np.uint64(8) | last
    order = np.argsort(key)
    key, n = key[order], n[order]
    found = np.zeros((8, 2, len(key)))
    for bit in range(8):
        node, one = key >> np.uint64(8 - bit), _bit(key, bit)
        group = np.cumsum(np.diff(node, prepend=node[:1]) != 0)
        for value in (0, 1):
            found[bit, value, order] = np.bincount(group, n * (one == value))[group]
    return found


class NearRuns:
    """Counts of the contexts of up to two bytes, from all runs of three."""

    def __init__(self, codes: np.ndarray, n: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.n = codes[order], n[order]

    def __getstate__(self) -> dict:
        return {"codes": self.codes, "n": self.n}

    @cached_property
    def counts(self) -> list[np.ndarray]:
        """By context: one byte, two bytes, and a word of under two bytes."""
        run = self.codes << np.uint64(8 * (REACH - 2))
        return [_bit_counts(c, _last(run), self.n) for c in (_before(run, 1), _before(run, 2), _word(run))]


def context_counts(run: np.ndarray, n: np.ndarray, near: NearRuns) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of a bucket's runs, and the zeros and ones of each context, bit and run."""
    stem = _stem(run)
    order = np.argsort(stem, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(stem[order], prepend=np.uint64(1 << 63))), len(run))
    at = 0
    while at < len(edges) - 1:
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + _PIECE_RUNS, "right")) - 1)
        here = order[edges[at] : edges[to]]
        some, last, word = run[here], _last(run[here]), _word(run[here])
        place = np.searchsorted(near.codes, near_codes(some))
        one, two, short = (c[:, :, place] for c in near.counts)
        is_short = (word >> np.uint64(8 * (REACH - 2)) & _BYTE) == 0
        far = [_bit_counts(c, last, n[here]) for c in (*(_before(some, k) for k in CONTEXTS[2:-1]), word)]
        yield here, np.stack([one, two, *far[:-1], np.where(is_short, short, far[-1])])
        at = to


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


class Mixer:
    """Weights and corrections that join the contexts' predictions."""

    def __init__(self):
        self.weights = np.full((_GATES, len(CONTEXTS)), _FIRST_WEIGHT)
        self.refined = np.tile(_squash(np.linspace(-12, 12, _STEPS)), (_GATES, 1))
        self._base, self._move, self._loss = self.weights, np.zeros_like(self.weights), np.full(_GATES, np.inf)

    def _mixed(self, counts: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The predictions, their gate, the mixed one and its place in the correction table."""
        x = np.log((counts[:, 1] + 0.1) / (counts[:, 0] + 0.1))
        gate = bit * (len(CONTEXTS) + 1) + (counts.sum(axis=1) > 0).sum(axis=0)
        mixed = sum(a * w[gate] for a, w in zip(x, self.weights.T))
        return x, gate, mixed, ((np.clip(mixed, -12, 12) + 12) * ((_STEPS - 1) / 24) + 0.5).astype(np.int64)

    def sums(self, run: np.ndarray, n: np.ndarray, near: NearRuns) -> np.ndarray:
        """What a bucket's training bytes say of the weights: a row for each gate.

        It has the loss, its slopes and curvatures, and the ones and all bits by
        step of the mixed prediction.
        """
        total = np.zeros(SUMS)
        for here, counts in context_counts(run, n, near):
            seen = n[here] > 0
            counts, last, times, each = counts[..., seen], _last(run[here][seen]), n[here][seen], np.arange(seen.sum())
            for bit in range(8):
                one = _bit(last, bit)
                others = counts[:, bit].copy()
                others[:, one, each] -= 1
                x, gate, mixed, step = self._mixed(others, bit)
                p = _squash(mixed)
                error, bend = times * (one - p), times * p * (1 - p)
                parts = [-times * np.log(np.where(one == 1, p, 1 - p)), *(error * a for a in x), *(bend * a * b for a in x for b in x)]
                for k, part in enumerate(parts):
                    total[:, k] += np.bincount(gate, part, _GATES)
                for k, part in enumerate((times * one, times)):
                    first = len(parts) + k * _STEPS
                    total[:, first : first + _STEPS] += np.bincount(gate * _STEPS + step, part, _GATES * _STEPS).reshape(_GATES, _STEPS)
        return total

    def improve(self, sums: np.ndarray) -> bool:
        """Move the weights by the sums taken under them; whether that is worth another round.

        Where the last move made things worse, half of it is tried.
        """
        loss, slope, bend, *_ = np.split(sums, np.cumsum(_SIZES)[:-1], axis=1)
        away = self.weights - _FIRST_WEIGHT
        loss = loss[:, 0] + (away**2).sum(axis=1) / 2
        move = np.linalg.solve(bend.reshape(_GATES, len(CONTEXTS), -1) + np.eye(len(CONTEXTS)), (slope - away)[..., None])[..., 0]
        worse = loss > self._loss
        gain = np.abs(self._loss - loss).sum()
        self._move = np.where(worse[:, None], self._move / 2, move)
        self._base = np.where(worse[:, None], self._base, self.weights)
        self._loss = np.where(worse, self._loss, loss)
        self.weights = self._base + self._move
        return bool(gain > 1e-5 * loss.sum())

    def correct(self, sums: np.ndarray) -> None:
        """Set the corrections from the sums taken under the final weights."""
        *_, ones, n = np.split(sums, np.cumsum(_SIZES)[:-1], axis=1)
        self.refined = (self.refined * 200 + ones) / (200 + n)

    def log10(self, run: np.ndarray, n: np.ndarray, near: NearRuns) -> np.ndarray:
        """Log10 probability of the last byte of each of a bucket's runs."""
        total = np.zeros(len(run))
        for here, counts in context_counts(run, n, near):
            last = _last(run[here])
            for bit in range(8):
                _, gate, mixed, step = self._mixed(counts[:, bit], bit)
                p = np.clip((_squash(mixed) + self.refined[gate, step]) / 2, 1e-6, 1 - 1e-6)
                total[here] += np.log10(np.where(_bit(last, bit) == 1, p, 1 - p))
        return total


def fit(sums: Callable[[Mixer], np.ndarray], rounds: int = 12) -> Mixer:
    """A mixer fitted to training bytes whose ``Mixer.sums`` the function adds up."""
    mixer = Mixer()
    for _ in range(rounds):
        if not mixer.improve(sums(mixer)):
            break
    mixer.correct(sums(mixer))
    return mixer
