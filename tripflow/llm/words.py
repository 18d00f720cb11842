"""Words of whole texts as numpy arrays, cut straight from Arrow's buffers.

Every separator used here is an ASCII character, so words can be found on the
UTF-8 bytes without decoding: bytes of longer characters never equal one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once: bounds the working arrays of a task.
PIECE_BYTES = 4_000_000

_HASHED_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)

#: Tables that say for each byte whether it belongs to a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most so many bytes of text, or one row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in a row, and each text's offsets; a null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b)]), dtype=np.uint64) for b in (_BASE, _BASE_INVERSE))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(1 << max(10, int(n).bit_length()))
    return up[:n], down[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def rolling(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the stretches [start, stop) of a sequence of 64-bit codes.

    A stretch's polynomial is a difference of prefix sums, scaled back by the
    power at its start, so each hash costs the same whatever its length.
    """
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * down[starts])


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in the narrowest width that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64)


def pack_hashes(h: np.ndarray) -> bytes:
    return h.astype("<u8").tobytes()


def unpack_hashes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u8")


class Words:
    """Words of a column of texts.

    ``starts`` and ``stops`` are byte offsets into ``data``; the words of text
    i are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, belongs: np.ndarray, lower: bool):
        data, self.offsets = text_bytes(texts)
        self.data = _LOWER[data] if lower else data
        inside = belongs[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.starts, self.stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A hash of each word, worked out stretch by stretch to hold few codes at once."""
        found, at = np.empty(len(self), np.uint64), 0
        while at < len(self):
            begin = self.starts[at]
            to = int(np.searchsorted(self.starts, begin + _HASHED_BYTES))
            data = self.data[begin : self.stops[to - 1]]
            found[at:to] = rolling(_BYTE_CODES[data], self.starts[at:to] - begin, self.stops[at:to] - begin)
            at = to
        return found


def window_starts(words: Words, size: int) -> np.ndarray:
    """Positions at which a window of so many words of one text begins."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words))
    return np.flatnonzero(left >= size)


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes equal to those of the same words in texts."""
    found = Words(pa.array(words, pa.string()), np.ones(256, bool), lower=False)
    return found.hashes()


def count_words(wanted: np.ndarray, belongs: np.ndarray) -> Callable:
    """For ``mapInArrow``: how often each of the sorted hashes occurs, by its number.

    The number -1 has the count of all words.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in pieces(batches):
            codes = Words(batch["text"], belongs, lower=True).hashes()
            total[0] += len(codes)
            if len(wanted):
                at = np.searchsorted(wanted, codes).clip(max=len(wanted) - 1)
                total[1:] += np.bincount(at[wanted[at] == codes], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(wanted))), pa.array(total)], ["word", "n"])

    return counts
