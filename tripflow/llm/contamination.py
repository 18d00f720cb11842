"""Benchmark passages inside training documents, found by suffix arrays.

Each piece of the training text gets a suffix array over its words, ordered to
the depth of a window.  Every suffix of every test item is looked up in it by
binary search, which gives all places where the item's next words stand.
Neighbouring places of one item join into its longest verbatim matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import words as wd
from tripflow.llm.components import unused

WINDOW = 13

#: Test text that is searched for at once; more is taken in further passes.
TEST_BYTES = 1_000_000

#: A document is contaminated if at least one word in so many is hit.
WORDS_PER_HIT = 20

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest_match", T.LongType()),
    T.StructField("_hit", T.BinaryType()),
])


class Tests:
    """Windows of test items: all of ``size`` words, or a shorter item whole."""

    def __init__(self, ids: list[str], texts: pa.Array, size: int):
        words = wd.Words(texts, wd.ALPHANUMERIC, lower=True)
        left = np.repeat(words.first[1:], words.counts) - np.arange(len(words))
        whole = np.zeros(len(words), bool)
        whole[words.first[:-1][words.counts > 0]] = True
        at = np.flatnonzero((left >= size) | whole)
        codes = np.concatenate([words.hashes(), np.zeros(size, np.uint64)])
        width = np.minimum(left[at], size)
        window = np.where(np.arange(size) < width[:, None], codes[at[:, None] + np.arange(size)], np.uint64(0))
        # Equal windows are searched for once.
        self.windows, which = np.unique(window, axis=0, return_inverse=True)
        self.widths = (self.windows != 0).sum(axis=1)
        order = np.argsort(which.ravel(), kind="stable")
        self.ids, self.items, self.places = ids, words.rows[at][order], at[order]
        self.first = np.searchsorted(which.ravel()[order], np.arange(len(self.windows) + 1))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` or more codes that follow them."""
    order = np.argsort(codes)
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.cumsum(np.append(0, codes[order[1:]] != codes[order[:-1]]))
    known = 1
    while known < depth:
        key = rank * (len(codes) + 1)
        key[:-known] += rank[known:] + 1
        order = np.argsort(key)
        rank[order] = np.cumsum(np.append(0, key[order[1:]] != key[order[:-1]]))
        known *= 2
    return order


def _search(codes: np.ndarray, order: np.ndarray, tests: Tests, after: bool) -> np.ndarray:
    """Where each window stands, or ends, in the suffix array."""
    size = tests.windows.shape[1]
    codes = np.concatenate([codes, np.zeros(size, np.uint64)])
    used, span, each = np.arange(size) < tests.widths[:, None], np.arange(size), np.arange(len(tests.windows))
    low, high = np.zeros(len(each), np.int64), np.full(len(each), len(order))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        there = codes[order[middle][:, None] + span]
        unlike = (there != tests.windows) & used
        at = unlike.argmax(axis=1)
        below = np.where(unlike[each, at], there[each, at] < tests.windows[each, at], after) & (low < high)
        high = np.where(below, high, middle.clip(low, high))
        low = np.where(below, middle + 1, low)
    return low


def _matches(words: wd.Words, tests: Tests) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a window's number and a position at which it stands in a text."""
    if not len(words) or not len(tests.windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = words.hashes()
    order = suffix_array(codes, tests.windows.shape[1])
    low, high = (_search(codes, order, tests, after) for after in (False, True))
    many = high - low
    window = np.repeat(np.arange(len(many)), many)
    at = order[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
    ends = np.repeat(words.first[1:], words.counts)[at]
    inside = at + tests.widths[window] <= ends
    return window[inside], at[inside]


def _report(words: wd.Words, tests: Tests) -> tuple[np.ndarray, list[set[str]], np.ndarray]:
    """Hit words, and for each text the items found and the longest match."""
    window, at = _matches(words, tests)
    width = tests.widths[window]
    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + width, minlength=len(words) + 1)
    items, longest = [set() for _ in words.counts], np.zeros(len(words.counts), np.int64)
    # One row for each test suffix that starts with the window.
    many = tests.first[window + 1] - tests.first[window]
    suffix = np.repeat(tests.first[window] - np.cumsum(many) + many, many) + np.arange(many.sum())
    at, width = np.repeat(at, many), np.repeat(width, many)
    row = words.rows[at]
    for r, i in np.unique(np.stack([row, tests.items[suffix]], axis=1), axis=0):
        items[r].add(tests.ids[i])
    # Windows that follow each other in the item and in the text are one match.
    shift = at - tests.places[suffix]
    order = np.lexsort((at, shift, tests.items[suffix]))
    if len(order):
        along = np.diff(at[order]) != 1
        along |= (np.diff(shift[order]) != 0) | (np.diff(tests.items[suffix][order]) != 0) | (np.diff(row[order]) != 0)
        starts = np.flatnonzero(np.append(True, along))
        stops = np.append(starts[1:], len(order)) - 1
        np.maximum.at(longest, row[order[starts]], at[order[stops]] + width[order[stops]] - at[order[starts]])
    return np.cumsum(edges)[:-1] > 0, items, longest


def find_contamination(docs: DataFrame, tests: DataFrame, size: int = WINDOW) -> DataFrame:
    """Mark what each document shares with the test items.

    ``docs`` has ``text``, ``tests`` has ``item_id`` and ``text``.  Words are
    runs of letters and digits, A-Z in lower case.  A window is ``size`` words
    of an item, or the whole of a shorter one; a document's word is hit if any
    occurrence of a window covers it.

    Returns the columns of ``docs`` and ``n_words``, ``n_hit``, ``items`` (the
    sorted ids of items with a window in the document), ``longest_match`` (in
    words) and ``contaminated``, which replace columns of these names.  Null
    texts have no words; items without words match nothing; items that share an
    id count once, as do those without one, under the id ''.
    """
    docs = docs.drop(*_FOUND.names[:-1], "contaminated")
    hits_name = unused(docs, _FOUND.names[-1])
    new = T.StructType([*_FOUND.fields[:-1], T.StructField(hits_name, T.BinaryType())])
    own = len(docs.columns)
    tests = tests.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / TEST_BYTES))
    kind = T.StructType([*docs.schema.fields, *new.fields])
    found = docs.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in new))
    for k in range(passes):
        block = tests.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).toArrow()
        wanted = Tests(block["id"].to_pylist(), block["text"].combine_chunks(), size)

        def search(batches: Iterator[pa.RecordBatch], wanted: Tests = wanted) -> Iterator[pa.RecordBatch]:
            for batch in wd.pieces(batches):
                words = wd.Words(batch["text"], wd.ALPHANUMERIC, lower=True)
                hit, items, longest = _report(words, wanted)
                hits = [hit[a:b] for a, b in zip(words.first, words.first[1:])]
                if batch[hits_name].null_count < batch.num_rows:
                    hits = [h | np.frombuffer(x, bool) for h, x in zip(hits, batch[hits_name].to_pylist())]
                    items = [i | set(x) for i, x in zip(items, batch["items"].to_pylist())]
                    longest = np.maximum(longest, batch["longest_match"].to_numpy())
                found_here = [
                    pa.array(words.counts), pa.array([int(h.sum()) for h in hits], pa.int64()), pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                    pa.array(longest), pa.array([h.tobytes() for h in hits], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns[:own], *found_here], kind.names)

        found = found.mapInArrow(search, kind)
    return found.drop(hits_name).withColumn("contaminated", F.expr(f"n_hit > 0 and {WORDS_PER_HIT} * n_hit >= n_words"))


def contamination_report(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``find_contamination`` with a digest of the items found."""
    return find_contamination(docs.select("doc_id", "text"), tests).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "longest_match",
    )
