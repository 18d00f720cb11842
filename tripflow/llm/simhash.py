"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints can only lie within ``distance`` bits of each other if the
numbers of ones in their two-bit segments, seen as a point of 32 coordinates,
lie within that Manhattan distance.  The coordinates form ``distance + 3``
groups; points that close agree in three groups at least.  So each fingerprint
enters one grid cell for every choice of three groups, and only those that share
a cell are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripflow.llm import words as wd
from tripflow.llm.components import join_common, local_roots, smallest_reachable, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

_SMALL_CELL = 32
_HALVES = np.uint64(0x5555555555555555)


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxh64_intdigest(joined, SEED)] if words else []
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *stops[:-size].tolist()]
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (stops[size - 1 :] - 1).tolist())]


def _majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the 64-bit hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint``, as a long, of each whole text.

    Shingles are ``size`` consecutive lower-case words (A-Z only), repeats
    included; a shorter text is one shingle, and one without words has
    fingerprint zero, as has a null text.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.pieces(batches):
            found = [_majority_bits(np.array(_shingle_hashes(t or b"", size), np.uint64)) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(prints, "doc_id long, fingerprint long")


def _cell_masks(distance: int) -> np.ndarray:
    """For each choice of three groups of two-bit segments, the bits they cover."""
    groups = np.array_split(np.arange(32), distance + 3)
    return np.array([sum(3 << (2 * int(i)) for g in three for i in g) for three in combinations(groups, 3)], np.uint64)


def _grid_cells(distance: int, buckets: int) -> Callable:
    masks = _cell_masks(distance)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            counts = prints - ((prints >> np.uint64(1)) & _HALVES)
            for k, mask in enumerate(masks):
                cell = wd.mixed((counts & mask) + wd.mixed(np.full(1, k + 1, np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((cell % np.uint64(buckets)).astype(np.int32)), pa.array(cell.view(np.int64)), batch["fingerprint"], batch["doc_id"]],
                    ["bucket", "cell", "fingerprint", "doc_id"],
                )

    return cells


def _sweep(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked in one large cell.

    Each fingerprint is compared only with those not reached before, so a dense
    group costs little more than one pass over it.
    """
    a, b, left = [], [], np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            found, left = left[near], left[~near]
            a.append(np.full(len(found), at))
            b.append(found)
            reached.extend(found)
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, int), np.zeros(0, int))


def _links_of_bucket(distance: int) -> Callable:
    def links(table: pa.Table) -> pa.Table:
        cell, prints, docs = (table[c].to_numpy() for c in ("cell", "fingerprint", "doc_id"))
        order = np.argsort(cell, kind="stable")
        cell, prints, (docs, node) = cell[order], prints[order].view(np.uint64), np.unique(docs[order], return_inverse=True)
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        sizes = np.diff(np.append(starts, len(cell)))
        a, b = [np.zeros(0, int)], [np.zeros(0, int)]
        for step in range(1, min(_SMALL_CELL, sizes.max())):
            fits = (sizes > step) & (sizes <= _SMALL_CELL)
            many = sizes[fits] - step
            first = np.repeat(starts[fits] - np.cumsum(many) + many, many) + np.arange(many.sum())
            near = np.bitwise_count(prints[first] ^ prints[first + step]) <= distance
            a.append(first[near])
            b.append(first[near] + step)
        for start, size in zip(starts[sizes > _SMALL_CELL], sizes[sizes > _SMALL_CELL]):
            x, y = _sweep(prints[start : start + size], distance)
            a.append(x + start)
            b.append(y + start)
        root = local_roots(len(docs), node[np.concatenate(a)], node[np.concatenate(b)])
        tied = np.flatnonzero(root != np.arange(len(docs)))
        return pa.table({"a": docs[tied], "b": docs[root[tied]]})

    return links


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_BITS, buckets: int | None = None) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` reachable over such links, for every row of ``docs``.  Equal
    fingerprints meet once, by their smallest ``doc_id``.  Rows without a
    ``doc_id`` are fingerprinted but belong to no group (null).
    """
    buckets = buckets or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = stored(fingerprints(docs, size), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).filter("doc_id is not null")
    links = (
        distinct.mapInArrow(_grid_cells(distance, buckets), "bucket int, cell long, fingerprint long, doc_id long")
        .groupBy("bucket").applyInArrow(_links_of_bucket(distance), "a long, b long")
    )
    roots = smallest_reachable(links)
    groups = distinct.join(roots, distinct["doc_id"] == roots["node"], "left").select(
        "fingerprint", "n", F.coalesce("root", "doc_id").alias("component_id")
    )
    return join_common(prints, groups, "fingerprint").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates of one with a smaller ``doc_id``.

    Repeated rows of a kept ``doc_id`` and rows without one all stay.
    """
    gone = near_duplicates(docs, size, distance).filter("component_id < doc_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"].cast("long") == gone["_gone"], "left_anti")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with the fingerprint as 16 hexadecimal digits."""
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
