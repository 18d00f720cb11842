"""Removal of word passages that already occur earlier in a corpus.

Every window of ``size`` consecutive words gets a Rabin-Karp hash.  The hashes
of all documents meet in buckets, where each window learns whether the same
words start earlier; a document's repeated windows then merge into the longest
possible stretches, which are cut out.

A window's bucket comes from a second, independent hash, so the bits that tell
windows apart grow with the number of buckets: 64 plus the bucket's.  With 400
buckets, a wrong match is expected once in several hundred runs over 5 billion
windows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import words as wd
from tripflow.llm.components import unused

WINDOW = 20

_WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def _starts_later(h: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have the hash of a window that starts earlier."""
    if not len(h):
        return np.zeros(0, bool)
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((start[order], doc[order], h[order]))]
    new = np.append(True, h[order[1:]] != h[order[:-1]])[: len(order)]
    lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    late = np.zeros(len(h), bool)
    late[order] = (doc[order] != doc[lead]) | (start[order] != start[lead])
    return late


def _window_blocks(size: int, buckets: int) -> Callable:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.pieces(batches):
            batch = batch.take(pc.sort_indices(batch["doc_id"]))
            words = wd.Words(batch["text"], wd.NOT_SPACE, lower=False)
            at = wd.window_starts(words, size)
            if not len(at):
                continue
            codes, row = words.hashes(), words.rows[at]
            h = wd.rolling(codes, at, at + size)
            bucket = (wd.rolling(wd.mixed(codes), at, at + size) % np.uint64(buckets)).astype(np.int64)
            doc, start = batch["doc_id"].to_numpy()[row], at - words.first[row]
            # Of equal windows met here only the first goes to the bucket, so a
            # very common passage weighs no more there than any other.
            late = _starts_later(h, doc, start)
            bucket[late] = doc[late] % buckets
            group = bucket * 2 + late
            order = np.argsort(group, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([bucket[p[0]] for p in parts], pa.int32()),
                "n": pa.array([len(p) for p in parts], pa.int32()),
                "base": pa.array([doc[p[0]] for p in parts], pa.int64()),
                "doc": pa.array([wd.pack(np.diff(doc[p], prepend=doc[p[0]])) for p in parts], pa.binary()),
                "start": pa.array([wd.pack(start[p]) for p in parts], pa.binary()),
                "hash": pa.array([b"" if late[p[0]] else wd.pack_hashes(h[p]) for p in parts], pa.binary()),
            })

    return blocks


def _repeats_of_bucket(parts: int) -> Callable:
    def repeats(blocks: pa.Table) -> pa.Table:
        """Where repeated windows start, packed by the part their document is in."""
        docs, starts, hashes, known = [], [], [], []
        for block in blocks.to_pylist():
            n = block["n"]
            docs.append(block["base"] + np.cumsum(wd.unpack(block["doc"], n)))
            starts.append(wd.unpack(block["start"], n))
            hashes.append(wd.unpack_hashes(block["hash"]) if block["hash"] else np.zeros(n, np.uint64))
            known.append(np.full(n, not block["hash"]))
        doc, start, h, late = map(np.concatenate, (docs, starts, hashes, known))
        late[~late] = _starts_later(h[~late], doc[~late], start[~late])
        doc, start = doc[late], start[late]
        order = np.lexsort((doc, doc % parts))
        cuts = np.flatnonzero(np.diff(doc[order] % parts)) + 1
        found = np.split(order, cuts) if len(order) else []
        return pa.table({
            "part": pa.array([doc[p[0]] % parts for p in found], pa.int64()),
            "n": pa.array([len(p) for p in found], pa.int32()),
            "base": pa.array([doc[p[0]] for p in found], pa.int64()),
            "doc": pa.array([wd.pack(np.diff(doc[p], prepend=doc[p[0]])) for p in found], pa.binary()),
            "start": pa.array([wd.pack(start[p]) for p in found], pa.binary()),
        })

    return repeats


def repeated_windows(docs: DataFrame, size: int, buckets: int, parts: int) -> DataFrame:
    """Where windows of ``size`` words start that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the
    same document.  Each row packs places in documents whose id leaves ``part``
    when it is divided by ``parts``.
    """
    blocks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null").mapInArrow(
        _window_blocks(size, buckets), "bucket int, n int, base long, doc binary, start binary, hash binary"
    )
    return blocks.groupBy("bucket").applyInArrow(_repeats_of_bucket(parts), "part long, n int, base long, doc binary, start binary")


def _kept(text: bytes, starts: np.ndarray, size: int, joined: bool) -> tuple[bytes, int, int]:
    """The text without its repeated windows; its words, and how many went."""
    if not len(starts):
        words = text.split()
        return b" ".join(words) if joined else text, len(words), 0
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.bincount(starts, minlength=len(spans) + 1) - np.bincount(starts + size, minlength=len(spans) + 1)
    gone = np.cumsum(edges)[:-1] > 0
    if joined:
        return b" ".join(text[a:b] for (a, b), g in zip(spans, gone) if not g), len(spans), int(gone.sum())
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    cuts = [0, *(spans[i][0] if i < len(spans) else len(text) for i in turns), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), len(spans), int(gone.sum())


def remove_repeats(docs: DataFrame, size: int = WINDOW, joined: bool = False, buckets: int | None = None) -> DataFrame:
    """Cut every word out of ``text`` that a repeated window covers.

    Windows are judged on the input: a passage stays where it starts first and
    goes everywhere else.  Words are what stands between white space.  With
    ``joined`` the kept words are joined by single blanks, else the white space
    between them stays.

    Returns the columns of ``docs`` with the new ``text``, and ``n_words`` and
    ``n_removed`` (which replace columns of these names).  A null text has no
    words and stays null, or becomes empty with ``joined``.  Rows without a
    ``doc_id`` are neither compared nor cut; rows that share one count as
    copies of one document, so a window doesn't repeat itself through them.
    """
    docs = docs.drop("n_words", "n_removed")
    buckets = buckets or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeats = repeated_windows(docs, size, buckets, parts=buckets)
    kind = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(part: pa.Table, repeats: pa.Table) -> pa.Table:
        places = [(r["base"] + np.cumsum(wd.unpack(r["doc"], r["n"])), wd.unpack(r["start"], r["n"])) for r in repeats.to_pylist()]
        doc, start = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*places) if places else ((), ())))
        order = np.argsort(doc, kind="stable")
        doc, start = doc[order], start[order]
        ids = part["doc_id"].cast(pa.int64())
        first, last = (np.searchsorted(doc, pc.fill_null(ids, -1).to_numpy(), side) for side in ("left", "right"))
        last = np.where(ids.is_null().to_numpy(), first, last)
        new: dict[str, list] = {"text": [], "n_words": [], "n_removed": []}
        for text, a, b in zip(part["text"], first, last):
            text = text.as_py()
            kept, words, removed = _kept((text or "").encode(), start[a:b], size, joined)
            new["text"].append(None if text is None and not joined else kept.decode())
            new["n_words"].append(words)
            new["n_removed"].append(removed)
        types = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
        return pa.table({c: pa.array(new[c], types[c]) if c in new else part[c] for c in kind.names})

    part = F.pmod(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.lit(buckets).cast("long"))
    name = unused(docs, "part")
    return docs.withColumn(name, part).groupBy(name).cogroup(repeats.groupBy("part")).applyInArrow(cut, kind)


def repeats_report(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document its words, those removed as repeats, and a digest of the rest."""
    return remove_repeats(docs.select("doc_id", "text"), size, joined=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
