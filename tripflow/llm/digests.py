"""Fingerprints that show how alike two texts are.

The byte triplets of a text are hashed into 256 buckets and counted.  The digest
holds, in two bits a bucket, the quartile its count falls in, after one byte for
the length (on a logarithmic scale) and one for how the quartiles relate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import words as wd
from tripflow.llm.components import stored

BUCKETS = 256

#: Penalty of a bucket whose quartiles lie 0 to 3 apart.
_STEPS = np.array([0, 1, 2, 6], np.int64)

#: The difference from which texts count as unrelated: what two digests with
#: independent quartiles are expected to have.
MAX_DIFFERENCE = BUCKETS * (6 * 1 + 4 * 2 + 2 * 6) / 16


def _digests(texts: pa.Array) -> np.ndarray:
    """One row of bytes for each text."""
    data, offsets = wd.text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    wide = data.astype(np.uint32)
    key = np.repeat(np.arange(n) * BUCKETS, sizes)
    if len(data) > 2:
        triplets = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
        key[:-2] += (triplets * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.int64)
    for back in (1, 2):
        key[offsets[1:][sizes >= back] - back] = n * BUCKETS
    counts = np.bincount(key, minlength=n * BUCKETS)[: n * BUCKETS].reshape(n, BUCKETS)
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    code = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2).astype(np.uint8).reshape(n, -1, 4)
    body = code[:, :, 0] | code[:, :, 1] << 2 | code[:, :, 2] << 4 | code[:, :, 3] << 6
    length = np.round(4 * np.log2(sizes + 1)).astype(np.uint8)
    top = np.maximum(quartiles[:, 2], 1)
    ratios = (15 * quartiles[:, 0] // top) << 4 | 15 * quartiles[:, 1] // top
    return np.column_stack([length, ratios.astype(np.uint8), body])


def add_digest(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the digest of the whole texts in ``column``, as hexadecimal text.

    A null text has the digest of an empty one.  A column ``name`` is replaced.
    """
    df = df.drop(name)
    kind = T.StructType([*df.schema.fields, T.StructField(name, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.pieces(batches, column):
            found = pa.array([row.tobytes().hex() for row in _digests(batch[column])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], kind.names)

    return df.mapInArrow(run, kind)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 1 for equal digests to 0 for unrelated ones, row by row."""
    score = np.abs(a[:, 0].astype(np.int64) - b[:, 0])
    for shift in (0, 4):
        score += np.abs((a[:, 1] >> shift & 15).astype(np.int64) - (b[:, 1] >> shift & 15))
    for shift in (0, 2, 4, 6):
        score += _STEPS[np.abs((a[:, 2:] >> shift & 3).astype(np.int64) - (b[:, 2:] >> shift & 3))].sum(axis=1)
    return 1 - np.minimum(score / MAX_DIFFERENCE, 1)


def add_likeness(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add the likeness of two digest columns; null if either is null."""
    df = df.drop(name)
    kind = T.StructType([*df.schema.fields, T.StructField(name, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blank = "00" * (2 + BUCKETS // 4)
            x, y = (np.frombuffer(bytes.fromhex("".join(blank if v is None else v for v in batch[c].to_pylist())), np.uint8).reshape(batch.num_rows, -1) for c in (a, b))
            missing = np.array([u is None or v is None for u, v in zip(batch[a].to_pylist(), batch[b].to_pylist())], bool)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(likeness(x, y), mask=missing)], kind.names)

    return df.mapInArrow(run, kind)


def compare_texts(texts: DataFrame) -> DataFrame:
    """Compare each text with its edited form and with the next text.

    ``texts`` has ``doc_id``, ``text``, ``edited`` and ``next_id``, the
    ``doc_id`` of the next text.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, the digests ``fingerprint`` and ``edited_fingerprint``,
    and the likeness ``near_edited`` and ``near_next`` (null without a next
    text).  Null texts count as empty.  Of texts that share the next
    ``doc_id``, the one with the smallest fingerprint counts as the next.
    """
    edited = F.coalesce("edited", F.lit(""))
    found = stored(
        add_digest(add_digest(texts, "text", "fingerprint"), "edited", "edited_fingerprint").select(
            "doc_id", "next_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
            F.sha2(edited.cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        ),
        "digests",
    )
    following = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("_next"))
    pairs = found.join(following, "next_id", "left")
    near = add_likeness(add_likeness(pairs, "fingerprint", "edited_fingerprint", "near_edited"), "fingerprint", "_next", "near_next")
    return near.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
