"""Centroid clustering of embeddings kept as codes of dictionaries.

Vectors are cut into blocks of a few dimensions.  Each chunk of vectors keeps
the different values of a block once, in a dictionary, and a code for each
vector.  A round works out the distances of the dictionary entries to all
centroids, and adds them up by code: nothing is rounded, and values that many
vectors share cost one distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import stored

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3

#: Components become whole numbers of this fraction.
SCALE = 64

#: Scaled components beyond this count as this, so that distances fit in a long.
LARGEST = 2**27

#: Dimensions in a block: pairs of small whole numbers repeat often.
BLOCK = 2

_CHUNK = "ids array<long>, codes array<binary>, entries array<array<long>>"


def whole_numbers(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and the ``point`` of each complete vector, in whole numbers.

    Vectors of another length, or with a null or non-finite component, are left out.
    """
    x = F.col("embedding")
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(SCALE * v.cast("double")))).cast("long"))
    return vectors.filter(usable).select(F.col("vec_id").cast("long"), scaled.alias("point"))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
        codes, entries = [], []
        for at in range(0, points.shape[1], BLOCK):
            found, code = np.unique(points[:, at : at + BLOCK], axis=0, return_inverse=True)
            codes.append(code.ravel().astype(np.uint32).tobytes())
            entries.append(found.ravel())
        yield pa.RecordBatch.from_pydict({
            "ids": pa.array([batch["vec_id"]], pa.list_(pa.int64())), "codes": pa.array([codes], pa.list_(pa.binary())),
            "entries": pa.array([entries], pa.list_(pa.list_(pa.int64())))})


def encoded(points: DataFrame) -> DataFrame:
    """The points as chunks: their ids, and the codes and dictionary of each block."""
    return points.mapInArrow(_encode, _CHUNK)


def _blocks(batch: pa.RecordBatch, row: int, dimensions: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes and dictionary entries of each block of a chunk."""
    widths = [min(BLOCK, dimensions - at) for at in range(0, dimensions, BLOCK)]
    codes, entries = batch["codes"][row].as_py(), batch["entries"][row].values
    return [(np.frombuffer(c, np.uint32), entries[k].values.to_numpy().reshape(-1, w)) for k, (c, w) in enumerate(zip(codes, widths))]


def _nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid, the first of equals, and its squared distance."""
    total, at = np.zeros((len(blocks[0][0]), len(centroids)), np.int64), 0
    for codes, entries in blocks:
        part = centroids[:, at : at + entries.shape[1]]
        total += ((entries[:, None, :] - part[None]) ** 2).sum(axis=2)[codes]
        at += entries.shape[1]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray) -> Callable:
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                blocks = _blocks(batch, row, dimensions)
                cluster, _ = _nearest(blocks, centroids)
                sums = [np.bincount(cluster * len(e) + c, minlength=k * len(e)).reshape(k, -1) @ e for c, e in blocks]
                table = np.column_stack([np.bincount(cluster, minlength=k), *sums])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(k), dimensions + 1)), pa.array(np.tile(np.arange(dimensions + 1), k)), pa.array(table.ravel())],
                    ["cluster", "place", "total"])

    return run


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the rounded-down means of their vectors; those without any stay."""
    sums = chunks.mapInArrow(_sums(centroids), "cluster long, place long, total long").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    # One row for each component of each centroid.
    totals = {(r["cluster"], r["place"]): int(r["total"]) for r in sums.collect()}
    moved = centroids.copy()
    for k in range(len(centroids)):
        if n := totals.get((k, 0)):
            moved[k] = [totals[k, d + 1] // n for d in range(centroids.shape[1])]
    return moved


def _assigned(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cluster, distance = _nearest(_blocks(batch, row, centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_arrays([batch["ids"][row].values, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 1) -> DataFrame:
    """Assign every complete vector to the nearest of some centroids, moved for some rounds.

    ``vectors`` has ``vec_id`` and ``embedding``.  The first centroids are the
    vectors whose ids have the smallest hashes, under ``seed``; with fewer vectors
    there are fewer clusters, and with none no rows.  Equal distances go to the
    smaller number.  Returns ``vec_id``, ``cluster``, the squared ``distance`` to
    its centroid, ``cluster_inertia`` and ``inertia``, the distances' sums over the
    cluster and over all, and ``centroid_sha256``.

    Rows without ``vec_id`` are clustered too but start no centroid unless others
    are too few; repeated ids give a row each.
    """
    points = whole_numbers(vectors, dimensions)
    starts = points.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "point").limit(clusters)
    centroids = np.array([r["point"] for r in starts.collect()], np.int64).reshape(-1, dimensions)
    chunks = stored(encoded(points), "vector-chunks")
    for _ in range(rounds):
        centroids = _moved(chunks, centroids)
    found = stored(chunks.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "vector-clusters")
    sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # A sum too large for a long counts as the largest one.
    own = [min(sums.get(k, 0), 2**63 - 1) for k in range(len(centroids))]
    return found.select(
        "vec_id", "cluster", "distance",
        F.get(F.array(*map(F.lit, own or [0])).cast("array<long>"), "cluster").alias("cluster_inertia"),
        F.lit(min(sum(sums.values()), 2**63 - 1)).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, hashes or [""])), "cluster").alias("centroid_sha256"))
