"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import session

#: Keys that are joined without a shuffle.
COMMON = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that later steps read more than once; cuts its lineage.

    It lies in a new folder under the cluster's shared checkpoint folder, so it
    outlives lost executors.
    """
    path = session.run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """The name, with as many underscores behind it as make it new to the table."""
    while name in df.columns:
        name += "_"
    return name


def join_common(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a key that very many rows of ``left`` may share.

    ``right`` has one row for each key, and in ``n`` how common it is.  The rows of
    the COMMON most common keys are sent to every task; only other keys are
    shuffled.  ``n`` is not in the result.
    """
    wanted = [key, *(c for c in right.columns if c not in (key, "n"))]
    common = F.broadcast(right.orderBy(F.desc("n"), key).limit(COMMON).select(wanted))
    rest = left.join(common.select(key), key, "left_anti").join(right.select(wanted), key, "left")
    return left.join(common, key).unionByName(rest)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number reachable from each of n numbers over the links."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]


def _to_smallest(links: DataFrame, hub: str, leaf: str) -> DataFrame:
    """Tie each hub's leaves, and the hub, to the smallest of them all."""
    least = links.groupBy(F.col(hub).alias("hub")).agg(F.least(F.min(leaf), F.first(hub)).alias("least"))
    return links.join(least, links[hub] == least["hub"]).select(F.col(leaf).alias("node"), "least")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each linked number the smallest one reachable: ``node``, ``root``.

    ``links`` has the whole-number columns ``a`` and ``b``.  Rounds tie
    neighbours to their smallest common neighbour, first from the smaller side
    and then from the larger, until no link changes; their number grows with
    the logarithm of a component's size.  Roots are not listed themselves.
    """
    def ordered(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(ordered(links, "a", "b"), "links")
    before = state(links)
    while True:
        both = links.union(links.select("b", "a"))
        outward = ordered(_to_smallest(both, "a", "b").filter("node > least"), "node", "least")
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a").select(F.col("b").alias("a"), "least").union(least)
        links = stored(ordered(inward, "a", "least"), "links")
        now = state(links)
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
