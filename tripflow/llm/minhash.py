"""Near-duplicate documents by the similarity of their word sets.

A forest of sorted orders finds who might be alike: each tree sorts all sets by
its own run of minimum hashes, so that sets with a long common prefix lie side by
side.  Where few sets begin alike, neighbours with a short common prefix are
compared; in crowded regions only those with longer ones are.  A sketch of one
bit a hash tells candidates from chance neighbours, and full sets confirm links.

Candidates only need to bring alike sets into one *region*, over any number of
steps.  What confirmed links leave apart in a region is then compared again, so
crowds of copies lose no link, though not all of their pairs are formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import words as wd
from tripflow.llm.components import join_common, local_roots, smallest_reachable, stored

SHINGLE_WORDS = 2
SIMILARITY = 80  # per cent

#: Sorted orders, and minimum hashes in each.  Sets at the limit of similarity
#: share the first MIN_PREFIX hashes in none of the trees once in 300,000 times.
TREES = 24
DEPTH = 8
MIN_PREFIX = 4

#: Neighbours on each side that a set is compared with in each tree.
NEIGHBOURS = 16

#: Bits of two sketches that must be equal: 4.5 standard errors below the mean
#: at the limit of similarity.
ALIKE_BITS = 154

#: Shingles in a block of sets when those of a region are compared again.
BLOCK = 2_000_000

_HASHES = TREES * DEPTH
_FACTORS = np.random.default_rng(12).integers(0, 2**63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WIDE = [f"sketch{k}" for k in range(_HASHES // 64)]


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text as sorted hashes, and where each text's begin."""
    words = wd.Words(texts, wd.NOT_SPACE, lower=True)
    codes, counts = words.hashes(), words.counts
    at = wd.window_starts(words, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.concatenate([at, words.first[short]])
    stops = np.concatenate([at + size, words.first[short + 1]])
    shingle, row = wd.rolling(codes, starts, stops), np.concatenate([words.rows[at], short])
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    return shingle[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def _set_hashes(shingles: np.ndarray, first: np.ndarray) -> pa.Array:
    """One number for each set, null for an empty one."""
    return pa.array(wd.rolling(shingles, first[:-1], first[1:]).view(np.int64), mask=first[:-1] == first[1:])


def _signature(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over each set that isn't empty, 16 bits of it."""
    found = np.empty((len(starts), _HASHES), np.uint16)
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(shingles * factor, starts)
        found[:, k] = wd.mixed(least) >> np.uint64(48)
    return found


def _prints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in wd.pieces(batches, most=1_000_000):
        shingles, first = _sets(batch["text"], size)
        n = np.diff(first)
        full = np.flatnonzero(n)
        keys, bits = np.zeros((len(n), TREES), np.int64), np.zeros((len(n), len(_WIDE)), np.int64)
        if len(full):
            signature = _signature(shingles, first[:-1][full])
            # A key is the tree's number and the last seven hashes, a byte each.
            prefix = signature.astype(np.uint8).reshape(-1, TREES, DEPTH).copy()
            prefix[:, :, 0] = np.arange(TREES)
            keys[full] = prefix.view(">i8")[:, :, 0]
            bits[full] = np.packbits(signature >> 15, axis=1).view(np.int64)
        columns = [batch["doc_id"], pa.array(n), _set_hashes(shingles, first), *map(pa.array, bits.T)]
        keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TREES, dtype=np.int32), keys.ravel())
        yield pa.RecordBatch.from_arrays([*columns, keys], ["doc_id", "n_shingles", "node", *_WIDE, "keys"])


def _set_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in wd.pieces(batches, most=1_000_000):
        shingles, first = _sets(batch["text"], size)
        rows = pa.array([shingles[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([_set_hashes(shingles, first), rows], ["node", "shingles"])


def _equal_bits(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    return _HASHES - sum(np.bitwise_count(x ^ y) for x, y in zip(a, b))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What alike pairs among the nearest rows of sorted keys connect.

    Each set is tied to the smallest one that it is connected with here, and to
    the most alike of its neighbours, with their ``equal`` bits.  A crowd of n sets
    thus gives about n ties, not all of its pairs.
    """
    before = None
    for batch in batches:
        table = pa.table(batch) if before is None else pa.concat_tables([before, pa.table(batch)])
        old = 0 if before is None else before.num_rows
        before = table.slice(max(0, table.num_rows - NEIGHBOURS))
        key, node, n = (table[c].to_numpy() for c in ("key", "node", "n_shingles"))
        bits = [table[c].to_numpy().view(np.uint64) for c in _WIDE]
        closest, most, pairs = np.arange(len(key)), np.zeros(len(key), np.int32), [np.zeros((2, 0), int)]
        for step in range(1, min(NEIGHBOURS + 1, len(key))):
            a = np.arange(max(old, step), len(key))
            a = a[(key[a] ^ key[a - step]) < 1 << 8 * (DEPTH - 1 - MIN_PREFIX)]
            a = a[100 * np.minimum(n[a], n[a - step]) >= SIMILARITY * np.maximum(n[a], n[a - step])]
            equal = _equal_bits([x[a] for x in bits], [x[a - step] for x in bits])
            a, equal = a[equal >= ALIKE_BITS], equal[equal >= ALIKE_BITS]
            pairs.append(np.stack([a, a - step]))
            better = equal > most[a]
            closest[a[better]], most[a[better]] = a[better] - step, equal[better]
        names, number = np.unique(node, return_inverse=True)
        smallest = names[local_roots(len(names), *number[np.concatenate(pairs, axis=1)])]
        x, y = np.concatenate([names, node]), np.concatenate([smallest, node[closest]])
        equal = np.concatenate([np.zeros(len(names), np.int32), most])[x != y]
        x, y = x[x != y], y[x != y]
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y)), pa.array(equal)], ["a", "b", "equal"])


def _confirmed(similarity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            for k, (a, b) in enumerate(zip(batch["set_a"], batch["set_b"])):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                good[k] = 100 * both >= similarity * (len(a) + len(b) - both)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(good))

    return run


def _confirm(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    with_b = with_a.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    return with_b.select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(similarity), "a long, b long")


def _with_root(nodes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    roots = smallest_reachable(links).select("node", F.col("root").alias(name))
    return nodes.join(roots, "node", "left").withColumn(name, F.coalesce(name, "node"))


def _links_between(similarity: int) -> Callable:
    """Links from some sets to groups that they are not in yet, one for each group."""
    def run(few: pa.Table, every: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in every["shingles"]]
        sizes, roots, nodes = np.array([len(s) for s in sets]), every["root"].to_numpy(), every["node"].to_numpy()
        flat, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(flat)
        flat, owner = flat[order], owner[order]
        a, b = [], []
        for node, root, wanted in zip(few["node"].to_pylist(), few["root"].to_pylist(), few["shingles"]):
            wanted = np.frombuffer(wanted.as_buffer(), np.uint64)
            begin, end = np.searchsorted(flat, wanted), np.searchsorted(flat, wanted, "right")
            n = end - begin
            held = owner[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())]
            both = np.bincount(held, minlength=len(sets))
            alike = np.flatnonzero((100 * both >= similarity * (len(wanted) + sizes - both)) & (roots != root))
            found = nodes[alike[np.unique(roots[alike], return_index=True)[1]]]
            a.extend([node] * len(found))
            b.extend(found.tolist())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links_apart(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links within a region between groups that no confirmed links connect yet.

    All sets but those of the region's largest group are held against all sets of
    the region.  Both are dealt into blocks of a bounded size, so a task has two.
    """
    sizes = members.groupBy("region", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    regions = sizes.groupBy("region").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"), F.max(F.struct("n", "root", "size"))["size"].alias("most"),
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    blocks = regions.filter("groups > 1").select(
        "region", "largest", "n", F.ceil(F.col("size") / BLOCK).alias("every"), F.ceil((F.col("size") - F.col("most")) / BLOCK).alias("few"))
    rows = join_common(members.select("node", "region", "root"), blocks, "region").filter("largest is not null").join(sets, "node")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(own)).alias(f"{own}_block")
        # New names for the columns, as both sides come from the same rows.
        columns = [F.col(c).alias(c) for c in ("region", "node", "root", "shingles")]
        return df.select(*columns, block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block"))

    keys = ["region", "few_block", "every_block"]
    return dealt(rows.filter("root != largest"), "few", "every").groupBy(*keys).cogroup(
        dealt(rows, "every", "few").groupBy(*keys)).applyInArrow(_links_between(similarity), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose sets of shingles are similar.

    ``docs`` has ``doc_id`` and ``text``.  A set holds the different runs of
    ``size`` lower-case words (A-Z only); a shorter text is one run.  Two sets are
    linked if they share at least ``similarity`` per cent, 80 or more, of all that
    either holds.  Returns ``doc_id``, ``n_shingles``, ``component_id``, the
    smallest ``doc_id`` reachable over links, and ``kept``, true for one document
    of each group.

    Texts that are null or without words have an empty set and no links.  Rows
    without ``doc_id`` have no ``component_id`` and are kept.  Repeated ids give a
    row each.
    """
    if similarity < SIMILARITY:
        raise ValueError(f"similarity must be at least {SIMILARITY}")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = f"doc_id long, n_shingles long, node long, {', '.join(f'{c} long' for c in _WIDE)}, keys array<long>"
    prints = stored(docs.mapInArrow(lambda b: _prints(b, size), kind), "set-prints")
    # Equal sets go on as one node.
    nodes = stored(prints.filter("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("n_shingles", *_WIDE, "keys"))), "set-nodes")
    rows = nodes.select("node", "n_shingles", *_WIDE, F.explode("keys").alias("key"))
    edges = stored(
        rows.repartitionByRange("key", "node").sortWithinPartitions("key", "node").mapInArrow(_neighbours, "a long, b long, equal int")
        .groupBy("a", "b").agg(F.max("equal").alias("equal")), "set-neighbours")

    ends = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    members = stored(_with_root(nodes.join(ends, "node").select("node", "doc_id", "n_shingles", *_WIDE), edges, "region"), "set-regions")
    # A repeated id may bring other texts along; they are joined by their own nodes.
    # Members are a share of all documents, too many to send to every task.
    texts = docs.join(members.select("doc_id").hint("merge"), "doc_id", "left_semi").select("text")
    sets = stored(texts.mapInArrow(lambda b: _set_rows(b, size), "node long, shingles binary").dropDuplicates(["node"]), "shingle-sets")

    closest = edges.filter("equal > 0").groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b"))
    links = stored(_confirm(closest, sets, similarity), "set-links")
    rest = _links_apart(_with_root(members, links, "root"), sets, similarity)
    groups = stored(_with_root(members.select("node", "doc_id"), links.union(rest), "root"), "set-groups")
    first = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    named = nodes.join(join_common(groups, first, "root").select("node", "component_id"), "node", "left").select(
        "node", "n", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    # A set that is neither repeated nor in a region is its own group.
    found = join_common(prints.select("doc_id", "n_shingles", "node"), named.filter("n > 1 or component_id != doc_id").drop("doc_id"), "node")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
