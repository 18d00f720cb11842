"""Groups of similar word sets against a comparison of all pairs."""

import random
import re

import pytest

from tripflow.llm import minhash
from tripflow.llm.components import join_common


def _sets(texts):
    found = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        found.append({b" ".join(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    return found


def _groups(rows):
    """Every row's smallest reachable id, by comparing all pairs."""
    sets = _sets(t for _, t in rows)
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    return sorted((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))


def _found(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows)


def _edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_a_crowd_of_near_copies(spark):
    """Made up for the test: 150 copies of one text, edited so that many lie near the limit."""
    rng = random.Random(4)
    base = [f"w{k}" for k in range(120)]
    rows = [(k, _edited(base, rng.randrange(0, 14), rng)) for k in range(150)]
    rows += [(k, _edited([f"x{k // 3}y{j}" for j in range(60)], k % 3 * 2, rng)) for k in range(200, 260)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert _found(minhash.near_duplicates(docs)) == _groups(rows)


def test_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(30_000))
    rows = [(1, "One"), (2, "one"), (3, None), (4, " \n"), (5, ""), (6, long), (7, long + " end"), (8, "a b"), (8, "c d"), (9, "C\tD"), (10, "ü ß"), (11, "Ü ß")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int")
    assert _found(minhash.near_duplicates(docs)) == sorted(
        [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 29_999, 6), (7, 30_000, 6), (8, 1, 8), (8, 1, 8), (9, 1, 8), (10, 1, 10), (11, 1, 11)])
    unnamed = spark.createDataFrame([(None, "one"), (1, "one")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(unnamed).collect()} == {(None, None, True), (1, 1, True)}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_are_never_looser_than_the_forest(spark):
    with pytest.raises(ValueError):
        minhash.near_duplicates(spark.createDataFrame([(1, "a")], "doc_id long, text string"), similarity=50)


def test_common_keys_join_like_others(spark):
    left = spark.createDataFrame([(k % 1500 if k % 2 else 7, k) for k in range(4000)] + [(None, -1)], "key long, row long")
    right = left.filter("key is not null and key != 9").groupBy("key").count().withColumnRenamed("count", "n").selectExpr("key", "n", "key * 2 as twice")
    found = {r.row: r.twice for r in join_common(left, right, "key").collect()}
    assert found == {r.row: None if r.key in (None, 9) else 2 * r.key for r in left.collect()}


def test_regions_of_many_blocks(spark, monkeypatch):
    """Made up for the test: a crowd whose sets are dealt into several blocks."""
    monkeypatch.setattr(minhash, "BLOCK", 1500)
    rng = random.Random(8)
    base = [f"w{k}" for k in range(100)]
    rows = [(k, _edited(base, rng.randrange(3, 14), rng)) for k in range(90)]
    assert _found(minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == _groups(rows)
