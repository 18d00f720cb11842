"""Language-model scores of whole texts, beside those of plain word counts.

Word counts of the training texts meet the documents' words in buckets: each
bucket counts its words over the corpus and returns, for every document, what
they add to its score.  The few words that stand in most texts would crowd their
buckets, so they are counted apart and held by every task.

Runs of bytes, which the mixing model judges (see ``mixing``), meet in buckets
too: each part of the documents sends its different runs and gets their
probabilities back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import mixing
from tripflow.llm import words as wd
from tripflow.llm.components import stored

#: Words counted apart, and the texts in which they are looked for.
COMMON_WORDS = 4096
COMMON_TEXTS = 2000

#: Text bytes of the documents whose runs are listed together, about.
PART_BYTES = 8_000_000

RUN_BYTES = mixing.REACH + 1


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wd.pieces(batches):
        word, n = np.unique(wd.Words(batch["text"], wd.NOT_SPACE, lower=True).hashes(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _word_blocks(common: np.ndarray, buckets: int) -> Callable:
    """Each document's different words but the common ones, by bucket."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.pieces(batches):
            batch = batch.take(pc.sort_indices(batch["doc_id"]))
            words = wd.Words(batch["text"], wd.NOT_SPACE, lower=True)
            h, row = words.hashes(), words.rows
            rare = ~np.isin(h, common)
            h, row = h[rare], row[rare]
            _, first, n = np.unique(wd.mixed(h + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_counts=True)
            h, row = h[first], row[first]
            if not len(h):
                continue
            held = batch["held_out"].to_numpy(zero_copy_only=False)
            bucket = ((h >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            group = bucket * 2 + held[row]
            order = np.lexsort((row, group))
            parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
            doc = batch["doc_id"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([bucket[p[0]] for p in parts], pa.int32()),
                "held_out": pa.array([bool(held[row[p[0]]]) for p in parts]),
                "base": pa.array([doc[row[p[0]]] for p in parts], pa.int64()),
                "doc": pa.array([wd.pack(np.diff(doc[row[p]], prepend=doc[row[p[0]]])) for p in parts], pa.binary()),
                "n": pa.array([wd.pack(n[p]) for p in parts], pa.binary()),
                "hash": pa.array([wd.pack_hashes(h[p]) for p in parts], pa.binary()),
            })

    return blocks


def _bucket_scores(parts: int) -> Callable:
    def scores(blocks: pa.Table) -> pa.Table:
        """What a bucket's words add to each document, packed by part of the documents.

        Part -1 has the number of different words instead.
        """
        docs, counts, hashes, trained = [], [], [], []
        for block in blocks.to_pylist():
            hashes.append(wd.unpack_hashes(block["hash"]))
            size = len(hashes[-1])
            docs.append(block["base"] + np.cumsum(wd.unpack(block["doc"], size)))
            counts.append(wd.unpack(block["n"], size))
            trained.append(np.full(size, not block["held_out"]))
        doc, n, h, trained = map(np.concatenate, (docs, counts, hashes, trained))
        words, which = np.unique(h, return_inverse=True)
        seen = np.bincount(which, n * trained, len(words))
        ids, row = np.unique(doc, return_inverse=True)
        known = np.bincount(row, n * (seen[which] > 0)).astype(np.int64)
        logs = np.bincount(row, n * np.log10(seen[which] + 1))
        order = np.argsort(ids % parts, kind="stable")
        found = np.split(order, np.flatnonzero(np.diff(ids[order] % parts)) + 1)
        return pa.table({
            "part": pa.array([-1, *(ids[p[0]] % parts for p in found)], pa.int64()),
            "doc": pa.array([bytes(8), *(ids[p].tobytes() for p in found)], pa.binary()),
            "known": pa.array([np.int64((seen > 0).sum()).tobytes(), *(known[p].tobytes() for p in found)], pa.binary()),
            "logs": pa.array([bytes(8), *(logs[p].tobytes() for p in found)], pa.binary()),
        })

    return scores


def _sum_scores(part: pa.Table) -> pa.Table:
    """The sums of each document; the number of different words has no ``doc_id``."""
    doc, known, logs = (np.frombuffer(b"".join(part[c].to_pylist()), kind) for c, kind in (("doc", np.int64), ("known", np.int64), ("logs", np.float64)))
    ids, row = np.unique(doc, return_inverse=True)
    return pa.table({
        "doc_id": pa.array(ids, mask=np.full(len(ids), part["part"][0].as_py() < 0)),
        "rare_known": pa.array(np.bincount(row, known).astype(np.int64)),
        "rare_logs": pa.array(np.bincount(row, logs)),
    })


def _pack_runs(run: np.ndarray) -> bytes:
    return run.view(np.uint8).reshape(-1, 8)[:, :RUN_BYTES].tobytes()


def _unpack_runs(data: bytes) -> np.ndarray:
    run = np.zeros((len(data) // RUN_BYTES, 8), np.uint8)
    run[:, :RUN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, RUN_BYTES)
    return run.view(np.uint64).ravel()


def _runs_of_part(buckets: int) -> Callable:
    def runs(docs: pa.Table) -> pa.Table:
        """The different runs of a part of the documents by bucket, with their training counts."""
        run, n = _part_runs(docs)
        bucket = mixing.run_buckets(run, buckets)
        order = np.argsort(bucket, kind="stable")
        found = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        return pa.table({
            "part": pa.array([docs["part"][0].as_py()] * len(found), pa.int32()),
            "bucket": pa.array([bucket[p[0]] for p in found], pa.int32()),
            "runs": pa.array([_pack_runs(run[p]) for p in found], pa.binary()),
            "n": pa.array([wd.pack(n[p]) for p in found], pa.binary()),
        })

    return runs


def _part_runs(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    run, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in wd.pieces(iter(docs.to_batches()), most=mixing.PIECE_BYTES):
        more, starts = mixing.text_runs(batch["text"])
        trained = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(starts))
        # Most runs repeat: those left by a hash table are quickly sorted.
        found = pa.array(more).dictionary_encode()
        more = found.dictionary.to_numpy()
        run, n = mixing.add_up(np.concatenate([run, more]), np.concatenate([n, np.bincount(found.indices.to_numpy(), trained, len(more))]))
    return run, n


def _bucket_runs(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all blocks one behind the other, and their counts."""
    runs = [_unpack_runs(b) for b in blocks["runs"].to_pylist()]
    return np.concatenate(runs), np.concatenate([wd.unpack(b, len(r)) for b, r in zip(blocks["n"].to_pylist(), runs)])


def _joined_runs(blocks: pa.Table) -> pa.Table:
    run, n = mixing.add_up(*_bucket_runs(blocks))
    return pa.table({"runs": pa.array([_pack_runs(run)], pa.binary()), "n": pa.array([wd.pack(n)], pa.binary())})


def _near_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run, n = _bucket_runs(batch)
        code, n = mixing.add_up(mixing.near_codes(run), n)
        yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), pa.array(n)], ["code", "n"])


def fit_mixer(joined: DataFrame, near: Broadcast) -> mixing.Mixer:
    """A mixer fitted to all training bytes; ``joined`` has the runs of a bucket in each row."""

    def sums(mixer: mixing.Mixer) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(0)
            for batch in batches:
                for k in range(batch.num_rows):
                    found = mixer.sums(*_bucket_runs(batch.slice(k, 1)), near.value).ravel()
                    total = total + found if len(total) else found
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

        # As many rows as a mixer has sums.
        rows = joined.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
        found = np.zeros(mixing.SUMS)
        for r in rows:
            found.ravel()[r["place"]] = r["total"]
        return found

    return mixing.fit(sums)


def _run_values(mixer: mixing.Mixer, near: Broadcast) -> Callable:
    def values(blocks: pa.Table) -> pa.Table:
        """The log10 probability of each run of each block, in the block's order."""
        run, n = _bucket_runs(blocks)
        different, which = np.unique(run, return_inverse=True)
        found = mixer.log10(different, np.bincount(which, n).astype(np.int64), near.value).astype(np.float32)[which]
        ends = np.cumsum([len(b) // RUN_BYTES for b in blocks["runs"].to_pylist()])
        return pa.table({"part": blocks["part"], "bucket": blocks["bucket"], "logs": pa.array([v.tobytes() for v in np.split(found, ends[:-1])], pa.binary())})

    return values


def _text_scores(common: np.ndarray, counts: np.ndarray, texts: int, buckets: int) -> Callable:
    logs = np.log10(counts + 1)

    def scores(docs: pa.Table, values: pa.Table) -> pa.Table:
        run, _ = _part_runs(docs)
        value = np.zeros(len(run))
        # Values come by bucket, in the order of the runs.
        value[np.argsort(mixing.run_buckets(run, buckets), kind="stable")] = np.frombuffer(b"".join(values.sort_by("bucket")["logs"].to_pylist()), np.float32)
        found = []
        for batch in wd.pieces(iter(docs.to_batches()), most=mixing.PIECE_BYTES):
            words = wd.Words(batch["text"], wd.NOT_SPACE, lower=True)
            known, total = np.full(batch.num_rows, int(texts > 0)), np.full(batch.num_rows, np.log10(texts + 1))
            if len(common):
                h = words.hashes()
                at = np.searchsorted(common, h).clip(max=len(common) - 1)
                here = common[at] == h
                known += np.bincount(words.rows[here], counts[at[here]] > 0, batch.num_rows).astype(np.int64)
                total += np.bincount(words.rows[here], logs[at[here]], batch.num_rows)
            each, starts = mixing.text_runs(batch["text"])
            each = pa.array(each).dictionary_encode()
            each = value[np.searchsorted(run, each.dictionary.to_numpy())][each.indices.to_numpy()]
            found.append(pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(words.counts + 1), pa.array(known), pa.array(total), pa.array(np.add.reduceat(each, starts[:-1]))],
                ["doc_id", "held_out", "n_tokens", "known", "logs", "score"],
            ))
        return pa.Table.from_batches(found)

    return scores


def score_texts(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Score each whole text by models of the documents that aren't held out.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``.  Tokens are words between
    white space, A-Z in lower case, and one end a text.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score``, the log10 probability under add-one word
    counts, and ``score``, that under logistic mixing (see ``mixing``).

    A null text is empty: its only token is the end.  Texts without a ``doc_id``
    are held out and have no base score.  Ids are expected to be unique; rows
    that share one get the base score of all their words.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), (F.col("doc_id").isNull() | F.coalesce("held_out", F.lit(True))).alias("held_out"), F.col("text").cast("string"))
    trained = docs.filter("not held_out")
    sample = stored(trained.orderBy(F.xxhash64("doc_id"), "doc_id").limit(COMMON_TEXTS), "training-sample")
    top = sample.select("text").mapInArrow(_frequent, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    common = np.sort(np.array([r["word"] for r in top.collect()], np.int64).view(np.uint64))

    # As many rows as there are common words.
    found = trained.select("text").mapInArrow(wd.count_words(common, wd.NOT_SPACE), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts, texts = np.zeros(len(common) + 1, np.int64), trained.count()
    for r in found:
        counts[r["word"]] = r["n"]
    tokens, counts = int(counts[-1]) + texts, counts[:-1]

    rare = stored(
        docs.filter("doc_id is not null")
        .mapInArrow(_word_blocks(common, buckets), "bucket int, held_out boolean, base long, doc binary, n binary, hash binary")
        .groupBy("bucket").applyInArrow(_bucket_scores(buckets), "part long, doc binary, known binary, logs binary")
        .groupBy("part").applyInArrow(_sum_scores, "doc_id long, rare_known long, rare_logs double"),
        "word-scores",
    )
    different = (rare.filter("doc_id is null").select("rare_known").first() or [0])[0] + int((counts > 0).sum()) + int(texts > 0)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(buckets, -(-size // PART_BYTES))
    part = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(parts)).cast("int")
    dealt = docs.withColumn("part", part)
    blocks = stored(dealt.groupBy("part").applyInArrow(_runs_of_part(buckets), "part int, bucket int, runs binary, n binary"), "text-runs")
    joined = stored(blocks.groupBy("bucket").applyInArrow(_joined_runs, "runs binary, n binary"), "joined-runs")
    # As many rows as there are different runs of three bytes.
    codes = joined.mapInArrow(_near_runs, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    near = spark.sparkContext.broadcast(mixing.NearRuns(codes["code"].to_numpy().astype(np.uint64), codes["n"].to_numpy()))
    values = blocks.groupBy("bucket").applyInArrow(_run_values(fit_mixer(joined, near), near), "part int, bucket int, logs binary")
    scored = dealt.groupBy("part").cogroup(values.groupBy("part")).applyInArrow(
        _text_scores(common, counts, texts, buckets), "doc_id long, held_out boolean, n_tokens long, known long, logs double, score double"
    )
    each = float(np.log10(tokens + different + 1))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.when(F.col("doc_id").isNotNull(), F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"), "score",
    )


def held_out_scores(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """``score_texts`` with one fold held out: ids whose CRC-32, as text, leaves ``fold``."""
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    return score_texts(docs.select("doc_id", "text", held.alias("held_out")))
