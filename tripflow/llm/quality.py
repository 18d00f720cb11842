"""Quality classifier: how surprising a text is to a model of trusted text.

The model is an interpolated n-gram model of four symbols with modified
Kneser-Ney smoothing.  Symbols are classes of bytes (letters; digits; kinds of
punctuation; parts of longer characters), so its size has a fixed bound and it
knows new words.  A text's perplexity is compared with that of the trusted
texts of its language: beyond their outer quantiles it is rejected, above as
noise and below as monotonous.  Fluent texts with a toxic passage are rejected by
their words (see ``toxicity``).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import toxicity
from tripflow.llm import words as wd
from tripflow.llm.components import stored, unused

ORDER = 4
SYMBOLS = 64

#: Text bytes handled at once; each takes some 20 times its size here.
PIECE_BYTES = 1_000_000

#: Share of a language's trusted texts beyond each of its two limits.
TAIL = 0.005

#: A language with fewer trusted texts uses the limits of all languages.
MIN_TRUSTED = 100

#: One in so many labelled texts sets the limit of toxicity; the others train it.
FOLDS = 5

_TAUGHT = f"pmod(xxhash64(doc_id), {FOLDS}) > 0"

#: The limit of toxicity is no lower than this.
MIN_TOXICITY = 3.0

#: Labels of trusted and of toxic texts.
TRUSTED = "quality = 1 and coalesce(toxic, 0) = 0"
TOXIC = "toxic = 1"

#: Settings for joins with a filter of 8 MB, good for some millions of ids.  The ids
#: themselves, which grow with the texts, are not sent to every task.
_BLOOM_FILTERS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1b",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
}


def _symbol_table() -> np.ndarray:
    """Symbols of bytes: 0 to 25 letters, then other kinds."""
    table = np.full(256, 63, np.uint8)
    table[0x61:0x7B] = np.arange(26)
    table[0x41:0x5B] = 26
    table[0x30:0x3A] = 27
    for k, same in enumerate(("\n", " \t\r", ".", ",", "!", "?", ":;", "\"'", "-", "$", "*", "#", "%", "&", "|", "()[]{}<>", "/\\@_=+~^`")):
        table[list(same.encode())] = 28 + k
    # Bytes of longer characters: by their lower bits, and those that begin one.
    table[0x80:0xC0] = 45 + np.arange(0x40) % 16
    table[0xC0:0x100] = 61
    return table


_TABLE = _symbol_table()


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code of every run of ORDER symbols in the joined texts, and the texts' offsets."""
    data, offsets = wd.text_bytes(texts)
    symbols, n = _TABLE[data], max(0, len(data) - ORDER + 1)
    code = np.zeros(n, np.uint32)
    for k in range(ORDER):
        code *= np.uint32(SYMBOLS)
        code += symbols[k : k + n]
    return code, offsets


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wd.pieces(batches, most=PIECE_BYTES):
        code, offsets = _grams(batch["text"])
        inside = np.ones(len(code), bool)
        for k in range(1, ORDER):  # runs that reach into the next text
            late = offsets[1:] - k
            inside[late[(late >= 0) & (late < len(code))]] = False
        gram, n = np.unique(code[inside], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(gram.astype(np.int64)), pa.array(n)], ["gram", "n"])


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more."""
    n = np.maximum(np.bincount(np.minimum(counts, 4), minlength=5), 1)
    y = n[1] / (n[1] + 2 * n[2])
    return np.clip([0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]], [0, 0.1, 0.2, 0.3], [0, 0.9, 1.8, 2.7])


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log2 probability of the last symbol of every possible run of ORDER symbols.

    Lower orders count the different symbols that come before a run, instead of
    its occurrences.
    """
    levels = [(grams, counts)]
    for order in range(ORDER - 1, 0, -1):
        grams, counts = np.unique(levels[0][0] % SYMBOLS**order, return_counts=True)
        levels.insert(0, (grams, counts))
    p = np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
    for order, (grams, counts) in enumerate(levels, 1):
        less, context = _discounts(counts)[np.minimum(counts, 3)], grams // SYMBOLS
        total = np.bincount(context, counts, SYMBOLS ** (order - 1))
        spare = np.where(total > 0, np.bincount(context, less, SYMBOLS ** (order - 1)) / np.maximum(total, 1), 1).astype(np.float32)
        p = np.tile(p, (SYMBOLS if order > 1 else 1, 1)) * spare[:, None]
        p.ravel()[grams] += ((counts - less) / total[context]).astype(np.float32)
    return np.log2(p.ravel())


def train(trusted: DataFrame) -> np.ndarray:
    """The model of the given texts; its size doesn't depend on theirs."""
    counts = trusted.select("text").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    order = np.argsort(counts["gram"].to_numpy())
    return kneser_ney(counts["gram"].to_numpy()[order], counts["n"].to_numpy()[order])


class Judge(NamedTuple):
    """What texts are judged by; the names are those of the columns that scoring adds."""

    model: Broadcast
    toxic: Broadcast
    columns: tuple[str, str]


def add_scores(docs: DataFrame, judge: Judge) -> DataFrame:
    """Add the perplexity of each whole text, a symbol, and the toxicity of its worst passage.

    The perplexity is null if the text has under ORDER symbols.
    """
    kind = T.StructType([*docs.schema.fields, *(T.StructField(c, T.DoubleType()) for c in judge.columns)])
    shared, toxic = judge.model, judge.toxic

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.pieces(batches, most=PIECE_BYTES):
            code, offsets = _grams(batch["text"])
            sums = np.zeros(len(code) + 1)
            np.cumsum(shared.value[code], dtype=np.float64, out=sums[1:])
            n = np.maximum(np.diff(offsets) - ORDER + 1, 0)
            start = np.minimum(offsets[:-1], len(code))
            bits = (sums[start] - sums[start + n]) / np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(2**bits, mask=n == 0), pa.array(toxicity.worst_passages(batch["text"], toxic.value))], kind.names)

    return docs.mapInArrow(run, kind)


def thresholds(scored: DataFrame) -> DataFrame:
    """The ``low`` and ``high`` limit of each language, and of all under a null ``lang``."""
    limits = F.percentile_approx("perplexity", [TAIL, 1 - TAIL], 10_000)
    return (
        scored.filter("perplexity is not null").rollup("lang").agg(F.count("*").alias("n"), limits.alias("limits"), F.grouping("lang").alias("all"))
        .filter(f"all = 1 or n >= {MIN_TRUSTED} and lang is not null")
        .select("lang", F.col("limits")[0].alias("low"), F.col("limits")[1].alias("high"))
    )


def _labelled(docs: DataFrame, labels: DataFrame, kind: str) -> DataFrame:
    """All texts whose label is of this kind, stored, as they are read more than once.

    Most texts have no such label.  Spark is told to leave them out of the join's
    shuffle by a Bloom filter, which it does by default only for larger tables.
    """
    conf, before = docs.sparkSession.conf, {}
    for name, value in _BLOOM_FILTERS.items():
        before[name] = conf.get(name)
        conf.set(name, value)
    try:
        return stored(docs.select("doc_id", "text").join(labels.filter(kind), "doc_id", "left_semi"), "labelled-texts")
    finally:
        for name, value in before.items():
            conf.set(name, value)


def train_judge(docs: DataFrame, labels: DataFrame, columns: tuple[str, str]) -> Judge:
    """Train on all trusted and toxic texts.

    Words are learned from all but one in FOLDS, which sets the limit of toxicity.
    """
    share = docs.sparkSession.sparkContext.broadcast
    trusted, toxic = _labelled(docs, labels, TRUSTED), _labelled(docs, labels, TOXIC)
    words = toxicity.train(toxic.filter(_TAUGHT), trusted.filter(_TAUGHT))
    return Judge(share(train(trusted).astype(np.float16)), share(words), columns)


def _judged(scored: DataFrame, trusted: DataFrame, columns: tuple[str, str]) -> DataFrame:
    """Add ``accepted`` by the limits of the trusted scores."""
    worst = trusted.filter(f"not {_TAUGHT}").agg(F.percentile_approx("toxicity", 1 - TAIL, 10_000)).first()[0] or 0.0
    # Stored, so that Spark knows how small the table of languages is.
    limits = stored(thresholds(trusted), "perplexity-limits")
    every = limits.filter("lang is null").first() or {"low": None, "high": None}
    lang, low, high = (unused(scored, c) for c in ("its_lang", "low", "high"))
    own = limits.filter("lang is not null").select(F.col("lang").alias(lang), F.col("low").alias(low), F.col("high").alias(high))
    perplexity, toxic = map(F.col, columns)
    inside = perplexity.between(F.coalesce(low, F.lit(every["low"]).cast("double")), F.coalesce(high, F.lit(every["high"]).cast("double")))
    return (
        scored.join(own, F.col("lang") == F.col(lang), "left")
        .withColumn("accepted", F.coalesce(inside, F.lit(True)) & (toxic <= max(worst, MIN_TOXICITY)))
        .drop(lang, low, high)
    )


def _scores(docs: DataFrame, labels: DataFrame, columns: tuple[str, str]) -> tuple[Judge, DataFrame, DataFrame]:
    """The trained judge, the scores of all documents, and those of the trusted ones."""
    judge = train_judge(docs, labels, columns)
    plain = judge._replace(columns=("perplexity", "toxicity"))
    scored = stored(add_scores(docs.select("doc_id", "text", "lang"), plain).drop("text"), "text-scores")
    return judge, scored, scored.join(labels.filter(TRUSTED), "doc_id", "left_semi")


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by its perplexity and its worst passage.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) names the trusted texts:
    quality 1 and not toxic.  The model is trained on all of them, and the limits
    come from all of them.  Texts with toxic 1 teach which words are toxic, against
    trusted texts.

    Returns the columns of ``docs`` and ``perplexity`` and ``accepted``, which
    replace columns of these names.  Texts too short for a perplexity are
    accepted, as are all where no text is trusted.  A document without a
    language is held against the limits of all languages.
    """
    docs = docs.drop("perplexity", "accepted")
    columns = ("perplexity", unused(docs, "toxicity"))
    judge, _, trusted = _scores(docs, labels, columns)
    return _judged(add_scores(docs, judge), trusted, columns).drop(columns[1])


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's language, perplexity and whether it is accepted.

    The result of ``classify`` without the texts, which are scored only once.
    """
    columns = ("perplexity", "toxicity")
    _, scored, trusted = _scores(docs, labels, columns)
    return _judged(scored, trusted, columns).select("doc_id", "lang", "perplexity", "accepted")
