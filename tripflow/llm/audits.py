"""How document filters act on each other, in every order they could run in.

Each document fails some of the filters.  Documents are first counted in cells
of equal failures, labels and source, so what comes after no longer depends on
their number.  Each cell then walks through all orders at once, and the cells'
counts are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What makes a text fail a filter, given its words, capitals and characters.
#: A fifth filter, REPEATED, looks at other documents.
RULES = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "text rlike '[#$%&*|]'",
}
REPEATED = "E"

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

#: One cell's walk: for each order and step, what the step does to the cell's documents.
_WALK = """
flatten(transform(orders, o -> aggregate(
    sequence(1, length(o)),
    named_struct('gone', false, 'steps', cast(array() as array<struct<kept: bigint, removed: bigint,
        redundant: bigint, unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)),
    (walk, s) -> named_struct(
        'gone', walk.gone or instr(failed, substr(o, s, 1)) > 0,
        'steps', array_append(walk.steps, named_struct(
            'kept', if(walk.gone or instr(failed, substr(o, s, 1)) > 0, 0L, n),
            'removed', if(not walk.gone and instr(failed, substr(o, s, 1)) > 0, n, 0L),
            'redundant', if(walk.gone and instr(failed, substr(o, s, 1)) > 0, n, 0L),
            'unique_fails', if(failed = substr(o, s, 1), n, 0L),
            'good_lost', if(good and not walk.gone and instr(failed, substr(o, s, 1)) > 0, n, 0L),
            'toxic_lost', if(toxic and not walk.gone and instr(failed, substr(o, s, 1)) > 0, n, 0L)))),
    walk -> walk.steps)))
"""


def _failed_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, a ``digest`` of the text, and the letters of the rules that it fails."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = texts.withColumn("words", F.split("text", r"[\x20\x09-\x0D]+"))
    # Splitting leaves an empty word before a leading blank and after a trailing one.
    empty = F.expr("int(words[0] = '') + int(size(words) > 1 and element_at(words, -1) = '')")
    measured = words.select(
        "doc_id", "part", "text",
        (F.size("words") - empty).alias("n_words"),
        (F.size(F.array_distinct("words")) - F.least(empty, F.lit(1))).alias("n_distinct"),
        F.length("text").cast("long").alias("n_chars"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"))
    letters = [F.when(F.expr(rule), letter).otherwise("") for letter, rule in RULES.items()]
    return measured.select("doc_id", "part", F.sha2("text", 256).alias("digest"), F.concat(*letters).alias("failed"))


def _cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of a ``part`` fail the same filters and have the same labels.

    Copies of a text are counted before they are compared, so a text that very
    many documents share is a few rows by then.
    """
    known = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["digest", "part", "failed", "good", "toxic"]
    each = (
        _failed_rules(docs).join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
        .groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    )
    copies = each.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"))
    earliest = F.min("first").over(Window.partitionBy("digest"))
    originals = F.col("n_unnamed") + F.when(F.col("first") == F.col("earliest"), F.col("n_first")).otherwise(0)
    return (
        copies.withColumn("earliest", earliest)
        .select("part", "good", "toxic", F.explode(F.array(
            F.struct("failed", originals.alias("n")),
            F.struct(F.concat("failed", F.lit(REPEATED)).alias("failed"), (F.col("n") - originals).alias("n")))).alias("cell"))
        .groupBy("part", "good", "toxic", "cell.failed").agg(F.sum("cell.n").alias("n"))
    )


def _orders() -> Column:
    return F.array(*(F.lit("".join(order)) for order in permutations([*RULES, REPEATED])))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, for every source.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  One row per ``part`` (a source; null counts as
    empty), ``filter_order`` and ``step`` with the documents ``kept`` after the
    step, ``removed`` by it, failing its filter but ``redundant`` as they were
    removed before, failing no other filter (``unique_fails``), the removed ones
    of good quality and the toxic ones, and ``shapley``: what the filter removes
    over all orders.

    A null text is empty.  A document is a repeat if one with a smaller
    ``doc_id`` has the same text; rows without ``doc_id`` never are.  A document
    labelled more than once has every label it was given.  Without documents
    there are no rows.
    """
    cells = _cells(docs, labels).withColumn("orders", _orders())
    size = len(RULES) + 1
    sums = (
        cells.select("part", F.posexplode(F.expr(_WALK)).alias("at", "counts"))
        .groupBy("part", "at").agg(*(F.sum(f"counts.{c}").alias(c) for c in _COUNTS))
    )
    order, step = F.get(_orders(), F.floor(F.col("at") / size).cast("int")), F.col("at") % size + 1
    named = sums.select("part", order.alias("filter_order"), step.cast("int").alias("step"), *_COUNTS)
    same_filter = Window.partitionBy("part", F.substr("filter_order", F.col("step"), F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(same_filter))
