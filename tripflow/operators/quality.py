"""Data tests: each finds failing rows and reports a count per test.

All tests on one model are evaluated in one pass over it: rows are grouped
by the column tested for uniqueness (one shuffle, counted partially before
it) while the other tests' failures are summed along, and a final small
aggregate totals the groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


class DataQualityError(RuntimeError):
    """Raised when a test of severity 'error' fails."""


@dataclass(frozen=True)
class Check:
    """One data test of a column: not_null, unique, accepted_values or relationships."""

    column: str
    test: str
    severity: str = "warn"
    values: tuple = ()
    parent: DataFrame | None = None
    parent_column: str | None = None


def not_null(column: str, severity: str = "warn") -> Check:
    return Check(column, "not_null", severity)


def unique(column: str, severity: str = "warn") -> Check:
    return Check(column, "unique", severity)


def accepted_values(column: str, values: Sequence, severity: str = "warn") -> Check:
    return Check(column, "accepted_values", severity, values=tuple(values))


def relationships(column: str, parent: DataFrame, parent_column: str, severity: str = "warn") -> Check:
    return Check(column, "relationships", severity, parent=parent, parent_column=parent_column)


def run_checks(model_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failures per check on ``df``, as rows of (model, column, test, ...)."""
    spark = df.sparkSession
    rel_cols = {}
    t = df
    for i, c in enumerate(checks):
        if c.test == "relationships":
            keys = c.parent.select(F.col(c.parent_column).alias(f"_k{i}")).distinct()
            t = t.join(keys, t[c.column] == keys[f"_k{i}"], "left")
            rel_cols[i] = f"_k{i}"
    exprs: dict[int, Column] = {}
    for i, c in enumerate(checks):
        col = F.col(c.column)
        if c.test == "not_null":
            exprs[i] = F.count_if(col.isNull())
        elif c.test == "accepted_values":
            exprs[i] = F.count_if(col.isNotNull() & ~col.isin(*c.values))
        elif c.test == "relationships":
            exprs[i] = F.count_if(col.isNotNull() & F.col(rel_cols[i]).isNull())
    counts: dict[int, int] = {}
    uniques = [i for i, c in enumerate(checks) if c.test == "unique"]
    if uniques:
        # The first uniqueness test shares the pass: rows are counted per key
        # (partially, before the shuffle) together with every other test's
        # failures, then one small aggregate sums the groups.
        first = uniques.pop(0)
        key = checks[first].column
        per_key = t.groupBy(F.col(key).alias("_key")).agg(
            F.count(F.lit(1)).alias("_n"), *[e.alias(f"c{i}") for i, e in exprs.items()])
        row = per_key.agg(
            F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)).alias(f"c{first}"),
            *[F.sum(f"c{i}").alias(f"c{i}") for i in exprs]).first()
        counts[first] = row[f"c{first}"]
        counts.update({i: row[f"c{i}"] or 0 for i in exprs})
    elif exprs:
        row = t.agg(*[e.alias(f"c{i}") for i, e in exprs.items()]).first()
        counts.update({i: row[f"c{i}"] for i in exprs})
    for i in uniques:
        col = checks[i].column
        counts[i] = df.filter(F.col(col).isNotNull()).groupBy(col).count().filter("count > 1").count()
    rows = [
        (model_name, c.column, c.test, c.severity, int(counts[i]),
         "pass" if counts[i] == 0 else c.severity)
        for i, c in enumerate(checks)
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def enforce(report: DataFrame) -> DataFrame:
    """Raise when a test of severity 'error' failed; warnings only report."""
    errors = report.filter(F.col("status") == "error").collect()
    if errors:
        failed = ", ".join(f"{r.model}.{r.column_name} {r.test} ({r.failures})" for r in errors)
        raise DataQualityError(f"data tests failed: {failed}")
    return report


def row_assertions(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows failing each named rule; a rule that is NULL counts as failed.

    One aggregate evaluates every rule, then the row is unpivoted.
    """
    wide = df.agg(*[F.count_if(~F.coalesce(rule, F.lit(False))).alias(f"r{i}")
                    for i, rule in enumerate(rules.values())])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("failures"))
                      for i, name in enumerate(rules)])
    return wide.select(F.inline(pairs)).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def freshness(df: DataFrame, column: str, as_of: str, max_age_hours: float) -> DataFrame:
    """Age of the newest ``column`` value at ``as_of``; 'error' past the limit."""
    newest = df.agg(F.max(column).alias("newest_loaded_at"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("newest_loaded_at")) / 3.6e9
    return newest.select("newest_loaded_at", age.alias("age_hours")).withColumn(
        "status", F.when(F.col("age_hours") > max_age_hours, "error").otherwise("pass"))
