"""Column profiles computed in one aggregate per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts, NULLs, mean, sample deviation, extremes, sum and sign counts.

    Every statistic of every column comes from one scan and one aggregate,
    which Spark computes partially per task before a single-row merge.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(F.lit(1)).alias(f"rows{i}"), F.count_if(x.isNull()).alias(f"nulls{i}"),
            F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), F.sum(x).alias(f"sum{i}"),
            F.count_if(x > 0).alias(f"pos{i}"), F.count_if(x == 0).alias(f"zero{i}"),
            F.count_if(x < 0).alias(f"neg{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"rows{i}").alias("rows"),
            F.col(f"nulls{i}").alias("nulls"), F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"), F.col(f"sum{i}").alias("sum"),
            F.col(f"pos{i}").alias("positives"), F.col(f"zero{i}").alias("zeros"),
            F.col(f"neg{i}").alias("negatives"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(rows))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (NULL is one value) and their share.

    The window over the grouped result sees one row per distinct value.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def compare_counts(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key before and after a step, what was dropped and its share."""
    b = before.groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_rows"))
    a = after.groupBy(*keys).agg(F.count(F.lit(1)).alias("fact_rows"))
    j = b.join(a, list(keys), "full")
    raw = F.coalesce("raw_rows", F.lit(0)).cast("bigint")
    fact = F.coalesce("fact_rows", F.lit(0)).cast("bigint")
    return j.select(
        *keys, raw.alias("raw_rows"), fact.alias("fact_rows"), (raw - fact).alias("dropped"),
        F.try_divide((raw - fact).cast("double"), raw.cast("double")).alias("dropped_share"),
    )
