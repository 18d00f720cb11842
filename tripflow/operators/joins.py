"""Join helpers: SQL ``NOT IN`` and joins of close times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(value: Column, has_null_key: Column, matched: Column) -> Column:
    """Three-valued ``value NOT IN (keys)`` from a left-join match flag.

    ``matched`` is true when the value found a key; ``has_null_key`` is true
    when the key set holds a NULL.  The result is NULL (unknown) when the
    value is NULL, or when it is unmatched but a NULL key exists.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("boolean"))
        .when(matched, F.lit(False))
        .when(has_null_key, F.lit(None).cast("boolean"))
        .otherwise(F.lit(True))
    )


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, within_seconds: int,
                  extra: Column | None = None) -> DataFrame:
    """Inner-join rows with equal keys whose times are at most ``within_seconds`` apart.

    Times are cut into buckets as wide as the tolerance; each left row is
    copied into its own and the two adjacent buckets, and the join is an
    equi-join on (key, bucket) plus the exact time range.  A matching pair
    meets in exactly one bucket, and a busy key is spread over its buckets
    instead of landing in one task.  The same expression serves batch tables
    and streams: with watermarks on both time columns, the time bound lets
    Spark drop join state that can no longer match.
    """
    width = int(within_seconds)
    bucket = (F.floor(F.unix_seconds(F.col(left_time)) / width)).cast("bigint")
    lcopies = left.withColumn("_bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    rbucketed = right.withColumn("_rbucket", F.floor(F.unix_seconds(F.col(right_time)) / width).cast("bigint"))
    span = F.expr(f"INTERVAL {width} SECONDS")
    cond = ((F.col(left_key) == F.col(right_key)) & (F.col("_bucket") == F.col("_rbucket"))
            & (F.col(right_time) >= F.col(left_time) - span)
            & (F.col(right_time) <= F.col(left_time) + span))
    if extra is not None:
        cond = cond & extra
    return lcopies.join(rbucketed, cond, "inner").drop("_bucket", "_rbucket")


def version_as_of(rows: DataFrame, versions: DataFrame, key: str, version_key: str, time: str, bucket_seconds: int = 86_400) -> DataFrame:
    """Add to each row the version of its key that was in force at its time.

    ``versions`` has ``valid_from`` and ``valid_to`` (exclusive, NULL for the open
    one), which don't overlap within a key.  Rows without such a version keep NULLs.

    Rows are dealt into buckets of time, so a busy key is spread over many tasks.
    Each bucket that has rows gets the versions in force within it: the one that it
    starts with, however old, and those that begin inside.
    """
    bucket = F.floor(F.unix_seconds(F.col(time)) / bucket_seconds)
    dealt = rows.withColumn("_bucket", bucket)
    used = dealt.select(F.col(key).alias("_key"), "_bucket").distinct()
    start = F.timestamp_seconds(F.col("_bucket") * bucket_seconds)
    end = F.timestamp_seconds((F.col("_bucket") + 1) * bucket_seconds)
    in_bucket = used.join(versions, (F.col("_key") == F.col(version_key)) & (F.col("valid_from") < end)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > start))).drop(version_key)
    in_bucket = in_bucket.withColumnRenamed("_bucket", "_of_bucket")
    in_force = (F.col("valid_from") <= F.col(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(time)))
    matched = dealt.join(in_bucket, (F.col(key) == F.col("_key")) & (F.col("_bucket") == F.col("_of_bucket")) & in_force, "left")
    return matched.drop("_bucket", "_of_bucket", "_key", "valid_from", "valid_to")
