"""Stream results that depend on the order of messages within their partition.

Two sinks need to know what came before a message: its key's running count, and the
newest time of its partition, by which it may be too late for its window.  Both cut a
micro-batch into slices of offsets.  Each slice is summed up on its own, the sums of
earlier slices are added, and only then are single messages looked at.  So a busy key
or partition is spread over many tasks.

What a sink remembers between batches is stored under the batch's id.  A batch that
runs again starts from the same state and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.session import path_exists
from tripflow.streaming.sinks import BATCH_COL, KeyedUpsertSink

SLICE_OFFSETS = 100_000


def _sliced(messages: DataFrame) -> DataFrame:
    return messages.withColumn("slice", F.floor(F.col("offset") / SLICE_OFFSETS))


def _earlier_slices(of: str) -> WindowSpec:
    return Window.partitionBy(of).orderBy("partition", "slice").rowsBetween(Window.unboundedPreceding, -1)


class RunningCountSink:
    """For every message, the number of its key's messages up to it, itself included.

    Messages count in the order of partition and offset; ones that are sent again count
    again.  Between batches only the total of each key is remembered.
    """

    def __init__(self, path: str):
        self.path = path
        self.totals = KeyedUpsertSink(f"{path}/totals", ["key"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = _sliced(batch.select("partition", "offset", "key"))
        sizes = rows.groupBy("key", "partition", "slice").agg(F.count("*").alias("size"))
        starts = sizes.withColumn("start", F.coalesce(F.sum("size").over(_earlier_slices("key")), F.lit(0)))
        if batch_id > 0:
            known = self.totals.current(batch.sparkSession, before=batch_id).select(F.col("key").alias("known"), "count")
            starts = starts.join(known, F.col("key").eqNullSafe(F.col("known")), "left").withColumn(
                "start", F.col("start") + F.coalesce("count", F.lit(0)))
        nth = F.row_number().over(Window.partitionBy("key", "partition", "slice").orderBy("offset"))
        row, start = rows.withColumn("nth", nth).alias("row"), starts.alias("start")
        same = F.col("row.key").eqNullSafe(F.col("start.key"))
        for c in ("partition", "slice"):
            same &= F.col(f"row.{c}") == F.col(f"start.{c}")
        changes = f"{self.path}/changes/{BATCH_COL}={batch_id}"
        row.join(start, same).select("row.partition", "row.offset", "row.key", (F.col("start.start") + F.col("nth")).alias("count")).write.mode(
            "overwrite").parquet(changes)
        self.totals(batch.sparkSession.read.parquet(changes).groupBy("key").agg(F.max("count").alias("count")), batch_id)

    def changes(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/changes").drop(BATCH_COL)


class WindowCountSink:
    """Counts messages by window of their time and key, and forgets old windows.

    A window is kept for ``grace_seconds`` after its end, by the newest time of a
    partition.  Then its count is final and leaves the state; a message of that
    partition that comes later still is dropped, and counted as such.
    """

    def __init__(self, path: str, window_seconds: int, grace_seconds: int):
        self.path = path
        self.window = window_seconds * 1_000_000
        self.grace = grace_seconds * 1_000_000

    def _expired(self, newest: Column) -> Column:
        return F.coalesce(newest - F.col("window_start") - self.window > self.grace, F.lit(False))

    def _stored(self, spark: SparkSession, what: str, batch_id: int) -> DataFrame | None:
        path = f"{self.path}/{what}/{BATCH_COL}={batch_id}"
        return spark.read.parquet(path) if path_exists(spark, path) else None

    def _store(self, df: DataFrame, what: str, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.path}/{what}/{BATCH_COL}={batch_id}")
        return self._stored(df.sparkSession, what, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clocks = self._stored(spark, "clocks", batch_id - 1)
        windows = self._stored(spark, "windows", batch_id - 1)

        at = F.unix_micros("timestamp")
        rows = _sliced(batch.select("partition", "offset", "key", at.alias("at"), (at - F.pmod(at, F.lit(self.window))).alias("window_start")))
        slices = rows.groupBy("partition", "slice").agg(F.max("at").alias("newest")).withColumn(
            "before", F.max("newest").over(_earlier_slices("partition"))).drop("newest")
        if clocks is not None:
            slices = slices.join(clocks.select("partition", "newest"), "partition", "left").withColumn(
                "before", F.greatest("before", "newest")).drop("newest")
        inside = Window.partitionBy("partition", "slice").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
        judged = rows.withColumn("inside", F.max("at").over(inside)).join(slices, ["partition", "slice"])
        late = self._expired(F.greatest("before", "inside"))
        arrived = self._store(judged.groupBy("partition", "window_start", "key").agg(
            F.count_if(~late).alias("count"), F.count_if(late).alias("late"), F.max("at").alias("newest")), "arrived", batch_id)

        seen = arrived.select("partition", "newest", "late")
        if clocks is not None:
            seen = seen.unionByName(clocks)
        clocks = self._store(seen.groupBy("partition").agg(F.max("newest").alias("newest"), F.sum("late").alias("late")), "clocks", batch_id)

        counts = arrived.filter("count > 0").select("partition", "window_start", "key", "count")
        if windows is not None:
            counts = counts.unionByName(windows.filter("not final").drop("final"))
        summed = counts.groupBy("partition", "window_start", "key").agg(F.sum("count").alias("count"))
        self._store(summed.join(clocks.select("partition", "newest"), "partition").withColumn("final", self._expired(F.col("newest"))).drop(
            "newest"), "windows", batch_id)

    def _newest_batch(self, spark: SparkSession) -> int:
        return spark.read.parquet(f"{self.path}/clocks").select(F.max(BATCH_COL)).scalar()

    def current(self, spark: SparkSession) -> DataFrame:
        """The count of every window and key so far: final ones, and those still in the state."""
        stored = spark.read.parquet(f"{self.path}/windows")
        return stored.filter(F.col("final") | (F.col(BATCH_COL) == self._newest_batch(spark))).groupBy(
            F.timestamp_micros("window_start").alias("window_start"), "key").agg(F.sum("count").alias("count"))

    def dropped(self, spark: SparkSession) -> int:
        """The number of messages that came too late."""
        clocks = spark.read.parquet(f"{self.path}/clocks")
        return clocks.filter(F.col(BATCH_COL) == self._newest_batch(spark)).agg(F.sum("late")).first()[0] or 0
