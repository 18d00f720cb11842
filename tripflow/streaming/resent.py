"""Rides passed on once, though their producers resend messages.

Spark's own deduplication within a watermark drops whatever arrives behind the
watermark, and keeps any one of several copies.  Here no ride may get lost and the
first copy counts, so each micro-batch is compared with what was published lately.
The published topic itself is that memory: it is stored by hour, and only the hours
around a batch's messages are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import path_exists, run_dir
from tripflow.streaming import messages as msg
from tripflow.streaming.sinks import drain

RESENT_WITHIN_SECONDS = 600


def _hour(seconds: Column) -> Column:
    return F.floor(seconds / 3600).cast("int")


class FirstCopySink:
    """Publishes the first copy of each message, equal in key and value, to ``path``.

    A copy is dropped if one was published less than ``within`` seconds before it or
    after it, or earlier in its own micro-batch.  Files are stored by hour and batch,
    so a batch that runs again replaces its own output.
    """

    def __init__(self, path: str, within: int = RESENT_WITHIN_SECONDS):
        self.path = path
        self.within = within

    def _published_near(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        at = F.unix_seconds("timestamp")
        hours = batch.select(F.explode(F.array(*(_hour(at + s) for s in (-self.within, 0, self.within)))).alias("hour")).distinct()
        folders = [f"{self.path}/hour={r.hour}" for r in hours.collect()]
        folders = [f for f in folders if path_exists(batch.sparkSession, f)]
        if not folders:
            return None
        return batch.sparkSession.read.option("basePath", self.path).parquet(*folders).filter(F.col("batch") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("key", "value").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first")).select(
            "key", "value", "first.*")
        near = self._published_near(batch, batch_id)
        if near is not None:
            new, old = first.alias("new"), near.alias("old")
            apart = F.abs(F.unix_micros("new.timestamp") - F.unix_micros("old.timestamp"))
            first = new.join(old, F.col("new.key").eqNullSafe(F.col("old.key")) & F.col("new.value").eqNullSafe(F.col("old.value"))
                             & (apart < self.within * 1_000_000), "left_anti")
        first.withColumns({"hour": _hour(F.unix_seconds("timestamp")), "batch": F.lit(batch_id)}).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(self.path)


def stream_resent_rides(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish each ride once to a topic of its own; the published messages."""
    root = root or run_dir(spark, "resent_rides")
    rides = msg.topic(msg.read_message_files(spark, base_dir), "rides").select("key", "value", "timestamp", "partition", "offset")
    drain(rides.writeStream.foreachBatch(FirstCopySink(f"{root}/topic")), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/topic").select("partition", "offset", msg.text("key").alias("key"), msg.text("value").alias("value"))
