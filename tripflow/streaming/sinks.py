"""Stream sinks and a runner that drains the available input.

Every query has its own checkpoint folder.  ``foreachBatch`` sinks write
each micro-batch to a folder named by its batch id with overwrite, so a
batch replayed after a failure replaces its own output instead of adding
rows twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import path_exists
from pyspark.sql.streaming import DataStreamWriter

BATCH_COL = "_batch"


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query over all available input, then stop.

    ``availableNow`` processes what is there in one or more micro-batches
    and ends; restarting with the same checkpoint resumes after the last
    committed offsets.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def latest_per_keys(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    cols = [c for c in df.columns]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row")).select("_row.*")


class KeyedUpsertSink:
    """Upserts each micro-batch's changed rows into a table keyed by ``keys``.

    Batches land in ``path/_batch=<id>``; the current table holds, per key,
    the row of the newest batch.  Every ``snapshot_every`` batches the
    current table is also written to ``path_snapshots/upto=<id>``, so
    reading it takes the newest snapshot plus the batches after it instead
    of every batch since the stream began.
    """

    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 100):
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    @property
    def snapshots(self) -> str:
        return f"{self.path}_snapshots"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={batch_id}")
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._current_with_batch(batch.sparkSession).write.mode("overwrite") \
                .parquet(f"{self.snapshots}/upto={batch_id}")

    def _current_with_batch(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        deltas = spark.read.parquet(self.path)
        if before is not None:
            deltas = deltas.filter(F.col(BATCH_COL) < before)
        if path_exists(spark, self.snapshots):
            snaps = spark.read.parquet(self.snapshots)
            if before is not None:
                snaps = snaps.filter(F.col("upto") < before)
            upto = snaps.agg(F.max("upto")).first()[0]
            if upto is not None:
                base = snaps.filter(F.col("upto") == upto).drop("upto").withColumn(BATCH_COL, F.lit(upto))
                deltas = base.unionByName(deltas.filter(F.col(BATCH_COL) > upto))
        return latest_per_keys(deltas, self.keys, BATCH_COL)

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as of the last batch, or as it was ``before`` a batch."""
        return self._current_with_batch(spark, before).drop(BATCH_COL)


class SnapshotSink:
    """Keeps the whole result of every micro-batch; the newest is current."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        stored = spark.read.parquet(self.path)
        newest = stored.select(F.max(BATCH_COL)).scalar()
        return stored.filter(F.col(BATCH_COL) == newest).drop(BATCH_COL)
