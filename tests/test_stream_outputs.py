"""What stream jobs leave in their sinks and in their state."""

import json

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_dir
from tripflow.session import run_dir
from tripflow.streaming import jobs as sj


def _green(minute, offset, pickup=1):
    """Made up for the test: a green trip that ends so many minutes after midnight."""
    at = pd.Timestamp("2023-10-02", tz="UTC") + pd.Timedelta(minutes=minute)
    value = {"lpep_dropoff_datetime": str(at)[:19], "PULocationID": pickup, "DOLocationID": 2}
    return {"key": None, "value": json.dumps(value).encode(), "topic": "green_trips", "partition": 0, "offset": offset, "timestamp": at, "timestampType": 0}


def test_only_closed_sessions_reach_the_sink(spark, tmp_path):
    kind = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                      ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32())])
    root = run_dir(spark, "streak")

    def run(name, rows):
        pq.write_table(pa.Table.from_pylist(rows, kind), tmp_path / f"ride_messages-{name}.parquet")
        found = {r.PULocationID: r.longest_streak for r in sj.stream_longest_streak(spark, str(tmp_path), root=root).collect()}
        state = spark.read.format("statestore").load(f"{root}/_checkpoint").count()
        return found, sorted(r.trips for r in spark.read.parquet(f"{root}/sessions").collect()), state

    assert run("a", [_green(m, m) for m in (0, 3, 6, 60, 62)]) == ({1: 3}, [3], 1)
    # The open session goes on after the restart; the last trip closes all before it.
    assert run("b", [_green(m, m) for m in (64, 66, 300)]) == ({1: 4}, [3, 4], 1)


def test_topics_hold_keyed_messages(spark):
    for job, key in ((sj.stream_rides_pickup_join, "zone_key"), (sj.stream_merge_topics_pickup_counts, "PULocationID")):
        root = run_dir(spark, "topic")
        rows = job(spark, data_dir("sf0.001"), root=root).count()
        topic = spark.read.parquet(f"{root}/topic")
        assert topic.columns == ["key", "value"] and rows
        assert topic.filter(~F.col("key").eqNullSafe(F.get_json_object("value", f"$.{key}"))).count() == 0
