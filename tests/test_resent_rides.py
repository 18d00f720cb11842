"""Each ride is passed on once, however its copies are spread over batches."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import data_dir
from tripflow.session import run_dir
from tripflow.streaming.resent import stream_resent_rides

ENVELOPE = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                      ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32())])


def _message(minute, offset, key=b"1", value=b"ride", partition=0, topic="rides"):
    """Made up for the test: a message that arrives so many minutes after midnight."""
    at = pd.Timestamp("2023-10-02", tz="UTC") + pd.Timedelta(minutes=minute)
    return {"key": key, "value": value, "topic": topic, "partition": partition, "offset": offset, "timestamp": at, "timestampType": 0}


def _run(spark, folder, root, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, ENVELOPE), folder / f"ride_messages-{name}.parquet")
    return sorted((r.partition, r.offset) for r in stream_resent_rides(spark, str(folder), root=root).collect())


def test_copies_are_dropped_within_and_across_batches(spark, tmp_path):
    root = run_dir(spark, "resent")
    first = [_message(58, 5), _message(57, 4), _message(58, 6, value=b"other"), _message(58, 7, key=None), _message(58, 8, key=None),
             _message(58, 1, topic="rides_csv")]
    assert _run(spark, tmp_path, root, "a", first) == [(0, 4), (0, 6), (0, 7)]
    # After a restart and in the next hour: two copies, a new ride and one that comes late.
    second = [_message(66, 9), _message(66, 10, key=None), _message(66, 11, key=b"2"), _message(5, 2, key=b"3", partition=1)]
    assert _run(spark, tmp_path, root, "b", second) == [(0, 4), (0, 6), (0, 7), (0, 11), (1, 2)]
    # Long after, the first ride is forgotten.
    assert _run(spark, tmp_path, root, "c", [_message(600, 12)]) == [(0, 4), (0, 6), (0, 7), (0, 11), (0, 12), (1, 2)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_ride_is_published_by_its_first_copy(spark, scale):
    sent = pd.read_parquet(f"{data_dir(scale)}/ride_messages.parquet").query("topic == 'rides'").sort_values(["timestamp", "partition", "offset"])
    first = sent.drop_duplicates(["key", "value"])
    found = stream_resent_rides(spark, data_dir(scale)).collect()
    assert {(r.partition, r.offset, r.key, r.value) for r in found} == {
        (r.partition, r.offset, r.key and r.key.decode(), r.value.decode()) for r in first.itertuples()}
    assert len(found) == len(first)
