"""Counts that depend on the order of messages, over several batches and slices."""

import datetime as dt

import pytest

from tripflow.session import run_dir
from tripflow.streaming import ordered
from tripflow.streaming.ordered import RunningCountSink, WindowCountSink


def _messages(spark, rows):
    """Made up for the test: messages given by partition, offset, key and minute."""
    start = dt.datetime(2023, 10, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, o, k, start + dt.timedelta(minutes=m)) for p, o, k, m in rows],
                                 "partition int, offset long, key string, timestamp timestamp")


@pytest.fixture(params=[3, 100_000])
def slices(request, monkeypatch):
    monkeypatch.setattr(ordered, "SLICE_OFFSETS", request.param)


def test_running_counts_go_on_after_each_batch(spark, slices):
    sink = RunningCountSink(run_dir(spark, "running"))
    rows = [(o % 2, o, "busy" if o % 5 else None, 0) for o in range(40)]
    for k in (0, 1, 1, 2):  # The second batch runs twice, as after a failure.
        sink(_messages(spark, rows[15 * k:15 * (k + 1)]), k)
    seen, expected = {}, set()
    for k in range(3):
        for p, o, key, _ in sorted(rows[15 * k:15 * (k + 1)], key=lambda r: r[:2]):
            seen[key] = seen.get(key, 0) + 1
            expected.add((p, o, key, seen[key]))
    found = [tuple(r) for r in sink.changes(spark).select("partition", "offset", "key", "count").collect()]
    assert set(found) == expected and len(found) == len(rows)


def test_windows_leave_the_state_after_their_grace_time(spark, slices):
    path = run_dir(spark, "windows")
    sink = WindowCountSink(path, 60, 3600)

    def run(batch_id, rows):
        sink(_messages(spark, rows), batch_id)
        stored = spark.read.parquet(f"{path}/windows/_batch={batch_id}").filter("not final").collect()
        found = {(r.window_start.minute + 60 * r.window_start.hour, r.key): r["count"] for r in sink.current(spark).collect()}
        return {(r.partition, r.key, r["count"]) for r in stored}, found, sink.dropped(spark)

    assert run(0, [(0, 1, "a", 0), (0, 2, "a", 0.5), (0, 5, None, 2), (1, 1, "a", 0)]) == (
        {(0, None, 1), (0, "a", 2), (1, "a", 1)}, {(0, "a"): 3, (2, None): 1}, 0)
    # An hour after the first window's end a message still counts, a moment later none does.
    for _ in range(2):
        assert run(1, [(0, 6, "b", 61), (0, 7, "a", 0), (0, 8, "b", 61.5), (0, 9, "a", 0)]) == (
            {(0, None, 1), (0, "b", 2), (1, "a", 1)}, {(0, "a"): 4, (2, None): 1, (61, "b"): 2}, 1)
    # The other partition has a time of its own; all that is old leaves the state.
    assert run(2, [(1, 2, "a", 0), (1, 3, "c", 300), (0, 10, "c", 300), (0, 11, "a", 0)]) == (
        {(0, "c", 1), (1, "c", 1)}, {(0, "a"): 5, (2, None): 1, (61, "b"): 2, (300, "c"): 2}, 2)
