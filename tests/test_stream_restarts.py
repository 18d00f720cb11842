"""Streams that stop half way and start again from their checkpoint."""

import shutil

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, data_dir
from tripflow.session import run_dir
from tripflow.streaming import enrich as se
from tripflow.streaming import jobs as sj

JOBS = {
    se.stream_fact_rides: se.STREAM_FACT_RIDES_SQL,
    sj.stream_vendor_sliding_counts: sj.STREAM_VENDOR_SLIDING_COUNTS_SQL,
    sj.stream_price_branch: sj.STREAM_PRICE_BRANCH_SQL,
    sj.stream_payment_type_counts: sj.STREAM_PAYMENT_TYPE_COUNTS_SQL,
    sj.stream_merge_topics_pickup_counts: sj.STREAM_MERGE_TOPICS_PICKUP_COUNTS_SQL,
    sj.stream_payment_sessions: sj.STREAM_PAYMENT_SESSIONS_SQL,
    sj.stream_popular_destination_5min: sj.STREAM_POPULAR_DESTINATION_5MIN_SQL,
    sj.stream_rides_pickup_join: sj.STREAM_RIDES_PICKUP_JOIN_SQL,
    sj.stream_route_stats: sj.STREAM_ROUTE_STATS_SQL,
    sj.stream_latest_dropoff_zones: sj.STREAM_LATEST_DROPOFF_ZONES_SQL,
    sj.stream_key_changelog: sj.STREAM_KEY_CHANGELOG_SQL,
    sj.stream_state_expiry: sj.STREAM_STATE_EXPIRY_SQL,
}


@pytest.fixture(scope="module")
def halves():
    """The messages in the order of their arrival, cut in two."""
    messages = pq.read_table(f"{data_dir('sf0.001')}/ride_messages.parquet").sort_by(
        [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    middle = messages.num_rows // 2
    return messages.slice(0, middle), messages.slice(middle)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_restarted_job_equals_one_run(spark, halves, tmp_path, job):
    shutil.copy(f"{data_dir('sf0.001')}/taxi_zones.parquet", tmp_path)
    root = run_dir(spark, "restart")
    for k, half in enumerate(halves):
        pq.write_table(half, tmp_path / f"ride_messages-{k}.parquet")
        result = job(spark, str(tmp_path), root=root)
    assert_same_rows(result, JOBS[job], data_dir("sf0.001"))
