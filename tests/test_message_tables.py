"""Stream jobs read a message table that is stored as a folder of files like a single file."""

import os
from collections import Counter

import pytest

from compare import data_dir
from tripflow.streaming import enrich as se
from tripflow.streaming import jobs as sj
from tripflow.streaming import resent as sr

JOBS = [
    se.stream_fact_rides,
    sj.stream_key_changelog,
    sj.stream_green_json_load,
    sj.stream_late_window_counts,
    sj.stream_latest_dropoff_zones,
    sj.stream_longest_streak,
    sj.stream_merge_topics_pickup_counts,
    sj.stream_payment_sessions,
    sj.stream_payment_type_counts,
    sj.stream_pickup_tumbling_upsert,
    sj.stream_price_branch,
    sj.stream_popular_destination_5min,
    sr.stream_resent_rides,
    sj.stream_rides_csv_parse,
    sj.stream_rides_pickup_join,
    sj.stream_route_stats,
    sj.stream_state_expiry,
    sj.stream_vendor_counts,
    sj.stream_vendor_sliding_counts,
    se.stream_tip_scoring,
]


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    base, tables = data_dir("sf0.001"), tmp_path_factory.mktemp("tables")
    for name in ("taxi_zones", "yellow_trips"):
        os.symlink(f"{base}/{name}.parquet", tables / f"{name}.parquet")
    spark.read.parquet(f"{base}/ride_messages.parquet").repartition(3).write.parquet(str(tables / "ride_messages.parquet"))
    return str(tables)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_folder_of_message_files_is_one_table(spark, folder_tables, job):
    def rows(tables):
        return Counter(str(r) for r in job(spark, tables).collect())

    found = rows(folder_tables)
    assert found and found == rows(data_dir("sf0.001"))
