"""Loads and marts that are repeated, interrupted or lose their rows; answers by hand."""

import os
import shutil

from pyspark.sql import functions as F

from tripflow.operators.storage import delete_where, register_external
from tripflow.plans import load_jobs as lj
from tripflow.plans import reports, tip_model, warehouse_build
from tripflow.plans.inputs import TripTables
from tripflow.session import run_dir


def _tables(spark):
    return TripTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_incremental_load_repeats_without_adding_rows(spark):
    rows = [("a", "2023-01-01 00:00:00"), ("b", "2023-01-02 00:00:00"), ("c", "2023-01-02 00:00:00")]
    source = spark.createDataFrame(rows, "k string, t string").select("k", F.col("t").cast("timestamp").alias("t"))
    target = f"{run_dir(spark, 'feed')}/table"
    assert lj.load_incremental(spark, source.limit(2), "t", target, "2022-01-01 00:00:00") == 2
    assert lj.load_incremental(spark, source, "t", target, "2022-01-01 00:00:00") == 3
    assert lj.load_incremental(spark, source, "t", target, "2022-01-01 00:00:00") == 3


def test_emptied_month_leaves_the_mart(spark):
    t = _tables(spark)
    known = t.zones.filter("Borough != 'Unknown'").first().LocationID
    trip = t.green.limit(1).withColumns({
        "VendorID": F.lit(1), "lpep_pickup_datetime": F.lit("2021-05-03 10:00:00").cast("timestamp_ntz"),
        "PULocationID": F.lit(known), "DOLocationID": F.lit(known)})
    path, none = f"{run_dir(spark, 'mart')}/mart", t.yellow.limit(0)
    warehouse_build.update_mart(spark, path, trip, none, t.zones, trip, none)
    assert warehouse_build.read_mart(spark, path).count() == 1
    # The month's only trip now starts outside the known zones.
    moved = trip.withColumn("PULocationID", F.lit(999))
    warehouse_build.update_mart(spark, path, moved, none, t.zones, moved, none)
    assert warehouse_build.read_mart(spark, path).count() == 0


def test_a_second_delete_writes_nothing(spark):
    path = f"{run_dir(spark, 'deleted')}/rows"
    spark.range(10).write.parquet(path)
    register_external(spark, "deleted_once", path)
    first = delete_where(spark, "deleted_once", F.col("id") > 6).inputFiles()
    again = delete_where(spark, "deleted_once", F.col("id") > 6)
    assert again.count() == 7 and again.inputFiles() == first
    spark.sql("DROP TABLE deleted_once")


def test_replaced_trips_get_a_model_of_their_own(spark, tmp_path):
    names = set()
    for at in (1_600_000_000, 1_700_000_000):
        file = shutil.copy(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "yellow_trips.parquet"), tmp_path)
        os.chmod(file, 0o644)
        os.utime(file, (at, at))
        names |= {tip_model.tip_model_name(spark, str(tmp_path)) for _ in range(2)}
    assert len(names) == 2


def test_equal_means_share_a_rank_in_any_order(spark):
    t = _tables(spark)
    one, two = (reports.route_price_ranking(t.green.repartition(n, *c), t.zones) for n, c in ((1, ["VendorID"]), (7, ["total_amount"])))
    assert one.exceptAll(two).count() == 0


def test_each_folder_has_its_own_tip_model(spark):
    names = {tip_model.tip_model_name(spark, os.path.join(os.environ["TEST_DATA_DIR"], d)) for d in ("sf0.001", "sf0.01")}
    assert len(names) == 2
