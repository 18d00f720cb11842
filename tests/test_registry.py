"""A history kept in several loads equals one that is built at once."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from tripflow.operators.joins import version_as_of
from tripflow.plans import load_jobs as lj
from tripflow.plans import registry
from tripflow.session import run_dir
from tripflow.sources.tables import load_table


def test_version_in_force(spark):
    versions = spark.createDataFrame([("a", "2022-01-01", "2022-01-05 12:00:00", 1), ("a", "2022-01-05 12:00:00", None, 2)], "k string, f string, t string, v int")
    versions = versions.select("k", F.to_timestamp("f").alias("valid_from"), F.to_timestamp("t").alias("valid_to"), "v")
    rows = [("a", "2021-12-31 23:59:59", None), ("a", "2022-01-01 00:00:00", 1), ("a", "2022-01-05 11:59:59", 1), ("a", "2022-01-05 12:00:00", 2),
            ("a", "2030-01-01 00:00:00", 2), ("b", "2022-01-02 00:00:00", None), (None, "2022-01-02 00:00:00", None), ("a", None, None)]
    trips = spark.createDataFrame(rows * 2, "key string, at string, want int").withColumn("time", F.to_timestamp("at"))
    found = version_as_of(trips, versions, "key", "k", "time").collect()
    assert len(found) == 2 * len(rows) and all(r.v == r.want for r in found)
