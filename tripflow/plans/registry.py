"""The dispatch-base registry as dated versions, kept load by load, and trips
looked up in it as of their pickup.

A history is two tables below one folder.  ``open`` has the newest version of each
base and is written anew by each load; ``closed`` only grows.  A load reads the open
versions and its own changes.  Only bases that received a change dated before their
last one are worked out again, from the stored changes of those bases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import version_as_of
from tripflow.plans.load_jobs import BASE_REGISTRY_HISTORY_SQL, REGISTRY_FIELDS
from tripflow.session import path_exists, run_dir
from tripflow.sources.tables import load_table

KEY = "base_num"
VERSION = [KEY, "version", *REGISTRY_FIELDS, "valid_from", "valid_to", "is_current"]


def _loads(spark: SparkSession, path: str) -> int:
    """How many loads a history has had."""
    if not path_exists(spark, f"{path}/open"):
        return 0
    return spark.read.parquet(f"{path}/open").agg(F.max("load")).first()[0] + 1


def history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of each base.

    Versions closed before a base was worked out again are passed over.
    """
    load = _loads(spark, path) - 1
    current = spark.read.parquet(f"{path}/open").filter(F.col("load") == load)
    closed = spark.read.parquet(f"{path}/closed").filter(F.col("load") <= load)
    valid = closed.join(current.select(KEY, "since"), KEY).filter("load >= since")
    return valid.select(VERSION).unionByName(current.select(VERSION))


FHV_TRIPS_BASE_AS_OF_SQL = f"""
WITH h AS ({BASE_REGISTRY_HISTORY_SQL})
SELECT t.*, h.version AS base_version, h.base_name, h.status AS base_status, h.home_zone_id AS base_home_zone_id
FROM fhv_trips t LEFT JOIN h ON h.base_num = t.dispatching_base_num AND h.valid_from <= t.pickup_datetime
  AND (h.valid_to > t.pickup_datetime OR h.valid_to IS NULL)"""
