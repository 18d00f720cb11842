"""For-hire and high-volume trips, loaded from one folder of mixed monthly files."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import file_paths, use_utc
from tripflow.sources.files import READERS, read_by_extension

LOG = logging.getLogger(__name__)

SERVICES = ("fhv", "fhvhv")
COLUMNS = ["service", "hvfhs_license_num", "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid",
           "shared_ride", "affiliated_base_number", "source_file"]


def service_of(path: str) -> str:
    """'fhvhv' of '/raw/fhvhv_tripdata_2023-01.parquet'."""
    return path.rsplit("/", 1)[-1].split("_tripdata")[0]


def one_layout(trips: DataFrame, service: str) -> DataFrame:
    """Trips of either service with the same columns; what a service lacks is NULL."""
    absent = {c: F.lit(None).cast("string") for c in ("hvfhs_license_num", "affiliated_base_number") if c not in trips.columns}
    shared = F.coalesce(F.col("SR_Flag").cast("string").isin("1", "Y"), F.lit(False))
    return trips.withColumns({**absent, "service": F.lit(service), "shared_ride": shared}).select(
        *(F.col(c).alias(c) for c in COLUMNS))


def load_for_hire_files(spark: SparkSession, folder: str, out: str) -> list[str]:
    """Load all for-hire files of ``folder``, CSV or Parquet, into one table at ``out``.

    Each file is read by its own format and in its service's declared columns.  The
    rows need no shuffle: every task writes what it has read.  Returns the paths of
    the files that were left out, as they are of another kind or service.
    """
    use_utc(spark)
    paths = file_paths(spark, folder)
    own = {s: [p for p in paths if service_of(p) == s and p.endswith(tuple(READERS))] for s in SERVICES}
    left_out = [p for p in paths if p not in own.get(service_of(p), ())]
    for path in left_out:
        LOG.warning("not loaded: %s", path)
    parts = [one_layout(read_by_extension(spark, files, s), s) for s, files in own.items() if files]
    if not parts:
        raise ValueError(f"no for-hire trip files in {folder}")
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").partitionBy("service").parquet(out)
    return left_out


def for_hire_trips(spark: SparkSession, path: str) -> DataFrame:
    """The loaded trips of both services."""
    return spark.read.parquet(path).select(COLUMNS)


FOR_HIRE_TRIPS_SQL = """
SELECT 'fhv' AS service, NULL AS hvfhs_license_num, nullif(dispatching_base_num, '') AS dispatching_base_num, pickup_datetime, dropoff_datetime,
  PUlocationID AS pulocationid, DOlocationID AS dolocationid, coalesce(SR_Flag = 1, false) AS shared_ride,
  nullif(affiliated_base_number, '') AS affiliated_base_number, source_file FROM fhv_trips
UNION ALL SELECT 'fhvhv', hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
  coalesce(SR_Flag = 'Y', false), NULL, source_file FROM hvfhv_trips"""
