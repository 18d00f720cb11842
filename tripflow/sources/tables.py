"""Declared schemas of the raw trip tables and a loader for stored tables.

Raw tables are read against a declared schema, never an inferred one, so a
month whose file stores a column with another type is caught at the scan
instead of silently changing the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.session import use_utc

# Column order and types of the raw yellow taxi trip files.
YELLOW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

# Column order and types of the raw green taxi trip files.
GREEN_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.TimestampType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("trip_type", T.IntegerType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

# Column order and types of the raw for-hire vehicle trip files.
FHV_SCHEMA = T.StructType(
    [
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("PUlocationID", T.IntegerType()),
        T.StructField("DOlocationID", T.IntegerType()),
        T.StructField("SR_Flag", T.IntegerType()),
        T.StructField("affiliated_base_number", T.StringType()),
    ]
)

# Column order and types of the raw high-volume for-hire trip files.
FHVHV_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("SR_Flag", T.StringType()),
    ]
)

# Zone lookup: id, borough, zone name and service zone.
ZONES_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

TRIP_SCHEMAS = {"yellow": YELLOW_SCHEMA, "green": GREEN_SCHEMA, "fhv": FHV_SCHEMA, "fhvhv": FHVHV_SCHEMA}


def as_instants(df: DataFrame) -> DataFrame:
    """Turn zone-less wall-clock columns into ``timestamp`` columns.

    The session is pinned to UTC first, so the instant prints as the
    recorded wall-clock time.
    """
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    use_utc(df.sparkSession)
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` under ``base_dir`` with instant times."""
    return as_instants(spark.read.parquet(table_path(base_dir, name)))
