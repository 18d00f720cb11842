"""Data-quality and profiling jobs over the raw tables and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import quality as dq
from tripflow.operators.profile import compare_counts, numeric_profile, value_shares
from tripflow.plans import warehouse as wh
from tripflow.plans.inputs import TripTables

PROFILED_TRIP_COLUMNS = [
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def staging_checks(zones: DataFrame, dropoff_severity: str) -> list[dq.Check]:
    """The data tests of a staging model."""
    return [
        dq.unique("tripid"),
        dq.not_null("tripid"),
        dq.relationships("pickup_locationid", zones, "LocationID"),
        dq.relationships("dropoff_locationid", zones, "LocationID", severity=dropoff_severity),
        dq.accepted_values("payment_type", [1, 2, 3, 4, 5, 6]),
    ]


def staging_test_report(stg_green: DataFrame, stg_yellow: DataFrame, dim: DataFrame,
                        zones: DataFrame) -> DataFrame:
    """Run the staging and dimension tests and report each with its status."""
    return (
        dq.run_checks("stg_green_tripdata", stg_green, staging_checks(zones, "error"))
        .unionByName(dq.run_checks("stg_yellow_tripdata", stg_yellow, staging_checks(zones, "warn")))
        .unionByName(dq.run_checks("dim_zones", dim, [dq.not_null("locationid", "error")]))
    )


def dq_staging_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TripTables(spark, base_dir)
    return staging_test_report(t.stg_green, t.stg_yellow, t.dim_zones, t.zones)


def dq_freshness(spark: SparkSession, base_dir: str, as_of: str = "2024-01-01 00:00:00",
                 max_age_hours: float = 6.0) -> DataFrame:
    return dq.freshness(TripTables(spark, base_dir).base_updates, "loaded_at", as_of, max_age_hours)


def trip_assertions(spark: SparkSession, base_dir: str) -> DataFrame:
    g = TripTables(spark, base_dir).green
    return dq.row_assertions(g, {
        "passenger_count > 0": F.col("passenger_count") > 0,
        "trip_distance > 0": F.col("trip_distance") > 0,
        "lpep_dropoff_datetime > lpep_pickup_datetime":
            F.col("lpep_dropoff_datetime") > F.col("lpep_pickup_datetime"),
        "fare_amount >= 0": F.col("fare_amount") >= 0,
        "total_amount >= 0": F.col("total_amount") >= 0,
    })


def profile_trip_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_profile(TripTables(spark, base_dir).yellow, PROFILED_TRIP_COLUMNS)


def profile_value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_shares(TripTables(spark, base_dir).yellow, "payment_type")


def profile_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw against fact trips per service and month: what modelling removed."""
    t = TripTables(spark, base_dir)
    month = F.date_trunc("month", "pickup_datetime").alias("month")
    raw = t.green.select(F.lit("Green").alias("service_type"),
                         F.col("lpep_pickup_datetime").alias("pickup_datetime")).unionByName(
        t.yellow.select(F.lit("Yellow").alias("service_type"),
                        F.col("tpep_pickup_datetime").alias("pickup_datetime")))
    return compare_counts(raw.select("service_type", month),
                          t.fact_trips.select("service_type", month), ["service_type", "month"])


# DuckDB statements of the same checks over the raw tables.

def _stg_checks_sql(model: str, stg_sql: str, dropoff_severity: str) -> str:
    return f"""
SELECT '{model}' AS model, 'tripid' AS column_name, 'unique' AS test, 'warn' AS severity,
  (SELECT count(*) FROM (SELECT tripid FROM ({stg_sql}) WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT '{model}', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM ({stg_sql}) WHERE tripid IS NULL)
UNION ALL SELECT '{model}', 'pickup_locationid', 'relationships', 'warn',
  (SELECT count(*) FROM ({stg_sql}) s WHERE pickup_locationid IS NOT NULL
     AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL))
UNION ALL SELECT '{model}', 'dropoff_locationid', 'relationships', '{dropoff_severity}',
  (SELECT count(*) FROM ({stg_sql}) s WHERE dropoff_locationid IS NOT NULL
     AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL))
UNION ALL SELECT '{model}', 'payment_type', 'accepted_values', 'warn',
  (SELECT count(*) FROM ({stg_sql}) WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))"""


DQ_STAGING_TESTS_SQL = f"""
WITH c AS ({_stg_checks_sql('stg_green_tripdata', wh.STG_GREEN_TRIPS_SQL, 'error')}
UNION ALL {_stg_checks_sql('stg_yellow_tripdata', wh.STG_YELLOW_TRIPS_SQL, 'warn')}
UNION ALL SELECT 'dim_zones', 'locationid', 'not_null', 'error', (SELECT count(*) FROM taxi_zones WHERE LocationID IS NULL))
SELECT model, column_name, test, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM c"""

DQ_FRESHNESS_SQL = """
SELECT max(loaded_at) AS newest_loaded_at,
  (epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(max(loaded_at))) / 3.6e9 AS age_hours,
  CASE WHEN (epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(max(loaded_at))) / 3.6e9 > 6 THEN 'error' ELSE 'pass' END AS status
FROM base_updates"""

TRIP_ASSERTIONS_SQL = """
WITH c AS (
  SELECT 'passenger_count > 0' AS rule, count(*) FILTER (WHERE NOT COALESCE(passenger_count > 0, false)) AS failures FROM green_trips
  UNION ALL SELECT 'trip_distance > 0', count(*) FILTER (WHERE NOT COALESCE(trip_distance > 0, false)) FROM green_trips
  UNION ALL SELECT 'lpep_dropoff_datetime > lpep_pickup_datetime',
    count(*) FILTER (WHERE NOT COALESCE(lpep_dropoff_datetime > lpep_pickup_datetime, false)) FROM green_trips
  UNION ALL SELECT 'fare_amount >= 0', count(*) FILTER (WHERE NOT COALESCE(fare_amount >= 0, false)) FROM green_trips
  UNION ALL SELECT 'total_amount >= 0', count(*) FILTER (WHERE NOT COALESCE(total_amount >= 0, false)) FROM green_trips)
SELECT rule, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c"""

PROFILE_TRIP_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max,
  sum({c}::DOUBLE) AS sum, count(*) FILTER (WHERE {c} > 0) AS positives, count(*) FILTER (WHERE {c} = 0) AS zeros,
  count(*) FILTER (WHERE {c} < 0) AS negatives FROM yellow_trips"""
    for c in PROFILED_TRIP_COLUMNS)

PROFILE_VALUE_SHARES_SQL = """
SELECT payment_type, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM yellow_trips GROUP BY 1"""

PROFILE_MONTH_COUNTS_SQL = f"""
WITH f AS ({wh.FACT_TRIPS_SQL}),
r AS (SELECT 'Green' AS service_type, date_trunc('month', lpep_pickup_datetime) AS month, count(*) AS raw_rows FROM green_trips GROUP BY 2
      UNION ALL SELECT 'Yellow', date_trunc('month', tpep_pickup_datetime), count(*) FROM yellow_trips GROUP BY 2),
a AS (SELECT service_type, date_trunc('month', pickup_datetime) AS month, count(*) AS fact_rows FROM f GROUP BY 1, 2),
j AS (SELECT COALESCE(r.service_type, a.service_type) AS service_type, COALESCE(r.month, a.month) AS month,
        COALESCE(raw_rows, 0) AS raw_rows, COALESCE(fact_rows, 0) AS fact_rows
      FROM r FULL OUTER JOIN a ON r.service_type = a.service_type AND r.month = a.month)
SELECT *, raw_rows - fact_rows AS dropped,
  CASE WHEN raw_rows <> 0 THEN (raw_rows - fact_rows)::DOUBLE / raw_rows END AS dropped_share FROM j"""
