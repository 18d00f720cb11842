"""Runnable warehouse and report jobs: each takes a session and the folder
holding the raw tables, and returns its result as a DataFrame.

Jobs that store a result write it under a fresh folder of the shared
checkpoint root and return the stored table, so later steps read the
written files instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans import reports as rp
from tripflow.plans import warehouse as wh
from tripflow.plans.inputs import TripTables
from tripflow.session import run_dir


def stg_green_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return TripTables(spark, base_dir).stg_green


def stg_yellow_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return TripTables(spark, base_dir).stg_yellow


def stg_fhv_trips(spark: SparkSession, base_dir: str, year: int = 2023) -> DataFrame:
    return TripTables(spark, base_dir).stg_fhv(year)


def dim_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return TripTables(spark, base_dir).dim_zones


def fact_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return TripTables(spark, base_dir).fact_trips


def fact_fhv_trips(spark: SparkSession, base_dir: str, year: int = 2023) -> DataFrame:
    return TripTables(spark, base_dir).fact_fhv(year)


def monthly_zone_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return wh.monthly_zone_revenue(TripTables(spark, base_dir).fact_trips)


def quarterly_revenue_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.quarterly_revenue_growth(TripTables(spark, base_dir).fact_trips)


def monthly_fare_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.monthly_fare_percentiles(TripTables(spark, base_dir).fact_trips)


def fhv_route_p90_nth(spark: SparkSession, base_dir: str, year: int = 2023, month: int = 11,
                      n: int = 2) -> DataFrame:
    return rp.fhv_route_p90_nth(TripTables(spark, base_dir).fact_fhv(year), year, month, n)


def top_zones_by_revenue(spark: SparkSession, base_dir: str, day: str = "2022-10-18",
                         k: int = 3) -> DataFrame:
    t = TripTables(spark, base_dir)
    return rp.top_zones_by_revenue(t.green, t.zones, day, k)


def largest_tip_destination(spark: SparkSession, base_dir: str, origin: int = 74,
                            start: str = "2022-10-01", end: str = "2022-11-01") -> DataFrame:
    t = TripTables(spark, base_dir)
    return rp.largest_tip_destination(t.green, t.zones, origin, start, end)


def route_price_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TripTables(spark, base_dir)
    return rp.route_price_ranking(t.green, t.zones)


def service_share_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TripTables(spark, base_dir)
    return rp.service_share_trend(t.fact_trips, t.fact_fhv(2023))


def route_time_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.route_time_anomalies(TripTables(spark, base_dir).fact_trips)


def busiest_zones_trailing(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.busiest_zones_trailing(TripTables(spark, base_dir).fact_trips,
                                     "2022-01-01", "2024-01-01", hours=17, k=3)


def latest_dropoff_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.latest_dropoff_zones(TripTables(spark, base_dir).fact_trips, "2022-01-01", "2024-01-01")


def borough_takings_over_threshold(spark: SparkSession, base_dir: str, day: str = "2022-09-18",
                                   threshold: float = 100.0) -> DataFrame:
    return rp.borough_takings_over_threshold(TripTables(spark, base_dir).fact_trips, day, threshold)


def trips_all_services(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Stack raw green and yellow trips and store the result as Parquet."""
    t = TripTables(spark, base_dir)
    out = out or f"{run_dir(spark, 'trips_all_services')}/trips"
    rp.trips_all_services(t.green, t.yellow).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def monthly_revenue_by_zone_id(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Monthly revenue per zone id over the stacked raw trips, one output file.

    ``repartition(1)`` rather than ``coalesce(1)`` keeps the aggregation
    itself parallel; only the small report is gathered for the single file.
    """
    stacked = trips_all_services(spark, base_dir)
    out = out or f"{run_dir(spark, 'monthly_revenue_by_zone_id')}/report"
    rp.monthly_revenue_by_zone_id(stacked).repartition(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def hourly_zone_revenue(spark: SparkSession, base_dir: str, since: str = "2020-01-01",
                        out: str | None = None) -> DataFrame:
    """Hourly takings per zone for each service, each stored as Parquet."""
    t = TripTables(spark, base_dir)
    out = out or run_dir(spark, "hourly_zone_revenue")
    parts = []
    for service, trips, pickup in (("green", t.green, "lpep_pickup_datetime"),
                                   ("yellow", t.yellow, "tpep_pickup_datetime")):
        rp.hourly_zone_revenue(trips, pickup, since).write.mode("overwrite").parquet(f"{out}/{service}")
        parts.append(spark.read.parquet(f"{out}/{service}").select(
            F.lit(service).alias("service_type"), "hour", "zone", "amount", "number_records"))
    return parts[0].unionByName(parts[1])


def hourly_service_comparison(spark: SparkSession, base_dir: str, since: str = "2020-01-01") -> DataFrame:
    hourly = hourly_zone_revenue(spark, base_dir, since)
    g = hourly.filter(F.col("service_type") == "green").drop("service_type")
    y = hourly.filter(F.col("service_type") == "yellow").drop("service_type")
    return rp.hourly_service_comparison(g, y, TripTables(spark, base_dir).zones)


def daily_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.daily_trip_counts(TripTables(spark, base_dir).green)


def daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.daily_extremes(TripTables(spark, base_dir).green)


def distance_segments(spark: SparkSession, base_dir: str, start: str = "2022-10-01",
                      end: str = "2022-11-01") -> DataFrame:
    return rp.distance_segments(TripTables(spark, base_dir).green, start, end)


def base_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.base_codes(TripTables(spark, base_dir).hvfhv)


def batch_duration_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.batch_duration_scoring(TripTables(spark, base_dir).green)


def pickup_zone_frequency(spark: SparkSession, base_dir: str, start: str = "2023-10-01",
                          end: str = "2023-11-01") -> DataFrame:
    t = TripTables(spark, base_dir)
    return rp.pickup_zone_frequency(t.yellow, t.zones, start, end)


def orphan_zone_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TripTables(spark, base_dir)
    return rp.orphan_zone_trips(t.fhv, t.zones)


def zone_trip_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TripTables(spark, base_dir)
    return rp.zone_trip_coverage(t.yellow, t.zones)


def daily_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.daily_revenue_trend(TripTables(spark, base_dir).fact_trips)


def dispatch_base_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.dispatch_base_frequency(TripTables(spark, base_dir).fhv)


def recent_daily_trips(spark: SparkSession, base_dir: str, as_of: str = "2023-12-31",
                       days: int = 7) -> DataFrame:
    return rp.recent_daily_trips(TripTables(spark, base_dir).fact_trips, as_of, days)
