"""Warehouse models: staging, zone dimension, fact tables and the revenue mart.

Every model is a function from DataFrames to a DataFrame, so the whole chain
from raw trips to the mart compiles into one Catalyst plan.  Staging
deduplicates with a window, Spark broadcasts the zone lookup if it is small, and
the mart is a partial-then-final hash aggregate, so a hot pickup zone is
absorbed before the shuffle.

The ``*_SQL`` constants state the same models in plain SQL over the raw
tables; tests run them on DuckDB to check the Spark results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.codes import int_column, payment_type_description
from tripflow.functions.hashing import trip_id
from tripflow.operators.dedup import keep_first, order_by_remaining

MONEY = "decimal(18,2)"
AMOUNT_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]


def stage_taxi_trips(raw: DataFrame, time_prefix: str, street_hail_only: bool = False) -> DataFrame:
    """Stage raw green (``lpep``) or yellow (``tpep``) trips.

    Drops NULL vendors, keeps one row per (vendor, pickup time) - the first
    by the remaining columns in table order, NULLs last - adds the trip id,
    casts money to decimal and decodes the payment type.  Yellow trips have
    no trip type or e-hail fee: ``street_hail_only`` sets them to 1 and 0.
    """
    pickup, dropoff = f"{time_prefix}_pickup_datetime", f"{time_prefix}_dropoff_datetime"
    keys = ["VendorID", pickup]
    trips = raw.filter(F.col("VendorID").isNotNull())
    trips = keep_first(trips, keys, order_by_remaining(trips, keys))
    money = {c: F.col(c).cast(MONEY) for c in AMOUNT_COLUMNS if c in raw.columns}
    if street_hail_only:
        trip_type = F.lit(1)
        money["ehail_fee"] = F.lit(0).cast(MONEY)
    else:
        trip_type = int_column(trips, "trip_type")
    return trips.select(
        trip_id(F.col("VendorID"), F.col(pickup)).alias("tripid"),
        int_column(trips, "VendorID").alias("vendorid"),
        int_column(trips, "RatecodeID").alias("ratecodeid"),
        int_column(trips, "PULocationID").alias("pickup_locationid"),
        int_column(trips, "DOLocationID").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        int_column(trips, "passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
        trip_type.cast("int").alias("trip_type"),
        *[money[c].alias(c) for c in AMOUNT_COLUMNS],
        F.coalesce(int_column(trips, "payment_type"), F.lit(0)).alias("payment_type"),
        payment_type_description(int_column(trips, "payment_type")).alias(
            "payment_type_description"),
    )


def stg_green_trips(green: DataFrame) -> DataFrame:
    return stage_taxi_trips(green, "lpep")


def stg_yellow_trips(yellow: DataFrame) -> DataFrame:
    return stage_taxi_trips(yellow, "tpep", street_hail_only=True)


def stg_fhv_trips(fhv: DataFrame, year: int) -> DataFrame:
    """FHV trips picked up in ``year`` with a dispatching base; no dedup."""
    start, end = f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00"
    return fhv.filter(
        (F.col("pickup_datetime") >= F.lit(start).cast("timestamp"))
        & (F.col("pickup_datetime") < F.lit(end).cast("timestamp"))
        & F.col("dispatching_base_num").isNotNull()
    ).select(
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        F.col("PUlocationID").alias("pickup_locationid"),
        F.col("DOlocationID").alias("dropoff_locationid"),
        F.col("SR_Flag").cast("int").alias("sr_flag"),
        "affiliated_base_number",
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup with 'Boro' replaced by 'Green' in the service zone."""
    return zones.select(
        F.col("LocationID").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zone_roles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner-join both trip ends to zones outside the 'Unknown' borough."""
    known = (zones.filter(F.col("borough") != "Unknown").select("locationid", "borough", "zone"))
    pu = known.select(F.col("locationid").alias("_pu_id"), F.col("borough").alias("pickup_borough"),
                      F.col("zone").alias("pickup_zone"))
    do = known.select(F.col("locationid").alias("_do_id"), F.col("borough").alias("dropoff_borough"),
                      F.col("zone").alias("dropoff_zone"))
    return (trips.join(pu, trips["pickup_locationid"] == pu["_pu_id"], "inner")
            .join(do, trips["dropoff_locationid"] == do["_do_id"], "inner")
            .drop("_pu_id", "_do_id"))


FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    *AMOUNT_COLUMNS, "payment_type", "payment_type_description",
]


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow trips whose two zones exist in a known borough."""
    trips = stg_green.withColumn("service_type", F.lit("Green")).unionByName(
        stg_yellow.withColumn("service_type", F.lit("Yellow")))
    return known_zone_roles(trips, zones).select(*FACT_COLUMNS)


def fact_fhv_trips(stg_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged FHV trips with two known zones, plus pickup year and month."""
    return known_zone_roles(stg_fhv, zones).select(
        "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
        "pickup_locationid", "pickup_borough", "pickup_zone",
        "dropoff_locationid", "dropoff_borough", "dropoff_zone",
        "sr_flag", "affiliated_base_number",
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
    )


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue mart: money sums, trips and means per pickup zone, month, service."""
    names = {c: "fare" if c == "fare_amount" else c for c in AMOUNT_COLUMNS}
    sums = [F.sum(c).cast("decimal(28,2)").alias(f"revenue_monthly_{names[c]}")
            for c in AMOUNT_COLUMNS]
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *sums,
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


# The same models in SQL over the raw tables.

def staging_sql(table: str, prefix: str, yellow: bool) -> str:
    """Staging as one statement, for stored views; Spark and DuckDB both run it."""
    cols = {
        "green": ["store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID",
                  "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
                  "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
                  "total_amount", "payment_type", "trip_type", "congestion_surcharge",
                  "source_file"],
        "yellow": ["passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
                   "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
                   "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                   "total_amount", "congestion_surcharge", "source_file"],
    }["yellow" if yellow else "green"]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in [f"{prefix}_dropoff_datetime", *cols])
    money = ", ".join(
        f"CAST({c} AS DECIMAL(18,2)) AS {c}" if not (yellow and c == "ehail_fee")
        else "CAST(0 AS DECIMAL(18,2)) AS ehail_fee" for c in AMOUNT_COLUMNS)
    trip_type = "1" if yellow else "trip_type"
    return f"""
WITH src AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, {prefix}_pickup_datetime ORDER BY {order}) AS rn
  FROM {table} WHERE VendorID IS NOT NULL)
SELECT md5(CAST(VendorID AS STRING) || '-' || substring(CAST({prefix}_pickup_datetime AS STRING), 1, 19)) AS tripid,
  CAST(VendorID AS INTEGER) AS vendorid, CAST(RatecodeID AS INTEGER) AS ratecodeid,
  CAST(PULocationID AS INTEGER) AS pickup_locationid, CAST(DOLocationID AS INTEGER) AS dropoff_locationid,
  CAST({prefix}_pickup_datetime AS TIMESTAMP) AS pickup_datetime, CAST({prefix}_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
  store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
  CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance, CAST({trip_type} AS INTEGER) AS trip_type,
  {money},
  COALESCE(CAST(payment_type AS INTEGER), 0) AS payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
    AS payment_type_description
FROM src WHERE rn = 1"""


STG_GREEN_TRIPS_SQL = staging_sql("green_trips", "lpep", yellow=False)
STG_YELLOW_TRIPS_SQL = staging_sql("yellow_trips", "tpep", yellow=True)

STG_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
  PUlocationID AS pickup_locationid, DOlocationID AS dropoff_locationid,
  CAST(SR_Flag AS INTEGER) AS sr_flag, affiliated_base_number
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2024-01-01'
  AND dispatching_base_num IS NOT NULL"""

DIM_ZONES_SQL = """
SELECT LocationID AS locationid, Borough AS borough, Zone AS zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones"""

FACT_TRIPS_SQL = f"""
WITH g AS ({STG_GREEN_TRIPS_SQL}), y AS ({STG_YELLOW_TRIPS_SQL}),
trips AS (SELECT *, 'Green' AS service_type FROM g UNION ALL SELECT *, 'Yellow' AS service_type FROM y),
z AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_locationid,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
  t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type, t.fare_amount, t.extra,
  t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
  t.payment_type, t.payment_type_description
FROM trips t JOIN z pz ON t.pickup_locationid = pz.locationid
JOIN z dz ON t.dropoff_locationid = dz.locationid"""

FACT_FHV_TRIPS_SQL = f"""
WITH s AS ({STG_FHV_TRIPS_SQL}),
z AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown')
SELECT s.dispatching_base_num, s.pickup_datetime, s.dropoff_datetime, s.pickup_locationid,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, s.dropoff_locationid,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, s.sr_flag, s.affiliated_base_number,
  CAST(year(s.pickup_datetime) AS INTEGER) AS year, CAST(month(s.pickup_datetime) AS INTEGER) AS month
FROM s JOIN z pz ON s.pickup_locationid = pz.locationid JOIN z dz ON s.dropoff_locationid = dz.locationid"""

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
  CAST(sum(fare_amount) AS DECIMAL(28,2)) AS revenue_monthly_fare,
  CAST(sum(extra) AS DECIMAL(28,2)) AS revenue_monthly_extra,
  CAST(sum(mta_tax) AS DECIMAL(28,2)) AS revenue_monthly_mta_tax,
  CAST(sum(tip_amount) AS DECIMAL(28,2)) AS revenue_monthly_tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(28,2)) AS revenue_monthly_tolls_amount,
  CAST(sum(ehail_fee) AS DECIMAL(28,2)) AS revenue_monthly_ehail_fee,
  CAST(sum(improvement_surcharge) AS DECIMAL(28,2)) AS revenue_monthly_improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_monthly_total_amount,
  count(*) AS total_monthly_trips,
  avg(passenger_count) AS avg_monthly_passenger_count,
  avg(CAST(trip_distance AS DOUBLE)) AS avg_monthly_trip_distance
FROM f GROUP BY ALL"""
