"""Rides that are completed while they stream by: with zone names, or with a
predicted tip.  Both append to a table, whose commit log and checkpoint make sure
that a restart neither loses nor repeats a ride.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans import tip_model
from tripflow.plans.warehouse import DIM_ZONES_SQL, dim_zones, known_zone_roles
from tripflow.session import run_dir
from tripflow.sources.tables import load_table
from tripflow.streaming import messages as msg
from tripflow.streaming.sinks import drain

FACT_FIELDS = ["VendorID", "PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
               "payment_type", "total_amount"]

FACT_COLUMNS = ["partition", "offset", "vendorid", "pickup_locationid", "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough",
                "dropoff_zone", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "payment_type", "total_amount"]


def fact_rides(messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Typed rides between two known zones, with the zones' names.

    The zones are a plain table: each micro-batch is joined with it as it is.
    """
    rides = msg.json_fields(messages, FACT_FIELDS).select(
        "partition", "offset", msg.number("VendorID", "int").alias("vendorid"),
        msg.number("PULocationID", "int").alias("pickup_locationid"), msg.number("DOLocationID", "int").alias("dropoff_locationid"),
        msg.parse_time(F.col("tpep_pickup_datetime")).alias("pickup_datetime"), msg.parse_time(F.col("tpep_dropoff_datetime")).alias("dropoff_datetime"),
        msg.number("passenger_count", "int").alias("passenger_count"), msg.number("trip_distance", "double").alias("trip_distance"),
        msg.number("payment_type", "int").alias("payment_type"), msg.number("total_amount", "double").alias("total_amount"))
    return known_zone_roles(rides, zones).select(FACT_COLUMNS)


def scored_rides(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Rides with a fare, the features of the tip model and its prediction."""
    features = msg.json_fields(messages, [*tip_model.FEATURES, tip_model.LABEL]).select(
        "partition", "offset", msg.number("passenger_count", "bigint").alias("passenger_count"),
        *(msg.number(c, "double").alias(c) for c in ("trip_distance",)),
        *(msg.decimal_text(c).alias(c) for c in tip_model.CATEGORICAL_FEATURES),
        *(msg.number(c, "double").alias(c) for c in ("fare_amount", "tolls_amount", tip_model.LABEL)))
    return tip_model.predict(model, features.filter("fare_amount != 0"))


def _appended(rows: DataFrame, root: str) -> DataFrame:
    drain(rows.writeStream.format("parquet").option("path", f"{root}/rides").outputMode("append"), f"{root}/_checkpoint")
    return rows.sparkSession.read.parquet(f"{root}/rides")


def stream_fact_rides(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append each ride between known zones to a fact table as it arrives."""
    rides = msg.topic(msg.read_message_files(spark, base_dir), "rides")
    return _appended(fact_rides(rides, dim_zones(load_table(spark, base_dir, "taxi_zones"))), root or run_dir(spark, "fact_rides"))


def stream_tip_scoring(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append each ride with its predicted tip as it arrives.

    The model is the stored one of these trips; it is only trained if there is none
    yet, before the stream starts.
    """
    model = tip_model.stored_or_trained(spark, base_dir)
    rides = msg.topic(msg.read_message_files(spark, base_dir), "rides")
    return _appended(scored_rides(rides, model), root or run_dir(spark, "scored_rides"))


def _by_value(field: str, kind: str) -> str:
    """A JSON field in DuckDB, whether it was sent as a number or as text."""
    text = f"(decode(value)::JSON ->> '{field}')"
    if kind == "DOUBLE":
        return f"TRY_CAST({text} AS DOUBLE)"
    number = f"TRY_CAST({text} AS DECIMAL(38, 9))"
    return f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS {kind}) END"


STREAM_FACT_RIDES_SQL = f"""
WITH z AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown'),
r AS (SELECT partition, "offset", {_by_value("VendorID", "INTEGER")} AS vendorid, {_by_value("PULocationID", "INTEGER")} AS pu, {_by_value("DOLocationID", "INTEGER")} AS d,
  try_strptime(decode(value)::JSON ->> 'tpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
  try_strptime(decode(value)::JSON ->> 'tpep_dropoff_datetime', '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
  {_by_value("passenger_count", "INTEGER")} AS passenger_count, {_by_value("trip_distance", "DOUBLE")} AS trip_distance,
  {_by_value("payment_type", "INTEGER")} AS payment_type, {_by_value("total_amount", "DOUBLE")} AS total_amount
  FROM ride_messages WHERE topic = 'rides')
SELECT partition, "offset", vendorid, pu AS pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone, d AS dropoff_locationid,
  q.borough AS dropoff_borough, q.zone AS dropoff_zone, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, payment_type, total_amount
FROM r JOIN z p ON p.locationid = pu JOIN z q ON q.locationid = d"""
