"""Ride messages as a stream: the message envelope, payload parsers and sinks.

Operators take and return DataFrames, so the transport is a parameter: the
same code runs on a Kafka source (``readStream.format("kafka")``) or, as
here, on Parquet files holding the same envelope columns (key, value,
topic, partition, offset, timestamp).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.codes import integer_or_null

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Fields of a delimited ride message, in order.
CSV_RIDE_FIELDS = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                   "trip_distance", "payment_type", "total_amount"]


def read_message_files(spark: SparkSession, folder: str, file_glob: str = "ride_messages*.parquet",
                       files_per_trigger: int | None = None) -> DataFrame:
    """A stream of envelope rows from the Parquet tables in ``folder``.

    A table is a single file or, as Spark writes it, a folder of files.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def read_kafka_topics(spark: SparkSession, servers: str, topics: Sequence[str],
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A stream of envelope rows from Kafka topics (needs Spark's Kafka module).

    Kafka delivers the same columns the file source reads: key, value,
    topic, partition, offset, timestamp, timestampType.
    ``max_offsets_per_trigger`` bounds each micro-batch, which bounds the
    rows a stateful operator holds for one key or partition at a time.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*[f.name for f in MESSAGE_SCHEMA.fields])


def topic(messages: DataFrame, name: str) -> DataFrame:
    return messages.filter(F.col("topic") == name)


def text(col: str) -> Column:
    return F.col(col).cast("string")


def parse_time(c: Column) -> Column:
    return F.try_to_timestamp(c, F.lit(TIME_FORMAT))


def parse_csv_rides(messages: DataFrame) -> DataFrame:
    """Split ', '-delimited ride payloads into seven typed columns.

    A missing, empty or invalid field (such as 'nan') gives NULL; rows
    with missing fields are kept.
    """
    parts = F.split(text("value"), ", ")
    field = {name: F.trim(F.get(parts, i)) for i, name in enumerate(CSV_RIDE_FIELDS)}
    number = {n: F.when(~F.lower(c).isin("nan", ""), c) for n, c in field.items()}
    return messages.select(
        "partition", "offset", text("key").alias("key"), "timestamp",
        integer_or_null(number["vendor_id"]).alias("vendor_id"),
        parse_time(field["tpep_pickup_datetime"]).alias("tpep_pickup_datetime"),
        parse_time(field["tpep_dropoff_datetime"]).alias("tpep_dropoff_datetime"),
        integer_or_null(number["passenger_count"]).alias("passenger_count"),
        number["trip_distance"].try_cast("float").alias("trip_distance"),
        integer_or_null(number["payment_type"]).alias("payment_type"),
        number["total_amount"].try_cast("float").alias("total_amount"),
    )


def json_fields(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """JSON payload fields as text, whatever JSON type they were sent as.

    Typed ``from_json`` would turn '1' or 1.0 into NULL for an integer
    field; reading text and casting afterwards keeps them by value.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return messages.withColumn("_j", F.from_json(text("value"), schema)).select(
        "*", *[F.col(f"_j.{f}").alias(f) for f in fields]).drop("_j")


def number(c: str, dtype: str) -> Column:
    """A JSON value read by value: 1, 1.0 and '1' are all 1."""
    if dtype == "int":
        return integer_or_null(F.col(c))
    if dtype == "bigint":
        v = F.col(c).try_cast("decimal(38,9)")
        return F.when(v == F.floor(v), v.try_cast("bigint"))
    return F.col(c).try_cast(dtype)


GREEN_FIELDS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                "passenger_count", "trip_distance", "tip_amount"]


def parse_green_json(messages: DataFrame) -> DataFrame:
    """Typed rows of the green-trip JSON topic."""
    j = json_fields(messages, GREEN_FIELDS)
    return j.select(
        "partition", "offset", "timestamp",
        parse_time(F.col("lpep_pickup_datetime")).alias("lpep_pickup_datetime"),
        parse_time(F.col("lpep_dropoff_datetime")).alias("lpep_dropoff_datetime"),
        number("PULocationID", "int").alias("PULocationID"),
        number("DOLocationID", "int").alias("DOLocationID"),
        number("passenger_count", "double").alias("passenger_count"),
        number("trip_distance", "double").alias("trip_distance"),
        number("tip_amount", "double").alias("tip_amount"),
    )


YELLOW_JSON_FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                      "DOLocationID", "payment_type", "total_amount"]


def parse_yellow_json(messages: DataFrame) -> DataFrame:
    """Typed rows of the yellow ride JSON topic (ids as sent, text)."""
    j = json_fields(messages, YELLOW_JSON_FIELDS)
    return j.select(
        "partition", "offset", "timestamp", text("key").alias("key"),
        F.col("VendorID"),
        parse_time(F.col("tpep_pickup_datetime")).alias("tpep_pickup_datetime"),
        parse_time(F.col("tpep_dropoff_datetime")).alias("tpep_dropoff_datetime"),
        number("PULocationID", "int").alias("PULocationID"),
        number("DOLocationID", "int").alias("DOLocationID"),
        F.col("payment_type"),
        number("total_amount", "double").alias("total_amount"),
    )


def parse_pickups_json(messages: DataFrame) -> DataFrame:
    j = json_fields(messages, ["PULocationID", "tpep_pickup_datetime"])
    return j.select("partition", "offset", "timestamp",
                    number("PULocationID", "bigint").alias("PULocationID"),
                    parse_time(F.col("tpep_pickup_datetime")).alias("pickupTime"))


def decimal_text(c: str) -> Column:
    """An id as decimal text: 169, 169.0 and '169' all give '169'."""
    return number(c, "bigint").cast("string")


def to_messages(df: DataFrame, key: Column, value_columns: Sequence[str]) -> DataFrame:
    """Pack rows into (key, value) messages: the value is a JSON object."""
    return df.select(key.cast("string").alias("key"),
                     F.to_json(F.struct(*value_columns), {"ignoreNullFields": "false"}).alias("value"))
