"""Streaming jobs over the ride-message topics.

Each job starts streaming queries over the message source, drains the
available input into checkpointed sinks, and returns the sink's current
table.  Running a job again with the same folders resumes from the
checkpoint: no message is lost or processed twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import interval_join
from tripflow.session import path_exists, run_dir
from tripflow.sources.tables import load_table
from tripflow.streaming import messages as msg
from tripflow.streaming.ordered import RunningCountSink, WindowCountSink
from tripflow.streaming.sinks import KeyedUpsertSink, SnapshotSink, drain

LOG = logging.getLogger(__name__)


def _source(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return msg.read_message_files(spark, base_dir, files_per_trigger=files_per_trigger)


def stream_rides_csv_parse(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Parse the delimited ride topic into typed rows, appended to Parquet."""
    root = root or run_dir(spark, "rides_csv")
    parsed = msg.parse_csv_rides(msg.topic(_source(spark, base_dir), "rides_csv")).drop("timestamp")
    drain(parsed.writeStream.format("parquet").option("path", f"{root}/rides").outputMode("append"),
          f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/rides")


def stream_vendor_counts(spark: SparkSession, base_dir: str, root: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Running count per vendor, updated counts upserted per trigger."""
    root = root or run_dir(spark, "vendor_counts")
    parsed = msg.parse_csv_rides(msg.topic(_source(spark, base_dir, files_per_trigger), "rides_csv"))
    counts = parsed.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("count"))
    sink = KeyedUpsertSink(f"{root}/counts", ["vendor_id"])
    drain(counts.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    return sink.current(spark)


def stream_vendor_sliding_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Counts per vendor in 10-minute windows sliding by 5 minutes.

    Every updated count is published as a message keyed by vendor with the
    window bounds in its value.
    """
    root = root or run_dir(spark, "vendor_sliding")
    parsed = msg.parse_csv_rides(msg.topic(_source(spark, base_dir), "rides_csv")) \
        .filter(F.col("tpep_pickup_datetime").isNotNull())
    w = F.window("tpep_pickup_datetime", "10 minutes", "5 minutes")
    counts = parsed.groupBy(w.alias("w"), "vendor_id").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vendor_id", "count")
    sink = KeyedUpsertSink(f"{root}/counts", ["window_start", "vendor_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        msg.to_messages(batch, F.col("vendor_id"), ["window_start", "window_end", "vendor_id", "count"]) \
            .write.mode("overwrite").parquet(f"{root}/topic/_batch={batch_id}")

    drain(counts.writeStream.outputMode("update").foreachBatch(publish), f"{root}/_checkpoint")
    return sink.current(spark)


def stream_price_branch(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Route delimited rides to a 'high' (>= 40) or 'low' output folder."""
    root = root or run_dir(spark, "price_branch")
    parsed = msg.parse_csv_rides(msg.topic(_source(spark, base_dir), "rides_csv"))
    routed = parsed.select("partition", "offset", "vendor_id", "total_amount",
                           F.when(F.col("total_amount") >= 40, "high").otherwise("low").alias("branch"))
    drain(routed.writeStream.format("parquet").option("path", f"{root}/out").partitionBy("branch")
          .outputMode("append"), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out").select("partition", "offset", "vendor_id", "total_amount", "branch")


def stream_green_json_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Typed green trips from the JSON topic, appended exactly once."""
    root = root or run_dir(spark, "green_json")
    parsed = msg.parse_green_json(msg.topic(_source(spark, base_dir), "green_trips")).drop("timestamp")
    drain(parsed.writeStream.format("parquet").option("path", f"{root}/green").outputMode("append"),
          f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/green")


def stream_payment_type_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running count of card ('1') and cash ('2') rides of the JSON topic."""
    root = root or run_dir(spark, "payment_counts")
    rides = msg.parse_yellow_json(msg.topic(_source(spark, base_dir), "rides"))
    counts = rides.filter(F.col("payment_type").isin("1", "2")).groupBy("payment_type") \
        .agg(F.count(F.lit(1)).alias("count"))
    sink = KeyedUpsertSink(f"{root}/counts", ["payment_type"])
    drain(counts.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    return sink.current(spark)


def stream_merge_topics_pickup_counts(spark: SparkSession, base_dir: str,
                                      root: str | None = None) -> DataFrame:
    """Merge the green and yellow JSON topics; rank pickup ids by running count.

    The merged stream is also published as one topic, keyed by pickup id.
    """
    root = root or run_dir(spark, "merged_topics")
    source = _source(spark, base_dir)
    merged = msg.json_fields(source.filter(F.col("topic").isin("green_trips", "rides")),
                             ["PULocationID", "DOLocationID"]).select(
        "topic", "partition", "offset", msg.decimal_text("PULocationID").alias("PULocationID"),
        msg.decimal_text("DOLocationID").alias("DOLocationID"))
    published = msg.to_messages(merged, F.col("PULocationID"), merged.columns)
    drain(published.writeStream.format("parquet").option("path", f"{root}/topic").outputMode("append"),
          f"{root}/_checkpoint_topic")
    counts = merged.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    sink = KeyedUpsertSink(f"{root}/counts", ["PULocationID"])
    drain(counts.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    current = sink.current(spark)
    return current.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("trips"))).cast("int"))


def stream_pickup_tumbling_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Green trips per pickup zone in 1-minute windows of drop-off time.

    A 1-second watermark bounds the state; changed counts are upserted
    into a table keyed by (window_start, PULocationID).
    """
    root = root or run_dir(spark, "pickup_tumbling")
    green = msg.parse_green_json(msg.topic(_source(spark, base_dir), "green_trips")) \
        .filter(F.col("lpep_dropoff_datetime").isNotNull())
    counts = green.withWatermark("lpep_dropoff_datetime", "1 second").groupBy(
        F.window("lpep_dropoff_datetime", "1 minute").alias("w"), "PULocationID",
    ).agg(F.count(F.lit(1)).alias("num_trips")).select(
        F.col("w.start").alias("window_start"), "PULocationID", "num_trips")
    sink = KeyedUpsertSink(f"{root}/counts", ["window_start", "PULocationID"])
    drain(counts.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    return sink.current(spark)


def stream_payment_sessions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Delimited rides per payment type in 60-second-gap sessions of broker time."""
    root = root or run_dir(spark, "payment_sessions")
    rides = msg.parse_csv_rides(msg.topic(_source(spark, base_dir), "rides_csv"))
    sessions = rides.groupBy(F.session_window("timestamp", "60 seconds").alias("s"), "payment_type").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("count")).drop("s")
    sink = SnapshotSink(f"{root}/sessions")
    drain(sessions.writeStream.outputMode("complete").foreachBatch(sink), f"{root}/_checkpoint")
    return sink.current(spark).select("payment_type", "session_start", "session_end", "count")


def stream_longest_streak(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per zone pair, the most green trips in one 5-minute-gap session of drop-off time.

    Sessions go to the sink, and leave the state, once the watermark has passed
    them.  Those that the stream still holds open are read from its state.
    """
    root = root or run_dir(spark, "longest_streak")
    green = msg.parse_green_json(msg.topic(_source(spark, base_dir), "green_trips")).filter(
        F.col("lpep_dropoff_datetime").isNotNull() & F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull())
    sessions = green.withWatermark("lpep_dropoff_datetime", "5 seconds").groupBy(
        F.session_window("lpep_dropoff_datetime", "5 minutes").alias("s"), "PULocationID", "DOLocationID",
    ).agg(F.count(F.lit(1)).alias("trips")).select(
        "PULocationID", "DOLocationID", F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"), "trips")
    drain(sessions.writeStream.format("parquet").option("path", f"{root}/sessions").outputMode("append"), f"{root}/_checkpoint")
    closed = spark.read.parquet(f"{root}/sessions").select("PULocationID", "DOLocationID", "trips")
    still_open = spark.read.format("statestore").load(f"{root}/_checkpoint").select(
        "key.PULocationID", "key.DOLocationID", F.col("value.count").alias("trips"))
    return closed.unionByName(still_open).groupBy("PULocationID", "DOLocationID").agg(
        F.max("trips").cast("bigint").alias("longest_streak"))


def stream_popular_destination_5min(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per 5 minutes of arrival time, the destinations with the most trips."""
    root = root or run_dir(spark, "popular_destination")
    green = msg.parse_green_json(msg.topic(_source(spark, base_dir), "green_trips"))
    counts = green.groupBy(F.window("timestamp", "5 minutes").alias("w"), "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "DOLocationID", "trips")
    sink = KeyedUpsertSink(f"{root}/counts", ["window_start", "DOLocationID"])
    drain(counts.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    current = sink.current(spark)
    top = current.withColumn("_rank", F.rank().over(Window.partitionBy("window_start").orderBy(F.desc("trips"))))
    return top.filter("_rank = 1").select("window_start", "window_end", "DOLocationID", "trips")


def stream_rides_pickup_join(spark: SparkSession, base_dir: str, tolerance_seconds: int = 660,
                             root: str | None = None) -> DataFrame:
    """Pair rides dropping off in a zone with pickups there close in time.

    Stream-stream inner join on the zone key; message times within 20
    minutes bound the join state through both watermarks, and the payload
    times must differ by less than ``tolerance_seconds``.  Pairs are published as
    messages keyed by zone; the result is what a reader of that topic gets.
    """
    root = root or run_dir(spark, "rides_pickup_join")
    source = _source(spark, base_dir)
    rides = msg.parse_yellow_json(msg.topic(source, "rides")).select(
        F.col("partition").alias("ride_partition"), F.col("offset").alias("ride_offset"),
        F.col("timestamp").alias("ride_ts"), F.col("key").alias("zone_key"), "VendorID",
        F.col("tpep_dropoff_datetime").alias("lastDropoffTime")).withWatermark("ride_ts", "25 minutes")
    pickups = msg.parse_pickups_json(msg.topic(source, "rides_pickup_location")).select(
        F.col("partition").alias("pickup_partition"), F.col("offset").alias("pickup_offset"),
        F.col("timestamp").alias("pickup_ts"), F.col("PULocationID").cast("string").alias("pickup_key"),
        "PULocationID", "pickupTime").withWatermark("pickup_ts", "25 minutes")
    close = F.abs(F.unix_seconds("pickupTime") - F.unix_seconds("lastDropoffTime")) < tolerance_seconds
    pairs = interval_join(rides, pickups, "zone_key", "pickup_key", "ride_ts", "pickup_ts",
                          20 * 60, close).select(
        "ride_partition", "ride_offset", "pickup_partition", "pickup_offset", "zone_key", "VendorID",
        "PULocationID", "pickupTime", "lastDropoffTime")
    published = msg.to_messages(pairs, F.col("zone_key"), pairs.columns)
    drain(published.writeStream.format("parquet").option("path", f"{root}/topic").outputMode("append"),
          f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/topic").select(F.from_json("value", pairs.schema).alias("pair")).select("pair.*")


def stream_route_stats(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Trip-time statistics per directed zone pair, upserted, with zone names."""
    root = root or run_dir(spark, "route_stats")
    rides = msg.parse_yellow_json(msg.topic(_source(spark, base_dir), "rides")).filter(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())
    secs = F.unix_seconds("tpep_dropoff_datetime") - F.unix_seconds("tpep_pickup_datetime")
    stats = rides.groupBy("PULocationID", "DOLocationID").agg(
        F.avg(secs).alias("avg_trip_seconds"), F.min(secs).alias("min_trip_seconds"),
        F.max(secs).alias("max_trip_seconds"), F.count(F.lit(1)).alias("trips"))
    sink = KeyedUpsertSink(f"{root}/stats", ["PULocationID", "DOLocationID"])
    drain(stats.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    zones = load_table(spark, base_dir, "taxi_zones").select("LocationID", "Zone")
    pu = zones.select(F.col("LocationID").alias("_pu"), F.col("Zone").alias("pickup_zone"))
    do = zones.select(F.col("LocationID").alias("_do"), F.col("Zone").alias("dropoff_zone"))
    cur = sink.current(spark)
    return cur.join(pu, cur["PULocationID"] == pu["_pu"], "left").join(
        do, cur["DOLocationID"] == do["_do"], "left").select(
        "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "avg_trip_seconds",
        "min_trip_seconds", "max_trip_seconds", "trips")


def stream_latest_dropoff_zones(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keep the rides with the latest drop-off seen so far, with zone names.

    Each micro-batch combines the kept rows with its own and keeps those at
    the new maximum, so earlier rows are withdrawn when a later drop-off
    arrives.  Each batch's result is stored under its batch id.
    """
    root = root or run_dir(spark, "latest_dropoff")
    rides = msg.parse_yellow_json(msg.topic(_source(spark, base_dir), "rides")).filter(
        F.col("tpep_dropoff_datetime").isNotNull()).select(
        "partition", "offset", "PULocationID", "DOLocationID",
        F.col("tpep_dropoff_datetime").alias("dropoff_time"))
    sink = SnapshotSink(f"{root}/kept")

    def keep_latest(batch: DataFrame, batch_id: int) -> None:
        prev = f"{root}/kept/_batch={batch_id - 1}"
        kept = batch
        if path_exists(batch.sparkSession, prev):
            kept = batch.sparkSession.read.parquet(prev).unionByName(batch)
        top = kept.select(F.max("dropoff_time")).scalar()
        sink(kept.filter(F.col("dropoff_time") == top), batch_id)

    drain(rides.writeStream.outputMode("append").foreachBatch(keep_latest), f"{root}/_checkpoint")
    cur = sink.current(spark)
    zones = load_table(spark, base_dir, "taxi_zones").select("LocationID", "Zone")
    pu = zones.select(F.col("LocationID").alias("_pu"), F.col("Zone").alias("pickup_zone"))
    do = zones.select(F.col("LocationID").alias("_do"), F.col("Zone").alias("dropoff_zone"))
    return cur.join(pu, cur["PULocationID"] == pu["_pu"], "left").join(
        do, cur["DOLocationID"] == do["_do"], "left").select(
        "partition", "offset", "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "dropoff_time")


def stream_key_changelog(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The new running count of its key for every 'rides' message."""
    root = root or run_dir(spark, "key_changelog")
    rides = msg.topic(_source(spark, base_dir), "rides").select("partition", "offset", msg.text("key").alias("key"))
    sink = RunningCountSink(f"{root}/counts")
    drain(rides.writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.changes(spark)


def _window_counts(messages: DataFrame, root: str, window_seconds: int, grace_seconds: int) -> DataFrame:
    """Messages per window and key; the number of those that came too late is logged."""
    spark = messages.sparkSession
    sink = WindowCountSink(f"{root}/counts", window_seconds, grace_seconds)
    drain(messages.withColumn("key", msg.text("key")).writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    LOG.warning("%d late messages dropped", sink.dropped(spark))
    return sink.current(spark)


def stream_late_window_counts(spark: SparkSession, base_dir: str, root: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Counts per key in 10-second windows, accepting updates 5 seconds late."""
    rides = msg.topic(_source(spark, base_dir, files_per_trigger), "rides")
    return _window_counts(rides, root or run_dir(spark, "late_windows"), 10, 5)


def stream_state_expiry(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Counts per key in 1-minute windows; a window leaves the state an hour after its end."""
    rides = msg.topic(_source(spark, base_dir), "rides_csv")
    return _window_counts(rides, root or run_dir(spark, "state_expiry"), 60, 3600)


def stream_publish_trips(spark: SparkSession, base_dir: str,
                         source_file: str = "yellow_tripdata_2023-01.csv.gz") -> DataFrame:
    """Publish one month of yellow trips as JSON ride messages keyed by drop-off zone.

    Messages are written by every task in parallel to the topic folder.
    """
    root = run_dir(spark, "publish_trips")
    trips = load_table(spark, base_dir, "yellow_trips").filter(F.col("source_file") == source_file)
    cols = [c for c in trips.columns if c != "source_file"]
    shaped = trips.select(*[
        F.date_format(c, msg.TIME_FORMAT).alias(c) if c.endswith("_datetime")
        else F.col(c).cast("string").alias(c) if c in ("VendorID", "payment_type") else F.col(c)
        for c in cols])
    msg.to_messages(shaped, F.col("DOLocationID"), cols).write.mode("overwrite").parquet(f"{root}/topic")
    return spark.read.parquet(f"{root}/topic")


# DuckDB statements of the final results over the message table.

def _int(x: str) -> str:
    return (f"CASE WHEN TRY_CAST({x} AS DECIMAL(38,9)) = floor(TRY_CAST({x} AS DECIMAL(38,9))) "
            f"THEN TRY_CAST(TRY_CAST({x} AS DECIMAL(38,9)) AS INTEGER) END")


def _num(x: str, t: str) -> str:
    return f"CASE WHEN lower(trim({x})) NOT IN ('nan', '') THEN TRY_CAST(trim({x}) AS {t}) END"


def _ts(x: str) -> str:
    return f"try_strptime({x}, '%Y-%m-%d %H:%M:%S')"


_F = "trim(string_split(decode(value), ', ')[{i}])"
_CSV_INT = {i: _int(f"CASE WHEN lower({_F.format(i=i)}) NOT IN ('nan', '') THEN {_F.format(i=i)} END")
            for i in (1, 4, 6)}

STREAM_RIDES_CSV_PARSE_SQL = f"""
SELECT partition, "offset", decode(key) AS key, {_CSV_INT[1]} AS vendor_id,
  {_ts(_F.format(i=2))} AS tpep_pickup_datetime, {_ts(_F.format(i=3))} AS tpep_dropoff_datetime,
  {_CSV_INT[4]} AS passenger_count, {_num(_F.format(i=5), 'FLOAT')} AS trip_distance,
  {_CSV_INT[6]} AS payment_type, {_num(_F.format(i=7), 'FLOAT')} AS total_amount
FROM ride_messages WHERE topic = 'rides_csv'"""

STREAM_VENDOR_COUNTS_SQL = f"""
SELECT vendor_id, count(*) AS count FROM ({STREAM_RIDES_CSV_PARSE_SQL}) GROUP BY 1"""

STREAM_VENDOR_SLIDING_COUNTS_SQL = f"""
WITH r AS (SELECT * FROM ({STREAM_RIDES_CSV_PARSE_SQL}) WHERE tpep_pickup_datetime IS NOT NULL),
w AS (SELECT vendor_id, time_bucket(INTERVAL 5 MINUTE, tpep_pickup_datetime) - INTERVAL 5 MINUTE * k AS window_start
      FROM r, (VALUES (0), (1)) v(k))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, vendor_id, count(*) AS count FROM w GROUP BY 1, 2, 3"""

STREAM_PRICE_BRANCH_SQL = f"""
SELECT partition, "offset", vendor_id, total_amount, CASE WHEN total_amount >= 40 THEN 'high' ELSE 'low' END AS branch
FROM ({STREAM_RIDES_CSV_PARSE_SQL})"""

_J = "json_extract_string(decode(value), '$.{f}')"

STREAM_GREEN_JSON_LOAD_SQL = f"""
SELECT partition, "offset", {_ts(_J.format(f='lpep_pickup_datetime'))} AS lpep_pickup_datetime,
  {_ts(_J.format(f='lpep_dropoff_datetime'))} AS lpep_dropoff_datetime,
  {_int(_J.format(f='PULocationID'))} AS PULocationID, {_int(_J.format(f='DOLocationID'))} AS DOLocationID,
  TRY_CAST({_J.format(f='passenger_count')} AS DOUBLE) AS passenger_count,
  TRY_CAST({_J.format(f='trip_distance')} AS DOUBLE) AS trip_distance,
  TRY_CAST({_J.format(f='tip_amount')} AS DOUBLE) AS tip_amount
FROM ride_messages WHERE topic = 'green_trips'"""

STREAM_PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT {_J.format(f='payment_type')} AS payment_type, count(*) AS count FROM ride_messages
WHERE topic = 'rides' AND {_J.format(f='payment_type')} IN ('1', '2') GROUP BY 1"""

STREAM_MERGE_TOPICS_PICKUP_COUNTS_SQL = f"""
WITH m AS (SELECT CAST(CASE WHEN TRY_CAST({_J.format(f='PULocationID')} AS DECIMAL(38,9))
    = floor(TRY_CAST({_J.format(f='PULocationID')} AS DECIMAL(38,9)))
    THEN TRY_CAST(TRY_CAST({_J.format(f='PULocationID')} AS DECIMAL(38,9)) AS BIGINT) END AS VARCHAR) AS PULocationID
  FROM ride_messages WHERE topic IN ('green_trips', 'rides')),
c AS (SELECT PULocationID, count(*) AS trips FROM m GROUP BY 1)
SELECT *, CAST(dense_rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank FROM c"""

STREAM_PAYMENT_SESSIONS_SQL = f"""
WITH r AS (SELECT payment_type, timestamp AS ts FROM ({STREAM_RIDES_CSV_PARSE_SQL.replace('decode(key) AS key,', 'decode(key) AS key, timestamp,')})),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY payment_type ORDER BY ts) IS NULL
        OR ts - lag(ts) OVER (PARTITION BY payment_type ORDER BY ts) > INTERVAL 60 SECOND THEN 1 ELSE 0 END AS new FROM r),
s AS (SELECT *, sum(new) OVER (PARTITION BY payment_type ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT payment_type, min(ts) AS session_start, max(ts) AS session_end, count(*) AS count FROM s GROUP BY payment_type, sid"""

STREAM_POPULAR_DESTINATION_5MIN_SQL = f"""
WITH g AS ({STREAM_GREEN_JSON_LOAD_SQL.replace('SELECT partition,', 'SELECT timestamp, partition,')}),
c AS (SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, DOLocationID, count(*) AS trips FROM g GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY window_start ORDER BY trips DESC) AS rk FROM c)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, DOLocationID, trips FROM r WHERE rk = 1"""

STREAM_RIDES_PICKUP_JOIN_SQL = f"""
WITH r AS (SELECT partition AS ride_partition, "offset" AS ride_offset, timestamp AS ride_ts, decode(key) AS zone_key,
    {_J.format(f='VendorID')} AS VendorID, {_ts(_J.format(f='tpep_dropoff_datetime'))} AS lastDropoffTime
  FROM ride_messages WHERE topic = 'rides'),
p AS (SELECT partition AS pickup_partition, "offset" AS pickup_offset, timestamp AS pickup_ts,
    CASE WHEN TRY_CAST({_J.format(f='PULocationID')} AS DECIMAL(38,9)) = floor(TRY_CAST({_J.format(f='PULocationID')} AS DECIMAL(38,9)))
      THEN TRY_CAST(TRY_CAST({_J.format(f='PULocationID')} AS DECIMAL(38,9)) AS BIGINT) END AS PULocationID,
    {_ts(_J.format(f='tpep_pickup_datetime'))} AS pickupTime
  FROM ride_messages WHERE topic = 'rides_pickup_location')
SELECT ride_partition, ride_offset, pickup_partition, pickup_offset, zone_key, VendorID, PULocationID, pickupTime, lastDropoffTime
FROM r JOIN p ON r.zone_key = CAST(p.PULocationID AS VARCHAR)
  AND p.pickup_ts BETWEEN r.ride_ts - INTERVAL 20 MINUTE AND r.ride_ts + INTERVAL 20 MINUTE
  AND abs(epoch(pickupTime) - epoch(lastDropoffTime)) < 660"""

STREAM_ROUTE_STATS_SQL = f"""
WITH r AS (SELECT {_int(_J.format(f='PULocationID'))} AS PULocationID, {_int(_J.format(f='DOLocationID'))} AS DOLocationID,
    epoch({_ts(_J.format(f='tpep_dropoff_datetime'))}) - epoch({_ts(_J.format(f='tpep_pickup_datetime'))}) AS secs
  FROM ride_messages WHERE topic = 'rides'),
s AS (SELECT PULocationID, DOLocationID, avg(secs) AS avg_trip_seconds, CAST(min(secs) AS BIGINT) AS min_trip_seconds,
    CAST(max(secs) AS BIGINT) AS max_trip_seconds, count(*) AS trips FROM r WHERE secs IS NOT NULL GROUP BY 1, 2)
SELECT s.PULocationID, s.DOLocationID, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, avg_trip_seconds,
  min_trip_seconds, max_trip_seconds, trips
FROM s LEFT JOIN taxi_zones pz ON s.PULocationID = pz.LocationID LEFT JOIN taxi_zones dz ON s.DOLocationID = dz.LocationID"""

STREAM_LATEST_DROPOFF_ZONES_SQL = f"""
WITH r AS (SELECT partition, "offset", {_int(_J.format(f='PULocationID'))} AS PULocationID,
    {_int(_J.format(f='DOLocationID'))} AS DOLocationID, {_ts(_J.format(f='tpep_dropoff_datetime'))} AS dropoff_time
  FROM ride_messages WHERE topic = 'rides')
SELECT r.partition, r."offset", r.PULocationID, r.DOLocationID, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, r.dropoff_time
FROM r LEFT JOIN taxi_zones pz ON r.PULocationID = pz.LocationID LEFT JOIN taxi_zones dz ON r.DOLocationID = dz.LocationID
WHERE r.dropoff_time = (SELECT max(dropoff_time) FROM r)"""

STREAM_KEY_CHANGELOG_SQL = """
SELECT partition, "offset", decode(key) AS key,
  count(*) OVER (PARTITION BY decode(key) ORDER BY partition, "offset" ROWS UNBOUNDED PRECEDING) AS count
FROM ride_messages WHERE topic = 'rides'"""


def _late_windows_sql(topic_name: str, window_seconds: int, grace_seconds: int) -> str:
    return f"""
WITH m AS (SELECT partition, "offset", decode(key) AS key, epoch_us(timestamp) AS ts,
    (epoch_us(timestamp) // {window_seconds * 1_000_000}) * {window_seconds * 1_000_000} AS ws
  FROM ride_messages WHERE topic = '{topic_name}'),
p AS (SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM m)
SELECT make_timestamp(ws) AS window_start, key, count(*) AS count FROM p
WHERE prev IS NULL OR prev - (ws + {window_seconds * 1_000_000}) <= {grace_seconds * 1_000_000} GROUP BY 1, 2"""


STREAM_LATE_WINDOW_COUNTS_SQL = _late_windows_sql("rides", 10, 5)
STREAM_STATE_EXPIRY_SQL = _late_windows_sql("rides_csv", 60, 3600)
