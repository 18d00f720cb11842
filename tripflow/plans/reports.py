"""Analytical reports over raw trips and the fact tables.

Each report aggregates first and ranks afterwards, so windows without a
partition only ever see the small aggregated result (a few hundred zones,
a few thousand routes or days), never the trips themselves.  Global maxima
are scalar subqueries evaluated once, so their filter reaches the scan.

The ``*_SQL`` constants state each report in plain SQL over the raw tables;
tests run them on DuckDB to check the Spark results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.codes import DISTANCE_BAND_LAST, DISTANCE_BANDS, base_code, distance_band
from tripflow.operators.joins import not_in
from tripflow.plans import warehouse as wh


def _ts(text: str):
    return F.lit(text).cast("timestamp")


def _seconds_between(start: str, end: str):
    return F.unix_seconds(F.col(end)) - F.unix_seconds(F.col(start))


def quarterly_revenue_growth(facts: DataFrame) -> DataFrame:
    """Quarterly revenue per service, growth on the same quarter a year before.

    The year before is found by a join on ``year - 1``, not ``lag(4)``, so a
    quarter without trips does not shift the comparison.
    """
    q = facts.groupBy(
        "service_type",
        F.year("pickup_datetime").alias("year"),
        F.quarter("pickup_datetime").alias("quarter"),
    ).agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
    prev = q.select("service_type", (F.col("year") + 1).alias("year"), "quarter",
                    F.col("revenue").alias("prev_revenue"))
    g = q.join(prev, ["service_type", "year", "quarter"], "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue").cast("double") - F.col("prev_revenue").cast("double"))
                    / F.col("prev_revenue").cast("double"))
    g = g.withColumn("yoy_growth", growth)
    w = Window.partitionBy("service_type", "year")
    return g.select(
        "service_type", "year", "quarter",
        F.format_string("%d/Q%d", "year", "quarter").alias("year_quarter"),
        "revenue", "prev_revenue", "yoy_growth",
        F.coalesce(F.col("yoy_growth") == F.max("yoy_growth").over(w), F.lit(False)).alias("is_best"),
        F.coalesce(F.col("yoy_growth") == F.min("yoy_growth").over(w), F.lit(False)).alias("is_worst"),
    )


def monthly_fare_percentiles(facts: DataFrame) -> DataFrame:
    """Exact continuous p97, p95, p90 of fare per service and month.

    Only valid cash and card trips with positive fare and distance count.
    """
    valid = facts.filter(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin("Cash", "Credit card"))
    p = F.percentile(F.col("fare_amount").cast("double"), F.array(F.lit(0.97), F.lit(0.95), F.lit(0.90)))
    return valid.groupBy(
        "service_type", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
    ).agg(p.alias("_p")).select(
        "service_type", "year", "month",
        F.col("_p")[0].alias("p97"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p90"),
    )


def fhv_route_p90_nth(fhv_facts: DataFrame, year: int, month: int, n: int = 2) -> DataFrame:
    """Per pickup zone, the drop-off zones with the n-th longest p90 duration."""
    trips = fhv_facts.filter((F.col("year") == year) & (F.col("month") == month)
                             & F.col("dropoff_datetime").isNotNull())
    p90 = trips.groupBy("pickup_locationid", "dropoff_locationid").agg(
        F.percentile(_seconds_between("pickup_datetime", "dropoff_datetime"), 0.9).alias("p90_trip_duration"),
        F.first("pickup_zone").alias("pickup_zone"), F.first("dropoff_zone").alias("dropoff_zone"),
    )
    w = Window.partitionBy("pickup_locationid").orderBy(F.desc("p90_trip_duration"))
    return p90.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") == n).select(
        "pickup_locationid", "pickup_zone", "dropoff_locationid", "dropoff_zone", "p90_trip_duration")


#: Parts of a money unit in which amounts are summed where ranks depend on them.
UNITS = 10_000


def _whole_units(amount: str) -> Column:
    """An amount as a whole number, whose sums don't depend on the order of rows."""
    return F.round(F.col(amount) * UNITS).cast("bigint")


def top_zones_by_revenue(green: DataFrame, zones: DataFrame, day: str, k: int = 3) -> DataFrame:
    """The k pickup zones with the highest takings on ``day``, ties kept.

    Takings are summed per zone id first (partially, before the shuffle);
    names are attached to the few id totals, and ids sharing a name merge.
    """
    start = F.lit(day).cast("date")
    trips = green.filter((F.col("lpep_pickup_datetime") >= start.cast("timestamp"))
                         & (F.col("lpep_pickup_datetime") < F.date_add(start, 1).cast("timestamp")))
    per_id = trips.groupBy("PULocationID").agg(F.sum(_whole_units("total_amount")).alias("_sum"))
    z = zones.select("LocationID", "Zone")
    by_zone = per_id.join(z, per_id["PULocationID"] == z["LocationID"], "inner").groupBy(
        F.col("Zone").alias("zone")).agg((F.sum("_sum") / UNITS).alias("total_amount"))
    ranked = by_zone.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("total_amount"))))
    return ranked.filter(F.col("rank") <= k).select("zone", "total_amount", F.col("rank").cast("int"))


def largest_tip_destination(green: DataFrame, zones: DataFrame, origin: int,
                            start: str, end: str) -> DataFrame:
    """Drop-off zones of the largest tip from ``origin`` in [start, end)."""
    trips = green.filter((F.col("PULocationID") == origin)
                         & (F.col("lpep_pickup_datetime") >= _ts(start))
                         & (F.col("lpep_pickup_datetime") < _ts(end)))
    top = trips.filter(F.col("tip_amount") == trips.select(F.max("tip_amount")).scalar())
    dests = top.select("DOLocationID", "tip_amount").distinct()
    z = zones.select(F.col("LocationID"), F.col("Zone").alias("dropoff_zone"))
    return dests.join(z, dests["DOLocationID"] == z["LocationID"], "left").select(
        "DOLocationID", "dropoff_zone", "tip_amount")


def _route_label(trips: DataFrame, zones: DataFrame) -> DataFrame:
    z = zones.select("LocationID", "Zone")
    pu = z.select(F.col("LocationID").alias("_pu"), F.col("Zone").alias("_pu_zone"))
    do = z.select(F.col("LocationID").alias("_do"), F.col("Zone").alias("_do_zone"))
    t = trips.join(pu, trips["PULocationID"] == pu["_pu"], "left").join(
        do, trips["DOLocationID"] == do["_do"], "left")
    unknown = F.lit("Unknown")
    return t.withColumn("route", F.concat(F.coalesce("_pu_zone", unknown), F.lit(" / "),
                                          F.coalesce("_do_zone", unknown)))


def route_price_ranking(green: DataFrame, zones: DataFrame) -> DataFrame:
    """Routes 'pickup / drop-off' ranked by mean total price, densely.

    Trips are counted and summed per id pair first, so the per-trip work is
    an integer-keyed partial aggregate; labels are built for the id pairs
    only, and pairs sharing a label merge.
    """
    pairs = green.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_whole_units("total_amount")).alias("_sum"),
        F.count("total_amount").alias("_m"))
    routes = _route_label(pairs, zones)
    agg = routes.groupBy("route").agg(F.sum("_n").alias("trips"),
                                      (F.sum("_sum") / (F.sum("_m") * UNITS)).alias("avg_total_amount"))
    return agg.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("avg_total_amount"))).cast("int"))


def service_share_trend(facts: DataFrame, fhv_facts: DataFrame) -> DataFrame:
    """Trips per month and service, and each service's share of the month."""
    month = F.date_trunc("month", "pickup_datetime").alias("month")
    counts = facts.groupBy(month, "service_type").agg(F.count(F.lit(1)).alias("trips")).unionByName(
        fhv_facts.groupBy(month).agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("service_type", F.lit("FHV")))
    return counts.withColumn(
        "share", F.col("trips") / F.sum("trips").over(Window.partitionBy("month"))
    ).select("month", "service_type", "trips", "share")


def route_time_anomalies(facts: DataFrame, service: str = "Yellow", ratio: float = 10.0) -> DataFrame:
    """Trip-time statistics per directed zone pair; flags max >= ratio * mean."""
    t = facts.filter(F.col("service_type") == service).withColumn(
        "trip_seconds", _seconds_between("pickup_datetime", "dropoff_datetime"))
    agg = t.groupBy("pickup_zone", "dropoff_zone").agg(
        F.avg("trip_seconds").alias("avg_trip_seconds"),
        F.min("trip_seconds").alias("min_trip_seconds"),
        F.max("trip_seconds").alias("max_trip_seconds"),
        F.count(F.lit(1)).alias("trips"),
    )
    return agg.withColumn("is_anomaly", (F.col("avg_trip_seconds") > 0)
                          & (F.col("max_trip_seconds") >= ratio * F.col("avg_trip_seconds")))


def busiest_zones_trailing(facts: DataFrame, start: str, end: str, hours: int = 17,
                           k: int = 3) -> DataFrame:
    """The k busiest pickup zones in the ``hours`` up to the latest pickup."""
    trips = facts.filter((F.col("pickup_datetime") >= _ts(start)) & (F.col("pickup_datetime") < _ts(end)))
    latest = trips.select(F.max("pickup_datetime")).scalar()
    recent = trips.filter((F.col("pickup_datetime") >= latest - F.expr(f"INTERVAL {hours} HOURS"))
                          & (F.col("pickup_datetime") <= latest))
    counts = recent.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("pickups"))
    ranked = counts.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("pickups"))).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def latest_dropoff_zones(facts: DataFrame, start: str, end: str) -> DataFrame:
    """Zones of the trips whose drop-off is the latest; ties kept."""
    trips = facts.filter((F.col("pickup_datetime") >= _ts(start)) & (F.col("pickup_datetime") < _ts(end)))
    latest = trips.select(F.max("dropoff_datetime")).scalar()
    return trips.filter(F.col("dropoff_datetime") == latest).select(
        "service_type", "tripid", "pickup_zone", "dropoff_zone", "dropoff_datetime")


def borough_takings_over_threshold(facts: DataFrame, day: str, threshold: float,
                                   service: str = "Green") -> DataFrame:
    """Pickup boroughs whose takings on ``day`` exceed ``threshold``."""
    d = facts.filter((F.col("service_type") == service)
                     & (F.to_date("pickup_datetime") == F.lit(day).cast("date")))
    return d.groupBy("pickup_borough").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")
    ).filter(F.col("total_amount") > F.lit(threshold))


def union_common_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Stack two tables on the columns both have, in the left table's order."""
    common = [c for c in left.columns if c in set(right.columns)]
    return left.select(*common).unionByName(right.select(*common))


def trips_all_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Raw green and yellow trips stacked on their shared columns."""
    g = green.withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime",
                                  "lpep_dropoff_datetime": "dropoff_datetime"}).drop("source_file")
    y = yellow.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime",
                                   "tpep_dropoff_datetime": "dropoff_datetime"}).drop("source_file")
    return union_common_columns(g.withColumn("service_type", F.lit("green")),
                                y.withColumn("service_type", F.lit("yellow")))


def monthly_revenue_by_zone_id(trips: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone id, month and service on raw trips."""
    sums = {
        "fare": "fare_amount", "extra": "extra", "mta_tax": "mta_tax",
        "tip_amount": "tip_amount", "tolls_amount": "tolls_amount",
        "improvement_surcharge": "improvement_surcharge", "total_amount": "total_amount",
        "congestion_surcharge": "congestion_surcharge",
    }
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(c).alias(f"revenue_monthly_{name}") for name, c in sums.items()],
        F.avg("passenger_count").alias("avg_montly_passenger_count"),
        F.avg("trip_distance").alias("avg_montly_trip_distance"),
    )


def hourly_zone_revenue(trips: DataFrame, pickup_col: str, since: str) -> DataFrame:
    """Takings and trips per hour and pickup zone id from ``since`` on."""
    return trips.filter(F.col(pickup_col) >= _ts(since)).groupBy(
        F.date_trunc("hour", pickup_col).alias("hour"), F.col("PULocationID").alias("zone"),
    ).agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))


def hourly_service_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame,
                              zones: DataFrame) -> DataFrame:
    """Green and yellow hourly takings side by side, with zone details."""
    g = green_hourly.withColumnsRenamed({"amount": "green_amount", "number_records": "green_number_records"})
    y = yellow_hourly.withColumnsRenamed({"amount": "yellow_amount", "number_records": "yellow_number_records"})
    both = g.join(y, ["hour", "zone"], "full")
    z = (zones.select(F.col("LocationID"), F.col("Borough").alias("borough"),
                                     F.col("Zone").alias("zone_name"), "service_zone"))
    return both.join(z, both["zone"] == z["LocationID"], "inner").select(
        "hour", "zone", "green_amount", "green_number_records", "yellow_amount",
        "yellow_number_records", "borough", "zone_name", "service_zone")


def daily_trip_counts(green: DataFrame) -> DataFrame:
    """Trips per pickup date and passenger count, and those ending that day."""
    d = F.to_date("lpep_pickup_datetime")
    return green.groupBy(d.alias("pickup_date"), "passenger_count").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.to_date("lpep_dropoff_datetime") == d).alias("same_day_trips"),
    )


def daily_extremes(green: DataFrame) -> DataFrame:
    """Longest distance, longest duration and largest tip per pickup date."""
    return green.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.max("trip_distance").alias("longest_distance"),
        F.max(_seconds_between("lpep_pickup_datetime", "lpep_dropoff_datetime") / 60.0)
        .alias("longest_duration_minutes"),
        F.max("tip_amount").alias("largest_tip"),
    )


def distance_segments(green: DataFrame, start: str, end: str) -> DataFrame:
    """Trips per distance band, each trip starting and ending in [start, end).

    One aggregate counts every band, then the row is unpivoted, so all
    bands appear even when empty and the trips are read once.
    """
    trips = green.filter(
        (F.col("lpep_pickup_datetime") >= _ts(start)) & (F.col("lpep_pickup_datetime") < _ts(end))
        & (F.col("lpep_dropoff_datetime") >= _ts(start)) & (F.col("lpep_dropoff_datetime") < _ts(end)))
    band = distance_band(F.col("trip_distance"))
    labels = [label for _, label in DISTANCE_BANDS] + [DISTANCE_BAND_LAST]
    wide = trips.agg(*[F.count_if(band == label).alias(f"b{i}") for i, label in enumerate(labels)])
    stack = ", ".join(f"'{label}', b{i}" for i, label in enumerate(labels))
    return wide.selectExpr(f"stack({len(labels)}, {stack}) AS (segment, trips)")


def base_codes(hvfhv: DataFrame) -> DataFrame:
    """Trips per dispatching base, with the base's derived short code.

    The code is computed once per base after the aggregation, with built-in
    expressions instead of a per-row Python function.
    """
    return hvfhv.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips")).select(
        "dispatching_base_num", base_code(F.col("dispatching_base_num")).alias("base_code"), "trips")


def _score_duration_batches(batches):
    """Stand-in duration model applied to whole Arrow batches."""
    for pdf in batches:
        pdf["predicted_duration"] = pdf["trip_distance"] * 5
        yield pdf


def batch_duration_scoring(green: DataFrame) -> DataFrame:
    """Predicted duration (five times the distance) scored batch by batch.

    Columns are pruned before the Python stage, which Catalyst cannot see
    into, so only five columns cross into Python.
    """
    cols = green.select("VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID",
                        "trip_distance")
    schema = (cols.schema.simpleString()[len("struct<"):-1]).replace(":", " ") + ", predicted_duration double"
    return cols.mapInPandas(_score_duration_batches, schema)


def pickup_zone_frequency(yellow: DataFrame, zones: DataFrame, start: str, end: str) -> DataFrame:
    """Pickup zones of a period ranked by trips, least frequent first."""
    trips = yellow.filter((F.col("tpep_pickup_datetime") >= _ts(start))
                          & (F.col("tpep_pickup_datetime") < _ts(end)))
    per_id = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    z = zones.select("LocationID", "Zone")
    per_zone = per_id.join(z, per_id["PULocationID"] == z["LocationID"], "left").groupBy(
        F.col("Zone").alias("zone")).agg(F.sum("trips").cast("bigint").alias("trips"))
    return per_zone.withColumn("rank", F.dense_rank().over(Window.orderBy("trips")).cast("int"))


def orphan_zone_trips(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """FHV trips with a pickup or drop-off id not in the lookup (SQL NOT IN)."""
    ids = zones.select("LocationID")
    has_null_key = F.lit(ids.filter(F.col("LocationID").isNull()).limit(1).count() > 0)
    known = ids.filter(F.col("LocationID").isNotNull()).distinct()
    pu = known.select(F.col("LocationID").alias("_pu"))
    do = known.select(F.col("LocationID").alias("_do"))
    t = fhv.join(pu, fhv["PUlocationID"] == pu["_pu"], "left").join(do, fhv["DOlocationID"] == do["_do"], "left")
    cond = (not_in(F.col("PUlocationID"), has_null_key, F.col("_pu").isNotNull())
            | not_in(F.col("DOlocationID"), has_null_key, F.col("_do").isNotNull()))
    return t.filter(F.coalesce(cond, F.lit(False))).select(*fhv.columns)


def zone_trip_coverage(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per zone id, keeping zones without trips and unknown ids."""
    per_id = yellow.groupBy(F.col("PULocationID").alias("_id")).agg(F.count(F.lit(1)).alias("_trips"))
    z = zones.select(F.col("LocationID"), F.col("Zone").alias("zone"), F.col("Borough").alias("borough"))
    j = z.join(per_id, z["LocationID"] == per_id["_id"], "full")
    return j.select(
        F.coalesce("LocationID", "_id").alias("location_id"), "zone", "borough",
        F.col("LocationID").isNotNull().alias("in_lookup"),
        F.coalesce("_trips", F.lit(0)).cast("bigint").alias("trips"),
    )


def daily_revenue_trend(facts: DataFrame) -> DataFrame:
    """Daily takings per service with previous day, month to date, 7-day mean."""
    daily = facts.groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
    by_service = Window.partitionBy("service_type").orderBy("pickup_date")
    month_w = (Window.partitionBy("service_type", F.trunc("pickup_date", "month"))
               .orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    day_n = F.unix_date("pickup_date")
    week_w = Window.partitionBy("service_type").orderBy(day_n).rangeBetween(-6, 0)
    return daily.select(
        "service_type", "pickup_date", "revenue",
        F.lag("revenue").over(by_service).alias("prev_revenue"),
        F.sum("revenue").over(month_w).cast("decimal(28,2)").alias("month_to_date"),
        F.avg(F.col("revenue").cast("double")).over(week_w).alias("moving_avg_7d"),
    )


def dispatch_base_frequency(fhv: DataFrame) -> DataFrame:
    """FHV trips per dispatching base (as stored), densely ranked, most first."""
    counts = fhv.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("trips"))).cast("int"))


def recent_daily_trips(facts: DataFrame, as_of: str, days: int) -> DataFrame:
    """Trips per service and pickup date over the ``days`` days up to ``as_of``.

    The window is [as_of - (days - 1), as_of] in calendar days; the bounds are
    turned into a pickup-time range so the filter reaches the scan.
    """
    end = F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp")
    start = F.date_sub(F.lit(as_of).cast("date"), days - 1).cast("timestamp")
    recent = facts.filter((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end))
    return recent.groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))


# DuckDB statements of the same reports over the raw tables.

_FACTS = f"f AS ({wh.FACT_TRIPS_SQL})"

QUARTERLY_REVENUE_GROWTH_SQL = f"""
WITH {_FACTS},
q AS (SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year,
        CAST(quarter(pickup_datetime) AS INTEGER) AS quarter,
        CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue FROM f GROUP BY ALL),
g AS (SELECT q.*, p.revenue AS prev_revenue,
        CASE WHEN p.revenue <> 0 THEN (CAST(q.revenue AS DOUBLE) - CAST(p.revenue AS DOUBLE)) / CAST(p.revenue AS DOUBLE) END AS yoy_growth
      FROM q LEFT JOIN q p ON p.service_type = q.service_type AND p.year = q.year - 1 AND p.quarter = q.quarter)
SELECT service_type, year, quarter, printf('%d/Q%d', year, quarter) AS year_quarter, revenue, prev_revenue, yoy_growth,
  COALESCE(yoy_growth = max(yoy_growth) OVER (PARTITION BY service_type, year), false) AS is_best,
  COALESCE(yoy_growth = min(yoy_growth) OVER (PARTITION BY service_type, year), false) AS is_worst
FROM g"""

MONTHLY_FARE_PERCENTILES_SQL = f"""
WITH {_FACTS}
SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97, quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90
FROM f WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
GROUP BY ALL"""

FHV_ROUTE_P90_NTH_SQL = f"""
WITH f AS ({wh.FACT_FHV_TRIPS_SQL}),
p AS (SELECT pickup_locationid, dropoff_locationid, any_value(pickup_zone) AS pickup_zone,
        any_value(dropoff_zone) AS dropoff_zone,
        quantile_cont(epoch(dropoff_datetime) - epoch(pickup_datetime), 0.9) AS p90_trip_duration
      FROM f WHERE year = 2023 AND month = 11 AND dropoff_datetime IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY pickup_locationid ORDER BY p90_trip_duration DESC) AS rk FROM p)
SELECT pickup_locationid, pickup_zone, dropoff_locationid, dropoff_zone, p90_trip_duration FROM r WHERE rk = 2"""

TOP_ZONES_BY_REVENUE_SQL = """
WITH s AS (SELECT z.Zone AS zone, sum(g.total_amount) AS total_amount
  FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
  WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2022-10-18' GROUP BY z.Zone),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY total_amount DESC) AS INTEGER) AS rank FROM s)
SELECT zone, total_amount, rank FROM r WHERE rank <= 3"""

LARGEST_TIP_DESTINATION_SQL = """
WITH t AS (SELECT * FROM green_trips WHERE PULocationID = 74
  AND lpep_pickup_datetime >= TIMESTAMP '2022-10-01' AND lpep_pickup_datetime < TIMESTAMP '2022-11-01')
SELECT DISTINCT t.DOLocationID, z.Zone AS dropoff_zone, t.tip_amount
FROM t LEFT JOIN taxi_zones z ON t.DOLocationID = z.LocationID
WHERE t.tip_amount = (SELECT max(tip_amount) FROM t)"""

ROUTE_PRICE_RANKING_SQL = """
WITH r AS (SELECT COALESCE(pz.Zone, 'Unknown') || ' / ' || COALESCE(dz.Zone, 'Unknown') AS route, g.total_amount
  FROM green_trips g LEFT JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID),
a AS (SELECT route, count(*) AS trips,
  CAST(sum(CAST(round(total_amount * 10000) AS BIGINT)) AS DOUBLE) / (count(total_amount) * 10000) AS avg_total_amount
  FROM r GROUP BY route)
SELECT route, trips, avg_total_amount, CAST(dense_rank() OVER (ORDER BY avg_total_amount DESC) AS INTEGER) AS rank FROM a"""

SERVICE_SHARE_TREND_SQL = f"""
WITH {_FACTS}, h AS ({wh.FACT_FHV_TRIPS_SQL}),
c AS (SELECT date_trunc('month', pickup_datetime) AS month, service_type, count(*) AS trips FROM f GROUP BY ALL
      UNION ALL SELECT date_trunc('month', pickup_datetime), 'FHV', count(*) FROM h GROUP BY 1)
SELECT month, service_type, trips, trips / sum(trips) OVER (PARTITION BY month) AS share FROM c"""

ROUTE_TIME_ANOMALIES_SQL = f"""
WITH {_FACTS},
a AS (SELECT pickup_zone, dropoff_zone,
        avg(epoch(dropoff_datetime) - epoch(pickup_datetime)) AS avg_trip_seconds,
        CAST(min(epoch(dropoff_datetime) - epoch(pickup_datetime)) AS BIGINT) AS min_trip_seconds,
        CAST(max(epoch(dropoff_datetime) - epoch(pickup_datetime)) AS BIGINT) AS max_trip_seconds,
        count(*) AS trips
      FROM f WHERE service_type = 'Yellow' GROUP BY 1, 2)
SELECT *, avg_trip_seconds > 0 AND max_trip_seconds >= 10 * avg_trip_seconds AS is_anomaly FROM a"""

BUSIEST_ZONES_TRAILING_SQL = f"""
WITH {_FACTS},
t AS (SELECT * FROM f WHERE pickup_datetime >= TIMESTAMP '2022-01-01' AND pickup_datetime < TIMESTAMP '2024-01-01'),
l AS (SELECT max(pickup_datetime) AS m FROM t),
c AS (SELECT pickup_zone, count(*) AS pickups FROM t, l
      WHERE pickup_datetime >= m - INTERVAL 17 HOUR AND pickup_datetime <= m GROUP BY 1),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY pickups DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""

LATEST_DROPOFF_ZONES_SQL = f"""
WITH {_FACTS},
t AS (SELECT * FROM f WHERE pickup_datetime >= TIMESTAMP '2022-01-01' AND pickup_datetime < TIMESTAMP '2024-01-01')
SELECT service_type, tripid, pickup_zone, dropoff_zone, dropoff_datetime FROM t
WHERE dropoff_datetime = (SELECT max(dropoff_datetime) FROM t)"""

BOROUGH_TAKINGS_OVER_THRESHOLD_SQL = f"""
WITH {_FACTS}
SELECT pickup_borough, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount FROM f
WHERE service_type = 'Green' AND CAST(pickup_datetime AS DATE) = DATE '2022-09-18'
GROUP BY 1 HAVING sum(total_amount) > 100"""

TRIPS_ALL_SERVICES_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
  extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
  congestion_surcharge, 'green' AS service_type FROM green_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
  DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, payment_type, congestion_surcharge, 'yellow' FROM yellow_trips"""

MONTHLY_REVENUE_BY_ZONE_ID_SQL = f"""
WITH t AS ({TRIPS_ALL_SERVICES_SQL})
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
  sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
  sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
  sum(tolls_amount) AS revenue_monthly_tolls_amount,
  sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
  sum(total_amount) AS revenue_monthly_total_amount,
  sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
  avg(passenger_count) AS avg_montly_passenger_count, avg(trip_distance) AS avg_montly_trip_distance
FROM t GROUP BY 1, 2, 3"""

HOURLY_ZONE_REVENUE_SQL = """
SELECT 'green' AS service_type, date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
  sum(total_amount) AS amount, count(*) AS number_records
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01' GROUP BY 2, 3
UNION ALL
SELECT 'yellow', date_trunc('hour', tpep_pickup_datetime), PULocationID, sum(total_amount), count(*)
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' GROUP BY 2, 3"""

HOURLY_SERVICE_COMPARISON_SQL = f"""
WITH h AS ({HOURLY_ZONE_REVENUE_SQL}),
g AS (SELECT hour, zone, amount AS green_amount, number_records AS green_number_records FROM h WHERE service_type = 'green'),
y AS (SELECT hour, zone, amount AS yellow_amount, number_records AS yellow_number_records FROM h WHERE service_type = 'yellow'),
b AS (SELECT COALESCE(g.hour, y.hour) AS hour, COALESCE(g.zone, y.zone) AS zone, green_amount, green_number_records,
        yellow_amount, yellow_number_records FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT b.*, z.Borough AS borough, z.Zone AS zone_name, z.service_zone FROM b JOIN taxi_zones z ON b.zone = z.LocationID"""

DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, passenger_count, count(*) AS trips,
  count(*) FILTER (WHERE CAST(lpep_dropoff_datetime AS DATE) = CAST(lpep_pickup_datetime AS DATE)) AS same_day_trips
FROM green_trips GROUP BY 1, 2"""

DAILY_EXTREMES_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS longest_distance,
  max((epoch(lpep_dropoff_datetime) - epoch(lpep_pickup_datetime)) / 60.0) AS longest_duration_minutes,
  max(tip_amount) AS largest_tip
FROM green_trips GROUP BY 1"""

DISTANCE_SEGMENTS_SQL = """
WITH t AS (SELECT CASE WHEN trip_distance <= 1 THEN 'up to 1 mile' WHEN trip_distance <= 3 THEN '1 to 3 miles'
    WHEN trip_distance <= 7 THEN '3 to 7 miles' WHEN trip_distance <= 10 THEN '7 to 10 miles'
    ELSE 'over 10 miles' END AS segment
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2022-10-01' AND lpep_pickup_datetime < TIMESTAMP '2022-11-01'
    AND lpep_dropoff_datetime >= TIMESTAMP '2022-10-01' AND lpep_dropoff_datetime < TIMESTAMP '2022-11-01'),
b AS (SELECT * FROM (VALUES ('up to 1 mile'), ('1 to 3 miles'), ('3 to 7 miles'), ('7 to 10 miles'), ('over 10 miles')) v(segment))
SELECT b.segment, count(t.segment) AS trips FROM b LEFT JOIN t ON b.segment = t.segment GROUP BY b.segment"""

BASE_CODES_SQL = """
WITH c AS (SELECT dispatching_base_num, count(*) AS trips FROM hvfhv_trips GROUP BY 1),
n AS (SELECT *, TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) AS n FROM c)
SELECT dispatching_base_num,
  CASE WHEN n IS NOT NULL THEN (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
    || printf('%03x', n) END AS base_code, trips
FROM n"""

BATCH_DURATION_SCORING_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
  trip_distance * 5 AS predicted_duration FROM green_trips"""

PICKUP_ZONE_FREQUENCY_SQL = """
WITH c AS (SELECT z.Zone AS zone, count(*) AS trips FROM yellow_trips y
  LEFT JOIN taxi_zones z ON y.PULocationID = z.LocationID
  WHERE y.tpep_pickup_datetime >= TIMESTAMP '2023-10-01' AND y.tpep_pickup_datetime < TIMESTAMP '2023-11-01'
  GROUP BY 1)
SELECT zone, trips, CAST(dense_rank() OVER (ORDER BY trips) AS INTEGER) AS rank FROM c"""

ORPHAN_ZONE_TRIPS_SQL = """
SELECT * FROM fhv_trips
WHERE PUlocationID NOT IN (SELECT LocationID FROM taxi_zones)
   OR DOlocationID NOT IN (SELECT LocationID FROM taxi_zones)"""

ZONE_TRIP_COVERAGE_SQL = """
WITH c AS (SELECT PULocationID AS id, count(*) AS trips FROM yellow_trips GROUP BY 1)
SELECT COALESCE(z.LocationID, c.id) AS location_id, z.Zone AS zone, z.Borough AS borough,
  z.LocationID IS NOT NULL AS in_lookup, COALESCE(c.trips, 0) AS trips
FROM taxi_zones z FULL OUTER JOIN c ON z.LocationID = c.id"""

DAILY_REVENUE_TREND_SQL = f"""
WITH {_FACTS},
d AS (SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date,
        CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue FROM f GROUP BY 1, 2)
SELECT service_type, pickup_date, revenue,
  lag(revenue) OVER (PARTITION BY service_type ORDER BY pickup_date) AS prev_revenue,
  CAST(sum(revenue) OVER (PARTITION BY service_type, date_trunc('month', pickup_date) ORDER BY pickup_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS month_to_date,
  avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY service_type ORDER BY pickup_date
    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS moving_avg_7d
FROM d"""

DISPATCH_BASE_FREQUENCY_SQL = """
WITH c AS (SELECT dispatching_base_num, count(*) AS trips FROM fhv_trips GROUP BY 1)
SELECT *, CAST(dense_rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank FROM c"""

RECENT_DAILY_TRIPS_SQL = f"""
WITH {_FACTS}
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
FROM f WHERE pickup_datetime >= TIMESTAMP '2023-12-25' AND pickup_datetime < TIMESTAMP '2024-01-01'
GROUP BY 1, 2"""
