"""Building and maintaining the stored warehouse.

``build_warehouse_models`` stores every model in dependency order: the zone
seed, staging models as views, core models as tables, then runs the data
tests.  ``incremental_zone_revenue`` keeps the mart current by rewriting
only the months a new batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.quality import enforce
from tripflow.operators.storage import overwrite_partitions, register_external, write_partitioned
from tripflow.operators.versions import changed_rows
from tripflow.plans import warehouse as wh
from tripflow.plans.inputs import TripTables
from tripflow.plans.quality_jobs import staging_test_report
from tripflow.session import run_dir, use_utc
from tripflow.sources.files import file_month_text
from tripflow.sources.tables import table_path


def _store(df: DataFrame, name: str, root: str) -> None:
    """Store ``df`` as catalog table ``name`` with its files under this run's ``root``.

    Replacing an earlier run's table only repoints the catalog entry; the
    earlier files stay where they are.
    """
    df.write.mode("overwrite").option("path", f"{root}/{name.replace('.', '/')}").saveAsTable(name)


def build_warehouse_models(spark: SparkSession, base_dir: str, root: str | None = None,
                           stop_on_error: bool = False) -> DataFrame:
    """Store seed, staging views, core tables and the mart; then run the tests.

    Staging models are stored views in a ``staging`` schema, over the raw files
    registered in ``raw``, so they last as long as the catalog does.  Core models
    are tables in ``core``, the zone seed is one in ``seed``; table files live under
    this run's folder.  With ``stop_on_error`` a failed error-severity test raises.
    """
    use_utc(spark)
    root = root or run_dir(spark, "warehouse")
    t = TripTables(spark, base_dir)
    for schema in ("raw", "seed", "staging", "core"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{root}/{schema}'")
    built = []

    _store(t.zones, "seed.taxi_zone_lookup", root)
    zones = spark.table("seed.taxi_zone_lookup")
    built.append(("taxi_zone_lookup", "seed", "table", "seed.taxi_zone_lookup"))

    for service, prefix in (("green", "lpep"), ("yellow", "tpep")):
        raw, view = f"raw.{service}_trips", f"stg_{service}_tripdata"
        register_external(spark, raw, table_path(base_dir, f"{service}_trips"))
        spark.sql(f"CREATE OR REPLACE VIEW staging.{view} AS {wh.staging_sql(raw, prefix, yellow=service == 'yellow')}")
        built.append((view, "staging", "view", f"staging.{view}"))

    _store(wh.dim_zones(zones), "core.dim_zones", root)
    built.append(("dim_zones", "core", "table", "core.dim_zones"))
    _store(wh.fact_trips(spark.table("staging.stg_green_tripdata"),
                         spark.table("staging.stg_yellow_tripdata"), spark.table("core.dim_zones")),
           "core.fact_trips", root)
    built.append(("fact_trips", "core", "table", "core.fact_trips"))
    _store(wh.monthly_zone_revenue(spark.table("core.fact_trips")), "core.dm_monthly_zone_revenue", root)
    built.append(("dm_monthly_zone_revenue", "core", "table", "core.dm_monthly_zone_revenue"))

    report = staging_test_report(spark.table("staging.stg_green_tripdata"),
                                 spark.table("staging.stg_yellow_tripdata"),
                                 spark.table("core.dim_zones"), zones)
    _store(report, "core.data_test_results", root)
    if stop_on_error:
        enforce(spark.table("core.data_test_results"))

    rows = [(m, layer, kind, spark.table(name).count()) for m, layer, kind, name in built]
    return spark.createDataFrame(rows, "model string, layer string, materialized string, rows bigint")


def _mart_from(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    facts = wh.fact_trips(wh.stg_green_trips(green), wh.stg_yellow_trips(yellow), wh.dim_zones(zones))
    return wh.monthly_zone_revenue(facts)


def _with_month_key(mart: DataFrame) -> DataFrame:
    return mart.withColumn("month_key", F.date_format("revenue_month", "yyyy-MM"))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart without the blank rows that hold emptied months open."""
    return spark.read.parquet(path).filter(F.col("service_type").isNotNull()).drop("month_key")


def update_mart(spark: SparkSession, path: str, green: DataFrame, yellow: DataFrame, zones: DataFrame,
                new_green: DataFrame, new_yellow: DataFrame) -> None:
    """Replace the stored mart's months that the new rows' pickups fall in.

    The span of those months is a plain range of pickup times, which reaches
    the trip scans; a semi join then leaves the touched months.  Each of them
    also gets one blank row, so that a month without trips left replaces its
    old rows too; ``read_mart`` skips the blank rows.
    """
    times = new_green.select(F.col("lpep_pickup_datetime").alias("at")).unionByName(
        new_yellow.select(F.col("tpep_pickup_datetime").alias("at")))
    span = times.agg(F.trunc(F.min("at"), "month").alias("low"),
                     F.add_months(F.trunc(F.max("at"), "month"), 1).alias("high")).first()
    if span.low is None:
        return
    months = times.select(F.date_format("at", "yyyy-MM").alias("month_key")).distinct()

    def touched(trips: DataFrame, time: str) -> DataFrame:
        low, high = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in (span.low, span.high))
        near = trips.filter((F.col(time) >= low) & (F.col(time) < high))
        return near.join(months, F.date_format(time, "yyyy-MM") == F.col("month_key"), "left_semi")

    mart = _with_month_key(_mart_from(touched(green, "lpep_pickup_datetime"),
                                      touched(yellow, "tpep_pickup_datetime"), zones))
    overwrite_partitions(mart.unionByName(months, allowMissingColumns=True), path, ["month_key"])


def incremental_zone_revenue(spark: SparkSession, base_dir: str, cutoff: str = "2023-06") -> DataFrame:
    """Build the mart from files up to ``cutoff``, then apply the later files."""
    t = TripTables(spark, base_dir)
    path = f"{run_dir(spark, 'mart_incremental')}/dm_monthly_zone_revenue"
    early_g = t.green.filter(file_month_text(F.col("source_file")) <= cutoff)
    early_y = t.yellow.filter(file_month_text(F.col("source_file")) <= cutoff)
    write_partitioned(_with_month_key(_mart_from(early_g, early_y, t.zones)), path, ["month_key"])
    new_g = t.green.filter(file_month_text(F.col("source_file")) > cutoff)
    new_y = t.yellow.filter(file_month_text(F.col("source_file")) > cutoff)
    update_mart(spark, path, t.green, t.yellow, t.zones, new_g, new_y)
    return read_mart(spark, path)


MART_KEYS = ["revenue_zone", "revenue_month", "service_type"]


def revenue_mart_changes(spark: SparkSession, base_dir: str, newest: str = "2023-12") -> DataFrame:
    """Published figures that loading the ``newest`` monthly files adds, changes or removes.

    A late row can change an earlier month, and take the place of another row there.
    """
    t = TripTables(spark, base_dir)
    earlier = ~F.contains(F.col("source_file"), F.lit(newest))
    before = _mart_from(t.green.filter(earlier), t.yellow.filter(earlier), t.zones)
    after = _mart_from(t.green, t.yellow, t.zones)
    watched = ["total_monthly_trips", *(c for c in after.columns if c.startswith("revenue_monthly_"))]
    return changed_rows(before, after, MART_KEYS, watched).select(
        *MART_KEYS, "change", *(F.col(f"{v}.total_monthly_trips").alias(f"trips_{v}") for v in ("before", "after")),
        *(F.col(f"{v}.revenue_monthly_total_amount").alias(f"total_amount_{v}") for v in ("before", "after")))


CLEAN_RENAMES = {"VendorID": "vendor_id", "RatecodeID": "ratecode_id",
                 "PULocationID": "pu_location_id", "DOLocationID": "do_location_id"}


def clean_green(green: DataFrame) -> DataFrame:
    """Keep positive passengers and distance, add the pickup date, snake-case names."""
    kept = green.filter((F.col("passenger_count") > 0) & (F.col("trip_distance") > 0))
    return kept.drop("source_file").withColumnsRenamed(CLEAN_RENAMES).withColumn(
        "lpep_pickup_date", F.to_date("lpep_pickup_datetime"))


def clean_green_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'green_clean')}/green"
    cleaned = clean_green(TripTables(spark, base_dir).green)
    write_partitioned(cleaned, path, ["lpep_pickup_date"], ["lpep_pickup_datetime"])
    return spark.read.parquet(path).select(*cleaned.columns)


BUILD_WAREHOUSE_MODELS_SQL = f"""
SELECT 'taxi_zone_lookup' AS model, 'seed' AS layer, 'table' AS materialized, (SELECT count(*) FROM taxi_zones) AS rows
UNION ALL SELECT 'stg_green_tripdata', 'staging', 'view', (SELECT count(*) FROM ({wh.STG_GREEN_TRIPS_SQL}))
UNION ALL SELECT 'stg_yellow_tripdata', 'staging', 'view', (SELECT count(*) FROM ({wh.STG_YELLOW_TRIPS_SQL}))
UNION ALL SELECT 'dim_zones', 'core', 'table', (SELECT count(*) FROM ({wh.DIM_ZONES_SQL}))
UNION ALL SELECT 'fact_trips', 'core', 'table', (SELECT count(*) FROM ({wh.FACT_TRIPS_SQL}))
UNION ALL SELECT 'dm_monthly_zone_revenue', 'core', 'table', (SELECT count(*) FROM ({wh.MONTHLY_ZONE_REVENUE_SQL}))"""

CLEAN_GREEN_TRIPS_SQL = """
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
  RatecodeID AS ratecode_id, PULocationID AS pu_location_id, DOLocationID AS do_location_id, passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
  total_amount, payment_type, trip_type, congestion_surcharge, CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM green_trips WHERE passenger_count > 0 AND trip_distance > 0"""


_EARLIER_SQL = wh.MONTHLY_ZONE_REVENUE_SQL.replace(
    "WHERE VendorID IS NOT NULL", "WHERE VendorID IS NOT NULL AND NOT contains(source_file, '2023-12')")
_SAME_FIGURES = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in ["total_monthly_trips", *(
    f"revenue_monthly_{c}" for c in ["fare", *wh.AMOUNT_COLUMNS[1:]])])

REVENUE_MART_CHANGES_SQL = f"""
WITH b AS ({_EARLIER_SQL}), a AS ({wh.MONTHLY_ZONE_REVENUE_SQL})
SELECT coalesce(a.revenue_zone, b.revenue_zone) AS revenue_zone, coalesce(a.revenue_month, b.revenue_month) AS revenue_month,
  coalesce(a.service_type, b.service_type) AS service_type,
  CASE WHEN b.service_type IS NULL THEN 'added' WHEN a.service_type IS NULL THEN 'removed' ELSE 'changed' END AS change,
  b.total_monthly_trips AS trips_before, a.total_monthly_trips AS trips_after,
  b.revenue_monthly_total_amount AS total_amount_before, a.revenue_monthly_total_amount AS total_amount_after
FROM b FULL JOIN a ON b.revenue_zone IS NOT DISTINCT FROM a.revenue_zone AND b.revenue_month IS NOT DISTINCT FROM a.revenue_month
  AND b.service_type = a.service_type
WHERE b.service_type IS NULL OR a.service_type IS NULL OR NOT ({_SAME_FIGURES})"""
