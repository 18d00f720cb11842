"""Load jobs: monthly files into partitioned tables, merge loads, backfills,
table layouts, schema evolution, deletes and the dispatch-base registry.

Every job writes under a fresh folder of the shared checkpoint root and
returns the stored table as read back, so its result is what a later job
would see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.hashing import mask_value, row_fingerprint
from tripflow.operators import merge
from tripflow.operators.storage import (delete_where, empty_partition, file_stats, overwrite_partitions,
                                        register_external, write_partitioned)
from tripflow.plans.inputs import TripTables
from tripflow.session import path_exists, run_dir
from tripflow.sources.files import file_month, file_month_text, file_year, read_trip_files
from tripflow.sources.tables import YELLOW_SCHEMA, table_path

YELLOW_COLUMNS = [f.name for f in YELLOW_SCHEMA.fields]
REGISTRY_FIELDS = ["base_name", "dba_name", "affiliated_base_num", "status", "home_zone_id", "phone"]


# Monthly files into a month-partitioned table.

def with_file_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"file_year": file_year(F.col("source_file")),
                           "file_month": file_month(F.col("source_file"))})


def load_month_files(trips: DataFrame, path: str) -> None:
    """Store trips partitioned by their file's year and month.

    Partitions are overwritten dynamically: loading a file again replaces
    its month instead of adding rows, and other months stay as stored.
    """
    overwrite_partitions(with_file_month(trips), path, ["file_year", "file_month"],
                         ["tpep_pickup_datetime"])


def ingest_yellow_month_files(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'yellow_months')}/yellow"
    trips = read_trip_files(spark, [table_path(base_dir, "yellow_trips")], "yellow")
    load_month_files(trips, path)
    return spark.read.parquet(path)


def backfill_months(spark: SparkSession, trips: DataFrame, table: str, start: str, end: str) -> DataFrame:
    """Reload the months from ``start`` to ``end`` ('yyyy-MM', inclusive).

    Only those months' partitions change; a month in the range without a file
    loses its rows, and its partition in the catalog table, and counts 0.  Returns the rows
    that the table then holds for each month.
    """
    months = spark.sql(
        f"SELECT date_format(m, 'yyyy-MM') AS file_month FROM (SELECT explode(sequence("
        f"to_date('{start}-01'), to_date('{end}-01'), INTERVAL 1 MONTH)) AS m)")
    wanted = [r.file_month for r in months.collect()]
    batch = with_file_month(trips.filter(file_month_text(F.col("source_file")).isin(wanted)))
    month = F.format_string("%04d-%02d", "file_year", "file_month").alias("file_month")
    present = {r.file_month for r in batch.select(month).distinct().collect()}
    overwrite_partitions(batch, _location(spark, table), ["file_year", "file_month"], ["tpep_pickup_datetime"])
    for m in wanted:
        values = {"file_year": int(m[:4]), "file_month": int(m[5:])}
        partition = f"PARTITION ({', '.join(f'{c}={v}' for c, v in values.items())})"
        if m not in present:
            empty_partition(batch, _location(spark, table), values)
        change = "ADD IF NOT EXISTS" if m in present else "DROP IF EXISTS"
        spark.sql(f"ALTER TABLE {table} {change} {partition}")
    spark.catalog.refreshTable(table)
    report = spark.table(table).filter(month.isin(wanted)).groupBy(month).agg(F.count(F.lit(1)).alias("rows_loaded"))
    return months.join(report, "file_month", "left").select(
        "file_month", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))


def _location(spark: SparkSession, table: str) -> str:
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(table)


def month_backfill_report(spark: SparkSession, base_dir: str, start: str = "2022-03",
                          end: str = "2022-06") -> DataFrame:
    """Ingest all yellow months, then backfill a range twice; the report of the rerun."""
    path = f"{run_dir(spark, 'yellow_backfill')}/yellow"
    trips = read_trip_files(spark, [table_path(base_dir, "yellow_trips")], "yellow")
    load_month_files(trips, path)
    table = f"yellow_months_{uuid.uuid4().hex[:8]}"
    register_external(spark, table, path)
    backfill_months(spark, trips, table, start, end)
    return backfill_months(spark, trips, table, start, end)


# Merge load by row fingerprint.

FINGERPRINT_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                       "DOLocationID", "fare_amount", "trip_distance"]


def stage_with_fingerprint(batch: DataFrame) -> DataFrame:
    """Stamp each row with its fingerprint and the file it came from."""
    types = {f.name: f.dataType for f in batch.schema.fields}
    fp = row_fingerprint([(F.col(c), types[c]) for c in FINGERPRINT_COLUMNS])
    return batch.select(fp.alias("unique_row_id"), F.col("source_file").alias("filename"), *YELLOW_COLUMNS)


def _append_bucketed(df: DataFrame, table: str, location: str, buckets: int) -> None:
    df.write.mode("append").format("parquet").bucketBy(buckets, "unique_row_id") \
        .option("path", location).saveAsTable(table)


def merge_month_file(spark: SparkSession, batch: DataFrame, table: str, location: str,
                     buckets: int) -> None:
    """Merge one arriving monthly file into the target table by fingerprint."""
    target = spark.table(table) if spark.catalog.tableExists(table) else None
    _append_bucketed(merge.insert_new(stage_with_fingerprint(batch), target, "unique_row_id"),
                     table, location, buckets)


def merge_month_files(spark: SparkSession, trips: DataFrame, location: str, passes: int = 2,
                      buckets: int | None = None) -> DataFrame:
    """Merge every monthly file, in file-name order, into the target, ``passes`` times.

    A staged row is inserted when its fingerprint is absent from the target
    before its file is merged, so each pass gives what merging the files one
    by one gives; it is computed for all files of a pass at once
    (``merge.insert_new_in_order``).  A second pass inserts nothing.

    The target is a table bucketed by fingerprint, so a merge shuffles only
    the staged fingerprints and the new rows: the target's fingerprints are
    read bucket by bucket in place and the target is never repartitioned,
    however large it grows.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"trip_merge_target_{uuid.uuid4().hex[:8]}"
    staged = stage_with_fingerprint(trips)
    for _ in range(passes):
        target = spark.table(table) if spark.catalog.tableExists(table) else None
        _append_bucketed(merge.insert_new_in_order(staged, target, "unique_row_id", "filename"),
                         table, location, buckets)
    return spark.table(table)


def yellow_month_merge_load(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'yellow_merge')}/target"
    return merge_month_files(spark, TripTables(spark, base_dir).yellow, path)


# Month range: expected files against present ones.

def month_range_scan(spark: SparkSession, base_dir: str, services=("yellow", "green", "fhv"),
                     start: str = "2021-11", end: str = "2024-02") -> DataFrame:
    """Expected monthly files of a continuous month range, loaded or missing.

    Only files inside the range are read: the expected names are pushed to
    the scan as an IN filter on ``source_file``.
    """
    expected = spark.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in services])).alias("service"),
    ).select("service", F.explode(F.sequence(F.lit(f"{start}-01").cast("date"), F.lit(f"{end}-01").cast("date"),
                                             F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        "service", F.date_format("m", "yyyy-MM").alias("file_month"),
    ).withColumn("file_name", F.format_string("%s_tripdata_%s.csv.gz", "service", "file_month"))
    names = [r.file_name for r in expected.select("file_name").collect()]
    t = TripTables(spark, base_dir)
    tables = {"yellow": t.yellow, "green": t.green, "fhv": t.fhv, "fhvhv": t.hvfhv}
    present = None
    for s in services:
        c = tables[s].filter(F.col("source_file").isin(names)).groupBy(
            F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows")) \
            .withColumn("service", F.lit(s))
        present = c if present is None else present.unionByName(c)
    j = expected.join(present, ["service", "file_name"], "left")
    return j.select(
        "service", "file_month", "file_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.col("rows").isNull(), "missing").otherwise("loaded").alias("status"))


# Date-partitioned and clustered layout.

def write_by_pickup_date(trips: DataFrame, path: str) -> None:
    """Store trips partitioned by pickup date and ordered by vendor inside."""
    write_partitioned(trips.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")), path,
                      ["pickup_date"], ["VendorID"])


def vendors_between(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Distinct vendors of a date range; reads only partitions in the range."""
    t = spark.read.parquet(path)
    return t.filter(F.col("pickup_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))) \
        .select("VendorID").distinct()


def partitioned_vendor_lookup(spark: SparkSession, base_dir: str, first_day: str = "2023-03-01",
                              last_day: str = "2023-03-15") -> DataFrame:
    path = f"{run_dir(spark, 'yellow_by_date')}/yellow"
    write_by_pickup_date(TripTables(spark, base_dir).yellow, path)
    return vendors_between(spark, path, first_day, last_day)


def date_partition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per pickup-date partition of the date-partitioned table, largest first."""
    path = f"{run_dir(spark, 'yellow_by_date')}/yellow"
    write_by_pickup_date(TripTables(spark, base_dir).yellow, path)
    return spark.read.parquet(path).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rows")) \
        .orderBy(F.desc("rows"), "pickup_date")


def fhv_table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of the FHV trips, queried through a table over the files."""
    name = f"fhv_external_{uuid.uuid4().hex[:8]}"
    fhv = register_external(spark, name, table_path(base_dir, "fhv_trips"))
    march = (F.col("pickup_datetime") >= F.lit("2023-03-01").cast("timestamp_ntz")) & (
        F.col("pickup_datetime") < F.lit("2023-04-01").cast("timestamp_ntz"))
    return fhv.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("affiliated_base_number").alias("distinct_affiliated_bases"),
        F.count_if(F.col("PUlocationID").isNull() & F.col("DOlocationID").isNull()).alias("both_locations_null"),
        F.count_distinct(F.when(march, F.col("dispatching_base_num"))).alias("distinct_bases_2023_03"),
    )


def hvfhv_month_rewrite(spark: SparkSession, base_dir: str,
                        source_file: str = "fhvhv_tripdata_2023-06.parquet", files: int = 12) -> DataFrame:
    """Rewrite one month as ``files`` similar-sized Parquet files.

    Round-robin repartitioning spreads rows evenly over the files.
    """
    path = f"{run_dir(spark, 'hvfhv_month')}/month"
    month = TripTables(spark, base_dir).hvfhv.filter(F.col("source_file") == source_file)
    month.repartition(files).write.mode("overwrite").parquet(path)
    return file_stats(spark.read.parquet(path)).select("file_name", "rows", "bytes")


SERVICE_PREFIXES = {"yellow_tripdata": "yellow", "green_tripdata": "green",
                    "fhv_tripdata": "fhv", "fhvhv_tripdata": "fhvhv"}


def service_of(source_file) -> F.Column:
    expr = F
    for prefix, service in SERVICE_PREFIXES.items():
        expr = expr.when(F.col(source_file).startswith(prefix + "_"), F.lit(service))
    return expr.otherwise(F.lit("unknown"))


def raw_lake_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorganize the mixed raw files into one folder per service."""
    root = run_dir(spark, "lake")
    t = TripTables(spark, base_dir)
    for name, df in (("yellow", t.yellow), ("green", t.green), ("fhv", t.fhv), ("fhvhv", t.hvfhv)):
        df.withColumn("service", service_of("source_file")).write.mode("append") \
            .partitionBy("service").parquet(f"{root}/from_{name}")
    parts = []
    for name in ("yellow", "green", "fhv", "fhvhv"):
        parts.append(spark.read.parquet(f"{root}/from_{name}").groupBy("service", "source_file")
                     .agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("service", "source_file").agg(F.sum("rows").cast("bigint").alias("rows"))


def trips_append_new_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append a batch without a column, then one with it; the table gains it."""
    path = f"{run_dir(spark, 'green_append')}/green"
    g = TripTables(spark, base_dir).green
    year = file_year(F.col("source_file"))
    g.filter(year == 2022).drop("source_file", "congestion_surcharge").write.mode("append").parquet(path)
    g.filter(year == 2023).drop("source_file").write.mode("append").parquet(path)
    cols = [c for c in g.columns if c != "source_file"]
    return spark.read.option("mergeSchema", True).parquet(path).select(*cols)


def purge_stray_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete trips with impossible times from the stored table, twice."""
    path = f"{run_dir(spark, 'yellow_stored')}/yellow"
    TripTables(spark, base_dir).yellow.write.mode("overwrite").parquet(path)
    table = f"yellow_stored_{uuid.uuid4().hex[:8]}"
    register_external(spark, table, path)
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    stray = ((pickup < F.lit("2022-01-01 00:00:00").cast("timestamp"))
             | (pickup >= F.lit("2024-01-01 00:00:00").cast("timestamp")) | (dropoff < pickup))
    delete_where(spark, table, stray)
    return delete_where(spark, table, stray)


# The dispatch-base registry.

def registry_order(updates: DataFrame):
    return merge.version_order(updates, ["updated_at", "loaded_at"], "base_num")


def base_registry_upsert(spark: SparkSession, base_dir: str, batches: int = 3) -> DataFrame:
    """Upsert the registry batch by batch; each row replaces its base's record.

    The change feed is cut into ``batches`` slices of update time, merged
    one after another into the stored registry; the last slice is merged
    a second time to show that a rerun changes nothing.
    """
    updates = TripTables(spark, base_dir).base_updates
    path = f"{run_dir(spark, 'registry')}/current"
    secs = F.unix_micros("updated_at")
    cuts = updates.select(F.percentile_approx(secs, [i / batches for i in range(1, batches)]).alias("q")).first().q
    edges = [None, *cuts, None]
    slices = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (secs > lo)
        if hi is not None:
            cond = cond & (secs <= hi)
        slices.append(cond)
    stored = None
    for i, cond in enumerate([*slices, slices[-1]]):
        batch = updates.filter(cond)
        combined = batch if stored is None else stored.unionByName(batch)
        out = f"{path}-{i}"
        merge.latest_per_key(combined, "base_num", registry_order(combined)).write.mode("overwrite").parquet(out)
        stored = spark.read.parquet(out)
    return stored


def base_registry_patch_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    updates = TripTables(spark, base_dir).base_updates
    path = f"{run_dir(spark, 'registry_patched')}/current"
    merged = merge.patch_merge(updates, "base_num", REGISTRY_FIELDS, registry_order(updates),
                               ["updated_at", "loaded_at"])
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_incremental(spark: SparkSession, source: DataFrame, column: str, target: str, initial: str) -> int:
    """Append the rows at or after the newest ``column`` value stored in ``target``.

    Rows already stored with that value are not added again.  The mark is read
    from the target itself, so a load that breaks off before or after its
    append can simply be repeated.  Returns the number of rows stored.
    """
    loaded = spark.read.parquet(target) if path_exists(spark, target) else None
    mark = loaded.agg(F.max(column)).first()[0] if loaded is not None else None
    new = merge.rows_after_cursor(source, column, mark or F.lit(initial).cast("timestamp"), loaded)
    new.write.mode("append").parquet(target)
    return spark.read.parquet(target).count()


def base_registry_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    updates = TripTables(spark, base_dir).base_updates
    table = f"{run_dir(spark, 'registry_feed')}/table"
    for instant in ["2022-07-01", "2023-01-01", "2023-07-01", "2024-03-01", "2024-03-01"]:
        visible = updates.filter(F.col("loaded_at") < F.lit(instant).cast("timestamp"))
        load_incremental(spark, visible, "loaded_at", table, "2022-01-01 00:00:00")
    return spark.read.parquet(table)


def masked_base_registry(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """The change feed with phone numbers replaced by a salted hash.

    The salt comes from ``spark.tripflow.maskSalt`` when set, so masks stay
    stable across runs; otherwise a random salt is drawn for this run.
    """
    salt = salt or spark.conf.get("spark.tripflow.maskSalt", None) or uuid.uuid4().hex
    updates = TripTables(spark, base_dir).base_updates
    return updates.withColumn("phone", mask_value(F.col("phone"), salt))


# DuckDB statements of what the loads leave behind, over the raw tables.

_YELLOW_COLS = ", ".join(YELLOW_COLUMNS)

INGEST_YELLOW_MONTH_FILES_SQL = f"""
SELECT {_YELLOW_COLS}, source_file,
  CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 1) AS INTEGER) AS file_year,
  CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER) AS file_month
FROM yellow_trips"""

_FINGERPRINT_SQL = (
    "md5(COALESCE(CAST(VendorID AS VARCHAR), '') || COALESCE(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')"
    " || COALESCE(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '') || COALESCE(CAST(PULocationID AS VARCHAR), '')"
    " || COALESCE(CAST(DOLocationID AS VARCHAR), '') || COALESCE(printf('%.2f', fare_amount), '')"
    " || COALESCE(printf('%.2f', trip_distance), ''))")

YELLOW_MONTH_MERGE_LOAD_SQL = f"""
WITH s AS (SELECT {_FINGERPRINT_SQL} AS unique_row_id, source_file AS filename, {_YELLOW_COLS} FROM yellow_trips),
f AS (SELECT unique_row_id, min(filename) AS first_file FROM s GROUP BY 1)
SELECT s.* FROM s JOIN f ON s.unique_row_id = f.unique_row_id AND s.filename = f.first_file"""

MONTH_BACKFILL_REPORT_SQL = """
WITH m AS (SELECT strftime(d, '%Y-%m') AS file_month FROM range(DATE '2022-03-01', DATE '2022-07-01', INTERVAL 1 MONTH) t(d))
SELECT m.file_month, count(y.source_file) AS rows_loaded
FROM m LEFT JOIN yellow_trips y ON regexp_extract(y.source_file, '(\\d{4}-\\d{2})', 1) = m.file_month GROUP BY 1"""

MONTH_RANGE_SCAN_SQL = """
WITH m AS (SELECT strftime(d, '%Y-%m') AS file_month FROM range(DATE '2021-11-01', DATE '2024-03-01', INTERVAL 1 MONTH) t(d)),
s AS (SELECT * FROM (VALUES ('yellow'), ('green'), ('fhv')) v(service)),
e AS (SELECT service, file_month, service || '_tripdata_' || file_month || '.csv.gz' AS file_name FROM s, m),
p AS (SELECT 'yellow' AS service, source_file, count(*) AS rows FROM yellow_trips GROUP BY 2
      UNION ALL SELECT 'green', source_file, count(*) FROM green_trips GROUP BY 2
      UNION ALL SELECT 'fhv', source_file, count(*) FROM fhv_trips GROUP BY 2)
SELECT e.service, e.file_month, e.file_name, COALESCE(p.rows, 0) AS rows,
  CASE WHEN p.rows IS NULL THEN 'missing' ELSE 'loaded' END AS status
FROM e LEFT JOIN p ON e.service = p.service AND e.file_name = p.source_file"""

PARTITIONED_VENDOR_LOOKUP_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2023-03-01' AND DATE '2023-03-15'"""

DATE_PARTITION_STATS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS rows FROM yellow_trips GROUP BY 1"""

FHV_TABLE_STATS_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT affiliated_base_number) AS distinct_affiliated_bases,
  count(*) FILTER (WHERE PUlocationID IS NULL AND DOlocationID IS NULL) AS both_locations_null,
  count(DISTINCT dispatching_base_num) FILTER (WHERE pickup_datetime >= TIMESTAMP '2023-03-01'
    AND pickup_datetime < TIMESTAMP '2023-04-01') AS distinct_bases_2023_03
FROM fhv_trips"""

RAW_LAKE_BY_SERVICE_SQL = """
WITH a AS (SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM green_trips
  UNION ALL SELECT source_file FROM fhv_trips UNION ALL SELECT source_file FROM hvfhv_trips)
SELECT CASE WHEN starts_with(source_file, 'yellow_tripdata_') THEN 'yellow'
  WHEN starts_with(source_file, 'green_tripdata_') THEN 'green' WHEN starts_with(source_file, 'fhv_tripdata_') THEN 'fhv'
  WHEN starts_with(source_file, 'fhvhv_tripdata_') THEN 'fhvhv' ELSE 'unknown' END AS service,
  source_file, count(*) AS rows FROM a GROUP BY 1, 2"""

TRIPS_APPEND_NEW_COLUMN_SQL = """
SELECT * EXCLUDE (source_file, congestion_surcharge),
  CASE WHEN regexp_extract(source_file, '(\\d{4})-\\d{2}', 1) = '2023' THEN congestion_surcharge END AS congestion_surcharge
FROM green_trips WHERE regexp_extract(source_file, '(\\d{4})-\\d{2}', 1) IN ('2022', '2023')"""

PURGE_STRAY_TRIPS_SQL = """
SELECT * FROM yellow_trips
WHERE NOT COALESCE(tpep_pickup_datetime < TIMESTAMP '2022-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
  OR tpep_dropoff_datetime < tpep_pickup_datetime, false)"""

_REGISTRY_ORDER_ASC = ("updated_at ASC NULLS FIRST, loaded_at ASC NULLS FIRST, base_name ASC NULLS FIRST, "
                       "dba_name ASC NULLS FIRST, affiliated_base_num ASC NULLS FIRST, status ASC NULLS FIRST, "
                       "CAST(home_zone_id AS VARCHAR) ASC NULLS FIRST, phone ASC NULLS FIRST")
_REGISTRY_ORDER_DESC = _REGISTRY_ORDER_ASC.replace("ASC NULLS FIRST", "DESC NULLS LAST")

BASE_REGISTRY_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY base_num ORDER BY {_REGISTRY_ORDER_DESC}) AS rn
  FROM base_updates) WHERE rn = 1"""

_PATCHED_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY base_num ORDER BY {_REGISTRY_ORDER_ASC}) AS rn FROM base_updates)
SELECT base_num, rn, updated_at, loaded_at,
  {", ".join(f"last_value({f} IGNORE NULLS) OVER w AS {f}" for f in REGISTRY_FIELDS)}
FROM o WINDOW w AS (PARTITION BY base_num ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BASE_REGISTRY_PATCH_MERGE_SQL = f"""
WITH s AS ({_PATCHED_SQL}), l AS (SELECT *, row_number() OVER (PARTITION BY base_num ORDER BY rn DESC) AS last FROM s)
SELECT base_num, updated_at, {", ".join(REGISTRY_FIELDS)}, loaded_at FROM l WHERE last = 1"""

BASE_REGISTRY_HISTORY_SQL = f"""
WITH s AS ({_PATCHED_SQL}),
c AS (SELECT *, CASE WHEN rn = 1 THEN true ELSE NOT ({" AND ".join(f"{f} IS NOT DISTINCT FROM lag({f}) OVER p" for f in REGISTRY_FIELDS)}) END AS new
      FROM s WINDOW p AS (PARTITION BY base_num ORDER BY rn)),
v AS (SELECT *, row_number() OVER (PARTITION BY base_num ORDER BY rn) AS version FROM c WHERE new)
SELECT base_num, CAST(version AS INTEGER) AS version, {", ".join(REGISTRY_FIELDS)}, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY base_num ORDER BY version) AS valid_to,
  lead(version) OVER (PARTITION BY base_num ORDER BY version) IS NULL AS is_current
FROM v"""

BASE_REGISTRY_INCREMENTAL_LOAD_SQL = """
SELECT * FROM base_updates WHERE loaded_at >= TIMESTAMP '2022-01-01' AND loaded_at < TIMESTAMP '2024-03-01'"""
