"""Raw monthly lines of green trips: loaded by type, tested, then published.

Each monthly file is a partition.  Loading or publishing a month replaces its
partition and leaves all others as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.storage import empty_partition, overwrite_partitions
from tripflow.session import run_dir
from tripflow.sources.lines import LOADED, REJECTED, split_lines
from tripflow.sources.tables import GREEN_SCHEMA, load_table

TRIP_COLUMNS = [f.name for f in GREEN_SCHEMA]


def load_lines(lines: DataFrame, path: str) -> None:
    """Load whole monthly files, given as ``line_id``, ``file_name`` and ``line``.

    Typed rows and rejected lines are written in one pass, below two folders of
    ``path``.  A file that was loaded before is replaced, also where it has no rows,
    or no rejected lines, any more.
    """
    load = uuid.uuid4().hex
    split = split_lines(lines, GREEN_SCHEMA).withColumns({
        "line": F.when(F.col("outcome") == REJECTED, F.col("line")), "load": F.lit(load)}).withColumnRenamed("file_name", "source_file")
    overwrite_partitions(split, path, ["outcome", "source_file"], ["line_id"])
    spark = lines.sparkSession
    # A few names for each monthly file.
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    left = spark.read.parquet(path).filter(F.col("source_file").isin(names) & (F.col("load") != load)).select("outcome", "source_file").distinct()
    for old in left.collect():
        empty_partition(split, path, old.asDict())


def loaded_rows(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of all loaded files."""
    return spark.read.parquet(path).filter(F.col("outcome") == LOADED).select("line_id", *TRIP_COLUMNS, "source_file")


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that fit no row, as they were received."""
    return spark.read.parquet(path).filter(F.col("outcome") == REJECTED).select("line_id", F.col("source_file").alias("file_name"), "line")


def publish_tested_months(rows: DataFrame, files: DataFrame, zones: DataFrame, published: str, failed: str) -> DataFrame:
    """Publish each month whose drop-off zones are all known.

    Unknown pickup zones only warn.  A month with an unknown drop-off zone is not
    published: what was published for it before stays, and its failing rows are kept
    in ``failed``.  ``files`` names the months (``file_name``), also those without a
    row.  Returns the report, one row for each of them.
    """
    known = zones.filter("LocationID is not null").select("LocationID").distinct()
    tested = rows
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        ids = known.select(F.col("LocationID").alias(f"_{role}"))
        tested = tested.join(ids, F.col(column) == F.col(f"_{role}"), "left").withColumn(
            f"_{role}_fails", F.col(column).isNotNull() & F.col(f"_{role}").isNull()).drop(f"_{role}")
    counts = tested.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("loaded_rows"), F.count_if("_pickup_fails").alias("pickup_failures"), F.count_if("_dropoff_fails").alias("dropoff_failures"))
    report = files.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
    status = F.when(F.col("dropoff_failures") > 0, "error").when(F.col("pickup_failures") > 0, "warn").otherwise("pass")
    report = report.withColumn("status", status).withColumn(
        "published_rows", F.when(F.col("status") == "error", 0).otherwise(F.col("loaded_rows")).cast("bigint"))
    # One row for each month; kept, so that what is published is what the report says.
    months = report.collect()
    stopped = [m.file_name for m in months if m.status == "error"]
    columns = rows.columns
    overwrite_partitions(rows.filter(~F.col("source_file").isin(stopped)), published, ["source_file"])
    overwrite_partitions(tested.filter(F.col("source_file").isin(stopped) & F.col("_dropoff_fails")).select(columns), failed, ["source_file"])
    for m in months:
        if m.status != "error":
            empty_partition(rows, failed, {"source_file": m.file_name})
            if not m.loaded_rows:
                empty_partition(rows, published, {"source_file": m.file_name})
    return rows.sparkSession.createDataFrame(months, report.schema)


def green_csv_typed_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw monthly lines; the typed rows."""
    path = f"{root or run_dir(spark, 'green_lines')}/lines"
    load_lines(load_table(spark, base_dir, "raw_trip_lines"), path)
    return loaded_rows(spark, path)


def audited_month_publish(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw monthly lines and publish the months that pass; the report."""
    root = root or run_dir(spark, "green_audit")
    rows = green_csv_typed_load(spark, base_dir, root)
    return publish_tested_months(
        rows, load_table(spark, base_dir, "raw_trip_lines"), load_table(spark, base_dir, "taxi_zones"), f"{root}/published", f"{root}/failed")


_FIELDS = [f"nullif(trim(f[{i + 1}], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')" for i in range(len(TRIP_COLUMNS))]
_FIT = {
    "string": ("true", "{0}"),
    "timestamp": (r"regexp_full_match({0}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_strptime({0}, '%Y-%m-%d %H:%M:%S') IS NOT NULL",
                  "try_strptime({0}, '%Y-%m-%d %H:%M:%S')"),
    "double": (r"regexp_full_match({0}, '[+-]?(\d+([.]\d*)?|[.]\d+)')", "TRY_CAST({0} AS DOUBLE)"),
    "int": (r"regexp_full_match({0}, '[+-]?\d+([.]0*)?') AND TRY_CAST({0} AS INTEGER) IS NOT NULL", "TRY_CAST({0} AS INTEGER)"),
}
_KINDS = [f.dataType.simpleString() for f in GREEN_SCHEMA]

GREEN_CSV_TYPED_LOAD_SQL = f"""
WITH s AS (SELECT *, string_split(line, ',') AS f FROM raw_trip_lines WHERE NOT regexp_full_match(line, '\\s*'))
SELECT line_id, {", ".join(f"{_FIT[k][1].format(x)} AS {c}" for k, x, c in zip(_KINDS, _FIELDS, TRIP_COLUMNS))}, file_name AS source_file
FROM s WHERE len(f) >= {len(TRIP_COLUMNS)} AND {" AND ".join(f"({x} IS NULL OR ({_FIT[k][0].format(x)}))" for k, x in zip(_KINDS, _FIELDS))}"""

AUDITED_MONTH_PUBLISH_SQL = f"""
WITH r AS ({GREEN_CSV_TYPED_LOAD_SQL}), z AS (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL),
c AS (SELECT source_file, count(*) AS n, count(*) FILTER (WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (FROM z)) AS pu,
  count(*) FILTER (WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (FROM z)) AS d FROM r GROUP BY 1)
SELECT file_name, coalesce(n, 0) AS loaded_rows, coalesce(pu, 0) AS pickup_failures, coalesce(d, 0) AS dropoff_failures,
  CASE WHEN d > 0 THEN 'error' WHEN pu > 0 THEN 'warn' ELSE 'pass' END AS status, CASE WHEN d > 0 THEN 0 ELSE coalesce(n, 0) END AS published_rows
FROM (SELECT DISTINCT file_name FROM raw_trip_lines) LEFT JOIN c ON source_file = file_name"""
