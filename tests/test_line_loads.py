"""Raw lines loaded, rejected, loaded again and published month by month."""

from pyspark.sql import functions as F

from compare import data_dir
from tripflow.plans import line_loads as ll
from tripflow.plans import load_jobs as lj
from tripflow.operators.storage import register_external
from tripflow.session import run_dir
from tripflow.sources.tables import load_table

GOOD = "2,2022-01-03 10:00:00,2022-01-03 10:20:00, N ,1.0,74,{0},1,2.5,-9.0,0,0.5,1,0,,0.3,12.8,1,1,"

#: Made up for the test: lines that fit, and lines with one fault each.
FAULTS = [GOOD.format(42) + ",", "", "  ", GOOD.format("4.5"), GOOD.format("n/a"), "1,2", GOOD.format(42).replace("01-03", "02-30"),
          GOOD.format(42).replace("2.5", "1e3"), GOOD.format(99999999999)]


def _lines(spark, files):
    rows = [(k, name, line) for name, lines in files.items() for k, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_faulty_lines_are_kept_apart(spark):
    path = run_dir(spark, "lines")
    ll.load_lines(_lines(spark, {"a.csv": FAULTS}), path)
    assert [(r.line_id, r.DOLocationID, r.fare_amount, r.store_and_fwd_flag, r.ehail_fee) for r in ll.loaded_rows(spark, path).collect()] == [(0, 42, -9.0, "N", None)]
    assert {(r.line_id, r.line) for r in ll.rejected_lines(spark, path).collect()} == set(list(enumerate(FAULTS))[3:])


def test_every_line_is_accounted_for(spark):
    path, lines = run_dir(spark, "lines"), load_table(spark, data_dir("sf0.001"), "raw_trip_lines")
    ll.load_lines(lines, path)
    blank = lines.filter(F.trim("line") == "").count()
    rejected = ll.rejected_lines(spark, path)
    assert ll.loaded_rows(spark, path).count() + rejected.count() + blank == lines.count()
    assert rejected.count() and rejected.join(lines, ["line_id", "file_name", "line"], "left_anti").count() == 0


def test_a_file_loaded_again_replaces_its_rows(spark):
    path = run_dir(spark, "lines")
    ll.load_lines(_lines(spark, {"a.csv": FAULTS, "b.csv": FAULTS}), path)
    ll.load_lines(_lines(spark, {"a.csv": [GOOD.format(1)] * 2}), path)
    ll.load_lines(_lines(spark, {"b.csv": ["x"]}), path)
    assert [r.source_file for r in ll.loaded_rows(spark, path).collect()] == ["a.csv"] * 2
    assert [(r.file_name, r.line) for r in ll.rejected_lines(spark, path).collect()] == [("b.csv", "x")]


def test_a_stopped_month_keeps_what_was_published(spark):
    root, zones = run_dir(spark, "audit"), spark.createDataFrame([(42,), (74,)], "LocationID int")

    def publish(files):
        ll.load_lines(_lines(spark, files), f"{root}/lines")
        report = ll.publish_tested_months(ll.loaded_rows(spark, f"{root}/lines"), _lines(spark, files), zones, f"{root}/published", f"{root}/failed")
        found = spark.read.parquet(f"{root}/published").groupBy("source_file").count().collect()
        return {r.file_name: (r.status, r.published_rows) for r in report.collect()}, {r.source_file: r["count"] for r in found}

    one = GOOD.format(42)
    assert publish({"a": [one], "b": [one] * 2}) == ({"a": ("pass", 1), "b": ("pass", 2)}, {"a": 1, "b": 2})
    assert publish({"a": [one, GOOD.format(7)], "b": [one.replace("74", "75")]}) == ({"a": ("error", 0), "b": ("warn", 1)}, {"a": 1, "b": 1})
    assert [r.DOLocationID for r in spark.read.parquet(f"{root}/failed").collect()] == [7]
    assert publish({"a": [one] * 3, "b": [""]}) == ({"a": ("pass", 3), "b": ("pass", 0)}, {"a": 3})
    assert spark.read.parquet(f"{root}/failed").count() == 0


def test_an_emptied_month_stays_empty(spark):
    trips = load_table(spark, data_dir("sf0.001"), "yellow_trips")
    path = f"{run_dir(spark, 'months')}/yellow"
    lj.load_month_files(trips, path)
    before = register_external(spark, "emptied_month", path).count()
    gone = trips.filter(F.col("source_file").contains("2022-03"))
    report = lj.backfill_months(spark, trips.subtract(gone).filter(~F.col("source_file").contains("2022-03")), "emptied_month", "2022-03", "2022-03")
    assert [r.rows_loaded for r in report.collect()] == [0]
    assert gone.count() and register_external(spark, "emptied_month", path).count() == before - gone.count() == spark.read.parquet(path).count()
    spark.sql("DROP TABLE emptied_month")
