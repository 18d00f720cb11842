"""Behaviour the SQL statements cannot state: reruns, restarts, plans, models
and edge cases on small hand-built rows."""

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tripflow.functions.codes import base_code, distance_band, payment_type_description
from tripflow.operators.joins import not_in
from tripflow.plans import load_jobs as lj
from tripflow.plans import report_jobs as rj
from tripflow.plans import reports as rp
from tripflow.plans import tip_model as tm
from tripflow.session import run_dir
from tripflow.streaming import jobs as sj


def test_base_code_examples(spark):
    df = spark.createDataFrame([("B0010127",), ("B0000012",), ("B0000007",), ("b0000007 ",), (None,)], "b string")
    got = [r.c for r in df.select(base_code(F.col("b")).alias("c")).collect()]
    assert got == ["e/278f", "a/00c", "s/007", "s/007", None]


def test_payment_labels_and_distance_bands(spark):
    df = spark.createDataFrame([(1, 1.0), (6, 1.01), (7, 3.0), (None, 10.0), (0, None)], "p int, d double")
    rows = df.select(payment_type_description(F.col("p")).alias("l"), distance_band(F.col("d")).alias("b")).collect()
    assert [r.l for r in rows] == ["Credit card", "Voided trip", "EMPTY", "EMPTY", "EMPTY"]
    assert [r.b for r in rows] == ["up to 1 mile", "1 to 3 miles", "1 to 3 miles", "7 to 10 miles", "over 10 miles"]


def test_not_in_three_valued(spark):
    # Made-up ids: a NULL key in the lookup makes every unmatched value unknown.
    trips = spark.createDataFrame([(1,), (5,), (None,)], "id int")
    for keys, expected in (([1, 2], [False, True, None]), ([1, None], [False, None, None])):
        lookup = spark.createDataFrame([(k,) for k in keys], "k int")
        has_null = F.lit(any(k is None for k in keys))
        j = trips.join(lookup.filter("k is not null"), trips.id == lookup.k, "left")
        got = j.select("id", not_in(F.col("id"), has_null, F.col("k").isNotNull()).alias("r")).orderBy("id").collect()
        by_id = {r.id: r.r for r in got}
        assert [by_id[1], by_id[5], by_id[None]] == expected


def test_merge_load_rerun_adds_nothing(spark):
    base = data_dir("sf0.001")
    yellow = spark.read.parquet(f"{base}/yellow_trips.parquet")
    once = lj.merge_month_files(spark, yellow, f"{run_dir(spark, 't_merge')}/t", passes=1).count()
    twice = lj.merge_month_files(spark, yellow, f"{run_dir(spark, 't_merge')}/t", passes=2).count()
    assert once == twice > 0


def test_flagship_plan_is_broadcast_and_jvm_only(spark):
    df = rj.monthly_zone_revenue(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_range_reads_only_its_partitions(spark):
    path = f"{run_dir(spark, 't_by_date')}/yellow"
    lj.write_by_pickup_date(spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet"), path)
    df = lj.vendors_between(spark, path, "2023-03-01", "2023-03-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_hvfhv_rewrite_laws(spark):
    base = data_dir("sf0.01")
    files = rj.TripTables(spark, base).hvfhv.filter(F.col("source_file") == "fhvhv_tripdata_2023-06.parquet").count()
    stats = lj.hvfhv_month_rewrite(spark, base).collect()
    assert len(stats) == 12 and sum(r.rows for r in stats) == files
    mean = files / 12
    assert all(0.8 * mean <= r.rows <= 1.2 * mean for r in stats)


def test_masked_phones(spark):
    masked = lj.masked_base_registry(spark, data_dir("sf0.001"), salt="test-salt")
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/base_updates.parquet")
    m = masked.select("phone").collect()
    r = raw.select("phone").collect()
    mapping = {}
    for a, b in zip(r, m):
        assert (a.phone is None) == (b.phone is None)
        if a.phone is not None:
            assert a.phone not in b.phone
            assert mapping.setdefault(a.phone, b.phone) == b.phone
    assert len(set(mapping.values())) == len(mapping)


def test_stream_restart_neither_loses_nor_repeats(spark):
    base = data_dir("sf0.001")
    root = run_dir(spark, "t_restart")
    first = sj.stream_rides_csv_parse(spark, base, root=root).count()
    again = sj.stream_rides_csv_parse(spark, base, root=root)
    assert again.count() == first
    assert again.select("partition", "offset").distinct().count() == first


def test_one_feature_fit_matches_regression_functions(spark):
    # Made-up points on a noisy line; Spark's fit must equal least squares.
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 50, 500)
    y = 0.2 * x + 1.0 + rng.normal(0, 0.5, 500)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    model = LinearRegression(featuresCol="f", labelCol="y", solver="normal").fit(
        VectorAssembler(inputCols=["x"], outputCol="f").transform(df))
    slope, intercept = df.select(F.regr_slope("y", "x"), F.regr_intercept("y", "x")).first()
    assert model.coefficients[0] == pytest.approx(slope, rel=1e-9)
    assert model.intercept == pytest.approx(intercept, rel=1e-9)


def test_tip_model_bounds_and_consistency(spark):
    base = data_dir("sf0.01")
    features = tm.feature_table(spark.read.parquet(f"{base}/yellow_trips.parquet"))
    model = tm.train(features)
    m = tm.evaluate(model, features).first()
    total = m.training_rows + m.evaluation_rows
    assert 0.15 <= m.evaluation_rows / total <= 0.25
    assert m.r2_score >= 0.4
    assert m.mean_squared_error >= m.mean_absolute_error ** 2
    preds = tm.predict(model, features)
    assert preds.filter(F.col(tm.PREDICTION).isNull()).count() == 0
    _, evaluation = tm.split(features)
    scored = tm.predict(model, evaluation)
    mae = scored.select(F.avg(F.abs(F.col(tm.LABEL) - F.col(tm.PREDICTION)))).first()[0]
    assert mae == pytest.approx(m.mean_absolute_error, rel=1e-9)
    training, _ = tm.split(features)
    median = training.select(F.percentile(tm.LABEL, 0.5)).first()[0]
    naive = evaluation.select(F.avg(F.abs(F.col(tm.LABEL) - F.lit(median)))).first()[0]
    assert m.mean_absolute_error < naive


def test_export_scores_equal_predictions(spark):
    base = data_dir("sf0.001")
    exported = tm.tip_model_export_score(spark, base)
    model = tm.stored_or_trained(spark, base)
    direct = tm.predict(model, tm.feature_table(spark.read.parquet(f"{base}/yellow_trips.parquet")
                                                .filter(F.col("source_file") == "yellow_tripdata_2023-12.csv.gz")))
    keys = [c for c in tm.FEATURES]
    a = sorted(((tuple(r[k] for k in keys), r[tm.PREDICTION]) for r in exported.collect()), key=repr)
    b = sorted(((tuple(r[k] for k in keys), r[tm.PREDICTION]) for r in direct.drop(tm.LABEL).collect()), key=repr)
    assert len(a) == len(b)
    for (ka, pa), (kb, pb) in zip(a, b):
        assert ka == kb and pa == pytest.approx(pb, rel=1e-9)


def test_partition_folders_written(spark):
    base = data_dir("sf0.001")
    df = lj.ingest_yellow_month_files(spark, base)
    assert {"file_year", "file_month"} <= set(df.columns)
    path = df.inputFiles()[0]
    assert "file_year=" in path and "file_month=" in path
    assert os.path.exists(path.replace("file:", "")) or glob.glob(path.replace("file:", ""))


def test_explanations_add_up(spark):
    base = data_dir("sf0.001")
    features = tm.feature_table(spark.read.parquet(f"{base}/yellow_trips.parquet"))
    model = tm.train(features)
    training, _ = tm.split(features)
    explained = tm.explain(model, features, training, top_k=len(tm.FEATURES)).collect()
    for r in explained[:200]:
        total = sum(a.attribution for a in r.top_feature_attributions)
        assert r.baseline_prediction_value + total == pytest.approx(r.predicted_tip_amount, abs=1e-6)
        sizes = [abs(a.attribution) for a in r.top_feature_attributions]
        assert sizes == sorted(sizes, reverse=True)


def test_snake_case_and_sql_function(spark):
    from tripflow.functions.codes import register_sql_functions, snake_case_columns
    df = spark.createDataFrame([(1, 2, 3)], "VendorID int, PULocationID int, trip_distance int")
    assert snake_case_columns(df).columns == ["vendor_id", "pu_location_id", "trip_distance"]
    with pytest.raises(ValueError):
        snake_case_columns(spark.createDataFrame([(1, 2)], "VendorID int, vendor_id int"))
    register_sql_functions(spark)
    got = [r[0] for r in spark.sql("SELECT payment_type_description(c) FROM VALUES (1), (2), (9), (NULL) AS t(c)").collect()]
    assert got == ["Credit card", "Cash", "EMPTY", "EMPTY"]


def test_csv_and_parquet_read_together(spark, tmp_path):
    from tripflow.sources import files
    base = data_dir("sf0.001")
    yellow = spark.read.parquet(f"{base}/yellow_trips.parquet")
    month = yellow.filter(F.col("source_file") == "yellow_tripdata_2023-01.csv.gz")
    csv_dir = str(tmp_path / "yellow_tripdata_2023-01.csv")
    month.drop("source_file").coalesce(1).write.option("header", True) \
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(csv_dir)
    csv_file = [p for p in glob.glob(f"{csv_dir}/*.csv")][0]
    both = files.read_by_extension(spark, [csv_file, f"{base}/yellow_trips.parquet"], "yellow")
    assert both.count() == month.count() + yellow.count()
    from_csv = both.filter(F.col("source_file").endswith(".csv")).drop("source_file")
    assert from_csv.exceptAll(month.drop("source_file")).count() == 0
    with pytest.raises(ValueError):
        files.format_of("trips.xlsx")


def test_json_document_records(spark, tmp_path):
    from tripflow.sources import files
    # Made-up product document with an inner array.
    path = tmp_path / "doc.json"
    path.write_text('{"products": [{"id": 1, "brand": "A", "price": 2.5}, {"id": 2, "brand": "B", "price": 4.0}]}')
    rows = files.read_json_document(spark, str(path), "products").orderBy("id").collect()
    assert [(r.id, r.brand) for r in rows] == [(1, "A"), (2, "B")]


def _split_messages(spark, tmp_path, parts: int):
    """The sf0.001 messages cut by offset order into ``parts`` files."""
    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_dir('sf0.001')}/ride_messages.parquet")
    df = table.to_pandas().sort_values(["timestamp", "partition", "offset"], kind="stable")
    step = (len(df) + parts - 1) // parts
    folders = []
    for i in range(parts):
        folder = tmp_path / f"arrival{i}"
        folder.mkdir()
        chunk = pa_table(df.iloc[i * step:(i + 1) * step], table.schema)
        pq.write_table(chunk, folder / f"ride_messages-{i}.parquet")
        folders.append(folder)
    return folders


def pa_table(pdf, schema):
    import pyarrow as pa
    return pa.Table.from_pandas(pdf, schema=schema, preserve_index=False)


def test_stream_resumes_over_arriving_files(spark, tmp_path):
    import shutil
    folders = _split_messages(spark, tmp_path, 2)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    root = run_dir(spark, "t_arrivals")
    shutil.copy(next(folders[0].glob("*.parquet")), inbox)
    first = sj.stream_rides_csv_parse(spark, str(inbox), root=root).count()
    shutil.copy(next(folders[1].glob("*.parquet")), inbox)
    both = sj.stream_rides_csv_parse(spark, str(inbox), root=root)
    total = spark.read.parquet(f"{data_dir('sf0.001')}/ride_messages.parquet").filter("topic = 'rides_csv'").count()
    assert 0 < first < total
    assert both.count() == total
    assert both.select("partition", "offset").distinct().count() == total
    counts = sj.stream_vendor_counts(spark, str(inbox), root=run_dir(spark, "t_counts"), files_per_trigger=1)
    assert sum(r["count"] for r in counts.collect()) == total


def test_lateness_state_carries_across_batches(spark, tmp_path, caplog):
    from compare import assert_same_rows
    import shutil
    folders = _split_messages(spark, tmp_path, 3)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i, f in enumerate(folders):
        copied = shutil.copy(next(f.glob("*.parquet")), inbox)
        # The file source takes files oldest first; give them their arrival order.
        os.utime(copied, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    got = sj.stream_late_window_counts(spark, str(inbox), files_per_trigger=1)
    assert_same_rows(got, sj.STREAM_LATE_WINDOW_COUNTS_SQL, data_dir("sf0.001"))
    total = spark.read.parquet(f"{data_dir('sf0.001')}/ride_messages.parquet").filter("topic = 'rides'").count()
    kept = sum(r["count"] for r in got.collect())
    assert f"{total - kept} late messages dropped" in caplog.text


_GREEN_MSGS = """
WITH g AS (SELECT partition, "offset", timestamp,
    try_strptime(json_extract_string(decode(value), '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') AS dropoff,
    TRY_CAST(TRY_CAST(json_extract_string(decode(value), '$.PULocationID') AS DOUBLE) AS INTEGER) AS pu,
    TRY_CAST(TRY_CAST(json_extract_string(decode(value), '$.DOLocationID') AS DOUBLE) AS INTEGER) AS do_
  FROM ride_messages WHERE topic = 'green_trips'),
o AS (SELECT *, max(dropoff) OVER (ORDER BY timestamp, partition, "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM g WHERE dropoff IS NOT NULL)"""


def test_tumbling_counts_within_bounds(spark):
    from compare import duckdb_rows
    base = data_dir("sf0.01")
    sql = _GREEN_MSGS + """
SELECT time_bucket(INTERVAL 1 MINUTE, dropoff) AS w, pu,
  count(*) FILTER (WHERE prev IS NULL OR time_bucket(INTERVAL 1 MINUTE, dropoff) + INTERVAL 1 MINUTE
                   > prev - INTERVAL 1 SECOND) AS lower, count(*) AS upper
FROM o GROUP BY 1, 2"""
    _, rows = duckdb_rows(sql, base)
    bounds = {(w, pu): (lo, up) for w, pu, lo, up in rows}
    got = {(r.window_start, r.PULocationID): r.num_trips for r in sj.stream_pickup_tumbling_upsert(spark, base).collect()}
    for key, (lo, up) in bounds.items():
        if lo > 0:
            assert key in got and lo <= got[key] <= up
    assert all(key in bounds for key in got)


def test_longest_streak_within_bounds(spark):
    from compare import duckdb_rows
    base = data_dir("sf0.01")

    def streaks(where):
        sql = _GREEN_MSGS + f"""
, s AS (SELECT pu, do_, dropoff FROM o WHERE pu IS NOT NULL AND do_ IS NOT NULL AND ({where})),
gaps AS (SELECT *, CASE WHEN lag(dropoff) OVER w IS NULL OR dropoff - lag(dropoff) OVER w > INTERVAL 5 MINUTE
    THEN 1 ELSE 0 END AS new FROM s WINDOW w AS (PARTITION BY pu, do_ ORDER BY dropoff)),
n AS (SELECT *, sum(new) OVER (PARTITION BY pu, do_ ORDER BY dropoff ROWS UNBOUNDED PRECEDING) AS sid FROM gaps),
c AS (SELECT pu, do_, sid, count(*) AS k FROM n GROUP BY 1, 2, 3)
SELECT pu, do_, max(k) FROM c GROUP BY 1, 2"""
        return {(a, b): k for a, b, k in duckdb_rows(sql, base)[1]}

    lower = streaks("prev IS NULL OR dropoff >= prev - INTERVAL 5 SECOND")
    upper = streaks("true")
    got = {(r.PULocationID, r.DOLocationID): r.longest_streak for r in sj.stream_longest_streak(spark, base).collect()}
    for key, lo in lower.items():
        assert lo <= got[key] <= upper[key]
    assert all(key in upper for key in got)


def test_merging_a_pass_at_once_equals_file_by_file(spark):
    base = data_dir("odd")
    yellow = spark.read.parquet(f"{base}/yellow_trips.parquet")
    at_once = lj.merge_month_files(spark, yellow, f"{run_dir(spark, 't_once')}/t", passes=1)
    loc = f"{run_dir(spark, 't_each')}/t"
    table = "t_each_" + os.path.basename(os.path.dirname(loc)).replace("-", "_")
    files = [r.source_file for r in yellow.select("source_file").distinct().orderBy("source_file").collect()]
    for name in files:
        lj.merge_month_file(spark, yellow.filter(F.col("source_file") == name), table, loc, 8)
    one_by_one = spark.table(table)
    assert at_once.count() == one_by_one.count()
    assert at_once.exceptAll(one_by_one).count() == 0


def test_published_messages_parse_back_to_the_rows(spark):
    base = data_dir("odd")
    published = sj.stream_publish_trips(spark, base)
    yellow = spark.read.parquet(f"{base}/yellow_trips.parquet").filter(
        F.col("source_file") == "yellow_tripdata_2023-01.csv.gz").drop("source_file")
    schema = ", ".join(f"{f.name} string" if f.name in ("VendorID", "payment_type", "tpep_pickup_datetime",
                                                         "tpep_dropoff_datetime") else f"{f.name} {f.dataType.simpleString()}"
                       for f in yellow.schema.fields)
    parsed = published.select("key", F.from_json("value", schema).alias("v")).select("key", "v.*")
    expected = yellow.select(
        F.col("DOLocationID").cast("string").alias("key"),
        *[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c.endswith("datetime")
          else F.col(c).cast("string").alias(c) if c in ("VendorID", "payment_type") else F.col(c)
          for c in yellow.columns])
    assert parsed.count() == expected.count()
    assert parsed.exceptAll(expected).count() == 0
    nulls = published.filter(F.col("value").contains('"passenger_count":null')).count()
    assert nulls == yellow.filter(F.col("passenger_count").isNull()).count()


def test_paged_feed_source_reads_up_to_the_first_empty_page(spark, tmp_path):
    from tripflow.sources.paged import page_report, read_paged_feed
    # Made-up feed pages: 1, 2, 4 and 5 exist, 3 is empty, so 4 and 5 lie past the end.
    pages = {1: ['{"id": 1}', '{"id": 2}'], 2: ['{"id": 3}', "", '{"id": 4}'], 3: [],
             4: ['{"id": 5}'], 5: ['{"id": 6}']}
    for n, lines in pages.items():
        (tmp_path / f"page-{n}.jsonl").write_text("\n".join(lines))
    template = f"file://{tmp_path}/page-{{page}}.jsonl"
    for readers in (1, 2, 3):
        records = read_paged_feed(spark, template, readers=readers)
        got = sorted((r.page, r.records) for r in page_report(records).collect())
        assert got == [(1, 2), (2, 2)]
        ids = sorted(r.id for r in records.select(F.from_json("record", "id int").alias("j")).select("j.id").collect())
        assert ids == [1, 2, 3, 4]


def test_each_page_is_fetched_once(spark, tmp_path):
    from tripflow.sources.paged import PagedFeedReader, PagedFeedSource, page_report, read_paged_feed
    log = str(tmp_path / "log")

    class CountingReader(PagedFeedReader):
        def fetch(self, page):
            with open(log, "a") as f:
                f.write(f"{page}\n")
            # Made up for the test: seven pages of two records.
            return ["{}", "{}"] if page <= 7 else []

    class CountingFeed(PagedFeedSource):
        @classmethod
        def name(cls):
            return "counting_feed"

        def reader(self, schema):
            return CountingReader(self.options)

    records = read_paged_feed(spark, "", readers=3, source=CountingFeed)
    assert records.count() == 14 and page_report(records).count() == 7
    assert sorted(map(int, open(log))) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]


def test_sql_over_views_matches_dataframe_report(spark):
    from decimal import Decimal
    from tripflow.plans.sql_views import BOROUGH_TAKINGS_SQL, run_sql
    facts = rj.TripTables(spark, data_dir("sf0.01")).fact_trips
    via_sql = run_sql(spark, {"fact_trips": facts}, BOROUGH_TAKINGS_SQL, service="Green",
                      day="2022-09-18", threshold=Decimal("100.00"))
    via_df = rp.borough_takings_over_threshold(facts, "2022-09-18", 100.0)
    assert sorted(via_sql.collect()) == sorted(via_df.collect())
    low = run_sql(spark, {"fact_trips": facts}, BOROUGH_TAKINGS_SQL, service="Green",
                  day="2022-09-18", threshold=Decimal("0"))
    assert low.count() >= via_sql.count()
    spark.catalog.dropTempView("fact_trips")


def test_upsert_sink_snapshots_keep_the_latest_rows(spark):
    from tripflow.streaming.sinks import KeyedUpsertSink
    # Made-up running counts per key, as successive micro-batches emit them.
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1), ("b", 2)], [("a", 3)], [("d", 1)]]
    results = []
    for every in (0, 1, 2):
        sink = KeyedUpsertSink(f"{run_dir(spark, 't_sink')}/counts", ["key"], snapshot_every=every)
        for i, rows in enumerate(batches):
            sink(spark.createDataFrame(rows, "key string, count long"), i)
        results.append(sorted((r.key, r["count"]) for r in sink.current(spark).collect()))
    assert results[0] == [("a", 3), ("b", 2), ("c", 1), ("d", 1)]
    assert results[1] == results[0] and results[2] == results[0]
