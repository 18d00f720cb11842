"""The stored warehouse: what its schemas hold after a build."""

from compare import data_dir
from tripflow.plans import report_jobs as rj
from tripflow.plans.warehouse_build import build_warehouse_models


def test_staging_models_are_stored_views(spark):
    base = data_dir("odd")
    build_warehouse_models(spark, base)
    views = {v.viewName: v.isTemporary for v in spark.sql("SHOW VIEWS IN staging").collect()}
    assert views == {"stg_green_tripdata": False, "stg_yellow_tripdata": False}
    # Another session of the catalog sees the rows and types of the staging models.
    other = spark.newSession()
    for view, model in (("stg_green_tripdata", rj.stg_green_trips), ("stg_yellow_tripdata", rj.stg_yellow_trips)):
        stored, expected = other.table(f"staging.{view}"), model(spark, base)
        assert stored.dtypes == expected.dtypes
        assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))
