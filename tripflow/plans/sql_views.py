"""Running SQL over named DataFrames.

Models registered as temporary views can be queried in Spark SQL, with
values passed as named parameters instead of pasted into the text, so the
statement is parsed once and never built from untrusted strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Pickup boroughs whose takings on one day exceed a threshold, over the fact view.
BOROUGH_TAKINGS_SQL = """
WITH day_trips AS (
  SELECT pickup_borough, total_amount FROM fact_trips
  WHERE service_type = :service AND to_date(pickup_datetime) = to_date(:day)
), totals AS (
  SELECT pickup_borough, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
  FROM day_trips GROUP BY pickup_borough
)
SELECT pickup_borough, total_amount FROM totals WHERE total_amount > :threshold
"""


def run_sql(spark: SparkSession, views: dict[str, DataFrame], statement: str, **args) -> DataFrame:
    """Register ``views`` under their names and run ``statement`` with ``args``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=args)
