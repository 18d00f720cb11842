"""Raw tables and the models built on them, for jobs that start from a folder.

Models are plain DataFrames; building them twice only repeats the plan, not
the work, until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import warehouse as wh
from tripflow.sources.tables import load_table


class TripTables:
    """The raw trip tables under ``base_dir`` and the warehouse models."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base_dir, name)

    @cached_property
    def green(self) -> DataFrame:
        return self.table("green_trips")

    @cached_property
    def yellow(self) -> DataFrame:
        return self.table("yellow_trips")

    @cached_property
    def fhv(self) -> DataFrame:
        return self.table("fhv_trips")

    @cached_property
    def hvfhv(self) -> DataFrame:
        return self.table("hvfhv_trips")

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    @cached_property
    def base_updates(self) -> DataFrame:
        return self.table("base_updates")

    @cached_property
    def ride_messages(self) -> DataFrame:
        return self.table("ride_messages")

    @cached_property
    def ride_feed(self) -> DataFrame:
        return self.table("ride_feed")

    @cached_property
    def stg_green(self) -> DataFrame:
        return wh.stg_green_trips(self.green)

    @cached_property
    def stg_yellow(self) -> DataFrame:
        return wh.stg_yellow_trips(self.yellow)

    @cached_property
    def dim_zones(self) -> DataFrame:
        return wh.dim_zones(self.zones)

    @cached_property
    def fact_trips(self) -> DataFrame:
        return wh.fact_trips(self.stg_green, self.stg_yellow, self.dim_zones)

    def stg_fhv(self, year: int = 2023) -> DataFrame:
        return wh.stg_fhv_trips(self.fhv, year)

    def fact_fhv(self, year: int = 2023) -> DataFrame:
        return wh.fact_fhv_trips(self.stg_fhv(year), self.dim_zones)
