"""Relational databases through JDBC: parallel reads and batched replaces.

The database URL, driver and credentials are parameters.  Reads are split
into ``partitions`` ranges of a numeric column so that many tasks read at
once; writes replace the table and insert in batches of ``batch_size``
rows from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
                  properties: dict | None = None) -> None:
    """Create or replace ``table`` with the rows of ``df``, inserted in batches."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("overwrite").jdbc(url, table, properties=props)


def read_table(spark: SparkSession, url: str, table: str, column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int = 1,
               properties: dict | None = None) -> DataFrame:
    """Read a table, in ``partitions`` parallel ranges of ``column`` when given."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
