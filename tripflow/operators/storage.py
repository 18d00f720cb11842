"""Writing, laying out and changing stored Parquet tables.

Plain Parquet tables have no MERGE, UPDATE or DELETE, so changes are joins
followed by an append, a rewrite of the touched partitions, or a rewrite
to a new folder that the catalog table is then pointed at.  A job never
overwrites a folder its own plan is reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import path_exists


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      cluster_cols: Sequence[str] = (), replace: str = "static") -> None:
    """Write ``df`` partitioned by ``partition_cols``, sorted by ``cluster_cols``.

    A ``rebalance`` on the partition columns puts each partition value's
    rows together (few files per folder) in one shuffle; with adaptive
    execution Spark splits a value that holds too many rows over several
    tasks and merges small ones, so one busy day neither lands in a single
    task nor leaves many tiny files.  Sorting within each task orders the
    files by the clustering columns, which gives tight row-group min/max
    statistics for skipping.  ``replace`` is static to replace the whole
    table, dynamic to replace only the partitions that ``df`` has rows for.
    """
    order = [*partition_cols, *cluster_cols]
    laid_out = df.hint("rebalance", *partition_cols).sortWithinPartitions(*order)
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy(*partition_cols).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         cluster_cols: Sequence[str] = ()) -> None:
    """Replace only the partitions present in ``df``; others stay as stored."""
    write_partitioned(df, path, partition_cols, cluster_cols, replace="dynamic")


def empty_partition(df: DataFrame, path: str, partition: dict[str, object]) -> None:
    """Leave a stored partition without rows; nothing happens if there is none.

    A dynamic overwrite only touches partitions that its batch has rows for.  This
    replaces one by an empty file with the columns of ``df``, so its old rows don't
    come back when the folder is read or registered again.
    """
    escape = df.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    folder = "/".join([path, *(f"{c}={escape(str(v))}" for c, v in partition.items())])
    if path_exists(df.sparkSession, folder):
        df.sparkSession.createDataFrame([], df.drop(*partition).schema).write.mode("overwrite").parquet(folder)


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register files as a catalog table without copying them."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def delete_where(spark: SparkSession, table: str, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true from an external table.

    Rows whose condition is NULL are kept, as in SQL ``DELETE``.  The kept
    rows are written to a new folder beside the current one and the table
    is pointed there, so the plan never overwrites what it reads.  If no row
    meets the condition, nothing is written.
    """
    current = spark.table(table)
    if current.filter(condition).isEmpty():
        return current
    path = _table_location(spark, table)
    new_path = f"{path.rstrip('/').rsplit('-v-', 1)[0]}-v-{uuid.uuid4().hex[:12]}"
    kept = current.filter(~F.coalesce(condition, F.lit(False)))
    kept.write.mode("overwrite").parquet(new_path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"table {table} has no location")


def file_stats(df: DataFrame) -> DataFrame:
    """Rows and bytes per stored file of a Parquet scan."""
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_size").alias("bytes")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.first("bytes").alias("bytes"))
