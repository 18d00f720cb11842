"""Reading raw monthly trip files and describing stored files.

Monthly files are read against a declared schema in one multi-path scan;
the month a row was delivered in comes from its file name, not from its
pickup time, so late rows stay with the file that delivered them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.tables import TRIP_SCHEMAS, as_instants

MONTH_IN_NAME = r"(\d{4})-(\d{2})"


def file_year(name: Column) -> Column:
    return F.regexp_extract(name, MONTH_IN_NAME, 1).try_cast("int")


def file_month(name: Column) -> Column:
    return F.regexp_extract(name, MONTH_IN_NAME, 2).try_cast("int")


def file_month_text(name: Column) -> Column:
    """'yyyy-MM' of a monthly file name such as 'green_tripdata_2022-10.csv.gz'."""
    return F.regexp_extract(name, r"(\d{4}-\d{2})", 1)


def read_trip_files(spark: SparkSession, paths: Sequence[str], service: str, fmt: str = "parquet",
                    keep_columns: Sequence[str] = ("source_file",)) -> DataFrame:
    """Read monthly trip files of ``service`` with its declared schema.

    CSV is read with a header and the declared column types (gzip chosen
    from the extension); Parquet against the same declared columns.  A
    ``source_file`` column is taken from the file when it has one, else from
    the name of the file each row was read from.
    """
    declared = TRIP_SCHEMAS[service]
    if fmt == "csv":
        schema = T.StructType(declared.fields + [T.StructField(c, T.StringType()) for c in keep_columns])
        df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(list(paths))
    else:
        ntz = T.StructType([
            T.StructField(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
            for f in declared.fields] + [T.StructField(c, T.StringType()) for c in keep_columns])
        df = as_instants(spark.read.schema(ntz).parquet(*paths))
    if "source_file" in keep_columns:
        df = df.withColumn("source_file", F.coalesce("source_file", F.col("_metadata.file_name")))
    return df


READERS = {".csv": "csv", ".csv.gz": "csv", ".parquet": "parquet"}


def format_of(path: str) -> str:
    """Reader format chosen from a file name; other extensions are rejected."""
    for ext, fmt in sorted(READERS.items(), key=lambda kv: -len(kv[0])):
        if path.endswith(ext):
            return fmt
    raise ValueError(f"unsupported file type: {path}")


def read_by_extension(spark: SparkSession, paths: Sequence[str], service: str) -> DataFrame:
    """Read CSV and Parquet trip files together, each by its own format.

    Files are grouped by format and each group is read in one scan with the
    declared schema; the groups are stacked by column name.
    """
    groups: dict[str, list[str]] = {}
    for p in paths:
        groups.setdefault(format_of(p), []).append(p)
    parts = [read_trip_files(spark, group, service, fmt) for fmt, group in sorted(groups.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_json_document(spark: SparkSession, path: str, array_field: str) -> DataFrame:
    """The records of one inner array of JSON documents, one row each."""
    docs = spark.read.option("multiLine", True).json(path)
    return docs.select(F.inline(F.col(array_field)))


def read_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, every column as text."""
    return spark.read.option("header", True).csv(path)


_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def first_rows(raw: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a file scan, in file order.

    ``take`` reads partitions in order, so the sample is the head of the
    file; the bounded sample is turned back into a DataFrame.
    """
    return raw.sparkSession.createDataFrame(raw.take(n), raw.schema)


def infer_csv_types(raw: DataFrame, sample_rows: int = 100) -> DataFrame:
    """Infer column types from the first ``sample_rows`` rows of a text table.

    A column is bigint when every non-empty sampled value is an integer,
    else double when each is a decimal number, else timestamp when each
    parses as 'yyyy-MM-dd HH:mm:ss', else string; a column empty in every
    sampled row is string.  One aggregate classifies all columns at once.
    """
    sample = first_rows(raw, sample_rows)
    aggs = []
    for i, c in enumerate(raw.columns):
        v = F.col(f"`{c}`")
        present = v.isNotNull() & (F.trim(v) != "")
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & ~v.rlike(_INTEGER)).alias(f"i{i}"),
            F.count_if(present & ~v.rlike(_DECIMAL)).alias(f"d{i}"),
            F.count_if(present & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNull()).alias(f"t{i}"),
        ]
    wide = sample.agg(*aggs)
    rows = []
    for i, c in enumerate(raw.columns):
        kind = (F.when(F.col(f"n{i}") == 0, "string").when(F.col(f"i{i}") == 0, "bigint")
                .when(F.col(f"d{i}") == 0, "double").when(F.col(f"t{i}") == 0, "timestamp")
                .otherwise("string"))
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                             kind.alias("inferred_type")))
    return wide.select(F.inline(F.array(*rows)))


def ddl_of(types: DataFrame) -> str:
    """Table definition text from (position, column_name, inferred_type) rows."""
    rows = sorted(types.collect(), key=lambda r: r.position)
    return ", ".join(f"`{r.column_name}` {r.inferred_type.upper()}" for r in rows)


def create_csv_table(spark: SparkSession, name: str, path: str, types: DataFrame) -> DataFrame:
    """Create a table over a CSV file with a header from an inferred definition."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl_of(types)}) USING csv "
              f"OPTIONS (path '{path}', header 'true', timestampFormat 'yyyy-MM-dd HH:mm:ss')")
    return spark.table(name)


FOOTER_SCHEMA = "file_name string, column_name string, stored_type string"


def _footer_types(batches):
    import pyarrow.parquet as pq
    import pandas as pd
    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            local = path[len("file:"):] if path.startswith("file:") else path
            schema = pq.read_schema(local)
            name = "/".join(path.rsplit("/", 2)[-2:])
            rows += [(name, f.name, str(f.type)) for f in schema]
        yield pd.DataFrame(rows, columns=["file_name", "column_name", "stored_type"])


def stored_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """(file, column, stored type) of every Parquet file under ``folder``.

    File names are listed by Spark without reading contents, and each
    footer is read on an executor, so no file passes through the driver.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
        .option("recursiveFileLookup", "true").load(folder).select("path")
    return files.mapInPandas(_footer_types, FOOTER_SCHEMA)


def schema_drift(types: DataFrame) -> DataFrame:
    """Files and stored types of the columns whose type differs between files."""
    drifting = types.groupBy("column_name").agg(F.count_distinct("stored_type").alias("n")).filter("n > 1")
    return types.join(drifting.select("column_name"), "column_name", "left_semi") \
        .select("file_name", "column_name", "stored_type")
