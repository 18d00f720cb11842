"""Raw lines of delimited files, typed field by field or set aside.

A CSV reader turns a value that doesn't fit its type into NULL.  Here such a
line is kept whole, apart from the typed rows, so nothing gets lost unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOADED, REJECTED = "loaded", "rejected"

WHOLE_NUMBER = r"^[+-]?[0-9]+([.]0*)?$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
WHITE_SPACE = " \t\r\n\f\v"


def typed_or_null(text: Column, kind: T.DataType) -> Column:
    """The text as a value of ``kind``, or NULL where it doesn't fit."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        return F.when(text.rlike(TIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    if isinstance(kind, T.DoubleType):
        return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    # Through a decimal, as '1.0' is no integer literal.
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("decimal(38,0)").try_cast(kind))


def split_lines(lines: DataFrame, schema: T.StructType, line: str = "line") -> DataFrame:
    """Type the comma-separated fields of each line, and say what becomes of it.

    Adds the columns of ``schema`` and ``outcome``: 'loaded', or 'rejected' for a
    line with too few fields or one that doesn't fit its type; a rejected line has
    no typed values.  White space around fields doesn't count, empty fields are
    NULL, fields beyond the schema are ignored and blank lines are dropped.
    """
    fields = F.split(F.col(line), ",", -1)
    texts = [F.nullif(F.btrim(F.get(fields, F.lit(i)), F.lit(WHITE_SPACE)), F.lit("")) for i in range(len(schema))]
    read = lines.filter(F.btrim(F.col(line), F.lit(WHITE_SPACE)) != "").select(
        "*", F.size(fields).alias("_size"), F.struct(*(t.alias(f.name) for t, f in zip(texts, schema))).alias("_text"))
    typed = read.withColumn("_row", F.struct(*(typed_or_null(F.col("_text")[f.name], f.dataType).alias(f.name) for f in schema)))
    fits = F.col("_size") >= len(schema)
    for f in schema:
        fits &= F.col("_text")[f.name].isNull() | F.col("_row")[f.name].isNotNull()
    return typed.withColumn("_fits", fits).select(
        *lines.columns, *(F.when(F.col("_fits"), F.col("_row")[f.name]).alias(f.name) for f in schema),
        F.when(F.col("_fits"), LOADED).otherwise(REJECTED).alias("outcome"))
