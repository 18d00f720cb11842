"""Reading ride records written under several schema versions.

The reader schema is the newest one.  A field added in a later version is
optional: records of older versions read NULL for it.  A renamed field is
matched through its aliases (old names).  A record whose value for a field
cannot be read as the field's type is incompatible and is rejected with the
reason, instead of failing the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.streaming.messages import number, parse_time

# Reader schema: field, type, and the older names it may arrive under.
READER_FIELDS = [
    ("VendorID", "int", ()),
    ("tpep_pickup_datetime", "timestamp", ()),
    ("tpep_dropoff_datetime", "timestamp", ()),
    ("PULocationID", "int", ()),
    ("dropoff_location_id", "int", ("DOLocationID",)),
    ("payment_type", "int", ()),
    ("total_amount", "double", ()),
    ("airport_fee", "double", ()),
]


def read_versions(messages: DataFrame, fields=READER_FIELDS) -> DataFrame:
    """Records of every version under the reader schema, with a reject flag.

    Every name a field may arrive under is read as raw JSON text; the first
    present one is typed.  A present value that does not type is the reason
    for rejecting the record.
    """
    names = sorted({n for f, _, aliases in fields for n in (f, *aliases)})
    raw = F.from_json(F.col("value").cast("string"),
                      T.StructType([T.StructField(n, T.StringType()) for n in names]))
    df = messages.withColumn("_raw", raw)
    typed, problems = [], []
    for name, dtype, aliases in fields:
        text = F.coalesce(*[F.col(f"_raw.{n}") for n in (name, *aliases)])
        df = df.withColumn(f"_t_{name}", text)
        value = parse_time(F.col(f"_t_{name}")) if dtype == "timestamp" else number(f"_t_{name}", dtype)
        typed.append(value.alias(name))
        problems.append(F.when(F.col(f"_t_{name}").isNotNull() & value.isNull(), F.lit(name)))
    reason = F.concat_ws(", ", *problems)
    out = df.select("partition", "offset", "schema_version", *typed, reason.alias("_reason"))
    return out.withColumn("rejected", F.col("_reason") != "").withColumn(
        "reject_reason", F.when(F.col("rejected"), F.concat(F.lit("cannot read "), F.col("_reason")))
    ).drop("_reason")
