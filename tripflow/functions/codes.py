"""Column expressions that decode or derive trip codes.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes of the trip records and their labels.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Distance bands in miles, upper bound inclusive; a NULL distance goes last.
DISTANCE_BANDS = [
    (1.0, "up to 1 mile"),
    (3.0, "1 to 3 miles"),
    (7.0, "3 to 7 miles"),
    (10.0, "7 to 10 miles"),
]
DISTANCE_BAND_LAST = "over 10 miles"


def payment_type_description(code: Column) -> Column:
    """Label of a payment code; any other value, NULL included, is 'EMPTY'."""
    expr = F
    for value, label in PAYMENT_TYPE_LABELS.items():
        expr = expr.when(code == value, F.lit(label))
    return expr.otherwise(F.lit("EMPTY"))


def int_column(df, name: str) -> Column:
    """Column ``name`` of ``df`` as int: a plain cast when it is already an
    integer type, else the value when it is integral and NULL otherwise."""
    from pyspark.sql import types as T
    if isinstance(df.schema[name].dataType, (T.ByteType, T.ShortType, T.IntegerType)):
        return F.col(name).cast("int")
    return integer_or_null(F.col(name))


def integer_or_null(value: Column) -> Column:
    """The value as an int when it holds an integral number, else NULL.

    Goes through decimal so that text such as '1.0' counts as integral.
    """
    as_dec = value.cast("string").try_cast("decimal(38,9)")
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("int"))


def distance_band(distance: Column) -> Column:
    """Distance band label; the bounds are inclusive on the upper side."""
    expr = F
    for upper, label in DISTANCE_BANDS:
        expr = expr.when(distance <= upper, F.lit(label))
    return expr.otherwise(F.lit(DISTANCE_BAND_LAST))


def base_code(base_num: Column) -> Column:
    """Short code of a dispatching base number such as 'B0010127'.

    n is the number after the first character; the prefix is 's/' when n is
    divisible by 7, else 'a/' when divisible by 3, else 'e/'; then n in
    lower-case hex, zero-padded to at least three digits.
    """
    n = F.substring(base_num, 2, 1 << 30).try_cast("long")
    prefix = (
        F.when(n % 7 == 0, F.lit("s/"))
        .when(n % 3 == 0, F.lit("a/"))
        .otherwise(F.lit("e/"))
    )
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))


def snake_case(name: str) -> str:
    """'VendorID' -> 'vendor_id', 'PULocationID' -> 'pu_location_id'."""
    import re
    s1 = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s2 = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s1)
    return s2.lower()


def snake_case_columns(df):
    """Rename every column to snake case; raise when two names collide."""
    names = [snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"snake-case names collide: {names}")
    return df.toDF(*names)


def register_sql_functions(spark) -> None:
    """Make the payment-type label callable from SQL as a named function."""
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_TYPE_LABELS.items())
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(code INT) "
              f"RETURNS STRING RETURN CASE code {cases} ELSE 'EMPTY' END")
