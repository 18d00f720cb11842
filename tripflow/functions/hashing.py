"""Row fingerprints, surrogate keys and masking as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def canonical_text(col: Column, dtype: T.DataType) -> Column:
    """Engine-independent text of a value for hashing.

    Integers print plainly, times as 'yyyy-MM-dd HH:mm:ss', fractional
    numbers with exactly two decimals; NULL becomes ''.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(col, TIME_FORMAT)
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        text = F.format_string("%.2f", col.cast("double"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def row_fingerprint(columns: Sequence[tuple[Column, T.DataType]], sep: str = "") -> Column:
    """Lower-case hex MD5 over the canonical text of ``columns``.

    The separator defaults to none, as in the monthly-file merge loads.
    """
    return F.md5(F.concat_ws(sep, *[canonical_text(c, t) for c, t in columns]))


def trip_id(vendor: Column, pickup: Column) -> Column:
    """Surrogate trip key: MD5 of vendor id, '-', pickup time text."""
    return F.md5(F.concat_ws("-", vendor.cast("string"), F.date_format(pickup, TIME_FORMAT)))


def mask_value(col: Column, salt: str) -> Column:
    """Obscure a sensitive text: salted SHA-256, NULL stays NULL.

    Equal inputs give equal masks and different inputs different ones, and
    the original digits cannot be read back.
    """
    return F.when(col.isNotNull(), F.sha2(F.concat(F.lit(salt), col), 256))
