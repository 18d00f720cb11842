"""Keep one row per key with a total, deterministic order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``.

    Written as ``row_number() = 1`` so Spark plans a ``WindowGroupLimit``
    that already drops losers before the shuffle, the same map-side
    reduction a partial aggregate gives.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def order_by_remaining(df: DataFrame, keys: Sequence[str], nulls_last: bool = True) -> list[Column]:
    """Ascending order over every column but ``keys``, in table order."""
    cols = [c for c in df.columns if c not in set(keys)]
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in cols]
