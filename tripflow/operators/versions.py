"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], watched: Sequence[str]) -> DataFrame:
    """Rows that were added, removed or changed in a ``watched`` column.

    Each version has at most one row for a key; NULL equals NULL, in keys too.
    Returns the keys, ``change``, and the watched columns of both versions as the
    structs ``before`` and ``after``, NULL where a version lacks the row.
    """
    values = F.struct(*watched)
    both = before.select(*keys, values.alias("before")).unionByName(after.select(*keys, values.alias("after")), allowMissingColumns=True)
    paired = both.groupBy(*keys).agg(*(F.first(v, ignorenulls=True).alias(v) for v in ("before", "after")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(
        ~F.col("before").eqNullSafe(F.col("after")), "changed")
    return paired.select(*keys, change.alias("change"), "before", "after").filter("change is not null")
