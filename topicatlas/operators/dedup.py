"""First row per key, chosen by an explicit order.

`dropDuplicates` keeps an arbitrary row.  Here the survivor is the row with
the least order value, found with a `min(struct(order, ...))` aggregate.
Unlike a `row_number` window, the aggregate runs a partial (map-side) step,
so a key held by a third of all rows is reduced to one row per task before
the shuffle and never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.functions.scalars import null_safe_key

KEY = "_key"


def keep_first(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str],
    key_col: str | None = None,
) -> DataFrame:
    """One row per distinct `keys` (nulls form a group): the one least in `order`.

    The kept row is returned whole and unchanged, columns in their original
    order.  If `key_col` is given, the null-safe struct key is kept under that
    name; joining on it reuses the aggregate's hash partitioning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    packed = order + [c for c in rest if c not in order]
    first = (
        df.groupBy(null_safe_key(*keys).alias(KEY))
        .agg(F.min(F.struct(*packed)).alias("_first"))
    )
    cols = [
        (F.col(KEY)[c] if c in keys else F.col("_first")[c]).alias(c) for c in df.columns
    ]
    if key_col:
        cols.append(F.col(KEY).alias(key_col))
    return first.select(*cols)


def first_value_per_key(
    df: DataFrame, keys: str | Sequence[str], order: str, value: str
) -> DataFrame:
    """Key columns and the `value` of the row least in `order` (null values count)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return keep_first(df.select(*keys, order, value), keys, order).select(*keys, value)
