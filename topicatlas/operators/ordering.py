"""Positions of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.functions.scalars import null_safe_key
from topicatlas.sources.sinks import materialize


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds `place`, a row's position from 0 within its group, and `of`, the group's size.

    Rows are sorted by ranges of the group and the order columns, nulls first,
    so a large group spreads over many tasks; only counts per task and group
    are added up.  Rows with a null group form one.  Rows equal in all order
    columns get successive positions in any order.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = ranged.withColumn("_row", F.monotonically_increasing_id())
    stored = materialize(ranged, tables.new_output_dir(rows.sparkSession, "ordered"))
    key = F.struct(F.shiftright("_row", 33), null_safe_key(group))
    parts = stored.groupBy(key.alias("_part"), F.col(group).alias("_group")).agg(F.min("_row").alias("_least"), F.count("*").alias("_rows"))
    whole = W.partitionBy("_group")
    earlier = F.sum("_rows").over(whole.orderBy("_least").rowsBetween(W.unboundedPreceding, -1))
    parts = parts.select("_part", (F.coalesce(earlier, F.lit(0)) - F.col("_least")).alias("_shift"), F.sum("_rows").over(whole).alias("of"))
    placed = stored.join(parts, key == F.col("_part")).withColumn("place", F.col("_row") + F.col("_shift"))
    return placed.select(*rows.columns, "place", "of")
