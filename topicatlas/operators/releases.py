"""Comparing two releases of a map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.functions.scalars import null_safe_key


def release_changes(in_service: DataFrame, delivered: DataFrame, key: str = "title") -> DataFrame:
    """What a delivered map changes: the rows to remove, to add and to replace.

    Both tables have the same columns and one row per `key`, null being a key
    like others.  Returns the key, change (added, removed or changed),
    changed_columns (their names joined by commas, for changed rows) and the
    delivered values, null for removed rows.  Equal tables give no rows.
    """
    values = [c for c in delivered.columns if c != key]
    old = in_service.select(null_safe_key(key).alias("_old"), F.struct(*values).alias("was"))
    new = delivered.select(null_safe_key(key).alias("_new"), F.struct(*values).alias("now"))
    both = old.join(new, F.col("_old") == F.col("_new"), "full")
    differs = [F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in values]
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    rows = both.withColumn("change", change).withColumn("changed_columns", F.when(F.col("change") == "changed", F.concat_ws(",", *differs)))
    rows = rows.where((F.col("change") != "changed") | (F.col("changed_columns") != ""))
    return rows.select(F.coalesce("_old", "_new")[key].alias(key), "change", "changed_columns", *(F.col(f"now.{c}").alias(c) for c in values))
