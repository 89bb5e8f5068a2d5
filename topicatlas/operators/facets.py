"""Filter options, legends and per-period counts.

Facets are distinct values of low-cardinality columns (years, session
types, topic codes).  The distinct step is a partial aggregate, so the
final ranking window only ever sees the small set of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL_LABEL = "All"


def facet_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of `col`, each with its 1-based `position`."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return distinct.select(
        F.row_number().over(Window.orderBy(F.col(col).asc())).cast("long").alias("position"), col
    )


def facet_options(df: DataFrame, col: str, all_label: str = ALL_LABEL) -> DataFrame:
    """Dropdown options: (0, null, 'All'), then each distinct value in order.

    A table without the column gives only the 'All' entry.
    """
    spark = df.sparkSession
    head = spark.createDataFrame([(0, None, all_label)], "position long, value string, label string")
    if col not in df.columns:
        return head
    values = facet_values(df, col).select(
        "position", F.col(col).cast("string").alias("value"), F.col(col).cast("string").alias("label")
    )
    return head.unionByName(values)


def category_index(df: DataFrame, col: str, limit: int = 100, slots: int = 20) -> DataFrame:
    """First `limit` distinct values in text order, each given colour slot (position-1) mod `slots`."""
    distinct = df.select(F.col(col).cast("string").alias(col)).where(F.col(col).isNotNull()).distinct()
    ranked = distinct.select(
        F.row_number().over(Window.orderBy(F.col(col).asc())).cast("long").alias("position"), col
    ).where(F.col("position") <= limit)
    return ranked.select("position", col, F.pmod(F.col("position") - 1, F.lit(slots)).cast("long").alias("slot"))
