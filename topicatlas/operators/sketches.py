"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each is one aggregate whose partial state is a fixed-size sketch (HyperLogLog++,
a quantile summary, a frequent-items map), merged on the reduce side.  Memory
per task does not grow with the data, and a hot value costs no more than any
other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.functions.scalars import code_points, fill_int

# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
LENGTH_QUANTILES = (0.25, 0.5, 0.75, 0.99)

# Frequent-items map size.  Its count error is below 3.5 / (0.75 * size) of
# the rows (about 0.05% for 10,000), well inside a 0.1% budget.
HEAVY_HITTER_MAP = 10_000


def approx_distinct(tables: Mapping[str, DataFrame], col: str = "title") -> DataFrame:
    """Per table: estimated distinct non-null values of `col` and the exact row count."""
    parts = [
        df.agg(
            F.approx_count_distinct(col, DISTINCT_RSD).cast("long").alias("distinct_titles"),
            F.count(F.lit(1)).alias("rows"),
        ).select(F.lit(name).alias("table_name"), "distinct_titles", "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_length_quantiles(metadata: DataFrame) -> DataFrame:
    """Per filled year: documents, approximate length quartiles and p99, exact max."""
    docs = metadata.where(F.col("abstract").isNotNull()).select(
        fill_int("years").alias("year"), code_points("abstract").alias("_len")
    )
    q = F.percentile_approx("_len", list(LENGTH_QUANTILES), QUANTILE_ACCURACY)
    agg = docs.groupBy("year").agg(
        F.count(F.lit(1)).alias("documents"), q.alias("_q"), F.max("_len").cast("long").alias("max_chars")
    )
    return agg.select(
        "year",
        "documents",
        *[F.get("_q", i).cast("long").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))],
        "max_chars",
    )


def heavy_hitters(df: DataFrame, col: str = "title", share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Values holding at least `share` of all rows, with estimated counts, in one pass.

    A frequent-items sketch tracks the values; nulls are tracked too and
    dropped after.  A value is reported when its estimate reaches
    `share - slack` of the rows: every value at `share` passes, and no
    value more than twice the sketch's error below it does.
    """
    k = int(1 / max(share - slack, 1e-9)) + 2
    agg = df.agg(
        F.expr(f"approx_top_k(`{col}`, {k}, {HEAVY_HITTER_MAP})").alias("_top"),
        F.count(F.lit(1)).alias("_rows"),
    )
    items = agg.select("_rows", F.explode("_top").alias("_t"))
    return items.where(
        F.col("_t.item").isNotNull() & (F.col("_t.count") >= F.col("_rows") * F.lit(share - slack))
    ).select(F.col("_t.item").alias(col), F.col("_t.count").cast("long").alias("estimate"))
