"""Cuts through ranked values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The k-th largest value of a double column; null and NaN don't count.

    Each pass counts the values by equal-width bins and goes on inside the bin
    that holds the k-th one, so the driver gets at most 4,096 counts a pass.
    None if there are fewer than `k` values or `k` is not positive.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where("v is not null and not isnan(v)")
    low, high, n = values.agg(F.min("v"), F.max("v"), F.count("*")).first()
    if not 0 < k <= n:
        return None
    while True:
        width = (high - low) / BINS
        if not width or low + width == low:
            return low
        place = F.least(F.floor((F.col("v") - low) / width), F.lit(BINS - 1)).alias("bin")
        inside = values.where((F.col("v") >= low) & (F.col("v") <= high))
        for row in sorted(inside.groupBy(place).agg(F.count("*").alias("n"), F.min("v").alias("a"), F.max("v").alias("b")).collect(), reverse=True):
            if k <= row.n:
                break
            k -= row.n
        if row.a == row.b or k == row.n:
            return row.a
        low, high = row.a, row.b


def best_cut(scores: list[float], good: list[bool]) -> float:
    """The value that best separates the two classes, each class counting the same."""
    if all(good) or not any(good):
        return -np.inf
    order = np.argsort(scores)
    ranked, is_good = np.array(scores)[order], np.array(good)[order]
    gain = np.cumsum(~is_good) / (~is_good).sum() - np.cumsum(is_good) / is_good.sum()
    best = int(np.argmax(gain))
    return float(ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2
