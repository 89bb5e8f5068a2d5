"""Choosing and renaming columns of the prepared maps.

Renames work by position through `toDF`, never through `withColumnRenamed`:
Spark resolves names case-insensitively, chains successive renames and reads
dots as field access, all of which would rename the wrong column here.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    tmp = [f"_c{i}" for i in range(len(df.columns))]
    return df.toDF(*tmp).select(*[F.col(t).alias(n) for t, n in zip(tmp, names)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename exactly (case-sensitive) and simultaneously; absent names are ignored."""
    return _positional(df, [mapping.get(c, c) for c in df.columns])


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose name matches `pattern` (searched, e.g. '_df$' or '_drop$')."""
    rx = re.compile(pattern)
    keep = [i for i, c in enumerate(df.columns) if not rx.search(c)]
    tmp = [f"_c{i}" for i in range(len(df.columns))]
    return df.toDF(*tmp).select(*[F.col(tmp[i]).alias(df.columns[i]) for i in keep])


def select_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project in the given order; a missing column is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in cols])


def select_available(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project in the given order, skipping columns the table lacks."""
    return df.select(*[F.col(f"`{c}`") for c in cols if c in df.columns])


# Tooltip fields of the topic map: display name -> map column.
SUMMARY_FIELDS = (
    ("cluster", "topic_key"),
    ("year", "year"),
    ("session_title", "session_title"),
    ("cluster_name", "topic_name"),
    ("session_type", "session_type"),
    ("abstract_title", "title"),
    ("abstract", "abstract"),
)


def summary_records(df: DataFrame, fields: Sequence[tuple[str, str]] = SUMMARY_FIELDS) -> DataFrame:
    """Each row as display text fields; nulls stay null, text is unchanged."""
    return df.select(*[F.col(src).cast("string").alias(label) for label, src in fields])


# What a chart reads from either map, under the names that it uses: a point
# always, the rest if the map has it.
CHART_NAMES = {"topic_name": "cluster", "cluster_label": "cluster", "topic_code": "topic", "title": "abstract_title"}
CHART_POINT = ("x", "y", "abstract_title")
CHART_FIELDS = ("topic", "cluster", "growth", "year", "session_title", "session_type")


def chart_fields(map_rows: DataFrame) -> DataFrame:
    """The fields that a chart of either map reads, without internal keys and long texts."""
    named = rename_columns(drop_matching(map_rows, "_key$"), CHART_NAMES)
    point = select_required(named, CHART_POINT).columns
    return select_available(named, [*point, *CHART_FIELDS])
