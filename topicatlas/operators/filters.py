"""Search, selection, viewport and zoom over a prepared map.

Only search and the viewport remove rows.  Selections flag rows and give
them a display weight, so a selection never changes the row count.  None of
these operators shuffles: each is a projection or filter over the map.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicatlas.functions.scalars import NOT_AVAILABLE, UNTITLED, fill_blank, trend_label
from topicatlas.functions.search import title_matches

# Display weights (opacity) of selected and unselected points.
TOPIC_MAP_WEIGHTS = (0.9, 0.01)
GROWTH_MAP_WEIGHTS = (1.0, 0.05)


@dataclass(frozen=True)
class Box:
    """A viewport; bounds are inclusive."""

    x_min: float
    x_max: float
    y_min: float
    y_max: float


def search(df: DataFrame, pattern: str = "", col: str = "title", literal: bool = False) -> DataFrame:
    """Rows whose `col` holds a case-insensitive match of `pattern` (regex or, with `literal`, text).

    The empty pattern keeps every row, null titles included; otherwise a
    null title never matches.
    """
    if pattern == "":
        return df
    return df.where(title_matches(col, pattern, literal=literal))


def match_value(col, value=None) -> Column:
    """Equality with a selected facet value; `None` means 'All'. Never null."""
    if value is None:
        return F.lit(True)
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(value), F.lit(False))


def match_any(col, values: Iterable | None = ()) -> Column:
    """Membership in a set of picked values; the empty set matches all. Never null."""
    values = list(values or ())
    if not values:
        return F.lit(True)
    c = F.col(col) if isinstance(col, str) else col
    hit = F.coalesce(c.isin([v for v in values if v is not None]), F.lit(False))
    if any(v is None for v in values):
        hit = hit | c.isNull()
    return hit


def highlight(
    df: DataFrame,
    predicates: Sequence[Column],
    on: float = GROWTH_MAP_WEIGHTS[0],
    off: float = GROWTH_MAP_WEIGHTS[1],
) -> DataFrame:
    """Add `selected` (AND of the predicates, never null) and its display `weight`."""
    sel = F.lit(True)
    for p in predicates:
        sel = sel & F.coalesce(p, F.lit(False))
    return df.withColumns(
        {"selected": sel, "weight": F.when(sel, F.lit(on)).otherwise(F.lit(off))}
    )


def in_box(x, y, box: Box | None) -> Column:
    """True inside the inclusive rectangle; null coordinates are outside."""
    if box is None:
        return F.lit(True)
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.coalesce(
        x.between(F.lit(box.x_min), F.lit(box.x_max)) & y.between(F.lit(box.y_min), F.lit(box.y_max)),
        F.lit(False),
    )


def viewport(df: DataFrame, box: Box | None = None, x: str = "x", y: str = "y") -> DataFrame:
    """Rows inside the rectangle (bounds included); no box keeps all rows."""
    if box is None:
        return df
    return df.where(in_box(x, y, box))


def extent(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Bounding box of the points with both coordinates, and how many there are."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.agg(
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
        F.count_if(both).alias("points"),
    )


def zoom_box(ext: DataFrame, factor: float) -> DataFrame:
    """The rectangle `mid ± span / factor / 2` per axis around an extent row."""
    half = 2.0 * factor

    def axis(lo, hi):
        mid = (F.col(lo) + F.col(hi)) / 2.0
        span = F.col(hi) - F.col(lo)
        return mid - span / half, mid + span / half

    x0, x1 = axis("x_min", "x_max")
    y0, y1 = axis("y_min", "y_max")
    return ext.select(x0.alias("zx_min"), x1.alias("zx_max"), y0.alias("zy_min"), y1.alias("zy_max"))


def zoom(df: DataFrame, factor: float, box: Box | None = None, x: str = "x", y: str = "y") -> DataFrame:
    """Keep rows inside the view zoomed by `factor` about the box centre.

    Without a box the zoom starts from the map's extent, computed by a
    one-row scalar subquery that the filter compares against.
    """
    if box is not None:
        mx, my = (box.x_min + box.x_max) / 2, (box.y_min + box.y_max) / 2
        sx, sy = (box.x_max - box.x_min) / factor / 2, (box.y_max - box.y_min) / factor / 2
        return viewport(df, Box(mx - sx, mx + sx, my - sy, my + sy), x, y)
    bounds = zoom_box(extent(df, x, y), factor).select(F.struct("*").alias("b")).scalar()
    inside = F.col(x).between(bounds["zx_min"], bounds["zx_max"]) & F.col(y).between(
        bounds["zy_min"], bounds["zy_max"]
    )
    return df.where(F.coalesce(inside, F.lit(False)))


def detail(df: DataFrame, picks: DataFrame, title: str = "title") -> DataFrame:
    """Detail cards for picked titles present in the map.

    `picks` has the picked `title` plus any columns to carry (such as a view
    id); titles are compared exactly.  Fields: heading ('Untitled' for null or
    empty), cluster label, growth trend, year, session fields ('N/A' for null
    or empty) and abstract.
    """
    pick_cols = [c for c in picks.columns if c != title]
    m = df.select(
        F.col(title).alias("_m_title"),
        "cluster_label",
        "growth",
        "year",
        "session_title",
        "session_type",
        "abstract",
    )
    joined = picks.join(m, picks[title] == m["_m_title"], "inner")
    return joined.select(
        *pick_cols,
        F.col(title),
        fill_blank(title, UNTITLED).alias("heading"),
        "cluster_label",
        trend_label("growth").alias("trend"),
        "year",
        fill_blank("session_title", NOT_AVAILABLE).alias("session_title"),
        fill_blank("session_type", NOT_AVAILABLE).alias("session_type"),
        "abstract",
    )
