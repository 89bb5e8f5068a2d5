"""Answering saved exploration views in batch.

A saved view holds a title search pattern, facet selections (year, session
type), picked topic codes or titles, and an optional viewport.  Search and
viewport decide which map rows are visible; the selections flag visible
rows and give them a display weight.

Plan: views with a viewport meet the map on a grid.  The map's points are
binned into `GRID_CELLS` x `GRID_CELLS` cells over the map's extent, each
such view lists the cells its box overlaps, and the two meet in an
equi-join on the cell; the exact test then runs on those pairs only, so a
small viewport never scans the whole map.  Views without a viewport must
test their search pattern on every map row (a regular expression cannot be
looked up), once for each distinct pattern, however many views share it.  Views
with only some bounds see nothing, and neither do views whose pattern is not a
valid regular expression; `invalid_views` lists those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicatlas.functions.search import is_valid_pattern, title_matches_column
from topicatlas.operators.filters import GROWTH_MAP_WEIGHTS, TOPIC_MAP_WEIGHTS

# Cells per axis of the grid that viewports and map points meet on.
GRID_CELLS = 64

VIEW_COLUMNS = {
    "req_id": "req_id",
    "pattern": "v_pattern",
    "year": "v_year",
    "session_type": "v_session_type",
    "topic_picks": "v_topic_picks",
    "title_picks": "v_title_picks",
    "x_min": "v_x_min",
    "x_max": "v_x_max",
    "y_min": "v_y_min",
    "y_max": "v_y_max",
}


def invalid_views(views: DataFrame) -> DataFrame:
    """req_id and pattern of the views whose search pattern is not a valid regular expression."""
    return views.select("req_id", "pattern").where(~is_valid_pattern("pattern"))


def visible(title: str = "title", x: str = "x", y: str = "y") -> Column:
    """Search pattern and viewport of the view against a map row; never null."""
    no_box = (
        F.col("v_x_min").isNull()
        & F.col("v_x_max").isNull()
        & F.col("v_y_min").isNull()
        & F.col("v_y_max").isNull()
    )
    inside = F.coalesce(
        F.col(x).between(F.col("v_x_min"), F.col("v_x_max"))
        & F.col(y).between(F.col("v_y_min"), F.col("v_y_max")),
        F.lit(False),
    )
    return title_matches_column(title, "v_pattern") & (no_box | inside)


def _facets_selected(year: str, session_type: str) -> Column:
    year_ok = F.col("v_year").isNull() | F.coalesce(F.col(year) == F.col("v_year"), F.lit(False))
    type_ok = F.col("v_session_type").isNull() | F.coalesce(
        F.col(session_type) == F.col("v_session_type"), F.lit(False)
    )
    return year_ok & type_ok


def _picked(picks: str, value: str) -> Column:
    return (F.size(F.col(picks)) == 0) | F.coalesce(F.array_contains(F.col(picks), F.col(value)), F.lit(False))


def _cell(v: Column, lo: float, size: float) -> Column:
    """Grid cell index of a coordinate, clamped to the grid (NaN and infinities included)."""
    c = F.floor((v - F.lit(lo)) / F.lit(size)).cast("double")
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(float(GRID_CELLS - 1))).cast("long")


def _cell_range(lo: Column, hi: Column, start: float, size: float) -> Column:
    a, b = _cell(lo, start, size), _cell(hi, start, size)
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<bigint>"))


def visible_pairs(map_rows: DataFrame, views: DataFrame, x: str = "x", y: str = "y", title: str = "title") -> DataFrame:
    """Every (map row, view) pair where the row is visible in the view.

    Columns: the map row's, then the view's under `VIEW_COLUMNS` names.
    """
    v = views.select(*[F.col(src).alias(dst) for src, dst in VIEW_COLUMNS.items()]).where(is_valid_pattern("v_pattern"))
    bounds = [F.col(c) for c in ("v_x_min", "v_x_max", "v_y_min", "v_y_max")]
    no_box = bounds[0].isNull() & bounds[1].isNull() & bounds[2].isNull() & bounds[3].isNull()
    has_box = bounds[0].isNotNull() & bounds[1].isNotNull() & bounds[2].isNotNull() & bounds[3].isNotNull()

    free = v.where(no_box)
    patterns = free.select(F.col("v_pattern").alias("_pattern")).distinct()
    found = map_rows.join(patterns, title_matches_column(title, "_pattern"))
    out = found.join(free, F.col("_pattern") == F.col("v_pattern")).drop("_pattern")

    placed = map_rows.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))
    ext = placed.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    if ext[0] is None:
        return out
    sx = (ext[1] - ext[0]) / GRID_CELLS or 1.0
    sy = (ext[3] - ext[2]) / GRID_CELLS or 1.0
    cells = v.where(has_box).select(
        "*",
        F.explode(_cell_range(F.col("v_x_min"), F.col("v_x_max"), ext[0], sx)).alias("_cx"),
    ).select("*", F.explode(_cell_range(F.col("v_y_min"), F.col("v_y_max"), ext[2], sy)).alias("_cy"))
    binned = placed.withColumns({"_cx": _cell(F.col(x), ext[0], sx), "_cy": _cell(F.col(y), ext[2], sy)})
    boxed = binned.join(cells, ["_cx", "_cy"]).where(visible(title, x, y)).drop("_cx", "_cy")
    return out.unionByName(boxed.select(*out.columns))


def explore_growth(growth: DataFrame, views: DataFrame) -> DataFrame:
    """Visible growth-map documents per view, flagged by year, session type and picked titles."""
    on, off = GROWTH_MAP_WEIGHTS
    pairs = visible_pairs(growth, views)
    sel = _facets_selected("year", "session_type") & _picked("v_title_picks", "title")
    return pairs.select(
        "req_id",
        "title",
        "x",
        "y",
        "cluster_label",
        "growth",
        "year",
        sel.alias("selected"),
        F.when(sel, F.lit(on)).otherwise(F.lit(off)).alias("weight"),
    )


def explore_topics(topic_map: DataFrame, views: DataFrame) -> DataFrame:
    """Visible topic-map rows per view, flagged by year, session type and picked topic codes."""
    on, off = TOPIC_MAP_WEIGHTS
    pairs = visible_pairs(topic_map, views)
    sel = _facets_selected("year", "session_type") & _picked("v_topic_picks", "topic_code")
    return pairs.select(
        "req_id",
        "title",
        "topic_code",
        "topic_name",
        "x",
        "y",
        "year",
        sel.alias("selected"),
        F.when(sel, F.lit(on)).otherwise(F.lit(off)).alias("weight"),
    )


def summarize_views(growth: DataFrame, views: DataFrame) -> DataFrame:
    """Per view: visible documents, how many are selected, mean growth of the visible ones.

    Views with nothing visible keep a row with zero counts and a null mean.
    """
    per_view = (
        explore_growth(growth, views)
        .groupBy("req_id")
        .agg(
            F.count(F.lit(1)).alias("visible"),
            F.count_if("selected").alias("selected"),
            F.avg("growth").alias("mean_growth"),
        )
    )
    ids = views.select("req_id")
    out = ids.join(per_view, "req_id", "left")
    return out.select(
        "req_id",
        F.coalesce("visible", F.lit(0).cast("long")).alias("visible"),
        F.coalesce("selected", F.lit(0).cast("long")).alias("selected"),
        "mean_growth",
    )


def picked_titles(views: DataFrame) -> DataFrame:
    """(req_id, title) for each distinct title picked in each view."""
    return views.select("req_id", F.explode(F.array_distinct("title_picks")).alias("title")).where(
        F.col("title").isNotNull()
    )
