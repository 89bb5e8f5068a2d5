"""Jobs that explore a prepared map: search, facets, selection, viewport, views.

They all start from the written map tables, so each runs as a scan of the
map plus projections and filters; only the facet lists and per-view
summaries aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicatlas import tables
from topicatlas.operators import facets, filters
from topicatlas.operators.filters import Box
from topicatlas.operators.projections import summary_records as summary_fields
from topicatlas.plans import views, workspace


def _growth(spark, root):
    return workspace.growth_map_view(spark, root)


def _topic(spark, root):
    return workspace.topic_map_table(spark, root)


def search_titles(spark: SparkSession, root: str, pattern: str = "(safety|efficacy) of") -> DataFrame:
    """Growth-map documents whose title matches a case-insensitive regex."""
    return filters.search(_growth(spark, root), pattern)


def search_titles_literal(spark: SparkSession, root: str, text: str = "Cohort 1") -> DataFrame:
    """Growth-map documents whose title contains `text`, ignoring case, taken literally."""
    return filters.search(_growth(spark, root), text, literal=True)


def facet_filter(spark: SparkSession, root: str, year: int = 2023, session_type: str = "Poster") -> DataFrame:
    """Growth-map documents of one year and one exact session type."""
    g = _growth(spark, root)
    return g.where(filters.match_value("year", year) & filters.match_value("session_type", session_type))


def match_topics(spark: SparkSession, root: str, codes=("-1", "07", "42")) -> DataFrame:
    """Topic-map rows whose topic code is one of `codes` (exact text)."""
    return _topic(spark, root).where(filters.match_any("topic_code", codes))


def highlight_selection(
    spark: SparkSession, root: str, year: int = 2023, session_type: str = "Oral", titles=()
) -> DataFrame:
    """Every growth-map document flagged as selected or not, with its weight."""
    g = filters.highlight(
        _growth(spark, root),
        [
            filters.match_value("year", year),
            filters.match_value("session_type", session_type),
            filters.match_any("title", titles),
        ],
    )
    return g.select("title", "year", "session_type", "selected", "weight")


def viewport_points(
    spark: SparkSession, root: str, box: Box = Box(-20.0, 30.0, -10.0, 40.0)
) -> DataFrame:
    """Growth-map documents inside a rectangle, bounds included."""
    return filters.viewport(_growth(spark, root), box)


def zoom_view(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """Documents inside the growth map's extent zoomed by `factor` about its centre."""
    return filters.zoom(_growth(spark, root), factor)


def detail_records(spark: SparkSession, root: str) -> DataFrame:
    """Detail cards for the titles picked in each saved view."""
    picks = views.picked_titles(tables.read_table(spark, root, tables.VIEW_REQUESTS))
    return filters.detail(_growth(spark, root), picks)


def summary_records(spark: SparkSession, root: str) -> DataFrame:
    """Topic-map rows as seven display text fields."""
    return summary_fields(_topic(spark, root))


def view_summary(spark: SparkSession, root: str) -> DataFrame:
    """Visible and selected counts and mean growth per saved view."""
    return views.summarize_views(_growth(spark, root), tables.read_table(spark, root, tables.VIEW_REQUESTS))


def explore_growth_views(spark: SparkSession, root: str) -> DataFrame:
    """Visible growth-map documents per saved view, flagged and weighted."""
    return views.explore_growth(_growth(spark, root), tables.read_table(spark, root, tables.VIEW_REQUESTS))


def explore_topic_views(spark: SparkSession, root: str) -> DataFrame:
    """Visible topic-map rows per saved view, flagged and weighted."""
    return views.explore_topics(_topic(spark, root), tables.read_table(spark, root, tables.VIEW_REQUESTS))


def facet_years_topic_map(spark: SparkSession, root: str) -> DataFrame:
    """Distinct topic-map years in ascending order (0 stands for missing)."""
    return facets.facet_values(_topic(spark, root), "year")


def facet_years_growth_map(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null growth-map years in ascending order."""
    return facets.facet_values(_growth(spark, root), "year")


def facet_session_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null growth-map session types in code-point order."""
    return facets.facet_values(_growth(spark, root), "session_type")


def facet_options(spark: SparkSession, root: str) -> DataFrame:
    """The topic map's session-type dropdown: 'All', then each value."""
    return facets.facet_options(_topic(spark, root), "session_type")


def topic_legend_index(spark: SparkSession, root: str) -> DataFrame:
    """Topic codes in text order, at most 100, with colour slots cycling through 20."""
    return facets.category_index(_topic(spark, root), "topic_code", limit=100, slots=20)


def map_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of the growth map's points."""
    return filters.extent(_growth(spark, root))

