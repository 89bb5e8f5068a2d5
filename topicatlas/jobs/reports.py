"""Report jobs: per-topic counts, coverage, density and data-quality findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicatlas import tables
from topicatlas.operators import near_duplicates, neighbors, point_levels, reports, sketches
from topicatlas.plans import maps, workspace
from topicatlas.sources.sinks import materialize


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


def period_counts(spark: SparkSession, root: str) -> DataFrame:
    """Point-metadata pairs per topic in 2019 and 2023, and their difference."""
    return reports.period_counts_by_pairs(_t(spark, root, tables.POINTS), _t(spark, root, tables.METADATA))


def growth_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Delivered per-topic counts against counts derived from the map and metadata."""
    derived = reports.period_counts_by_pairs(_t(spark, root, tables.POINTS), _t(spark, root, tables.METADATA))
    return reports.growth_reconciliation(derived, _t(spark, root, tables.TOPIC_COUNTS))


def topic_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Growth-map documents per first-point topic and year."""
    return reports.topic_year_counts(workspace.growth_map_table(spark, root))


def topic_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Centre and spread of each topic's points."""
    return reports.topic_centroids(_t(spark, root, tables.POINTS))


def topic_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Ten fastest-growing and ten fastest-shrinking topics with names."""
    return reports.topic_growth_ranking(_t(spark, root, tables.TOPIC_COUNTS), _t(spark, root, tables.TOPIC_NAMES))


def session_type_topic_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents by topic and normalized session type, with shares."""
    return reports.session_type_topic_mix(workspace.growth_map_table(spark, root))


def topic_growth_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and session type: documents in 2019 and 2023 and their difference."""
    return reports.topic_growth_by_session(workspace.growth_map_table(spark, root))


def label_topic_purity(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster label: documents, topics, dominant topic and its share."""
    return reports.label_topic_purity(workspace.growth_map_table(spark, root))


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: mapped titles, those with metadata, those with a usable label."""
    return reports.label_coverage(
        _t(spark, root, tables.POINTS), _t(spark, root, tables.METADATA), _t(spark, root, tables.CLUSTER_LABELS)
    )


def grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Documents and growth per 5x5 cell of the growth map."""
    return reports.grid_density(workspace.growth_map_view(spark, root))


def map_tile_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Growth-map tiles at five zoom levels."""
    return reports.tile_pyramid(workspace.growth_map_view(spark, root))


def view_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Per saved view and zoom level, the occupied map tiles its viewport overlaps."""
    tiles = reports.tile_pyramid(workspace.growth_map_view(spark, root))
    return reports.view_tiles(tiles, _t(spark, root, tables.VIEW_REQUESTS))


def duplicate_title_report(spark: SparkSession, root: str) -> DataFrame:
    """Titles occurring more than once in any document table."""
    parts = [
        reports.duplicate_titles(_t(spark, root, tables.METADATA), "abstract_meta", ignore=["row_id"]),
        reports.duplicate_titles(_t(spark, root, tables.POINTS), "map_points", ignore=["row_ord"]),
        reports.duplicate_titles(_t(spark, root, tables.TOPIC_NAMES), "topic_names"),
        reports.duplicate_titles(_t(spark, root, tables.CLUSTER_LABELS), "cluster_labels", ignore=["row_ord"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hot_titles(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent metadata titles."""
    return reports.hot_titles(_t(spark, root, tables.METADATA))


def title_year_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose metadata rows disagree on the year."""
    return reports.title_year_conflicts(_t(spark, root, tables.METADATA))


def topic_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(title, topic) pairs with several distinct generated names."""
    return reports.topic_name_conflicts(_t(spark, root, tables.TOPIC_NAMES))


def abstract_length_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Abstract length summary per presentation year."""
    return reports.abstract_lengths_by_year(_t(spark, root, tables.METADATA))


def orphan_points(spark: SparkSession, root: str) -> DataFrame:
    """Points without metadata, written to a review table and read back."""
    found = reports.orphan_points(_t(spark, root, tables.POINTS), _t(spark, root, tables.METADATA))
    return materialize(found, tables.new_output_dir(spark, "orphan_points"))


def unmapped_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct metadata titles with no point on the map."""
    return reports.unmapped_titles(_t(spark, root, tables.METADATA), _t(spark, root, tables.POINTS))


def title_match_repair(spark: SparkSession, root: str) -> DataFrame:
    """Points that miss metadata only by case or spacing of the title."""
    return reports.title_match_repair(_t(spark, root, tables.POINTS), _t(spark, root, tables.METADATA))



def approx_distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct titles and exact rows of each document table."""
    names = (tables.METADATA, tables.POINTS, tables.TOPIC_NAMES, tables.CLUSTER_LABELS)
    return sketches.approx_distinct({n: _t(spark, root, n).select("title") for n in names})


def approx_abstract_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate abstract length quantiles per presentation year."""
    return sketches.approx_length_quantiles(_t(spark, root, tables.METADATA))


def approx_hot_titles(spark: SparkSession, root: str) -> DataFrame:
    """Metadata titles holding at least 1% of rows, from a one-pass sketch."""
    return sketches.heavy_hitters(_t(spark, root, tables.METADATA).select("title"))


def map_point_levels(spark: SparkSession, root: str) -> DataFrame:
    """The zoom level from which each growth-map document is drawn without overlap."""
    documents = workspace.growth_map_table(spark, root).select("title", "x", "y", "point_ord")
    return point_levels.first_levels(documents).select("title", "first_level")


def nearest_neighbors_map(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other documents of every growth-map document."""
    work = tables.new_output_dir(spark, "nearest_neighbors")
    return neighbors.nearest_neighbors(workspace.growth_map_view(spark, root), 5, work)


def near_duplicate_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct documents whose abstracts are nearly the same text."""
    docs = maps.first_metadata(_t(spark, root, tables.METADATA)).where("title IS NOT NULL")
    return near_duplicates.near_duplicate_pairs(docs.select("title", "abstract"))
