"""Jobs on the wording of abstracts: topic keywords, rising phrases, studies and new submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicatlas.operators import placement, related_texts, studies, topic_merging, wording
from topicatlas.operators.dedup import keep_first
from topicatlas.sources.sinks import materialize
from topicatlas.tables import METADATA, POINTS, SUBMISSIONS, new_output_dir, read_table


def topic_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words most typical of each topic's abstracts."""
    return wording.topic_keywords(read_table(spark, root, POINTS))


def emerging_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The hundred two-word phrases that rose most from 2019 to 2023."""
    rows = read_table(spark, root, METADATA).select("row_id", "title", "abstract", "years")
    return wording.emerging_phrases(keep_first(rows, ["title"], ["row_id"]))


def linked_terms(spark: SparkSession, root: str) -> DataFrame:
    """The thousand strongest links of a network of terms used together."""
    return wording.linked_terms(read_table(spark, root, SUBMISSIONS))


def study_families(spark: SparkSession, root: str) -> DataFrame:
    """Which submissions are versions of one study."""
    return studies.study_families(read_table(spark, root, SUBMISSIONS))


def study_growth(spark: SparkSession, root: str) -> DataFrame:
    """Studies that each topic began in 2019 and in 2023."""
    submissions = read_table(spark, root, SUBMISSIONS)
    families = materialize(studies.study_families(submissions), new_output_dir(spark, "study-families"))
    return studies.study_growth(submissions, families)


def place_new_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """Topic and map point of every submission without one."""
    return placement.place_texts(read_table(spark, root, SUBMISSIONS))


def outlier_topics(spark: SparkSession, root: str) -> DataFrame:
    """The nearest topic of every outlier on the map."""
    return placement.outlier_topics(read_table(spark, root, POINTS))


def relink_orphan_points(spark: SparkSession, root: str) -> DataFrame:
    """Metadata found by its abstract for points whose title matches none."""
    return studies.relink_orphans(read_table(spark, root, POINTS), read_table(spark, root, METADATA))


def related_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """The five placed abstracts closest in wording to each new submission."""
    return related_texts.related_texts(read_table(spark, root, SUBMISSIONS))


def merge_similar_topics(spark: SparkSession, root: str) -> DataFrame:
    """Sixty coarser topics, made of those that differ least in wording."""
    return topic_merging.merge_topics(read_table(spark, root, POINTS).select("topic_id", "abstract"))
