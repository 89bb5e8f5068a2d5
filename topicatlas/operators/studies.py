"""Abstracts recognized by their text: versions of a study, and points whose title lost its metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.operators.placement import best_topics
from topicatlas.operators.reports import orphan_points
from topicatlas.operators.set_similarity import best_matches, similar_groups
from topicatlas.sources.sinks import materialize
from topicatlas.tables import new_output_dir

#: Versions of a study share at least 80% of their five-word phrases with another version.
SAME_STUDY_PERCENT = 80


def study_families(submissions: DataFrame) -> DataFrame:
    """The study of each submission: sub_id, study_id, versions, first_year.

    A study is everything that near copies connect, directly or through other
    versions; study_id is its least sub_id.  Titles and topics don't matter.  A
    submission unlike all others is a study of its own.
    """
    groups = similar_groups(submissions, "sub_id", "abstract", SAME_STUDY_PERCENT)
    linked = submissions.select("sub_id", "year").join(groups, F.col("sub_id") == F.col("id"), "left")
    linked = linked.select("sub_id", "year", F.coalesce("group_id", "sub_id").alias("study_id"))
    studies = linked.groupBy("study_id").agg(F.count("*").alias("versions"), F.min("year").alias("first_year"))
    return linked.join(studies, "study_id").select("sub_id", "study_id", "versions", "first_year")


def study_growth(submissions: DataFrame, families: DataFrame, past: int = 2019, present: int = 2023) -> DataFrame:
    """How many studies each topic began in two years, and the difference.

    `families` is the result of `study_families`.  A study belongs to the topic
    of its first submission that has one, else to the topic that its first
    submission's wording fits best.  One row per topic, and one for studies
    without any: topic_id, past_placed, present_placed (studies with a placed
    submission), past_studies, present_studies (all) and growth.
    """
    rows = submissions.select("sub_id", "topic_id", "abstract").join(families, "sub_id")
    first_placed = F.min(F.when(F.col("topic_id").isNotNull(), F.struct("sub_id", "topic_id")))
    studies = rows.groupBy("study_id").agg(first_placed.alias("placed"), F.min("first_year").alias("year"))
    counted = studies.where(F.col("year").isin(past, present))
    new = counted.where("placed is null").select(F.col("study_id").alias("sub_id")).join(submissions, "sub_id")
    found = best_topics(submissions.where("topic_id is not null"), new.select("sub_id", "abstract"))
    found = found.select(F.col("sub_id").alias("study_id"), F.col("topic_id").alias("found"))
    settled = counted.join(found, "study_id", "left").select(
        F.coalesce("placed.topic_id", "found").alias("topic_id"), F.col("placed").isNotNull().alias("is_placed"), "year"
    )
    every = submissions.select("topic_id").distinct().union(submissions.sparkSession.sql("select cast(null as bigint)")).distinct()
    rows = settled.unionByName(every.select("topic_id", F.lit(False).alias("is_placed"), F.lit(None).cast("long").alias("year")))
    count = lambda year, only, name: F.count_if((F.col("year") == year) & only).alias(name)
    placed, all_ = F.col("is_placed"), F.lit(True)
    return rows.groupBy("topic_id").agg(
        count(past, placed, "past_placed"), count(present, placed, "present_placed"),
        count(past, all_, "past_studies"), count(present, all_, "present_studies"),
    ).withColumn("growth", F.col("present_studies") - F.col("past_studies"))


def relink_orphans(points: DataFrame, metadata: DataFrame) -> DataFrame:
    """The metadata row whose abstract is most like an orphan point's: row_ord, row_id, metadata_title, similarity.

    Orphans are points whose title no metadata row has.  A match shares at
    least 80% of the five-word phrases; without one, all three are null.
    """
    orphans = points.select("row_ord", "abstract").join(orphan_points(points, metadata).select("row_ord"), "row_ord", "left_semi")
    orphans = materialize(orphans, new_output_dir(points.sparkSession, "orphans"))  # so that no other text is split into words
    asked = orphans.select(F.col("row_ord").alias("id"), F.col("abstract").alias("text"))
    known = metadata.select(F.col("row_id").alias("id"), F.col("abstract").alias("text"))
    found = best_matches(asked, known, SAME_STUDY_PERCENT).join(metadata.select("row_id", "title"), F.col("match_id") == F.col("row_id"))
    both = orphans.select("row_ord").join(found, F.col("row_ord") == F.col("id"), "left")
    return both.select("row_ord", "row_id", F.col("title").alias("metadata_title"), "similarity")
