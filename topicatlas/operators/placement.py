"""Placing on the map what has no topic yet: new texts by their wording, outliers by their neighbours.

For texts, a naive Bayes model: how often each topic's placed texts use each word says
which topic a new text most likely belongs to.  The model is a table of word
weights, made by aggregates and applied by a join, so it may hold any number of
words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.functions.scalars import collapse_whitespace
from topicatlas.operators.spatial_tree import build_tree, finite, nearest_candidates
from topicatlas.operators.wording import words_in

OUTLIER = -1

#: Added to each count, so that a word new to a topic doesn't rule it out.
SMOOTHING = 0.1


def _word_counts(texts: DataFrame, *keys: str) -> DataFrame:
    each = texts.select(*keys, F.explode(words_in(F.col("abstract"))).alias("word"))
    return each.groupBy(*keys, "word").agg(F.count("*").alias("times"))


def best_topics(placed: DataFrame, new: DataFrame) -> DataFrame:
    """The most likely topic of each new text: columns sub_id, topic_id.

    `placed` has topic_id and abstract, `new` has distinct sub_id and abstract.
    A text whose words no placed text holds gets the largest topic; one that is
    null or blank, or any if nothing is placed, gets no row.
    """
    topics = placed.where("abstract is not null").groupBy("topic_id").agg(F.count("*").alias("texts"))
    counts = _word_counts(placed, "topic_id")
    vocabulary = F.approx_count_distinct("word").alias("words")
    sizes = counts.groupBy("topic_id").agg(F.sum("times").alias("n"))
    room = counts.agg(vocabulary)
    topics = topics.join(sizes, "topic_id", "left").crossJoin(F.broadcast(room))
    unseen = F.log(F.lit(SMOOTHING)) - F.log(F.coalesce("n", F.lit(0)) + SMOOTHING * (F.col("words") + 1))
    topics = topics.select("topic_id", F.log("texts").alias("prior"), unseen.alias("unseen"))

    # A seen word adds to what all of a text's words would give if none were seen.
    weights = counts.select("topic_id", "word", F.log1p(F.col("times") / SMOOTHING).alias("weight"))
    weights = weights.groupBy("word").agg(F.collect_list(F.struct("topic_id", "weight")).alias("weights"))
    asked = new.where(collapse_whitespace("abstract") != "")
    own = _word_counts(asked, "sub_id").join(weights, "word").select("sub_id", "times", F.inline("weights"))
    sums = own.groupBy("sub_id", "topic_id").agg(F.sum(F.col("times") * F.col("weight")).alias("seen"))
    length = asked.select("sub_id", F.size(words_in(F.col("abstract"))).alias("length"))
    scored = sums.join(length, "sub_id").join(topics, "topic_id")
    score = F.col("seen") + F.col("prior") + F.col("length") * F.col("unseen")
    best = scored.groupBy("sub_id").agg(F.max_by("topic_id", F.struct(score, -F.col("topic_id"))).alias("best"))
    largest = topics.agg(F.max_by("topic_id", F.struct("prior", -F.col("topic_id"))).alias("largest"))
    found = asked.select("sub_id").join(best, "sub_id", "left").crossJoin(F.broadcast(largest))
    return found.select("sub_id", F.coalesce("best", "largest").alias("topic_id"))


def place_texts(submissions: DataFrame) -> DataFrame:
    """Topic and point of every submission that has none yet: sub_id, topic_id, x, y.

    The point is the middle of the topic's placed submissions.  A null or blank
    abstract gets nulls.
    """
    placed = submissions.where("topic_id is not null")
    new = submissions.where("topic_id is null").select("sub_id", "abstract")
    middle = lambda c: F.greatest(F.min(c), F.least(F.max(c), F.avg(c))).alias(c)
    known = placed.select("topic_id", *(F.when(finite(F.col(c)), F.col(c)).alias(c) for c in ("x", "y")))
    points = known.groupBy("topic_id").agg(middle("x"), middle("y"))
    found = best_topics(placed, new).join(points, "topic_id", "left")
    return new.select("sub_id").join(found, "sub_id", "left").select("sub_id", "topic_id", "x", "y")


def outlier_topics(points: DataFrame) -> DataFrame:
    """The topic of each outlier's nearest point that has one: row_ord, topic_id, neighbor_ord, distance.

    Outliers are rows of topic -1.  However far the nearest point lies, it
    counts; of several equally near, the one with the least row_ord.  Outliers
    without finite coordinates get nulls, as do all if no other point has a topic.
    """
    here = finite(F.col("x")) & finite(F.col("y"))
    others = points.where(here & (F.col("topic_id") != OUTLIER)).groupBy("x", "y")
    others = others.agg(F.min("row_ord").alias("neighbor_ord"), F.min_by("topic_id", "row_ord").alias("topic_id"))
    outliers = points.where(F.col("topic_id") == OUTLIER)
    asked = outliers.where(here).select(F.col("row_ord").alias("query"), F.col("x").alias("qx"), F.col("y").alias("qy"))
    found = nearest_candidates(asked, build_tree(others)).groupBy("query")
    nearest = found.agg(F.min(F.struct("distance", "neighbor_ord", "topic_id")).alias("nearest"))
    both = outliers.select("row_ord").join(nearest, F.col("row_ord") == F.col("query"), "left")
    return both.select("row_ord", "nearest.topic_id", "nearest.neighbor_ord", "nearest.distance")
