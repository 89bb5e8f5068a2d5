"""Exact similarity joins of texts, as sets of word shingles.

Two sets can only reach a similarity of t if they share one of the rarest
shingles of both: of n shingles the n - ceil(t n) + 1 rarest are enough.  So
only these meet in a join; shingles that a single text holds need no join at
all, and phrases that very many texts open with come last.  Sizes rule out more
pairs, and every pair left is compared in full.  No link is lost, whatever the
texts are.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.operators.components import connected_groups
from topicatlas.operators.near_duplicates import SHINGLE_WORDS, hashed_shingles, words
from topicatlas.sources.sinks import materialize


def _stored(df: DataFrame, name: str) -> DataFrame:
    return materialize(df, tables.new_output_dir(df.sparkSession, name))


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, shingles and size (their number) of every text of at least five words."""
    # Words in a column of their own are split once a text, not once for every use.
    split = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("_words")).where(F.size("_words") >= SHINGLE_WORDS)
    return split.select("id", hashed_shingles(F.col("_words")).alias("shingles")).withColumn("size", F.size("shingles"))


def similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether two sets reach `percent` of similarity, in whole numbers."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _each_shingle(sets: DataFrame) -> DataFrame:
    return sets.select("id", "size", F.explode("shingles").alias("shingle"))


def _rarest(shared: DataFrame, percent: int) -> DataFrame:
    """Of each text's shared shingles, given with their number of holders, those among its rarest."""
    known = shared.groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    needed = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    own = F.col("size") - F.size("shared")  # not shared: the rarest of all
    first = F.slice("shared", F.lit(1), F.greatest(needed - own, F.lit(0)).cast("int"))
    return known.select("id", "size", F.explode(first.getField("shingle")).alias("shingle"))


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which similar sets find each other: columns shingle, id, size."""
    each = _each_shingle(sets)
    shared = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    return _rarest(each.join(shared, "shingle"), percent)


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_y"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(similar(F.size(F.array_intersect("_x", "_y")), F.size("_x"), F.size("_y"), percent)).select("a", "b")


def _sizes_allow(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def similar_groups(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Groups of texts connected by similarities of at least `percent`, over any number of steps.

    Returns id and group_id (the least id of the group) for every text that is
    linked with another; ids must be distinct.  Texts that are null or have
    fewer than five words are linked with nothing.

    Equal sets are one to begin with.  Of the texts that share a rare shingle,
    each is compared with the first; once the links found so far are connected,
    only pairs across groups are left.  So a study submitted many thousand
    times costs one comparison a version.
    """
    sets = _stored(shingle_sets(docs, id_col, text_col), "sets")
    mark = F.struct(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"), "size")
    classes = sets.groupBy(mark.alias("mark")).agg(F.min("id").alias("first"))
    copies = sets.select("id", mark.alias("mark")).join(classes, "mark").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    copies = _stored(copies, "copies")
    sets = sets.join(copies, sets["id"] == copies["a"], "left_anti")

    met = _stored(rare_shingles(sets, percent), "rare-shingles")
    firsts = met.groupBy("shingle").agg(F.min(F.struct("id", "size")).alias("first"))
    pairs = met.join(firsts, "shingle").where(F.col("id") != F.col("first.id")).where(_sizes_allow("size", "first.size", percent))
    near = _stored(_compare(pairs.select(F.col("id").alias("a"), F.col("first.id").alias("b")).distinct(), sets, percent), "links")

    groups = connected_groups(near)
    placed = met.join(groups, "id", "left").select("shingle", "id", "size", F.coalesce("group_id", "id").alias("own"))
    counts = placed.groupBy("shingle", "own").agg(F.count("*").alias("n"))
    largest = counts.groupBy("shingle").agg(F.max_by("own", "n").alias("main"), F.count("*").alias("groups")).where("groups > 1")
    split = placed.join(largest, "shingle")
    rest = split.where("own != main").select("shingle", F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("own").alias("own_a"))
    across = rest.join(split, "shingle").where("own != own_a").where(_sizes_allow("size", "size_a", percent))
    across = across.select(F.greatest("a", "id").alias("a"), F.least("a", "id").alias("b")).distinct()
    return connected_groups(near.union(_compare(across, sets, percent)).union(copies))


def best_matches(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """For each text of `left` the most similar one of `right`: columns id, match_id, similarity.

    Both have distinct id and text.  Only similarities of at least `percent`
    count; of several equal ones the least id wins.  Texts without a match give
    no row.  Equal texts on either side are compared once.

    Only shingles that both sides hold are counted and sorted, so texts of `right`
    that are unlike all of `left` cost one look at each of their shingles.
    """
    mark = F.struct(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"), "size").alias("mark")
    own = _stored(shingle_sets(left, "id", "text").select("*", mark), "sets")
    asked = own.groupBy("mark").agg(F.min("id").alias("id"), F.any_value("shingles").alias("shingles"), F.any_value("size").alias("size"))
    asked = _stored(asked, "asked")
    others = _stored(shingle_sets(right, "id", "text").select("*", mark), "sets")
    firsts = others.groupBy("mark").agg(F.min("id").alias("first"))
    copies = _stored(others.select("id", "mark").join(firsts, "mark").where("id != first").select("id"), "copies")
    others = others.join(copies, "id", "left_anti")

    wanted = _stored(_each_shingle(asked).select("shingle").distinct(), "asked-shingles")
    held = _stored(_each_shingle(others).join(wanted, "shingle"), "shared-shingles")
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders"))
    a = _rarest(_each_shingle(asked).join(holders, "shingle"), percent).select("shingle", F.col("id").alias("a"), F.col("size").alias("size_a"))
    b = _rarest(held.join(holders, "shingle"), percent).select("shingle", F.col("id").alias("b"), "size")
    pairs = _stored(a.join(b, "shingle").where(_sizes_allow("size_a", "size", percent)).select("a", "b").distinct(), "pairs")
    found = pairs.join(asked.select(F.col("id").alias("a"), F.col("shingles").alias("_x")), "a")
    found = found.join(others.select(F.col("id").alias("b"), F.col("shingles").alias("_y")), "b")
    found = found.withColumn("_n", F.size(F.array_intersect("_x", "_y"))).where(similar(F.col("_n"), F.size("_x"), F.size("_y"), percent))
    similarity = F.col("_n") / (F.size("_x") + F.size("_y") - F.col("_n"))
    best = found.groupBy("a").agg(F.min(F.struct((-similarity).alias("far"), F.col("b").alias("id"))).alias("best"))
    best = best.select(F.col("a").alias("first"), F.col("best.id").alias("match_id"), (-F.col("best.far")).alias("similarity"))
    firsts = asked.select("mark", F.col("id").alias("first"))
    return own.select("id", "mark").join(firsts, "mark").join(best, "first").select("id", "match_id", "similarity")
