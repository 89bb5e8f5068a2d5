"""What the wording of abstracts says about topics and years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.functions.scalars import as_whole_number
from topicatlas.operators.near_duplicates import shingles
from topicatlas.sources.sinks import materialize

#: A word: a run of at least two letters and digits.
WORD = r"[\p{L}\p{Nd}]{2,}"
#: Products of two counts, which a long may not hold.
PRODUCT = "decimal(38,0)"


def words_in(text: Column) -> Column:
    """The lower-cased words of a text in order, without signs and single letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _product(a: Column, b: Column) -> Column:
    return (a.cast("decimal(19,0)") * b.cast("decimal(19,0)")).cast(PRODUCT)


def topic_keywords(points: DataFrame, top: int = 10) -> DataFrame:
    """The `top` words most typical of each topic: topic_id, rank, word, occurrences, score.

    The score is the log-likelihood ratio of a word's use inside the topic
    against its use elsewhere; words no more frequent inside don't count.  Ties
    go by word.  Rows without a topic or an abstract are left out.
    """
    each = points.where("topic_id is not null").select("topic_id", F.explode(words_in(F.col("abstract"))).alias("word"))
    counts = each.groupBy("topic_id", "word").agg(F.count("*").alias("occurrences"))
    counts = materialize(counts, tables.new_output_dir(points.sparkSession, "topic-words"))
    topics = counts.groupBy("topic_id").agg(F.sum("occurrences").alias("n")).withColumn("total", F.sum("n").over(W.partitionBy()))
    used = counts.withColumn("everywhere", F.sum("occurrences").over(W.partitionBy("word"))).join(topics, "topic_id")

    a, n, total, both = (F.col(c) for c in ("occurrences", "n", "total", "everywhere"))
    b = both - a
    inside, outside = n * (both / total), (total - n) * (both / total)
    score = 2 * (a * F.ln(a / inside) + F.when(b > 0, b * F.ln(b / outside)).otherwise(0.0))
    typical = used.where(_product(a, total) > _product(n, both)).withColumn("score", score)
    rank = F.row_number().over(W.partitionBy("topic_id").orderBy(F.desc("score"), "word"))
    return typical.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("topic_id", "rank", "word", "occurrences", "score")


def emerging_phrases(documents: DataFrame, past: int = 2019, present: int = 2023, top: int = 100) -> DataFrame:
    """The two-word phrases whose share of a year's abstracts rose most: rank, phrase, shares and rise.

    `documents` has years and abstract, one row per document.  A document
    counts once for each phrase that it holds.  Rises are compared as whole
    numbers over a common denominator, so equal ones tie exactly, by phrase.
    """
    year = as_whole_number("years")
    known = documents.select(year.alias("year"), "abstract").where(F.col("year").isin(past, present) & F.col("abstract").isNotNull())
    phrases = known.select("year", F.explode(shingles(words_in(F.col("abstract")), 2)).alias("phrase"))
    in_year = lambda y, name: F.count_if(F.col("year") == y).alias(name)
    totals = known.agg(F.greatest(in_year(past, "a"), F.lit(1)).alias("all_past"), F.greatest(in_year(present, "b"), F.lit(1)).alias("all_present"))
    counts = phrases.groupBy("phrase").agg(in_year(past, "past"), in_year(present, "present")).crossJoin(F.broadcast(totals))
    units = _product(F.col("present"), F.col("all_past")) - _product(F.col("past"), F.col("all_present"))
    most = counts.withColumn("units", units).where("units > 0").orderBy(F.desc("units"), "phrase").limit(top)
    past_share, present_share = F.col("past") / F.col("all_past"), F.col("present") / F.col("all_present")
    return most.select(
        F.row_number().over(W.orderBy(F.desc("units"), "phrase")).cast("long").alias("rank"), "phrase",
        past_share.alias("past_share"), present_share.alias("present_share"), (present_share - past_share).alias("rise"),
    )


def linked_terms(documents: DataFrame, top: int = 1000) -> DataFrame:
    """The `top` pairs of words that abstracts use together most beyond chance.

    Returns rank, word_a, word_b (in code-point order), together (abstracts with
    both) and score, the log-likelihood ratio of that number against
    independent use.  Only pairs met more often than by chance count.  Scores
    compare to six decimals; ties go by the words.

    An abstract adds each of its pairs once, and pairs are summed in each task
    before they are shuffled, so common words don't gather anywhere.
    """
    words = F.array_sort(F.array_distinct(words_in(F.col("abstract")))).alias("words")
    held = materialize(documents.where("abstract is not null").select(words), tables.new_output_dir(documents.sparkSession, "words"))
    single = held.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    first = held.select("words", F.posexplode("words").alias("at", "word_a"))
    pairs = first.select("word_a", F.explode(F.expr("slice(words, at + 2, size(words))")).alias("word_b"))
    pairs = pairs.groupBy("word_a", "word_b").agg(F.count("*").alias("together"))
    counted = pairs.join(single.select(F.col("word").alias("word_a"), F.col("n").alias("a")), "word_a")
    counted = counted.join(single.select(F.col("word").alias("word_b"), F.col("n").alias("b")), "word_b")
    counted = counted.crossJoin(F.broadcast(held.agg(F.count("*").alias("all"))))

    both, a, b, n = (F.col(c) for c in ("together", "a", "b", "all"))
    groups = [(both, a, b), (a - both, a, n - b), (b - both, n - a, b), (n - a - b + both, n - a, n - b)]
    surprise = lambda seen, x, y: F.when(seen > 0, seen * F.ln(seen / (x * (y / n)))).otherwise(0.0)
    score = 2 * sum((surprise(*group) for group in groups), F.lit(0.0))
    beyond = counted.where(_product(both, n) > _product(a, b)).withColumn("score", score)
    order = [F.round("score", 6).desc(), F.col("word_a"), F.col("word_b")]
    best = beyond.orderBy(*order).limit(top)
    return best.select(F.row_number().over(W.orderBy(*order)).cast("long").alias("rank"), "word_a", "word_b", "together", "score")
