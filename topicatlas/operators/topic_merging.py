"""A coarser set of topics, made by merging those whose wording differs least.

Merging two topics costs what their common word distribution explains worse than
their own did.  Spark counts the words and sums the costs.  The Spark driver keeps one
number for each pair of topics; how many topics there are is up to the topic
model and doesn't grow with the corpus.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.operators.wording import words_in
from topicatlas.sources.sinks import materialize

OUTLIER = -1
#: Likely next merges whose costs are summed in one pass over the counts.
AHEAD = 16

Group = frozenset  # the original topics that a merged one holds


def _entropy(n: int) -> float:
    return n * math.log(n) if n else 0.0


def merge_costs(counts: DataFrame, fresh: list[Group], others: list[Group]) -> dict[frozenset[Group], float]:
    """The cost, to three decimals, of merging each of `fresh` with any other group that shares no topic with it.

    `counts` has topic_id, word and occurrences.
    """
    spark = counts.sparkSession
    groups = list(dict.fromkeys([*fresh, *others]))  # the fresh ones have the lowest numbers
    members = [(topic, number) for number, group in enumerate(groups) for topic in group]
    members = spark.createDataFrame(members, "topic_id long, number int")
    merged = counts.join(F.broadcast(members), "topic_id").groupBy("number", "word").agg(F.sum("occurrences").alias("n"))
    merged = materialize(merged, tables.new_output_dir(spark, "merged-words"))
    sizes = {r.number: r.n for r in merged.groupBy("number").agg(F.sum("n").alias("n")).collect()}

    # Only words that both groups use make the merged one cheaper than two without common words.
    one = merged.where(F.col("number") < len(fresh)).select("word", F.col("number").alias("a"), F.col("n").alias("na"))
    other = merged.select("word", F.col("number").alias("b"), F.col("n").alias("nb"))
    na, nb = F.col("na"), F.col("nb")
    gain = (na + nb) * F.ln(na + nb) - na * F.ln(na) - nb * F.ln(nb)
    gains = one.join(other, "word").where("a < b").groupBy("a", "b").agg(F.sum(gain).alias("gain"))
    gains = {(r.a, r.b): r.gain for r in gains.collect()}

    costs = {}
    for a in range(len(fresh)):
        for b in range(a + 1, len(groups)):
            if not groups[a] & groups[b]:
                na, nb = sizes.get(a, 0), sizes.get(b, 0)
                apart = _entropy(na + nb) - _entropy(na) - _entropy(nb)
                costs[frozenset((groups[a], groups[b]))] = round(apart - gains.get((a, b), 0.0), 3) + 0.0
    return costs


def merge_topics(points: DataFrame, keep: int = 60) -> DataFrame:
    """The coarser topic of each topic, and that one's size: topic_id, merged_id, merged_points.

    While more than `keep` topics remain, the two that cost least to merge
    become one under the lower id; ties go to the lowest ids.  Points count with
    or without an abstract.  Outliers and points without a topic are left out.
    """
    spark = points.sparkSession
    known = points.where(F.col("topic_id") != OUTLIER)
    words = known.select("topic_id", F.explode(words_in(F.col("abstract"))).alias("word"))
    counts = words.groupBy("topic_id", "word").agg(F.count("*").alias("occurrences"))
    sizes = known.groupBy("topic_id").agg(F.count("*").alias("points")).collect()
    active = {Group([r.topic_id]) for r in sizes}
    if len(active) > keep:
        counts = materialize(counts, tables.new_output_dir(spark, "topic-words"))
        _merge_down(counts, active, keep)

    points_of = {r.topic_id: r.points for r in sizes}
    rows = [(topic, min(group), sum(points_of[t] for t in group)) for group in active for topic in group]
    return spark.createDataFrame(rows, "topic_id long, merged_id long, merged_points long")


def _merge_down(counts: DataFrame, active: set[Group], keep: int) -> None:
    """Merge groups in `active`, always the cheapest pair, until `keep` remain."""
    costs = merge_costs(counts, list(active), [])
    entry = lambda pair: (costs[pair], *sorted(min(group) for group in pair), pair)
    order = [entry(pair) for pair in costs]
    heapq.heapify(order)
    while len(active) > keep:
        best = heapq.heappop(order)
        pair = best[-1]
        if not pair <= active:
            continue
        merged, rest = Group().union(*pair), active - pair
        if any(frozenset((merged, group)) not in costs for group in rest):
            # Sum the costs of this merge and of those that will most likely follow.
            likely, taken, passed = [merged], set(pair), []
            while order and len(likely) < min(AHEAD, len(active) - keep):
                passed.append(heapq.heappop(order))
                if passed[-1][-1] <= active - taken:
                    taken |= passed[-1][-1]
                    likely.append(Group().union(*passed[-1][-1]))
            for item in passed:
                heapq.heappush(order, item)
            costs |= merge_costs(counts, likely, list(active))
        active -= pair
        for group in active:
            heapq.heappush(order, entry(frozenset((merged, group))))
        active.add(merged)
