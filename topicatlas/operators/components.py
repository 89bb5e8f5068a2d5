"""Groups of rows that links connect, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.sources.sinks import materialize


def _hang(links: DataFrame, onto: DataFrame) -> DataFrame:
    """Each link's far end hung on the least id that its near end knows."""
    moved = links.join(onto, "near").select(F.col("far").alias("near"), F.col("least").alias("far"))
    return moved.where("near != far")


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every linked id: columns id and group_id, the least id of the group.

    `links` has two long columns, in any order and with repeats; nulls and
    self-links are ignored.  In each round every id's larger neighbours move to
    its least neighbour, then its smaller ones do, until each group is a star
    around its least id.  The number of rounds grows with the logarithm of the
    longest chain.  A neighbourhood's minimum is a partial aggregate that is
    joined back, so an id with very many links never lands in one task whole.
    """
    spark = links.sparkSession
    stored = lambda df: materialize(df.distinct(), tables.new_output_dir(spark, "links"))
    a, b = links.columns[:2]
    now, before = stored(links.select(F.greatest(a, b).alias("near"), F.least(a, b).alias("far")).where("near > far")), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("near", "far").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select("far", "near"))
        least = both.groupBy("near").agg(F.min("far").alias("least")).select("near", F.least("near", "least").alias("least"))
        spread = _hang(both.where("far > near"), least).distinct()
        least = spread.groupBy("near").agg(F.min("far").alias("least"))
        now = stored(_hang(spread, least).union(least.select("near", "least")))
    return now.select(F.col("near").alias("id"), F.col("far").alias("group_id")).union(now.select("far", "far").distinct())
