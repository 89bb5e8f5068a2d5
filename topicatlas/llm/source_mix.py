"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in shuffled order, are cut into blocks of equal
length.  Slot i of the schedule takes the i-th point of a golden-ratio
sequence through the sources' cumulative weights, so every stretch of the
schedule holds the sources in nearly their shares.  A source's r-th slot reads
its r-th block, starting over after the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from topicatlas.llm.storage import write_and_reread
from topicatlas.llm.words import word_count

MAX_REPEATS = 3
BLOCK_WORDS = 4096
MIN_BLOCKS = 256  # of a source, unless it has fewer words: keeps small sources near their target
GROUP_ROWS = 50_000  # rows ranked together
CELLS = 4096

#: The golden ratio's fraction of 2^31, odd: multiples modulo 2^31 visit every point once.
_GOLDEN, _PERIOD = 1_327_217_885, 2**31


def cyclic_weights(source: Column) -> Column:
    """Weights 1, 2, 3, 1, ... for sources in code-point order, null last."""
    return F.pmod(F.row_number().over(W.orderBy(source.asc_nulls_last())) - 1, F.lit(3)) + 1.0


def _targets(sources: DataFrame) -> DataFrame:
    """Share all words by weight; what a source can't take at its limit is shared again.

    Sources by rising limit per weight: the first ones reach their limit, until
    the rest can take equal amounts per weight.
    """
    limit = MAX_REPEATS * F.col("source_size")
    order = W.orderBy(limit / F.col("weight"), "number")
    before, after = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    ranked = sources.withColumn("level", left / F.sum("weight").over(after)).withColumn("full", limit <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(W.partitionBy())
    return ranked.withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(level * F.col("weight"))).drop("level", "full")


def _running_total(rows: DataFrame, group: str, part: str, order: list[Column | str], amount: Column) -> DataFrame:
    """Adds `before`, the amount of the group's earlier rows; sums parts first, so that no task ranks a whole group."""
    parts = rows.groupBy(group, part).agg(F.sum(amount).alias("amount"))
    earlier = W.partitionBy(group).orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select(group, part, F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("start"))
    inside = F.sum(amount).over(W.partitionBy(group, part).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)) - amount
    return rows.withColumn("inside", inside).join(parts, [group, part]).withColumn("before", F.col("start") + F.col("inside")).drop("start", "inside")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Sources weigh 1, 2, 3, repeating in code-point order, and together take as
    many words as there are; none takes more than 3 times its own.  Returns one
    row per input row: the id, its source, size (words), source_size, target
    (of the source) and taken (words, repeats counted, at most 3 times size).

    A null source is a source of its own; null and wordless texts have size 0
    and are never taken.  Null and repeated ids are fine: rows are told apart
    by their content only for the order, which depends on a hash of the id.
    An empty table gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    slim = write_and_reread(slim.withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = sources.withColumn("number", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))).withColumn("weight", cyclic_weights(F.col("source")))
    blocks = F.least("source_size", F.greatest(F.lit(MIN_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS)))
    sources = _targets(sources).withColumn("blocks", blocks).withColumn("slots", F.expr("if(source_size > 0, target * blocks / source_size, 0D)"))
    sources = write_and_reread(sources, "sources")

    parts = F.ceil(F.col("rows") / GROUP_ROWS)
    placed = slim.join(sources, slim.source.eqNullSafe(sources.source)).drop(sources.source)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), parts))
    placed = _running_total(placed, "number", "part", [F.xxhash64("id"), "id", "size", "row"], F.col("size"))
    length = F.col("source_size") / F.col("blocks")
    first, last = F.floor(F.col("before") / length) - 1, F.floor((F.col("before") + F.col("size")) / length) + 1
    pieces = placed.where("size > 0").select(
        "row", "number", "before", "size", "source_size", "blocks",
        F.explode(F.sequence(F.greatest(first, F.lit(0)), F.least(last, F.col("blocks") - 1))).alias("block"),
    )
    edge = lambda block: F.when(block == F.col("blocks"), F.col("source_size")).otherwise(F.floor(block * length))
    overlap = F.least(F.col("before") + F.col("size"), edge(F.col("block") + 1)) - F.greatest("before", edge(F.col("block")))
    pieces = pieces.withColumn("words", overlap).where("words > 0")
    taken = pieces.join(_schedule(spark, sources), ["number", "block"]).groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    mixed = placed.select("row", "id", "source", "size", "source_size", "target").join(taken, "row", "left")
    return mixed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def _schedule(spark, sources: DataFrame) -> DataFrame:
    """How many slots read each block: columns number, block, times."""
    slots = sources.agg(F.round(F.sum("slots"))).first()[0] or 0
    up_to = F.sum("slots").over(W.orderBy("number"))
    total = F.sum("slots").over(W.partitionBy())
    ranges = sources.select("number", "blocks", "slots", (up_to / total).alias("high"), ((up_to - F.col("slots")) / total).alias("low")).where("slots > 0")
    ranges = ranges.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    point = F.pmod(F.pmod("slot", F.lit(_PERIOD)) * _GOLDEN, F.lit(_PERIOD)) / _PERIOD
    points = spark.range(int(slots)).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS)).withColumn("part", F.floor(F.col("slot") / GROUP_ROWS))
    chosen = points.join(ranges, "cell").where("low <= point and point < high").select("number", "blocks", "slot", "part")
    ranked = _running_total(chosen, "number", "part", ["slot"], F.lit(1))
    read = ranked.where(F.col("before") < MAX_REPEATS * F.col("blocks"))
    return read.groupBy("number", F.pmod("before", "blocks").alias("block")).agg(F.count("*").alias("times"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of a mix: each as often as its taken words fill it, rounded to whole copies.

    Keeps the columns of `docs`.  Of rows with one id, each is repeated as the
    most taken of them; rows without words are left out.  A row with a null id
    can't be found in the mix, so it stays once.
    """
    copies = mixed.where(f"{id_col} is not null and size > 0").groupBy(id_col).agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    wanted = copies.where("copies > 0").select(F.col(id_col).alias("_mix_id"), F.expr("sequence(1, copies)").alias("_mix_copies"))
    joined = docs.join(wanted, docs[id_col] == wanted["_mix_id"])
    repeated = joined.withColumn("_mix_copy", F.explode("_mix_copies")).select(*(docs[c] for c in docs.columns))
    return repeated.union(docs.where(F.col(id_col).isNull()))
