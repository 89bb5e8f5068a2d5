"""From which zoom level on each map point is drawn, so that markers never overlap.

Points are drawn in their order, coarse levels first, and each keeps a level's
spacing from all drawn before.  Deciding one point after another would need one
task, but a point only waits for earlier ones nearer than the spacing.  So every
round draws, all over the map and at all levels at once, each point that comes
first there.  The diagonal of a cell is the spacing, so only its first point can be
next, however many it holds, and the others are compared with few.  Rounds follow
the longest chain of neighbours in order; where order and place are unrelated, that
grows with the logarithm of the number of points.  Joins are told to merge: a round's
tables may be small enough to broadcast, but all rounds together would send the
driver much of the map.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.operators.spatial_tree import finite
from topicatlas.sources.sinks import materialize

#: Distance between markers at each zoom level, in ten-thousandths, the precision of map coordinates.
SPACINGS = (50000, 25000, 12500, 6250, 3125)
#: Cells further away than this have no number of their own; they only cost more rounds.
FAR = 1e15


def _by_level(values: list[float], level: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col(level) + 1)


def _cell(at: str) -> Column:
    """The cell number on one axis at level `z`, for cells with a diagonal just below the spacing."""
    return F.floor(F.greatest(F.lit(-FAR), F.least(F.lit(FAR), F.col(at) / _by_level([s / 1.4143 for s in SPACINGS], "z"))))


def _in_cells(points: DataFrame, first_level: str) -> DataFrame:
    """Each point with its cell (z, cx, cy) at every level from `first_level` on."""
    levels = F.explode(F.sequence(F.col(first_level), F.lit(len(SPACINGS) - 1))).alias("z")
    return points.select("*", levels).withColumn("cx", _cell("ux")).withColumn("cy", _cell("uy"))


def _around(cells: DataFrame) -> DataFrame:
    """Each row in its own cell and in all that reach within the spacing."""
    steps = F.array(*(F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy")) for a in range(-2, 3) for b in range(-2, 3)))
    spread = cells.select("*", F.inline(steps))
    return spread.withColumn("cx", F.col("cx") + F.col("dx")).withColumn("cy", F.col("cy") + F.col("dy")).drop("dx", "dy")


def _too_near(points: DataFrame, drawn: DataFrame) -> DataFrame:
    """Pairs of a row of `points`, in cells, and one of `drawn` (ax, ay and a cell) nearer than the spacing of level z."""
    dx, dy, spacing = F.col("ux") - F.col("ax"), F.col("uy") - F.col("ay"), _by_level([float(s) for s in SPACINGS], "z")
    return points.join(_around(drawn).hint("merge"), ["z", "cx", "cy"]).where(dx * dx + dy * dy < spacing * spacing)


def _free_level(taken: str) -> Column:
    """The first level whose bit in `taken` is not set; the number of levels if all are."""
    bits = [F.when(F.col(taken).bitwiseAND(1 << z) == 0, z) for z in range(len(SPACINGS))]
    return F.coalesce(*bits, F.lit(len(SPACINGS)))


def first_levels(points: DataFrame) -> DataFrame:
    """The level from which each point is drawn: all columns of `points`, and first_level.

    `points` has a distinct long `point_ord`, the drawing order, and x and y
    rounded to four decimals.  A point that no level draws gets the number of
    levels.  Points without finite coordinates are left out.
    """
    spark = points.sparkSession
    stored = lambda df, name: materialize(df, tables.new_output_dir(spark, name))
    known = points.where(finite(F.col("x")) & finite(F.col("y")))
    units = [F.round(F.col(c) * 10000).alias(u) for c, u in (("x", "ux"), ("y", "uy"))]
    # Of the points at one place only the first can be drawn.
    places = known.select("point_ord", *units).groupBy("ux", "uy").agg(F.min("point_ord").alias("ord"))
    waiting, drawn = stored(places.select("ord", "ux", "uy", F.lit(0).alias("taken"), F.lit(0).alias("level")), "levels-waiting"), []
    while not waiting.isEmpty():
        cells = _in_cells(waiting, "level")
        heads = cells.groupBy("z", "cx", "cy").agg(F.min(F.struct("level", "ord", "ux", "uy")).alias("head")).where("head.level = z")
        heads = heads.select("z", "cx", "cy", F.col("head.ord").alias("a"), F.col("head.ux").alias("ax"), F.col("head.uy").alias("ay"))
        late = _too_near(cells, heads).where("struct(level, ord) < struct(z, a)").select("a").distinct()
        new = stored(heads.join(late.hint("merge"), "a", "left_anti").select(F.col("a").alias("ord"), "ax", "ay", F.col("z").alias("level")), "levels-drawn")
        drawn.append(new.select("ord", "level"))

        left = waiting.join(new.select("ord").hint("merge"), "ord", "left_anti")
        placed = _in_cells(new.select(F.col("ax").alias("ux"), F.col("ay").alias("uy"), "ax", "ay", "level"), "level").select("z", "cx", "cy", "ax", "ay")
        hits = _too_near(_in_cells(left, "level"), placed)
        hits = hits.groupBy("ord").agg(F.bit_or(_by_level([1 << z for z in range(len(SPACINGS))], "z")).alias("hit"))
        left = left.join(hits.hint("merge"), "ord", "left").withColumn("taken", F.col("taken").bitwiseOR(F.coalesce("hit", F.lit(0))))
        left = left.select("ord", "ux", "uy", "taken", _free_level("taken").alias("level"))
        waiting = stored(left.where(F.col("level") < len(SPACINGS)), "levels-waiting")
    if not drawn:
        return known.withColumn("first_level", F.lit(len(SPACINGS)).cast("long"))
    levels = reduce(DataFrame.union, drawn)
    both = known.join(levels.hint("merge"), F.col("point_ord") == F.col("ord"), "left")
    return both.select(*(known[c] for c in known.columns), F.coalesce("level", F.lit(len(SPACINGS))).cast("long").alias("first_level"))
