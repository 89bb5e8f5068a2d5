"""Data-quality and per-topic reports over the raw tables and the maps.

The reports aggregate.  Wherever a report counts pairs of rows (points with
metadata), each side is first reduced to one row per title, and the pair
count is the product of the two per-title counts.  The join then meets one
row per title on each side, so neither a fan-out nor a hot title (null,
boilerplate) ever reaches a single task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicatlas.functions.scalars import (
    WHITESPACE_RUN,
    code_points,
    fill_int,
    nan_to_null,
    null_safe_key,
    title_normal_form,
)
from topicatlas.operators.dedup import keep_first
from topicatlas.operators.joins import topic_growth


def _title_key(df: DataFrame, name: str = "_tk", title: str = "title") -> DataFrame:
    return df.withColumn(name, null_safe_key(title))


def period_counts_by_pairs(
    points: DataFrame, metadata: DataFrame, past: int = 2019, present: int = 2023
) -> DataFrame:
    """Per point topic: (point, metadata) pairs of the same title in the past and present year.

    Equals counting the rows of the left join of points to metadata, without
    building it: metadata is reduced to per-title year counts and points to
    per-(title, topic) counts, and the products are summed per topic.  A
    point without metadata contributes zero; every topic of the points
    appears, null as a group.
    """
    years = nan_to_null("years")
    m = metadata.groupBy(null_safe_key("title").alias("_tk")).agg(
        F.count_if(years == F.lit(float(past))).alias("_m_past"),
        F.count_if(years == F.lit(float(present))).alias("_m_present"),
    )
    p = points.groupBy(null_safe_key("title").alias("_tk"), F.col("topic_id")).agg(F.count(F.lit(1)).alias("_n"))
    j = p.join(m, "_tk", "left")
    return (
        j.groupBy("topic_id")
        .agg(
            F.sum(F.col("_n") * F.coalesce("_m_past", F.lit(0))).cast("long").alias("past_count"),
            F.sum(F.col("_n") * F.coalesce("_m_present", F.lit(0))).cast("long").alias("present_count"),
        )
        .withColumn("growth", F.col("present_count") - F.col("past_count"))
    )


def growth_reconciliation(derived: DataFrame, counts: DataFrame) -> DataFrame:
    """Stored per-topic counts beside derived ones, with whether they agree.

    `derived` has topic_id, past_count, present_count (non-null ids only).
    One row per topic in either table; derived counts default to 0.
    """
    d = derived.where(F.col("topic_id").isNotNull()).select(
        F.col("topic_id").alias("_d_topic"),
        F.col("past_count").alias("derived_past"),
        F.col("present_count").alias("derived_present"),
    )
    c = counts.select(
        F.col("topic_id").alias("_c_topic"),
        F.col("past_count").alias("stored_past"),
        F.col("present_count").alias("stored_present"),
    )
    j = c.join(d, c["_c_topic"] == d["_d_topic"], "full")
    dp = F.coalesce("derived_past", F.lit(0).cast("long"))
    dn = F.coalesce("derived_present", F.lit(0).cast("long"))
    agrees = F.coalesce(
        (F.col("stored_past") == dp) & (F.col("stored_present") == dn), F.lit(False)
    )
    return j.select(
        F.coalesce("_c_topic", "_d_topic").alias("topic_id"),
        "stored_past",
        "stored_present",
        dp.alias("derived_past"),
        dn.alias("derived_present"),
        agrees.alias("agrees"),
    )


def topic_year_counts(growth_table: DataFrame) -> DataFrame:
    """Documents per (first-point topic, year) of the growth map; nulls are groups."""
    return growth_table.groupBy("topic_id", "year").agg(F.count(F.lit(1)).alias("documents"))


def topic_centroids(points: DataFrame) -> DataFrame:
    """Per topic: points with both coordinates, their mean, and RMS distance from it."""
    x, y = nan_to_null("x"), nan_to_null("y")
    p = points.select("topic_id", x.alias("x"), y.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return p.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("x").alias("cx"),
        F.avg("y").alias("cy"),
        F.sqrt(F.var_pop("x") + F.var_pop("y")).alias("spread"),
    )


def topic_display_names(names: DataFrame) -> DataFrame:
    """Per topic id, its most frequent non-null generated name (ties: least text)."""
    counted = (
        names.where(F.col("topic_name").isNotNull() & F.col("topic_id").isNotNull())
        .groupBy("topic_id", "topic_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_neg", -F.col("_n"))
    )
    return keep_first(counted, "topic_id", ["_neg", "topic_name"]).select("topic_id", F.col("topic_name").alias("name"))


def topic_growth_ranking(counts: DataFrame, names: DataFrame, top: int = 10) -> DataFrame:
    """The `top` fastest-growing and fastest-shrinking topics with their names.

    Ties go to the smaller topic id.  The ranking windows run over the
    per-topic table, one row per topic.
    """
    g = topic_growth(counts).select("topic_id", "growth")
    g = g.join(topic_display_names(names), "topic_id", "left")
    up = g.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("growth").desc(), F.col("topic_id").asc()))
    ).withColumn("direction", F.lit("up"))
    down = g.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("growth").asc(), F.col("topic_id").asc()))
    ).withColumn("direction", F.lit("down"))
    cols = ["direction", F.col("rank").cast("long").alias("rank"), "topic_id", "growth", "name"]
    return up.where(F.col("rank") <= top).select(*cols).unionByName(down.where(F.col("rank") <= top).select(*cols))


def trim_whitespace(c):
    return F.regexp_replace(c, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def session_type_topic_mix(growth_table: DataFrame) -> DataFrame:
    """Documents per (topic, normalized session type) and each one's share of the topic."""
    st = F.lower(trim_whitespace(F.col("session_type")))
    per = growth_table.groupBy("topic_id", st.alias("session_type")).agg(F.count(F.lit(1)).alias("documents"))
    total = F.sum("documents").over(Window.partitionBy("topic_id"))
    return per.withColumn("share", F.col("documents") / total)


def topic_growth_by_session(growth_table: DataFrame, past: int = 2019, present: int = 2023) -> DataFrame:
    """Per (topic, normalized session type): documents in the past and present
    years and their difference, to see which presentation formats drive growth.

    One partial aggregate over the growth map; topics and session types with
    no document in either year still get a row with zero counts.
    """
    st = F.lower(trim_whitespace(F.col("session_type")))
    per = growth_table.groupBy("topic_id", st.alias("session_type")).agg(
        F.count_if(F.col("year") == F.lit(past)).alias("past_count"),
        F.count_if(F.col("year") == F.lit(present)).alias("present_count"),
    )
    return per.withColumn("growth", F.col("present_count") - F.col("past_count"))


def label_topic_purity(growth_table: DataFrame) -> DataFrame:
    """Per cluster label: documents, distinct first-point topics (null one of
    them), the topic holding most of its documents (ties to the smaller id,
    null last) and that topic's share, to see how labels and topics agree.

    One partial aggregate to (label, topic) counts, then a window over each
    label's topics, which are few.
    """
    per = growth_table.groupBy("cluster_label", "topic_id").agg(F.count(F.lit(1)).alias("_n"))
    label = Window.partitionBy("cluster_label")
    ranked = per.withColumns(
        {
            "documents": F.sum("_n").over(label),
            "topics": F.count(F.lit(1)).over(label),
            "_rank": F.row_number().over(label.orderBy(F.col("_n").desc(), F.col("topic_id").asc_nulls_last())),
        }
    )
    return ranked.where(F.col("_rank") == 1).select(
        "cluster_label",
        "documents",
        "topics",
        F.col("topic_id").alias("top_topic_id"),
        (F.col("_n") / F.col("documents")).alias("top_share"),
    )


def view_tiles(tiles: DataFrame, views: DataFrame, world: float = 256.0) -> DataFrame:
    """Per saved view and zoom level, the occupied tiles of `tiles` (from
    `tile_pyramid`) that its viewport overlaps, for prefetching: every tile
    for a view without a viewport, none for one with only some bounds.

    A tile's index range is found as points are placed, clamped to the
    grid, so every tile holding a point inside the viewport is listed.  The
    pyramid has at most sum(4^z) rows whatever the data, so it is broadcast
    and each view is tested against it where the view lies.
    """
    half = world / 2.0
    t = F.broadcast(tiles.select("z", "tx", "ty", "documents"))
    size = F.lit(world) / F.pow(F.lit(2.0), F.col("z"))
    last = F.pow(F.lit(2.0), F.col("z")) - F.lit(1.0)

    def index(c: str) -> Column:
        return F.floor(F.least(F.greatest((F.col(c) + F.lit(half)) / size, F.lit(0.0)), last))

    bounds = [F.col(c) for c in ("x_min", "x_max", "y_min", "y_max")]
    no_box = bounds[0].isNull() & bounds[1].isNull() & bounds[2].isNull() & bounds[3].isNull()
    has_box = bounds[0].isNotNull() & bounds[1].isNotNull() & bounds[2].isNotNull() & bounds[3].isNotNull()
    overlaps = F.col("tx").between(index("x_min"), index("x_max")) & F.col("ty").between(
        index("y_min"), index("y_max")
    )
    v = views.select("req_id", "x_min", "x_max", "y_min", "y_max")
    return v.join(t, no_box | (has_box & overlaps), "inner").select("req_id", "z", "tx", "ty", "documents")


def label_coverage(points: DataFrame, metadata: DataFrame, labels: DataFrame) -> DataFrame:
    """Per first-point topic: titles, titles with metadata, titles with a usable first label."""
    first = keep_first(points.select("row_ord", "title", "topic_id"), "title", "row_ord", key_col="_tk")
    meta_titles = metadata.groupBy(null_safe_key("title").alias("_mk")).agg(F.lit(True).alias("_has_meta"))
    first_label = keep_first(labels.select("row_ord", "title", "cluster_label"), "title", "row_ord", key_col="_lk")
    j = (
        first.join(meta_titles, first["_tk"] == meta_titles["_mk"], "left")
        .join(first_label.select("_lk", "cluster_label"), first["_tk"] == F.col("_lk"), "left")
    )
    return j.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("_has_meta").isNotNull()).alias("with_metadata"),
        F.count_if(F.col("_lk").isNotNull() & F.col("cluster_label").isNotNull()).alias("with_label"),
    )


def grid_density(growth: DataFrame, cell: float = 5.0) -> DataFrame:
    """Documents, mean and greatest growth per occupied square cell."""
    g = growth.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return g.groupBy(
        F.floor(F.col("x") / F.lit(cell)).cast("long").alias("cx"),
        F.floor(F.col("y") / F.lit(cell)).cast("long").alias("cy"),
    ).agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg("growth").alias("mean_growth"),
        F.max("growth").alias("max_growth"),
    )


def tile_pyramid(growth: DataFrame, levels: int = 5, world: float = 256.0) -> DataFrame:
    """Per zoom level z < `levels`, documents, mean growth and least title per square tile.

    Coordinates are clamped to [-world/2, world/2); tiles at level z measure
    world / 2^z.  Each row is repeated once per level and one aggregate
    computes every level, with map-side partial aggregation.
    """
    half = world / 2.0
    g = growth.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(levels - 1).cast("long"))).alias("z"),
        "x",
        "y",
        "growth",
        "title",
    )
    size = F.lit(world) / F.pow(F.lit(2.0), F.col("z"))
    last = F.pow(F.lit(2.0), F.col("z")).cast("long") - 1

    def tile(c):
        t = F.floor((F.col(c) + F.lit(half)) / size).cast("long")
        return F.least(F.greatest(t, F.lit(0).cast("long")), last)

    return g.groupBy("z", tile("x").alias("tx"), tile("y").alias("ty")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg("growth").alias("mean_growth"),
        F.min("title").alias("sample_title"),
    )


def duplicate_titles(df: DataFrame, table_name: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Titles with more than one row, with their row count and distinct-row count.

    Distinct rows compare every column but `ignore` (nulls equal, NaN equal).
    Two partial aggregates: per (title, row content), then per title.
    """
    others = [c for c in df.columns if c not in ignore and c != "title"]
    per_row = df.groupBy(null_safe_key("title").alias("_tk"), F.struct(*others).alias("_row")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_title = per_row.groupBy("_tk").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_title.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), F.col("_tk.title").alias("title"), "rows", "distinct_rows"
    )


def hot_titles(metadata: DataFrame, top: int = 20) -> DataFrame:
    """The `top` most frequent titles with rank and share of all rows.

    Per-title counts are a partial aggregate; the top rows are taken per
    partition and merged (no global sort), and the total is a scalar
    subquery.
    """
    counts = metadata.groupBy("title").agg(F.count(F.lit(1)).alias("rows"))
    best = counts.orderBy(F.col("rows").desc(), F.col("title").asc_nulls_first()).limit(top)
    total = metadata.select(F.count(F.lit(1))).scalar()
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("title").asc_nulls_first())).cast("long"),
    )
    return ranked.select("rank", "title", "rows", (F.col("rows") / total).alias("share"))


def title_year_conflicts(metadata: DataFrame) -> DataFrame:
    """Titles whose rows disagree on the year, with first and last year by row order."""
    y = nan_to_null("years")
    m = metadata.select("row_id", "title", y.alias("y")).where(F.col("title").isNotNull() & F.col("y").isNotNull())
    per = m.groupBy("title").agg(
        F.count_distinct("y").alias("years_seen"),
        F.min(F.struct("row_id", "y")).alias("_first"),
        F.max(F.struct("row_id", "y")).alias("_last"),
    )
    return per.where(F.col("years_seen") >= 2).select(
        "title",
        F.col("years_seen").cast("long").alias("years_seen"),
        F.col("_first.y").cast("long").alias("first_year"),
        F.col("_last.y").cast("long").alias("last_year"),
    )


def topic_name_conflicts(names: DataFrame) -> DataFrame:
    """(title, topic) groups given two or more distinct non-null names."""
    per = names.groupBy("title", "topic_id").agg(
        F.count_distinct("topic_name").alias("names"),
        F.min("topic_name").alias("first_name"),
        F.max("topic_name").alias("last_name"),
    )
    return per.where(F.col("names") >= 2).select(
        "title", "topic_id", F.col("names").cast("long").alias("names"), "first_name", "last_name"
    )


def abstract_lengths_by_year(metadata: DataFrame, long_chars: int = 10_000) -> DataFrame:
    """Per filled year of each title's first row: abstracts, min/max/mean length in code points, and how many exceed `long_chars`.

    Lengths are taken before the first rows are chosen, so no text is shuffled.
    """
    sizes = metadata.select("row_id", "title", nan_to_null("years").alias("years"), code_points("abstract").alias("n"))
    m = keep_first(sizes, "title", "row_id").where(F.col("n").isNotNull()).select(fill_int("years").alias("year"), "n")
    return m.groupBy("year").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("n").alias("min_chars"),
        F.max("n").alias("max_chars"),
        F.avg("n").alias("mean_chars"),
        F.count_if(F.col("n") > F.lit(long_chars)).alias("over_10k"),
    )


def orphan_points(points: DataFrame, metadata: DataFrame) -> DataFrame:
    """Points whose title equals no metadata title (a null title matches a null one)."""
    titles = metadata.groupBy(null_safe_key("title").alias("_mk")).agg(F.count(F.lit(1)).alias("_n")).select("_mk")
    p = _title_key(points.select("row_ord", "title", "topic_id"))
    return p.join(titles, p["_tk"] == titles["_mk"], "left_anti").select("row_ord", "title", "topic_id")


def unmapped_titles(metadata: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct metadata titles without a point, with row count and first row id."""
    m = metadata.groupBy(null_safe_key("title").alias("_mk")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id")
    )
    p = points.groupBy(null_safe_key("title").alias("_pk")).agg(F.count(F.lit(1)).alias("_n")).select("_pk")
    return m.join(p, m["_mk"] == p["_pk"], "left_anti").select(
        F.col("_mk.title").alias("title"), "rows", "first_row_id"
    )


def title_match_repair(points: DataFrame, metadata: DataFrame) -> DataFrame:
    """Points missing metadata only by case or spacing of the title.

    Candidates count the distinct exact metadata titles sharing the point
    title's normal form; first_row_id is the least row id among them.
    """
    exact = metadata.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("row_id").alias("_first"))
    by_form = exact.groupBy(title_normal_form("title").alias("_nf")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("_first").alias("first_row_id")
    )
    p = points.where(F.col("title").isNotNull()).select("row_ord", "title")
    unmatched = p.join(exact.select(F.col("title").alias("_mt")), p["title"] == F.col("_mt"), "left_anti")
    return unmatched.join(by_form, title_normal_form("title") == by_form["_nf"], "inner").select(
        "row_ord", "title", "candidates", "first_row_id"
    )
