"""Chart fields, release differences and orphans matched by their text, on small made-up tables."""

from __future__ import annotations

import pytest

from topicatlas.operators import projections, releases, studies


def test_columns_are_chosen_by_exact_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, `c.d_drop` int, e_df int")
    assert projections.rename_columns(df, {"a": "b", "b": "a", "A": "z"}).columns == ["b", "a", "c.d_drop", "e_df"]
    assert projections.drop_matching(df, "_df$|_drop$").columns == ["a", "b"]
    assert projections.select_required(df, ["c.d_drop", "a"]).first() == (3, 1)
    with pytest.raises(ValueError, match="missing"):
        projections.select_required(df, ["a", "x"])
    assert projections.select_available(df, ["x", "b", "a"]).first() == (2, 1)


def test_charts_need_points_only(spark):
    df = spark.createDataFrame([(1.0, 2.0, "t", "k", 5)], "x double, y double, title string, topic_key string, growth int")
    assert projections.chart_fields(df).columns == ["x", "y", "abstract_title", "growth"]
    with pytest.raises(ValueError, match="missing"):
        projections.chart_fields(df.drop("y"))


def test_applying_the_changes_gives_the_delivered_map(spark):
    schema = "x double, title string, label string, year long"
    old = [(1.0, "same", "a", None), (2.0, "gone", "b", 1), (3.0, "moved", "c", 2), (4.0, None, "d", 3), (5.0, "Case", "e", 4)]
    new = [(1.0, "same", "a", None), (3.5, "moved", None, 2), (4.0, None, "d", None), (5.0, "case", "e", 4)]
    before, after = (spark.createDataFrame(rows, schema) for rows in (old, new))
    changes = {r.title: r for r in releases.release_changes(before, after).collect()}
    assert {t: (r.change, r.changed_columns) for t, r in changes.items()} == {
        "gone": ("removed", None), "moved": ("changed", "x,label"), None: ("changed", "year"), "Case": ("removed", None), "case": ("added", None),
    }
    applied = {r[1]: r for r in old if r[1] not in changes}
    applied |= {t: (r.x, t, r.label, r.year) for t, r in changes.items() if r.change != "removed"}
    assert sorted(map(str, applied.values())) == sorted(map(str, new))
    assert releases.release_changes(after, after).count() == 0


def test_orphans_find_the_most_similar_abstract(spark):
    words = [f"w{i}" for i in range(60)]
    text = lambda *changed: " ".join("new" if i in changed else w for i, w in enumerate(words))
    points = [(1, "lost", text(0)), (2, "lost too", text(0).upper()), (3, "known", text()), (4, "short", "a b c d"), (5, None, None), (6, "far", text(10, 20, 30, 40))]
    meta = [(10, "x", text(59)), (11, None, text()), (12, "y", text()), (13, "known", "other words than all of the others"), (14, "z", None)]
    found = studies.relink_orphans(spark.createDataFrame([(*p, 0) for p in points], "row_ord long, title string, abstract string, topic_id long"), spark.createDataFrame(meta, "row_id long, title string, abstract string"))
    got = {r.row_ord: (r.row_id, r.metadata_title, r.similarity) for r in found.collect()}
    near = (11, None, 55 / 57)
    assert got == {1: near, 2: near, 4: (None,) * 3, 6: (None,) * 3}
