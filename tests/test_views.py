"""Visibility of map rows in saved views, against a brute-force check in Python."""

from __future__ import annotations

import math
import re

from pyspark.sql import Row
from pyspark.sql import functions as F

from topicatlas.plans import views, workspace

INF = math.inf

# Made-up map rows: spread points, a dense spot, a point on the extent's
# corner and rows without coordinates.
POINTS = (
    [(f"doc {i}", float(i % 17) - 8.0, float(i % 11) * 3.0 - 15.0) for i in range(60)]
    + [(f"spot {i}", 2.5, 2.5) for i in range(5)]
    + [("corner", 8.0, 15.0), ("no x", None, 1.0), ("no y", 1.0, None), (None, 0.0, 0.0)]
)

# Made-up views: no box, a full box, small and empty boxes, a box beyond
# the map, an inverted box, partial bounds and infinite bounds.
VIEWS = [
    (1, "", None, None, None, None),
    (2, "doc 1", None, None, None, None),
    (3, "", -8.0, 8.0, -15.0, 15.0),
    (4, "", 2.0, 3.0, 2.0, 3.0),
    (5, "spot", 2.5, 2.5, 2.5, 2.5),
    (6, "", 100.0, 200.0, 100.0, 200.0),
    (7, "", 3.0, 1.0, -15.0, 15.0),
    (8, "", -1.0, 1.0, None, None),
    (9, "DOC", -INF, INF, -INF, 0.0),
    (10, "", 7.9, 8.0, 14.9, 15.0),
    (11, "", -0.5, 0.5, -0.5, 0.5),
]


def _brute():
    want = set()
    for req, pattern, x0, x1, y0, y1 in VIEWS:
        for title, x, y in POINTS:
            if pattern and (title is None or not re.search(pattern, title, re.IGNORECASE)):
                continue
            bounds = (x0, x1, y0, y1)
            if all(b is None for b in bounds):
                want.add((req, title))
            elif all(b is not None for b in bounds) and x is not None and y is not None:
                if x0 <= x <= x1 and y0 <= y <= y1:
                    want.add((req, title))
    return want


def test_visible_pairs_match_brute_force(spark):
    m = spark.createDataFrame([Row(title=t, x=x, y=y) for t, x, y in POINTS], "title string, x double, y double")
    v = spark.createDataFrame(
        [
            Row(req_id=r, pattern=p, year=None, session_type=None, topic_picks=[], title_picks=[], x_min=a, x_max=b, y_min=c, y_max=d)
            for r, p, a, b, c, d in VIEWS
        ],
        "req_id long, pattern string, year long, session_type string, topic_picks array<string>, "
        "title_picks array<string>, x_min double, x_max double, y_min double, y_max double",
    )
    pairs = views.visible_pairs(m, v).select("req_id", "title").collect()
    got = [(r.req_id, r.title) for r in pairs]
    assert len(got) == len(set(got))
    assert set(got) == _brute()


def _tile(v, z):
    size = 256.0 / 2**z
    return math.floor(min(max((v + 128.0) / size, 0.0), 2**z - 1))


def test_view_tiles_match_brute_force(spark):
    from topicatlas.operators import reports

    # Made-up points, some beyond the tiled square, and the views above.
    pts = [(f"p{i}", float(i * 7 % 300) - 150.0, float(i * 13 % 280) - 140.0, i % 5) for i in range(80)]
    m = spark.createDataFrame([Row(title=t, x=x, y=y, growth=g) for t, x, y, g in pts], "title string, x double, y double, growth long")
    v = spark.createDataFrame(
        [Row(req_id=r, x_min=a, x_max=b, y_min=c, y_max=d) for r, _, a, b, c, d in VIEWS],
        "req_id long, x_min double, x_max double, y_min double, y_max double",
    )
    got = {tuple(r) for r in reports.view_tiles(reports.tile_pyramid(m), v).collect()}
    occupied = {}
    for _, x, y, _ in pts:
        for z in range(5):
            key = (z, _tile(x, z), _tile(y, z))
            occupied[key] = occupied.get(key, 0) + 1
    want = set()
    for req, _, x0, x1, y0, y1 in VIEWS:
        bounds = (x0, x1, y0, y1)
        for (z, tx, ty), n in occupied.items():
            if all(b is None for b in bounds):
                want.add((req, z, tx, ty, n))
            elif all(b is not None for b in bounds):
                if _tile(x0, z) <= tx <= _tile(x1, z) and _tile(y0, z) <= ty <= _tile(y1, z):
                    want.add((req, z, tx, ty, n))
    assert got == want


def test_a_bad_pattern_stops_no_other_view(spark, root_small):
    growth = workspace.growth_map_view(spark, root_small)
    requests = spark.read.parquet(f"{root_small}/view_requests.parquet")
    bad = requests.limit(2).withColumns({"req_id": -1 - F.col("req_id"), "pattern": F.lit("(")})
    bad = bad.withColumn("x_min", F.when(F.col("req_id") == -1, 0.0)).withColumns({c: F.col("x_min") for c in ("x_max", "y_min", "y_max")})
    both = requests.unionByName(bad)
    assert {(r.req_id < 0, r.pattern) for r in views.invalid_views(both).collect()} == {(True, "(")}
    known = views.explore_growth(growth, requests)
    assert views.explore_growth(growth, both).exceptAll(known).isEmpty() and known.count() > 0
    summary = {r.req_id: r.visible for r in views.summarize_views(growth, both).collect()}
    assert len(summary) == both.count() and all(summary[i] == 0 for i in summary if i < 0)
