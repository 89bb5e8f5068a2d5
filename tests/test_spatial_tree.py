"""Nearest points through the tree of boxes, against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicatlas.operators import placement, spatial_tree

SCHEMA = "row_ord long, topic_id long, x double, y double"


def _shapes():
    rnd = random.Random(8)
    cluster = lambda n, x, y, r: [(rnd.gauss(x, r), rnd.gauss(y, r)) for _ in range(n)]
    return {
        "clusters": cluster(400, 0, 0, 1e-3) + cluster(400, 50, -50, 1) + cluster(50, 1e6, 1e6, 1e4),
        "line": [(float(i), 0.0) for i in range(700)],
        "grid with ties": [(float(i % 20), float(i // 20)) for i in range(400)],
        "one place": [(1.0, 2.0)] * 500 + [(3.0, 2.0)],
    }


@pytest.mark.parametrize("shape", _shapes())
def test_outliers_take_the_topic_of_the_nearest_point(spark, shape):
    rnd = random.Random(9)
    points = [(3 * i + 1, i % 7, x, y) for i, (x, y) in enumerate(_shapes()[shape])]
    asked = [(rnd.uniform(-5, 25), rnd.uniform(-5, 25)) for _ in range(40)]
    asked += [(x + rnd.choice((0, 0.5)), y) for _, _, x, y in rnd.sample(points, 40)] + [(1e9, -1e9), (0.0, 0.0), (-1e7, 3.0)]
    rows = points + [(3 * i, -1, x, y) for i, (x, y) in enumerate(asked)]
    rows += [(9000, None, 0.0, 0.0), (9001, 3, None, 0.0), (9002, 3, math.nan, 0.0), (9003, -1, math.inf, 0.0), (9004, -1, None, None)]
    rnd.shuffle(rows)
    got = {r.row_ord: tuple(r)[1:] for r in placement.outlier_topics(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {9003: (None,) * 3, 9004: (None,) * 3}
    for i, (qx, qy) in enumerate(asked):
        d, row, topic = min((math.sqrt((qx - x) * (qx - x) + (qy - y) * (qy - y)), row, topic) for row, topic, x, y in points)
        want[3 * i] = (topic, row, d)
    assert got == want


def test_outliers_without_candidates(spark):
    rows = spark.createDataFrame([(1, -1, 0.0, 0.0), (2, None, 0.0, 0.0)], SCHEMA)
    assert [tuple(r) for r in placement.outlier_topics(rows).collect()] == [(1, None, None, None)]


@pytest.mark.parametrize("shape", ["clusters", "line"])
def test_few_points_are_compared(spark, shape):
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(_shapes()[shape])], "id long, x double, y double")
    tree = spatial_tree.build_tree(points)
    queries = points.select(F.col("id").alias("query"), F.col("x").alias("qx"), F.col("y").alias("qy"))
    found = spatial_tree.nearest_candidates(queries, tree, 5).groupBy("query").count()
    assert found.agg(F.min("count"), F.max("count")).first()[0] >= 5
    assert found.agg(F.avg("count")).first()[0] < 5 * spatial_tree.FAN
    assert tree.points.groupBy("leaf").count().agg(F.max("count")).first()[0] <= spatial_tree.FAN


def test_many_blocks_give_little_more_than_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(spatial_tree, "GROUP_QUERIES", 100)  # several tasks a block
    rnd = np.random.default_rng(10)
    places = np.concatenate([rnd.normal(0, 1, (3000, 2)), rnd.normal(40, 1e-3, (3000, 2)), rnd.uniform(-1e4, 1e4, (100, 2))])
    points = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(places)], "id long, x double, y double")
    queries = points.where("id % 5 = 0").select(F.col("id").alias("query"), F.col("x").alias("qx"), F.col("y").alias("qy"))
    got = {}
    for row in spatial_tree.nearest_candidates(queries, spatial_tree.build_tree(points), 5).collect():
        got.setdefault(row.query, []).append((row.distance, row.id))
    assert sum(map(len, got.values())) < 2 * 5 * len(got)
    for i in range(0, len(places), 5):
        dx, dy = (places - places[i]).T
        distance = np.sqrt(dx * dx + dy * dy)
        assert sorted(got[i])[:5] == [(distance[j], j) for j in np.lexsort((np.arange(len(places)), distance))[:5]]
