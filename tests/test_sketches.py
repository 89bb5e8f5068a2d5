"""Approximate aggregates against exact answers computed in DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import duck
from table_folders import data_root
from topicatlas.operators import sketches

FOLDERS = ("sf0.001", "sf0.01", "odd")
TABLES = ("abstract_meta", "map_points", "topic_names", "cluster_labels")


def _read(spark, folder, name):
    return spark.read.parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_titles_within_five_percent(spark, folder):
    got = {r.table_name: (r.distinct_titles, r.rows) for r in sketches.approx_distinct(
        {t: _read(spark, folder, t) for t in TABLES}).collect()}
    con = duck(os.path.join(data_root(), folder))
    for t in TABLES:
        exact, rows = con.execute(f"SELECT count(DISTINCT title), count(*) FROM {t}").fetchone()
        assert got[t][1] == rows
        assert abs(got[t][0] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_quantiles_within_one_percent_rank(spark, folder):
    got = sketches.approx_length_quantiles(_read(spark, folder, "abstract_meta")).collect()
    con = duck(os.path.join(data_root(), folder))
    lengths = con.execute(
        "SELECT CAST(coalesce(CASE WHEN isnan(years) THEN NULL ELSE trunc(years) END, 0) AS BIGINT), length(abstract) "
        "FROM abstract_meta WHERE abstract IS NOT NULL"
    ).fetchall()
    by_year: dict = {}
    for y, n in lengths:
        by_year.setdefault(y, []).append(n)
    assert {r.year for r in got} == set(by_year)
    for r in got:
        vals = sorted(by_year[r.year])
        n = len(vals)
        assert r.documents == n and r.max_chars == vals[-1]
        for q, v in zip(sketches.LENGTH_QUANTILES, (r.p25, r.p50, r.p75, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_find_every_one_percent_title(spark, folder):
    got = {r.title: r.estimate for r in sketches.heavy_hitters(_read(spark, folder, "abstract_meta")).collect()}
    con = duck(os.path.join(data_root(), folder))
    total = con.execute("SELECT count(*) FROM abstract_meta").fetchone()[0]
    exact = dict(con.execute("SELECT title, count(*) FROM abstract_meta WHERE title IS NOT NULL GROUP BY title").fetchall())
    for t, c in exact.items():
        if c >= 0.01 * total:
            assert t in got
        if c < 0.009 * total:
            assert t not in got
    for t, e in got.items():
        assert abs(e - exact[t]) <= 0.001 * total
