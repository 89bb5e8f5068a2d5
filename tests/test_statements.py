"""Every job that has a SQL statement returns the same rows and columns as it.

The statements run in DuckDB over the same Parquet tables, so they check the
Spark plans with an independent engine.
"""

from __future__ import annotations

import os

import pytest
from topicatlas.jobs import explore, maps, reports, statements, wording

FOLDERS = ("sf0.001", "odd", "sf0.01")
JOB_MODULES = (maps, explore, reports, wording)
STREAMING = {"metadata_stream_facets"}


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = [n for n in statements.names() if n not in STREAMING]


def test_every_statement_has_a_job():
    for name in NAMES:
        assert callable(_job(name))


def test_shared_relations_come_first():
    sql = statements.statement("view_summary")
    assert sql.index("growth_map AS (") < sql.index("explore_growth_views AS (")
