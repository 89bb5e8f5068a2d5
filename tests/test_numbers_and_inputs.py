"""Numbers in exports, the per-topic counts export, and what the maps read."""

from __future__ import annotations

import csv
import glob
import io
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.jobs import ingest as jobs
from topicatlas.plans import workspace
from topicatlas.sources import csv_records


@pytest.mark.parametrize(
    "text, whole",
    [
        ("9007199254740993", 9007199254740993),
        ("9223372036854775807", 9223372036854775807),
        ("-9223372036854775808", -9223372036854775808),
        ("9223372036854775808", None),
        ("2019.0", 2019),
        ("-2.7", -2),
        ("+5", 5),
        (".5", 0),
        ("1e3", 1000),
        ("1.5e1", 15),
        ("1e30", None),
        ("1\n", None),
        (" 5 ", None),
        ("five", None),
        (None, None),
    ],
)
def test_whole_numbers_are_exact(spark, text, whole):
    row = spark.createDataFrame([(text,)], "c string").select(csv_records.parse_long(F.col("c")))
    assert row.first()[0] == whole


def test_topic_counts_match_python_csv(spark, root_mid):
    chunks = pq.read_table(tables.table_path(root_mid, tables.EXPORT_CHUNKS)).to_pandas()
    chunks = chunks[chunks.kind == "topic_counts"].sort_values("chunk_id")
    text = b"".join(chunks.body).decode("utf-8", "ignore")
    missing = {"", "NA", "N/A", "#N/A", "nan", "NaN", "null", "None", "n/a", "<NA>"}
    header, *records = csv.reader(io.StringIO(text, newline=""))
    want = []
    for number, cells in enumerate(records, 1):
        if len(cells) <= len(header):
            cells += [""] * (3 - len(cells))
            want.append((number, *(None if c in missing else int(c.split(".")[0]) for c in cells[:3])))
    got = jobs.ingest_topic_counts_csv(spark, root_mid).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(want)


def test_growth_map_reads_no_metadata_abstracts(spark, root_small):
    plan = workspace.build_growth_map(spark, root_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "session_title" in line and "ReadSchema" in line]
    assert scans and all("abstract:" not in line.split("ReadSchema")[1] for line in scans)


def test_maps_are_built_again_when_an_input_changes(spark, root_small, tmp_path):
    for path in glob.glob(f"{root_small}/*.parquet"):
        shutil.copyfile(path, tmp_path / os.path.basename(path))
    before = workspace.growth_map_view(spark, str(tmp_path)).count()
    points = tables.table_path(str(tmp_path), tables.POINTS)
    rows = pq.read_table(points)
    extra = rows.slice(0, 1).to_pylist()[0] | {"row_ord": 10**9, "title": "A title made up for this test"}
    pq.write_table(type(rows).from_pylist([*rows.to_pylist(), extra], schema=rows.schema), points)
    spark.catalog.refreshByPath(points)
    assert workspace.growth_map_view(spark, str(tmp_path)).count() == before + 1
