"""Maps built straight from raw exports that arrive in pieces."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_folders import data_root
from topicatlas import tables
from topicatlas.jobs import exports
from topicatlas.sources import csv_records as C
from topicatlas.sources import ingest

# Made-up exports: a line break and a comma in quotes, characters of several bytes, a repeated title,
# a missing title on both sides, a point without metadata, and a record with too many cells.
FILES = {
    "points": "Title,Abstract,x,y,Topic (Post Forced),Topic Name (Post Forced)\n"
    '"A, \nb",first é,1.25,2,3,key\r\nLone,none,0,0,1,k\n"A, \nb",second,9,9,4,other\n,no title,5,6,,k0\nLone,x,1,1,1,k,too,many\n',
    "metadata": ',"Abstract\nTitle",Abstract Title,Abstract,Years,Session Title,Session Type\n'
    '0,-,"A, \nb",long 漢字,2019.0,S1,Oral\n1,-,"A, \nb",again,2023,S2,Poster\n2,-,,untitled,,S3,Oral',
    "topic_names": "Title,Topic (Post Forced),GPT Names\n\"A, \nb\",3,Naïve\n",
    "cluster_labels": "Title,Reindexed Cluster Name\n\"A, \nb\",Group\n",
    "topic_counts": "Topic (Post Forced),Past Count (2019),Present Count (2023)\n3,4,9\n3,0,100\n",
}


def _pieces(spark, size):
    rows = []
    for kind, text in FILES.items():
        body = text.encode()
        rows += [(kind, f"{kind}.csv", body[i : i + size]) for i in range(0, len(body), size)]
    numbered = [(3 * i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered[::-1], "chunk_id long, kind string, file_name string, body binary")


@pytest.mark.parametrize("size", [7, 10_000])
def test_cuts_do_not_change_the_maps(spark, monkeypatch, size):
    monkeypatch.setattr(C, "PIECE_RUN", 8)
    pieces = _pieces(spark, size)
    topic = exports.topic_map_from_pieces(pieces, tables.new_output_dir(spark, "t"))
    got = sorted((tuple(r) for r in topic.select("x", "topic_code", "year", "topic_name", "title", "abstract").collect()), key=repr)
    assert got == sorted(
        [
            (1.25, "03", 2019, "Naïve", "A, \nb", "long 漢字"),
            (1.25, "03", 2023, "Naïve", "A, \nb", "again"),
            (9.0, "04", 2019, "Topic 4", "A, \nb", "long 漢字"),
            (9.0, "04", 2023, "Topic 4", "A, \nb", "again"),
            (5.0, "00", 0, "Topic 0", None, "untitled"),
        ],
        key=repr,
    )
    growth = exports.growth_map_from_pieces(pieces, tables.new_output_dir(spark, "g"))
    rows = {r.title: (r.x, r.cluster_label, r.session_title, r.growth, r.year, r.abstract) for r in growth.collect()}
    assert rows == {
        "A, \nb": (1.25, "Group", "S1", 5, 2019, "first é"),
        "Lone": (0.0, "Unknown Cluster", None, 0, None, "none"),
        None: (5.0, "Unknown Cluster", "S3", 0, None, "no title"),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pieces_parse_like_whole_files(spark, folder):
    pieces = tables.read_table(spark, os.path.join(data_root(), folder), tables.EXPORT_CHUNKS)
    columns = ["file_id", "kind", "record_no", "cells", "header"]
    cut = C.parsed_records(pieces).select(*columns)
    for kind in ingest.KINDS:
        whole = C.parsed_records(ingest.joined_pieces(pieces, kind)).select(*columns)
        mine = cut.where(F.col("kind") == kind)
        assert whole.exceptAll(mine).isEmpty() and mine.exceptAll(whole).isEmpty()


def test_records_are_cut_into_cells_once(spark, monkeypatch):
    plans, typed = [], exports.ingest.typed_from_records

    def seen(records, export):
        plans.append(records._jdf.queryExecution().optimizedPlan().toString())
        return typed(records, export)

    monkeypatch.setattr(exports.ingest, "typed_from_records", seen)
    exports.growth_map_from_pieces(_pieces(spark, 10_000), tables.new_output_dir(spark, "once"))
    assert len(plans) == 4 and not any("regexp_extract_all" in plan for plan in plans)


def test_records_of_one_file_stay_spread_over_tasks(spark, tasks_kept):
    body = b"Title,Reindexed Cluster Name\n" + b"".join(b"title %d,label\n" % i for i in range(400))
    pieces = [(i, "cluster_labels", "labels.csv", body[at : at + 500]) for i, at in enumerate(range(0, len(body), 500))]
    pieces = spark.createDataFrame(pieces, "chunk_id long, kind string, file_name string, body binary")
    records = C.parsed_records(pieces, block_lines=10)
    tasks = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 400
    assert max(tasks) < 200
