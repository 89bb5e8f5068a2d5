"""CSV exports read straight from storage.

Files are read whole as binary cells (`binaryFile`), one row per file, and
go through the same byte repair and parse as exports held in a table.  The
file's path gives its identity: `file_id` is a 64-bit hash of the path.

A file is read whole by one task (so below 2 GB, the binary cell limit),
which only splits it into lines; the parse itself is spread over many
tasks by blocks of lines.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicatlas.sources import csv_records as C
from topicatlas.sources import ingest


def read_exports(spark: SparkSession, path: str, kind: str, glob: str = "*.csv") -> DataFrame:
    """Files under `path` matching `glob` as (file_id, kind, file_name, body) rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(kind).alias("kind"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("content").alias("body"),
    )


def scan_csv_records(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Every data record of every CSV file: file_id, record_no, cells, header (normalized)."""
    return C.parsed_records(read_exports(spark, path, "any", glob)).select(
        "file_id", "record_no", "cells", "n_cells", "header", "n_header"
    )


def scan_csv(spark: SparkSession, path: str, kind: str, glob: str = "*.csv") -> DataFrame:
    """Typed table of one export kind ('metadata', 'points', 'topic_names',
    'cluster_labels', 'topic_counts').

    Headers are matched after normalization, missing-value tokens become
    null, numbers are parsed as decimal text, invalid UTF-8 bytes are
    deleted, and records with more cells than the header are left out.
    """
    export = ingest.KINDS[kind]
    return ingest.typed_table(read_exports(spark, path, kind, glob), export)


def scan_csv_indexed(spark: SparkSession, path: str, kind: str, glob: str = "*.csv") -> DataFrame:
    """`scan_csv` for exports whose first column is a row index: that column
    leaves the data, and header names are looked up among the other columns."""
    export = dataclasses.replace(ingest.KINDS[kind], drop_first_column=True)
    return ingest.typed_table(read_exports(spark, path, kind, glob), export)


def scan_csv_lenient(spark: SparkSession, path: str, kind: str, glob: str = "*.csv") -> DataFrame:
    """`scan_csv`, stated for exports known to hold broken bytes: every byte
    that is not part of a well-formed UTF-8 sequence is deleted and its record
    kept (valid characters, U+FFFD included, stay).  All scans here repair
    bytes this way, so this is `scan_csv` under the name callers look for."""
    return scan_csv(spark, path, kind, glob)
