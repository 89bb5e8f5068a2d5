"""Ingestion jobs: raw CSV exports to typed tables, and reports on the raw files.

Each ingest job writes the typed table and a quarantine table of records
with too many cells to a fresh folder under the shared folder, and returns
the typed table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from topicatlas import tables
from topicatlas.sources import csv_records as C
from topicatlas.sources import ingest
from topicatlas.sources.sinks import materialize


def _files(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.SOURCE_FILES)


def ingest_kind(spark: SparkSession, source_files: DataFrame, export: ingest.ExportKind, out_dir: str) -> DataFrame:
    """Write `out_dir`/typed and `out_dir`/quarantine for one export kind; return the typed table.

    The files are parsed once (their line states kept in `out_dir`/lines);
    both tables are cut from the same records.
    """
    recs = C.parsed_records(source_files, [export.kind], work_dir=os.path.join(out_dir, "lines"))
    materialize(ingest.overlong_from_records(recs), os.path.join(out_dir, "quarantine"))
    return materialize(ingest.typed_from_records(recs, export), os.path.join(out_dir, "typed"))


def _ingest(spark: SparkSession, root: str, export: ingest.ExportKind) -> DataFrame:
    out = tables.new_output_dir(spark, f"ingest_{export.kind}")
    return ingest_kind(spark, _files(spark, root), export, out)


def ingest_points_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed points from raw point exports."""
    return _ingest(spark, root, ingest.POINTS)


def ingest_metadata_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed metadata from raw metadata exports, index column dropped."""
    return _ingest(spark, root, ingest.METADATA)


def ingest_topic_names_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed (title, topic id, generated name) rows from raw topic-name exports."""
    return _ingest(spark, root, ingest.TOPIC_NAMES)


def ingest_cluster_labels_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed (title, cluster label) rows from raw cluster-label exports."""
    return _ingest(spark, root, ingest.CLUSTER_LABELS)


def ingest_topic_counts_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed per-topic document counts from the raw counts export, uploaded in pieces."""
    files = ingest.joined_pieces(tables.read_table(spark, root, tables.EXPORT_CHUNKS), ingest.TOPIC_COUNTS.kind)
    typed = ingest_kind(spark, files, ingest.TOPIC_COUNTS, tables.new_output_dir(spark, "ingest_topic_counts"))
    named = typed.join(files.select("file_id", "file_name"), "file_id")
    return named.select("file_name", "record_no", "topic_id", "past_count", "present_count")


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw records whose cell count differs from the header's, written to a quarantine table."""
    return materialize(ingest.misfit_records(_files(spark, root)), tables.new_output_dir(spark, "csv_quarantine"))


def csv_header_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every raw header cell, normalized, with whether ingestion uses it."""
    return ingest.header_inventory(_files(spark, root))


def invalid_byte_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid UTF-8 bytes and affected lines per raw file."""
    return ingest.invalid_bytes(_files(spark, root))


def missing_token_census(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value tokens per raw file and column."""
    return ingest.missing_token_census(_files(spark, root))


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """Required columns absent from each raw export's header."""
    return ingest.missing_columns(_files(spark, root))
