"""Both maps straight from a delivery of raw CSV exports, uploaded in pieces.

Each export kind becomes a typed table and a quarantine table; the maps are
built from the typed tables by the same plans as from prepared tables.  A
record's place in the delivery, (file, record number), stands for the row
order that prepared tables carry.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.operators.dedup import keep_first
from topicatlas.operators.releases import release_changes
from topicatlas.plans import maps, workspace
from topicatlas.sources import ingest
from topicatlas.sources.csv_records import parsed_records
from topicatlas.sources.sinks import materialize


def _typed_tables(pieces: DataFrame, exports: Sequence[ingest.ExportKind], out_dir: str) -> list[DataFrame]:
    """Write each kind's typed table and one quarantine table, all from one parse.

    The typed tables come back with `place`, each record's place in the delivery.
    """
    records = parsed_records(pieces, [e.kind for e in exports], work_dir=os.path.join(out_dir, "lines"))
    records = materialize(records, os.path.join(out_dir, "records"))  # every table reads them, so they are cut into cells once
    materialize(ingest.overlong_from_records(records), os.path.join(out_dir, "quarantine"))
    typed = [materialize(ingest.typed_from_records(records, e), os.path.join(out_dir, e.kind)) for e in exports]
    return [t.withColumn("place", F.struct("file_id", "record_no")).drop("file_id", "record_no") for t in typed]


def _metadata(typed: DataFrame) -> DataFrame:
    return typed.withColumnsRenamed({"place": "row_id", "year": "years"})


def topic_map_from_pieces(pieces: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed tables and the topic map of a delivery under `out_dir`; return the map."""
    points, metadata, names = _typed_tables(pieces, [ingest.POINTS, ingest.METADATA, ingest.TOPIC_NAMES], out_dir)
    points = points.withColumnRenamed("place", "row_ord")
    built = maps.topic_map(points, _metadata(metadata), names, hot_key_rows=maps.HOT_KEY_ROWS)
    return materialize(built, os.path.join(out_dir, "topic_map"))


def growth_map_from_pieces(pieces: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed tables and the growth map of a delivery under `out_dir`; return the map.

    Of several counts records for one topic the earliest is used.
    """
    kinds = [ingest.POINTS, ingest.METADATA, ingest.CLUSTER_LABELS, ingest.TOPIC_COUNTS]
    points, metadata, labels, counts = _typed_tables(pieces, kinds, out_dir)
    points, labels = (t.withColumnRenamed("place", "row_ord") for t in (points, labels))
    built = maps.growth_map(points, _metadata(metadata), labels, keep_first(counts, "topic_id", "place"))
    return materialize(built, os.path.join(out_dir, "growth_map"))


def topic_map_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """The topic map of the raw exports delivered under `root`."""
    pieces = tables.read_table(spark, root, tables.EXPORT_CHUNKS)
    return topic_map_from_pieces(pieces, tables.new_output_dir(spark, "topic_map_from_exports"))


def growth_map_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """The growth map of the raw exports delivered under `root`."""
    pieces = tables.read_table(spark, root, tables.EXPORT_CHUNKS)
    return growth_map_from_pieces(pieces, tables.new_output_dir(spark, "growth_map_from_exports"))


def map_release_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the delivered growth map would change in the one in service."""
    return release_changes(workspace.growth_map_view(spark, root), growth_map_from_exports(spark, root))
