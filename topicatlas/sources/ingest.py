"""Typed tables and quality reports from raw CSV exports.

Every export kind maps normalized header names to typed columns.  Header
drift (case, spaces, underscores, repeated or extra columns, column order)
is absorbed by looking cells up by the leftmost header cell of each wanted
normalized name, per file.  Records with more cells than their header are
left out of the typed table and written to a quarantine table instead;
shorter records are padded with nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicatlas.sources import csv_records as C


@dataclass(frozen=True)
class Field:
    """One typed output column: its name, source normalized header name and type."""

    name: str
    source: str
    kind: str = "string"  # string, double or long


@dataclass(frozen=True)
class ExportKind:
    """How one kind of export becomes a typed table."""

    kind: str
    fields: tuple[Field, ...]
    drop_first_column: bool = False

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f.source for f in self.fields)


POINTS = ExportKind(
    "points",
    (
        Field("title", "title"),
        Field("abstract", "abstract"),
        Field("x", "x", "double"),
        Field("y", "y", "double"),
        Field("topic_id", "topic(postforced)", "long"),
        Field("topic_key", "topicname(postforced)"),
    ),
)

METADATA = ExportKind(
    "metadata",
    (
        Field("title", "abstracttitle"),
        Field("abstract", "abstract"),
        Field("year", "years", "long"),
        Field("session_title", "sessiontitle"),
        Field("session_type", "sessiontype"),
    ),
    drop_first_column=True,
)

TOPIC_NAMES = ExportKind(
    "topic_names",
    (
        Field("title", "title"),
        Field("topic_id", "topic(postforced)", "long"),
        Field("topic_name", "gptnames"),
    ),
)

CLUSTER_LABELS = ExportKind(
    "cluster_labels",
    (
        Field("title", "title"),
        Field("cluster_label", "reindexedclustername"),
    ),
)

TOPIC_COUNTS = ExportKind(
    "topic_counts",
    (
        Field("topic_id", "topic(postforced)", "long"),
        Field("past_count", "pastcount(2019)", "long"),
        Field("present_count", "presentcount(2023)", "long"),
    ),
)

KINDS = {k.kind: k for k in (METADATA, POINTS, TOPIC_NAMES, CLUSTER_LABELS, TOPIC_COUNTS)}


def joined_pieces(chunks: DataFrame, kind: str) -> DataFrame:
    """Files of one kind put together from their uploaded pieces: file_id, kind, file_name, body.

    `file_id` is the lowest chunk_id.  Each file becomes one cell, so this is
    for exports of bounded size, such as the per-topic counts.
    """
    pieces = F.sort_array(F.collect_list(F.struct("chunk_id", "body")))
    body = F.aggregate(pieces, F.lit(b""), lambda whole, piece: F.concat(whole, piece["body"]))
    files = chunks.where(F.col("kind") == kind).groupBy("kind", "file_name").agg(F.min("chunk_id").alias("file_id"), body.alias("body"))
    return files.select("file_id", "kind", "file_name", "body")


def _typed(c: Column, kind: str) -> Column:
    if kind == "double":
        return C.parse_double(c)
    if kind == "long":
        return C.parse_long(c)
    return c


def typed_from_records(recs: DataFrame, export: ExportKind) -> DataFrame:
    """The typed table of one export kind from its parsed records: file_id, record_no and its fields.

    Records with more cells than the header are left out (see `overlong_records`).
    """
    fitting = recs.where((F.col("kind") == F.lit(export.kind)) & (F.col("n_cells") <= F.col("n_header")))
    cols = [
        _typed(
            C.missing_to_null(C.cell_of(F.col("cells"), F.col("header"), f.source, export.drop_first_column)),
            f.kind,
        ).alias(f.name)
        for f in export.fields
    ]
    return fitting.select("file_id", "record_no", *cols)


def typed_table(source_files: DataFrame, export: ExportKind, work_dir: str | None = None) -> DataFrame:
    """The typed table of one export kind, parsed from the raw files."""
    return typed_from_records(C.parsed_records(source_files, [export.kind], work_dir=work_dir), export)


def overlong_from_records(recs: DataFrame) -> DataFrame:
    """Records with more cells than their header: file_id, record_no, n_cells, expected."""
    return recs.where(F.col("n_cells") > F.col("n_header")).select(
        "file_id", "record_no", "n_cells", F.col("n_header").alias("expected")
    )


def overlong_records(source_files: DataFrame, kind: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Records with more cells than their header, parsed from the raw files."""
    return overlong_from_records(C.parsed_records(source_files, [kind] if kind else None, work_dir=work_dir))


def misfit_records(source_files: DataFrame) -> DataFrame:
    """Records whose cell count differs from the header's, over every file."""
    recs = C.parsed_records(source_files)
    return recs.where(F.col("n_cells") != F.col("n_header")).select(
        "file_id", "record_no", "n_cells", F.col("n_header").alias("expected")
    )


def header_inventory(source_files: DataFrame) -> DataFrame:
    """Every header cell with its normalized name and whether it is the one used."""
    return C.header_cells(source_files).select("file_id", "position", "raw_name", "normalized", "kept")


def invalid_bytes(source_files: DataFrame) -> DataFrame:
    """Per file: invalid UTF-8 bytes and the physical lines (split at LF) holding any.

    Counted per line, where the lines are spread over tasks, and summed per
    file with a partial aggregate in each task.
    """
    lines = C.physical_lines(source_files)
    bad = F.length("raw") - F.length(F.regexp_replace("raw", C.UTF8_REPAIR, "$1"))
    return lines.groupBy("file_id", "kind").agg(
        F.sum(bad).cast("long").alias("bad_bytes"),
        F.sum((bad > 0).cast("long")).alias("bad_lines"),
    )


def missing_token_census(source_files: DataFrame) -> DataFrame:
    """Per file, normalized column and missing-value token: how many cells spell it.

    Records with more cells than the header are left out; padded cells do
    not count; of repeated normalized names only the leftmost column counts.
    """
    recs = C.parsed_records(source_files).where(F.col("n_cells") <= F.col("n_header"))
    cells = recs.select("file_id", "header", F.posexplode("cells").alias("_pos", "token"))
    column = F.get(F.col("header"), F.col("_pos"))
    leftmost = (F.array_position("header", column) - 1) == F.col("_pos")
    found = cells.where(F.col("token").isin(list(C.MISSING_TOKENS)) & leftmost).select(
        "file_id", column.alias("column"), "token"
    )
    return found.groupBy("file_id", "column", "token").agg(F.count(F.lit(1)).alias("cells"))


def missing_columns(source_files: DataFrame) -> DataFrame:
    """One row per file and required normalized name absent from its header."""
    header = C.header_names("body")
    required = F.lit(None).cast("array<string>")
    for k in KINDS.values():
        required = F.when(F.col("kind") == F.lit(k.kind), F.array(*[F.lit(n) for n in k.required])).otherwise(
            required
        )
    files = source_files.select("file_id", "kind", header.alias("_header"), required.alias("_required"))
    absent = F.filter(F.coalesce("_required", F.array().cast("array<string>")), lambda n: ~F.array_contains("_header", n))
    return files.select("file_id", "kind", F.explode(absent).alias("missing_column"))
