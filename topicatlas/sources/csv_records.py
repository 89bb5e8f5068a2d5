"""Parsing raw CSV exports held as whole-file binary cells.

Each source row holds one exported file.  Its task only splits the bytes
into physical lines at LF; the lines are then spread over tasks by (file,
block of lines), so one large file is parsed by many tasks:

1. decode: each line read one-to-one as ISO-8859-1, every byte that is not
   part of a well-formed UTF-8 sequence deleted by one regular expression,
   then re-read as UTF-8; the file's first line loses a byte-order mark.
   No UTF-8 sequence holds the byte 0x0A, so this equals repairing the file.
2. records: a record ends at LF or CRLF outside double quotes.  Whether a
   line starts inside a quoted stretch depends on every line before it; each
   line's effect on that state is found by one regular expression, and the
   states are resolved by a scan inside each block and then across the
   blocks of a file (one small row per block).  Lines that form a record by
   themselves stay where they are; only the lines of a record that spans
   lines are grouped, by the record's first line.
3. cells: split at commas outside double quotes, quotes removed and doubled
   quotes made single.

A quote that nothing closes up to the end of the file holds the rest of its
line only: its cell ends there, and later lines are records of their own.  So
one stray quote never turns the rest of a large file into a single record.

The header is the first record.  Its names are normalized (lower-cased,
spaces and underscores removed, trimmed) and a data cell is found by the
position of the leftmost header cell with the wanted normalized name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicatlas import tables
from topicatlas.functions.scalars import WHITESPACE_RUN
from topicatlas.sources.sinks import materialize

# Well-formed UTF-8 sequences (no overlong forms, no surrogates, nothing
# above U+10FFFF), kept as group 1, or any other byte of 0x80-0xFF, deleted.
# Applied to text decoded as ISO-8859-1, where each char is one byte.
UTF8_REPAIR = (
    r"([\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2})"
    r"|[\x80-\xFF]"
)

# A cell opens a quoted stretch only at its start; the stretch may hold
# commas, line breaks and doubled quotes.  A quote later in a cell is an
# ordinary character, and so is a carriage return not followed by LF.
_Q = r'"(?:[^"]++|"")*+"(?:[^,\r\n]++|\r(?!\n))*+'
_U = r'(?:[^,\r\n"]|\r(?!\n))(?:[^,\r\n]++|\r(?!\n))*+'
_CELL_IN_TEXT = f"(?:{_Q}|{_U})?+"

# One record: cells separated by commas, ended by LF, CRLF or the end of text.
RECORD = f"({_CELL_IN_TEXT}(?:,{_CELL_IN_TEXT})*+)(?:\r\n|\n|$)"

# One cell of an isolated record, preceded by its comma (the record is given
# a leading comma).  A quoted stretch that isn't closed runs to the record's end.
CELL = r',((?:"(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,"][^,]*+)?+)'

# Cell texts read as missing.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "nan", "NaN", "null", "None", "n/a", "<NA>")

# Decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

LATIN1 = "ISO-8859-1"


def repaired_latin1(body) -> Column:
    """The file as ISO-8859-1 text with invalid UTF-8 bytes removed."""
    return F.regexp_replace(F.decode(body, LATIN1), UTF8_REPAIR, "$1")


def decode_utf8(body) -> Column:
    """File bytes as text: invalid UTF-8 bytes deleted, valid ones (U+FFFD too) kept, BOM dropped."""
    text = F.decode(F.encode(repaired_latin1(body), LATIN1), "UTF-8")
    return F.regexp_replace(text, "^﻿", "")


# A cell that opens with a quote: the quoted stretch and any text after it.
_QUOTED_CELL = r'(?s)^"((?:[^"]++|"")*+)(?:"(.*+))?\z'


def unquote(cell: Column) -> Column:
    """Cell text: a quoted stretch loses its quotes, doubled quotes become single.

    Text after the closing quote (malformed, but present in exports) is kept
    as written, as common CSV readers do.
    """
    inner = F.replace(F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_extract(cell, _QUOTED_CELL, 2)
    return F.when(cell.rlike(_QUOTED_CELL), F.concat(inner, rest)).otherwise(cell)


def split_cells(record) -> Column:
    """Cells of one record, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), 1)
    return F.transform(raw, unquote)


def normalize_header_name(c) -> Column:
    """Lower-cased, spaces and underscores removed, surrounding whitespace trimmed."""
    squeezed = F.replace(F.replace(F.lower(c), F.lit("_"), F.lit("")), F.lit(" "), F.lit(""))
    return F.regexp_replace(squeezed, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


# A line read from a cell start that ends inside an open quoted stretch: the
# cells before the last are complete, the last opens a quote never closed.
OPEN_AT_END = f'^(?:{_CELL_IN_TEXT},)*+"(?:[^"]++|"")*+\\z'

# Physical lines per block: the unit of the two-level scan that finds where
# records start.  A block is one window partition, so it bounds the rows any
# one task sorts, however large the file.
BLOCK_LINES = 1 << 16
# Successive chunk_ids whose line breaks are summed together.
PIECE_RUN = 4096


def _utf8_line(raw: Column, first: Column) -> Column:
    """A physical line (ISO-8859-1 text) repaired and read as UTF-8; the first loses a BOM.

    Lines split at LF repair exactly as the whole file does: no UTF-8
    sequence holds the byte 0x0A.
    """
    text = F.decode(F.encode(F.regexp_replace(raw, UTF8_REPAIR, "$1"), LATIN1), "UTF-8")
    return F.when(first, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def _ends_open(text: Column) -> Column:
    return text.rlike(OPEN_AT_END)


def _without_final_cr(text: Column) -> Column:
    """The text less one trailing carriage return (the CR of a CRLF)."""
    return F.regexp_replace(text, "\r\\z", "")


def first_record(body) -> Column:
    """The header record of a file: its first line when that line closes every
    quote or nothing later does, else the first record of the whole repaired text."""
    latin = F.decode(body, LATIN1)
    line = _utf8_line(F.substring_index(latin, "\n", 1), F.lit(True))
    has_lf = F.instr(latin, "\n") > 0
    one_line = F.when(has_lf, _without_final_cr(line)).otherwise(line)
    whole = F.regexp_extract(decode_utf8(body), "^" + RECORD, 1)
    return F.when(~_ends_open(line) | (whole == ""), one_line).otherwise(whole)


def header_names(body) -> Column:
    """Normalized header names of a file."""
    return F.transform(split_cells(first_record(body)), normalize_header_name)


def physical_lines(source_files: DataFrame, kinds: Sequence[str] | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per physical line (split at LF) of every file, spread over tasks.

    The file's task only splits the bytes; lines are then hash-partitioned by
    (file, block of `block_lines` lines), so the byte repair and parsing of
    one large file run in many tasks.  Columns: file_id, kind, line_no,
    last (the final piece after the last LF), raw (ISO-8859-1 text), _block,
    _hdr (the normalized header, on line 0 only).
    """
    files = source_files
    if kinds is not None:
        files = files.where(F.col("kind").isin(list(kinds)))
    split = files.select(
        "file_id",
        "kind",
        header_names("body").alias("_h"),
        F.split(F.decode("body", LATIN1), "\n", -1).alias("_parts"),
    )
    lines = split.select(
        "file_id", "kind", "_h", F.size("_parts").alias("_n"), F.posexplode("_parts").alias("line_no", "raw")
    )
    lines = lines.select(
        "file_id",
        "kind",
        F.col("line_no").cast("long").alias("line_no"),
        (F.col("line_no") == F.col("_n") - 1).alias("last"),
        "raw",
        F.floor(F.col("line_no") / F.lit(block_lines)).cast("long").alias("_block"),
        F.when(F.col("line_no") == 0, F.col("_h")).alias("_hdr"),
    )
    return lines.repartition("file_id", "_block")


def piece_lines(pieces: DataFrame, kinds: Sequence[str] | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """`physical_lines` of files that lie in pieces, without putting a file together.

    Pieces (chunk_id, kind, file_name, body) of equal kind and name, in order
    of chunk_id, are one file; its `file_id` is the lowest chunk_id.  Each
    piece is split by itself, and only lines that a cut divides are joined.
    Line numbers come from the line breaks in earlier pieces, summed within
    runs of pieces and then over the runs.  `_hdr` is null: the header is the
    record numbered 0.
    """
    if kinds is not None:
        pieces = pieces.where(F.col("kind").isin(list(kinds)))
    parts = F.split(F.decode("body", LATIN1), "\n", -1)
    file, run = ["kind", "file_name"], F.floor(F.col("chunk_id") / F.lit(PIECE_RUN)).alias("_run")
    breaks = pieces.select(*file, run, "chunk_id", (F.size(parts) - 1).cast("long").alias("_n"))
    in_file, in_run = Window.partitionBy(*file), Window.partitionBy(*file, "_run").orderBy("chunk_id")
    runs = breaks.groupBy(*file, "_run").agg(F.sum("_n").alias("_sum"), F.min("chunk_id").alias("_least"))
    runs = runs.select(
        *file,
        "_run",
        F.min("_least").over(in_file).alias("file_id"),
        F.sum("_sum").over(in_file).alias("_last_line"),
        (F.sum("_sum").over(in_file.orderBy("_run")) - F.col("_sum")).alias("_run_start"),
    )
    starts = breaks.withColumn("_start", F.sum("_n").over(in_run) - F.col("_n")).join(runs, [*file, "_run"])
    starts = starts.select("chunk_id", "file_id", "_n", "_last_line", (F.col("_start") + F.col("_run_start")).alias("_start"))
    found = pieces.select("chunk_id", "kind", parts.alias("_parts")).join(starts, "chunk_id")
    found = found.select("chunk_id", "file_id", "kind", "_n", "_start", "_last_line", F.posexplode("_parts").alias("_pos", "raw"))
    found = found.withColumn("line_no", F.col("_start") + F.col("_pos"))
    at_cut = (F.col("_pos") == 0) | (F.col("_pos") == F.col("_n"))
    in_order = F.sort_array(F.collect_list(F.struct("chunk_id", "raw")))
    keys = ["file_id", "kind", "line_no", "_last_line"]
    joined = found.where(at_cut).groupBy(*keys).agg(F.array_join(in_order["raw"], "").alias("raw"))
    lines = found.where(~at_cut).select(*keys, "raw").unionByName(joined)
    return lines.select(
        "file_id",
        "kind",
        "line_no",
        (F.col("line_no") == F.col("_last_line")).alias("last"),
        "raw",
        F.floor(F.col("line_no") / F.lit(block_lines)).cast("long").alias("_block"),
        F.lit(None).cast("array<string>").alias("_hdr"),
    ).repartition("file_id", "_block")


def _line_states(lines: DataFrame) -> DataFrame:
    """Per line, the quote state at its start as far as its own block tells.

    A line maps the state at its start (0 outside quotes, 1 inside) to the
    state at its end: f0 from 0, f1 from 1 (the line read after an opening
    quote).  Such a map is constant, identity or negation, so the state at a
    line's start is the value of the last constant line before it in the
    block, flipped once per negation since; without one, the block's
    starting state flipped once per negation since the block began.  Both
    possible starting states (v = 0, 1) are carried until the block's is known.
    """
    w = Window.partitionBy("file_id", "_block").orderBy("line_no")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    text = _utf8_line(F.col("raw"), F.col("line_no") == 0)
    df = lines.withColumn("_t", text)
    df = df.withColumns(
        {
            "_f0": _ends_open(F.col("_t")).cast("int"),
            "_f1": _ends_open(F.concat(F.lit('"'), F.col("_t"))).cast("int"),
        }
    )
    df = df.withColumns(
        {
            "_const": F.col("_f0") == F.col("_f1"),
            "_neg": ((F.col("_f0") == 1) & (F.col("_f1") == 0)).cast("int"),
        }
    )
    df = df.withColumn("_negs", F.sum("_neg").over(upto))
    last_const = F.last(F.when(F.col("_const"), F.struct(F.col("_negs").alias("n"), F.col("_f0").alias("c"))), True)
    df = df.withColumn("_lc", last_const.over(before))
    negs_before = F.col("_negs") - F.col("_neg")
    df = df.withColumns(
        {
            "_known": F.when(
                F.col("_lc").isNotNull(), F.col("_lc.c").bitwiseXOR(((negs_before - F.col("_lc.n")) % 2).cast("int"))
            ),
            "_par": (negs_before % 2).cast("int"),
            "_empty_end": F.col("last") & (F.col("raw") == ""),
        }
    )
    # A line whose in-block state is 0 and that ends outside quotes from 0 is
    # a whole record whatever the block's starting state.
    alone = (F.col("_known") == 0) & (F.col("_f0") == 0) & ~F.col("_empty_end")
    df = df.withColumn("_alone", F.coalesce(alone, F.lit(False)))
    for v in (0, 1):
        state = F.coalesce(F.col("_known"), F.col("_par").bitwiseXOR(F.lit(v)))
        df = df.withColumn(f"_start{v}", (state == 0) & ~F.col("_empty_end"))
    for v in (0, 1):
        df = df.withColumns(
            {
                f"_cnt{v}": F.sum(F.col(f"_start{v}").cast("long")).over(upto),
                f"_ls{v}": F.max(F.when(F.col(f"_start{v}"), F.col("line_no"))).over(upto),
            }
        )
    return df


def _block_starts(states: DataFrame) -> DataFrame:
    """Per block: its starting quote state, records begun before it, the last
    record-start line before it, and the file's header.  `_stray` is the line
    of a quote that the file never closes, if there is one: the last line that
    ends open when read from a cell's start.

    A block maps states like a line does; the per-file scan over blocks is
    the same last-constant-and-parity rule, on one row per block.
    """
    blocks = states.groupBy("file_id", "_block").agg(
        F.max(F.col("_const").cast("int")).alias("_any_const"),
        F.max(F.when(F.col("_const"), F.struct("line_no", F.col("_f0").alias("c"), F.col("_negs").alias("n")))).alias(
            "_lastc"
        ),
        F.sum("_neg").alias("_neg_total"),
        F.sum(F.col("_start0").cast("long")).alias("_starts0"),
        F.sum(F.col("_start1").cast("long")).alias("_starts1"),
        F.max("_ls0").alias("_last0"),
        F.max("_ls1").alias("_last1"),
        F.first("_hdr", True).alias("_hdr"),
        F.max(F.when(F.col("_f0") == 1, F.col("line_no"))).alias("_opened"),
    )
    const = F.col("_any_const") == 1
    blocks = blocks.withColumns(
        {
            "_out": F.col("_lastc.c").bitwiseXOR(((F.col("_neg_total") - F.col("_lastc.n")) % 2).cast("int")),
            "_pb": F.when(const, F.lit(0)).otherwise((F.col("_neg_total") % 2).cast("int")),
        }
    )
    w = Window.partitionBy("file_id").orderBy("_block")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_cum", F.sum("_pb").over(upto))
    blocks = blocks.withColumns(
        {
            "_lcb": F.last(F.when(const, F.struct(F.col("_cum").alias("n"), F.col("_out").alias("c"))), True).over(before),
            "_header": F.first("_hdr", True).over(upto),
        }
    )
    cum_before = F.col("_cum") - F.col("_pb")
    s_b = F.when(
        F.col("_lcb").isNotNull(), F.col("_lcb.c").bitwiseXOR(((cum_before - F.col("_lcb.n")) % 2).cast("int"))
    ).otherwise((cum_before % 2).cast("int"))
    blocks = blocks.withColumn("_sb", s_b)
    starts = F.when(F.col("_sb") == 0, F.col("_starts0")).otherwise(F.col("_starts1"))
    last = F.when(F.col("_sb") == 0, F.col("_last0")).otherwise(F.col("_last1"))
    blocks = blocks.withColumns(
        {
            "_recs_before": F.coalesce(F.sum(starts).over(before), F.lit(0).cast("long")),
            "_start_before": F.max(last).over(before),
        }
    )
    whole_file = Window.partitionBy("file_id")
    blocks = blocks.withColumn("_eb", F.when(const, F.col("_out")).otherwise(F.col("_sb").bitwiseXOR(F.col("_pb"))))
    ends_open = F.max_by("_eb", "_block").over(whole_file) == 1
    blocks = blocks.withColumn("_stray", F.when(ends_open, F.max("_opened").over(whole_file)))
    return blocks.select("file_id", "_block", "_sb", "_recs_before", "_start_before", "_header", "_stray")


def records(
    source_files: DataFrame,
    kinds: Sequence[str] | None = None,
    block_lines: int = BLOCK_LINES,
    work_dir: str | None = None,
) -> DataFrame:
    """Every record of every file: file_id, kind, record_no (0 for the header), record, header.

    Records end at LF or CRLF outside double quotes.  The per-line states
    are written once as a table under `work_dir` (by default a fresh folder
    under the session's shared folder), so the source is read and parsed
    once: the block scan reads only the small state columns of that table,
    and the records are cut from it.  A line that both starts and ends
    outside quotes is a record by itself and never leaves its partition;
    only lines of records that span lines are grouped, by their record's
    first line, so a group holds one record.

    Files may also lie in pieces (see `piece_lines`); `header` is then null.
    """
    work = work_dir or tables.new_output_dir(source_files.sparkSession, "csv_lines")
    lines = piece_lines if "chunk_id" in source_files.columns else physical_lines
    states = materialize(_line_states(lines(source_files, kinds, block_lines)), work)
    blocks = _block_starts(states)
    keys = ["file_id", "_block"]
    return _cut_records(states.join(blocks, keys), states.where(F.col("_alone") == F.lit(False)).join(blocks, keys))


def _cut_records(lines: DataFrame, maybe_spanning: DataFrame) -> DataFrame:
    """Records from lines that know their block's state: single lines as they
    are, the lines of a spanning record joined by LF in line order."""
    lines = _resolved(lines)
    maybe_spanning = _resolved(maybe_spanning)
    single = F.col("_is_start") & (F.col("_e") == 0)
    alone = lines.where(single).select(
        "file_id", "kind", F.col("_rec").alias("record_no"), F.col("_piece").alias("record"), F.col("_header").alias("header")
    )
    spanning = (
        maybe_spanning.where(~single & ~(F.col("_empty_end") & (F.col("_s") == 0)))
        .groupBy("file_id", "kind", "_first")
        .agg(
            F.array_sort(F.collect_list(F.struct("line_no", "_piece"))).alias("_pieces"),
            F.max(F.when(F.col("_is_start"), F.col("_rec"))).alias("record_no"),
            F.first("_header", True).alias("header"),
        )
        .select(
            "file_id",
            "kind",
            "record_no",
            F.array_join(F.transform("_pieces", lambda p: p["_piece"]), "\n").alias("record"),
            "header",
        )
    )
    return alone.unionByName(spanning)


def _resolved(lines: DataFrame) -> DataFrame:
    """Per line, with its block's state known: start and end state, whether it
    starts a record, the record's number and first line, and its text less
    the CR of a closing CRLF."""
    start_state = F.coalesce(F.col("_known"), F.col("_par").bitwiseXOR(F.col("_sb")))
    lines = lines.withColumn("_s", start_state)
    v0 = F.col("_sb") == 0
    lines = lines.withColumns(
        {
            "_e": F.when(F.col("_s") == 0, F.col("_f0")).otherwise(F.col("_f1")),
            "_is_start": F.when(v0, F.col("_start0")).otherwise(F.col("_start1")),
            "_rec": F.col("_recs_before") + F.when(v0, F.col("_cnt0")).otherwise(F.col("_cnt1")) - 1,
            "_first": F.coalesce(F.when(v0, F.col("_ls0")).otherwise(F.col("_ls1")), F.col("_start_before")),
        }
    )
    # Lines after a quote that is never closed hold no other, so each is a record.
    beyond = F.coalesce(F.col("line_no") > F.col("_stray"), F.lit(False))
    lines = lines.withColumns(
        {
            "_s": F.when(beyond, F.lit(0)).otherwise(F.col("_s")),
            "_e": F.when(beyond | F.coalesce(F.col("line_no") == F.col("_stray"), F.lit(False)), F.lit(0)).otherwise(F.col("_e")),
            "_is_start": F.when(beyond, ~F.col("_empty_end")).otherwise(F.col("_is_start")),
            "_rec": F.when(beyond, F.col("_rec") + F.col("line_no") - F.col("_stray")).otherwise(F.col("_rec")),
            "_first": F.when(beyond, F.col("line_no")).otherwise(F.col("_first")),
        }
    )
    ends_record = (F.col("_e") == 0) & ~F.col("last")
    lines = lines.withColumn("_piece", F.when(ends_record, _without_final_cr(F.col("_t"))).otherwise(F.col("_t")))
    return lines


def parsed_records(
    source_files: DataFrame,
    kinds: Sequence[str] | None = None,
    block_lines: int = BLOCK_LINES,
    work_dir: str | None = None,
) -> DataFrame:
    """One row per data record of each file.

    Columns: file_id, kind, record_no (1-based position after the header),
    cells (unquoted text), n_cells, header (normalized names), n_header.
    """
    found = records(source_files, kinds, block_lines, work_dir)
    recs = found.where(F.col("record_no") >= 1)
    if "chunk_id" in source_files.columns:
        names = F.transform(split_cells("record"), normalize_header_name).alias("header")
        headers = found.where(F.col("record_no") == 0).select("file_id", names)
        # One small row a file; a shuffle by file would gather each file in one task.
        recs = recs.drop("header").join(F.broadcast(headers), "file_id")
    return recs.select(
        "file_id",
        "kind",
        F.col("record_no").cast("long").alias("record_no"),
        split_cells("record").alias("cells"),
        "header",
    ).withColumns({"n_cells": F.size("cells").cast("long"), "n_header": F.size("header").cast("long")})


def header_cells(source_files: DataFrame) -> DataFrame:
    """One row per header cell: file_id, kind, position (0-based), raw_name, normalized, kept."""
    first = source_files.select("file_id", "kind", split_cells(first_record("body")).alias("_cells"))
    first = first.withColumn("_norm", F.transform("_cells", normalize_header_name))
    cells = first.select("file_id", "kind", "_norm", F.posexplode("_cells").alias("position", "raw_name"))
    norm = normalize_header_name(F.col("raw_name"))
    return cells.select(
        "file_id",
        "kind",
        F.col("position").cast("long").alias("position"),
        "raw_name",
        norm.alias("normalized"),
        ((F.array_position("_norm", norm) - 1) == F.col("position")).alias("kept"),
    )


def column_index(header: Column, name: str, skip_first: bool = False) -> Column:
    """0-based position of the leftmost header cell named `name`, or -1."""
    if skip_first:
        pos = F.array_position(F.slice(header, 2, 1 << 30), F.lit(name))
        return F.when(pos > 0, pos).otherwise(F.lit(-1)).cast("int")
    return (F.array_position(header, F.lit(name)) - 1).cast("int")


def cell_of(cells: Column, header: Column, name: str, skip_first: bool = False) -> Column:
    """The cell under the leftmost column named `name`; null if absent or padded."""
    idx = column_index(header, name, skip_first)
    return F.when(idx >= 0, F.get(cells, idx))


def missing_to_null(c: Column) -> Column:
    """Null for cells that read as missing."""
    return F.when(~c.isin(list(MISSING_TOKENS)), c)


def parse_double(c: Column) -> Column:
    """Decimal text as double; anything else null."""
    return F.when(c.rlike(DECIMAL), c.cast("double"))


def parse_long(c: Column) -> Column:
    """Decimal text truncated toward zero to a long ('2019.0' gives 2019); else null.

    Exact over the whole range of a long: the text never passes through a
    double.  Numbers beyond that range give null.
    """
    whole = F.regexp_extract(c, r"^[+-]?\d*", 0)
    plain = F.when(whole.rlike(r"\d"), whole.try_cast("long")).otherwise(F.lit(0).cast("long"))
    with_exponent = c.try_cast("decimal(38,18)").try_cast("long")
    return F.when(c.rlike(DECIMAL), F.when(c.rlike("[eE]"), with_exponent).otherwise(plain))
