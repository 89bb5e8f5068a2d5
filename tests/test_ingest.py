"""CSV ingestion checked cell for cell against Python's csv module.

Python's reader is the brute-force model: it decodes the whole file in the
driver, which is fine for the small test files and is exactly what the
Spark parse must agree with.
"""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from table_folders import data_root
from topicatlas.sources import csv_records as C
from topicatlas.sources import ingest

FOLDERS = ("sf0.001", "sf0.01", "odd")


def _decoded(body: bytes) -> str:
    s = body.decode("utf-8", errors="ignore")
    return s[1:] if s.startswith("﻿") else s


def _python_rows(body: bytes) -> list[list[str]]:
    return list(csv.reader(io.StringIO(_decoded(body), newline="")))


def _norm(name: str) -> str:
    return name.lower().replace("_", "").replace(" ", "").strip()


def _files(folder):
    return pq.read_table(os.path.join(data_root(), folder, "source_files.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_records_match_python_csv(spark, folder):
    sfiles = spark.read.parquet(os.path.join(data_root(), folder, "source_files.parquet"))
    got = {(r.file_id, r.record_no): list(r.cells) for r in C.parsed_records(sfiles).collect()}
    want = {}
    for f in _files(folder):
        for i, row in enumerate(_python_rows(f["body"])[1:], 1):
            want[(f["file_id"], i)] = row
    assert got == want


def _typed_by_python(folder: str, export: ingest.ExportKind) -> set:
    missing = set(C.MISSING_TOKENS)
    out = set()
    for f in _files(folder):
        if f["kind"] != export.kind:
            continue
        rows = _python_rows(f["body"])
        header = [_norm(h) for h in rows[0]]
        search = header[1:] if export.drop_first_column else header
        offset = 1 if export.drop_first_column else 0
        for i, row in enumerate(rows[1:], 1):
            if len(row) > len(header):
                continue
            vals = []
            for fld in export.fields:
                v = None
                if fld.source in search:
                    j = search.index(fld.source) + offset
                    v = row[j] if j < len(row) else None
                if v in missing:
                    v = None
                if v is not None and fld.kind != "string":
                    try:
                        d = float(v) if _is_decimal(v) else None
                    except ValueError:
                        d = None
                    v = d if fld.kind == "double" or d is None else int(d)
                vals.append(v)
            out.add((f["file_id"], i, *vals))
    return out


def _is_decimal(v: str) -> bool:
    return re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) is not None


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("kind", ["points", "metadata", "topic_names", "cluster_labels"])
def test_typed_tables(spark, folder, kind):
    export = ingest.KINDS[kind]
    sfiles = spark.read.parquet(os.path.join(data_root(), folder, "source_files.parquet"))
    df = ingest.typed_table(sfiles, export)
    assert df.columns == ["file_id", "record_no", *[f.name for f in export.fields]]
    got = {tuple(r) for r in df.collect()}
    want = _typed_by_python(folder, export)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_headers(spark, folder):
    sfiles = spark.read.parquet(os.path.join(data_root(), folder, "source_files.parquet"))
    got_q = {tuple(r) for r in ingest.misfit_records(sfiles).collect()}
    got_h = {tuple(r) for r in ingest.header_inventory(sfiles).collect()}
    want_q, want_h = set(), set()
    for f in _files(folder):
        rows = _python_rows(f["body"])
        n = len(rows[0])
        for i, row in enumerate(rows[1:], 1):
            if len(row) != n:
                want_q.add((f["file_id"], i, len(row), n))
        seen = set()
        for p, raw in enumerate(rows[0]):
            want_h.add((f["file_id"], p, raw, _norm(raw), _norm(raw) not in seen))
            seen.add(_norm(raw))
    assert got_q == want_q
    assert got_h == want_h


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_tokens_and_required_columns(spark, folder):
    sfiles = spark.read.parquet(os.path.join(data_root(), folder, "source_files.parquet"))
    got = {tuple(r) for r in ingest.missing_token_census(sfiles).collect()}
    got_req = {tuple(r) for r in ingest.missing_columns(sfiles).collect()}
    counts: dict = {}
    want_req = set()
    for f in _files(folder):
        rows = _python_rows(f["body"])
        header = [_norm(h) for h in rows[0]]
        for row in rows[1:]:
            if len(row) > len(header):
                continue
            for j, cell in enumerate(row):
                if cell in C.MISSING_TOKENS and header.index(header[j]) == j:
                    k = (f["file_id"], header[j], cell)
                    counts[k] = counts.get(k, 0) + 1
        for name in ingest.KINDS[f["kind"]].required:
            if name not in header:
                want_req.add((f["file_id"], f["kind"], name))
    assert got == {(*k, v) for k, v in counts.items()}
    assert got_req == want_req


def test_invalid_bytes_on_made_up_file(spark):
    # Made-up file for the test: one overlong form, one lone continuation
    # byte, a surrogate, a valid U+FFFD and a BOM.
    body = b"\xef\xbb\xbftitle,x\n" + b"a\xc0\xafb,1\n" + b"ok \xef\xbf\xbd,2\n" + b"\x80\xed\xa0\x80,3\n"
    df = spark.createDataFrame([Row(file_id=1, kind="points", file_name="made_up.csv", body=bytearray(body))])
    (r,) = ingest.invalid_bytes(df).collect()
    assert (r.bad_bytes, r.bad_lines) == (2 + 1 + 3, 2)
    (rec,) = [x for x in C.parsed_records(df).collect() if x.record_no == 2]
    assert rec.cells == ["ok �", "2"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_invalid_bytes_match_python(spark, folder):
    sfiles = spark.read.parquet(os.path.join(data_root(), folder, "source_files.parquet"))
    got = {r.file_id: (r.bad_bytes, r.bad_lines) for r in ingest.invalid_bytes(sfiles).collect()}
    want = {}
    for f in _files(folder):
        b = f["body"]
        bad = len(b) - len(b.decode("utf-8", errors="ignore").encode("utf-8"))
        lines = sum(1 for line in b.split(b"\n") if len(line.decode("utf-8", errors="ignore").encode("utf-8")) != len(line))
        want[f["file_id"]] = (bad, lines)
    assert got == want


def test_scan_csv_files_from_storage(spark, tmp_path):
    from topicatlas.sources import csv_files

    # Made-up export files: a BOM, CRLF ends, a quoted line break, an invalid
    # byte, a missing-value token, drifting header case and an overlong record.
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfTitle,Abstract,X,Y,Topic (Post_Forced),TopicName (PostForced)\r\n'
        b'"One, two","line\nbreak",1.5,-2,3.0,3_a_b_c\r\n'
        b'Bad\xff byte,NA,nan,4,x,\r\n'
        b'too,many,cells,1,2,3,4\r\n'
    )
    (tmp_path / "notes.txt").write_bytes(b"not an export")
    rows = csv_files.scan_csv(spark, str(tmp_path), "points").collect()
    got = sorted((r.record_no, r.title, r.abstract, r.x, r.y, r.topic_id, r.topic_key) for r in rows)
    assert got == [
        (1, "One, two", "line\nbreak", 1.5, -2.0, 3, "3_a_b_c"),
        (2, "Bad byte", None, None, 4.0, None, None),
    ]
    recs = csv_files.scan_csv_records(spark, str(tmp_path)).collect()
    assert sorted(r.n_cells for r in recs) == [6, 6, 7]


@pytest.mark.parametrize("block_lines", [1, 2, 3])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_cross_blocks(spark, folder, block_lines):
    sfiles = spark.read.parquet(os.path.join(data_root(), folder, "source_files.parquet"))
    got = {
        (r.file_id, r.record_no): list(r.cells)
        for r in C.parsed_records(sfiles, block_lines=block_lines).collect()
    }
    want = {}
    for f in _files(folder):
        for i, row in enumerate(_python_rows(f["body"])[1:], 1):
            want[(f["file_id"], i)] = row
    assert got == want


# Made-up exports for the test: quoted cells holding line breaks, commas and
# doubled quotes, lines that open or close quotes (including a line that is
# only a quote), CRLF endings, a byte-order mark, invalid UTF-8 bytes and a
# header whose quoted name holds a line break.
TRICKY = [
    b'title,abstract,x\n"a\nb\nc",plain,1\nd,"e ""quoted""\r\nmore",2\r\n',
    b'\xef\xbb\xbftitle,abstract\n"x\n"\n",y\n"\n"z,\xff\xfeok",w\nlast,"\n\n\n"\n',
    b'h1,h2\n"one\n",\n"\n"\n",\n"\n"\n",\nend,x',
    b'a,b\nq"uote,in"side\n"open, then""\n"" close",t\n',
    b'"Ti\ntle",Abstract\r\nA,"b\r\nc"\r\n',
]


def _tricky_files(spark):
    rows = [Row(file_id=i + 1, kind="any", file_name=f"t{i}.csv", body=bytearray(b)) for i, b in enumerate(TRICKY)]
    return spark.createDataFrame(rows)


@pytest.mark.parametrize("block_lines", [1, 2, 3, 4, 1 << 16])
def test_tricky_records_match_python_csv(spark, block_lines):
    got = {
        (r.file_id, r.record_no): list(r.cells)
        for r in C.parsed_records(_tricky_files(spark), block_lines=block_lines).collect()
    }
    want = {}
    for i, body in enumerate(TRICKY):
        for n, row in enumerate(_python_rows(body)[1:], 1):
            want[(i + 1, n)] = row
    assert got == want


def test_tricky_headers_and_bad_bytes(spark):
    files = _tricky_files(spark)
    headers = {r.file_id: r.header for r in C.parsed_records(files).select("file_id", "header").distinct().collect()}
    for i, body in enumerate(TRICKY):
        assert headers[i + 1] == [_norm(h) for h in _python_rows(body)[0]]
    bad = {r.file_id: (r.bad_bytes, r.bad_lines) for r in ingest.invalid_bytes(files).collect()}
    for i, body in enumerate(TRICKY):
        lines = body.split(b"\n")
        per_line = [len(line) - len(line.decode("utf-8", errors="ignore").encode("utf-8")) for line in lines]
        assert bad[i + 1] == (sum(per_line), sum(1 for n in per_line if n > 0))


def test_scan_csv_indexed_skips_the_index_column(spark, tmp_path):
    from topicatlas.sources import csv_files

    # Made-up export: the first column is a row index, here itself named
    # "title", which the lookup must pass over.
    (tmp_path / "p.csv").write_bytes(
        b"title,Title,Abstract,X,Y,Topic (Post_Forced),TopicName (PostForced)\n"
        b"0,First,abs one,1,2,3,k3\n"
        b"1,Second,abs two,5,6,7,k7\n"
    )
    rows = csv_files.scan_csv_indexed(spark, str(tmp_path), "points").collect()
    got = sorted((r.record_no, r.title, r.abstract, r.x, r.y, r.topic_id, r.topic_key) for r in rows)
    assert got == [(1, "First", "abs one", 1.0, 2.0, 3, "k3"), (2, "Second", "abs two", 5.0, 6.0, 7, "k7")]
    lenient = csv_files.scan_csv_lenient(spark, str(tmp_path), "points").collect()
    assert sorted(r.title for r in lenient) == ["0", "1"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_job_writes_typed_and_quarantine_from_one_parse(spark, folder, tmp_path):
    from topicatlas.jobs import ingest as jobs

    root = os.path.join(data_root(), folder)
    sfiles = spark.read.parquet(os.path.join(root, "source_files.parquet"))
    out = str(tmp_path / "points")
    typed = jobs.ingest_kind(spark, sfiles, ingest.POINTS, out)
    assert {tuple(r) for r in typed.collect()} == {tuple(r) for r in ingest.typed_table(sfiles, ingest.POINTS).collect()}
    quarantine = {tuple(r) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    kinds = {r.file_id: r.kind for r in sfiles.select("file_id", "kind").collect()}
    misfits = {tuple(r) for r in ingest.misfit_records(sfiles).collect()}
    assert quarantine == {m for m in misfits if kinds[m[0]] == "points" and m[2] > m[3]}


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
@pytest.mark.parametrize("cut", [None, 7])
def test_a_stray_quote_holds_its_line_only(spark, block_lines, cut):
    # Files made up for this test: each has a quote that nothing closes.
    many = "".join(f"{i},plain {i}\n" for i in range(4, 300))
    plain = [[str(i), f"plain {i}"] for i in range(4, 300)]
    files = [
        ('a,b\n1,"open, x\n2,y\n3,""\n' + many, [["1", "open, x"], ["2", "y"], ["3", ""], *plain]),
        ('a,b\r\n1,"two\r\nlines"\r\n2,"open, ""x\r\n' + many.replace("\n", "\r\n"), [["1", "two\r\nlines"], ["2", 'open, "x'], *plain]),
        ('a,b\n1,"two\nlines",c,"open\n2,y', [["1", "two\nlines", "c", "open"], ["2", "y"]]),
        ('a,"b\n1,x\n2,y\n', [["1", "x"], ["2", "y"]]),
        ('a,b\n1,"open at the end', [["1", "open at the end"]]),
    ]
    rows = [(i, "points", f"f{i}", t.encode()) for i, (t, _) in enumerate(files)]
    if cut:
        rows = [(1000 * i + k, kind, name, body[k * cut : (k + 1) * cut]) for i, kind, name, body in rows for k in range(-(-len(body) // cut))]
    df = spark.createDataFrame(rows, f"{'chunk_id' if cut else 'file_id'} long, kind string, file_name string, body binary")
    got = {}
    for r in C.parsed_records(df, block_lines=block_lines).collect():
        got.setdefault(r.file_id // (1000 if cut else 1), []).append((r.record_no, r.cells))
    assert {i: sorted(found) for i, found in got.items()} == {i: list(enumerate(want, 1)) for i, (_, want) in enumerate(files)}
