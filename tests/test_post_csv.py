"""The window-scan CSV parser against a sequential parser, on hand-made and odd files."""

from __future__ import annotations

import pandas as pd
import pytest

from sparktally.plans import csv_jobs
from sparktally.sources.post_csv import parse_post_lines, read_csv_folder_lines, write_post_csv
from tests.csv_sequential import parse_file

# Made-up file content exercising every quoting rule.
HAND_FILE = [
    "location,post",
    '"Oslo, NO",plain post',
    '"Rome, IT","quoted, with comma"',
    "",
    '"Lima, PE","spans',
    "two lines",
    ' and ""three"""',
    '"Kyiv, UA","bad"x',
    "only one field",
    "   ",
    'a"b,c"d,extra,fields',
    '"Nice, FR",',
    '"Bern, CH","never closed',
    "rest of file",
]


def _expected(files: dict[str, list[str]]):
    records, rejects = set(), set()
    for name, content in files.items():
        got, bad = parse_file(list(enumerate(content, start=1)))
        records |= {(name, *r) for r in got}
        rejects |= {(name, *r) for r in bad}
    return records, rejects


def _parse(spark, files: dict[str, list[str]], chunk_lines: int = 4096):
    rows = [(k, name, no, line) for k, (name, content) in enumerate(files.items())
            for no, line in enumerate(content, start=1)]
    lines = spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, line string")
    parsed = parse_post_lines(lines, chunk_lines).collect()
    records = {(r.source_file, r.line_no, r.location, r.post) for r in parsed if r.reason is None}
    rejects = {(r.source_file, r.line_no, r.lines, r.reason) for r in parsed if r.reason is not None}
    return records, rejects


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 4096])
def test_hand_made_file(spark, chunk_lines):
    files = {"f1.csv": HAND_FILE, "f2.csv": ['"x, y",z', '"open']}
    assert _parse(spark, files, chunk_lines) == _expected(files)
    records, rejects = _parse(spark, files)
    assert ("f1.csv", 5, "Lima, PE", 'spans\ntwo lines\n and "three"') in records
    assert {r[3] for r in rejects} == {"bad_quote", "too_few_fields", "open_quote"}


def test_small_chunks_match_sequential_parser(spark, odd):
    table = pd.read_parquet(f"{odd}/post_lines.parquet").sort_values(["source_file", "line_no"])
    files = {name: list(g.line) for name, g in table.groupby("source_file")}
    lines = spark.read.parquet(f"{odd}/post_lines.parquet")
    parsed = parse_post_lines(lines, chunk_lines=7).collect()
    records = {(r.source_file, r.line_no, r.location, r.post) for r in parsed if r.reason is None}
    rejects = {(r.source_file, r.line_no, r.lines, r.reason) for r in parsed if r.reason is not None}
    assert (records, rejects) == _expected(files)


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_matches_sequential_parser(spark, request, folder):
    base = request.getfixturevalue(folder)
    table = pd.read_parquet(f"{base}/post_lines.parquet").sort_values(["source_file", "line_no"])
    files = {name: list(g.line) for name, g in table.groupby("source_file")}
    assert all((g.line_no.diff().dropna() == 1).all() for _, g in table.groupby("source_file"))
    parsed = csv_jobs.parsed_post_csv(spark, base).collect()
    records = {(r.source_file, r.line_no, r.location, r.post) for r in parsed if r.reason is None}
    rejects = {(r.source_file, r.line_no, r.lines, r.reason) for r in parsed if r.reason is not None}
    assert (records, rejects) == _expected(files)


def test_lines_are_accounted_for_once(spark, odd):
    table = pd.read_parquet(f"{odd}/post_lines.parquet")
    parsed = csv_jobs.parsed_post_csv(spark, odd).collect()
    skipped = ((table.line == "") | ((table.line_no == 1) & (table.line == "location,post"))).sum()
    # Skipped lines inside quoted fields still belong to their records, so compare totals.
    assert sum(r.lines for r in parsed) + skipped >= len(table)
    assert sum(r.lines for r in parsed) <= len(table)


def test_write_then_read_round_trip(spark, tmp_path):
    # Made-up posts with every character the writer must protect.
    rows = [("Oslo, NO", 'he said "hi", then\nleft'), ("a,b", " edge "), ("c", None),
            ("d", "tab\there nbsp"), ("e", ""), ("日本, JP", "😀 ok")]
    df = spark.createDataFrame(rows, "location string, post string")
    folder = str(tmp_path / "csv")
    write_post_csv(df, folder)
    back = parse_post_lines(read_csv_folder_lines(spark, folder))
    got = sorted((r.location, r.post) for r in back.where("reason is null").collect())
    assert got == sorted((loc, post or "") for loc, post in rows)


def test_lines_of_a_file_read_in_many_splits_are_numbered_exactly(spark, tmp_path):
    folder = tmp_path / "split"
    folder.mkdir()
    (folder / "big.csv").write_text("".join(f"n{i},{'x' * (i % 37)}\n" for i in range(1, 5001)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_csv_folder_lines(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 10
        rows = lines.select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.line.split(",")[0]) for r in rows) == [(i, f"n{i}") for i in range(1, 5001)]
