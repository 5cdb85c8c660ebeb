"""Property tests: random inputs checked against straightforward Python versions."""

from __future__ import annotations

import collections

from hypothesis import given, settings
from hypothesis import strategies as st

from sparktally.operators import words as wd
from sparktally.sources.post_csv import parse_post_lines
from tests.csv_sequential import parse_file

CSV_LINE = st.text(alphabet='ab",  ', max_size=12)
WHITE = ["\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", " ", "\x85", "\xa0", "\u1680", "\u2000",
         "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
# Letters with special lower-casing, and U+200B, which is not white space.
TEXT = st.lists(st.sampled_from(WHITE + ["a", "B", "\u00e9", "\u0130", "\u00df", ".", "\u03a3", "\u200b"]),
                max_size=30).map("".join)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(CSV_LINE, min_size=1, max_size=8), min_size=1, max_size=3), st.integers(1, 5))
def test_csv_parser_matches_sequential(spark, files, chunk_lines):
    rows = [(0, f"f{k}.csv", no, line) for k, content in enumerate(files) for no, line in enumerate(content, 1)]
    lines = spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, line string")
    parsed = parse_post_lines(lines, chunk_lines).collect()
    got_records = {(r.source_file, r.line_no, r.location, r.post) for r in parsed if r.reason is None}
    got_rejects = {(r.source_file, r.line_no, r.lines, r.reason) for r in parsed if r.reason is not None}
    records, rejects = set(), set()
    for k, content in enumerate(files):
        good, bad = parse_file(list(enumerate(content, 1)))
        records |= {(f"f{k}.csv", *r) for r in good}
        rejects |= {(f"f{k}.csv", *r) for r in bad}
    assert (got_records, got_rejects) == (records, rejects)


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_word_count_matches_python_split(spark, texts):
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id bigint, post string")
    got = {r.word: r["count"] for r in wd.word_count(posts).collect()}
    expected = collections.Counter(w for t in texts for w in t.lower().split())
    assert got == dict(expected)
