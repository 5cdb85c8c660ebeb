"""Word and marker rules on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from sparktally.operators import markers as mk
from sparktally.operators import words as wd


def test_word_split_and_case(spark):
    posts = spark.createDataFrame(
        [(1, "Rain rain RAIN."), (2, "a\tb a\u001cb"), (3, ""), (4, "   "), (5, None),
         (6, "time time. 　time -")],
        "post_id bigint, post string",
    )
    got = {r.word: r["count"] for r in wd.word_count(posts).collect()}
    assert got == {"rain": 2, "rain.": 1, "a": 2, "b": 2, "time": 2, "time.": 1, "-": 1}


def test_tokenize_positions_skip_empty_words(spark):
    posts = spark.createDataFrame([(1, "  Ab  c\n")], "post_id bigint, post string")
    assert [(r.pos, r.word) for r in wd.tokenize(posts).orderBy("pos").collect()] == [(1, "ab"), (2, "c")]


PHRASE_CASES = [
    ("mmm that was good food", "MM", "that was good"),
    ("well OH! no", "OH", "no"),
    ("huh?! What Now.", "UM", "What Now."),
    ("sigh um a b c", "SIGH", "um a b"),
    ("ohio is big", "OH", "is big"),
    ("umbrella day", "UM", "day"),
    ("ughhh a", "SIGH", "a"),
    ("go ahead", "OH", "null"),
    ("hmm  a b", "UM", " a b"),
    ("um ", "UM", ""),
    ("x Mmm!!\n y", "MM", "y"),
    ("uh.\n", "SIGH", "null"),
]
NO_MARKER = ["mmmx a b", "uhh a b", "sight a", "m a", "a\tum b", "", "x\u00a0oh y", "sigh\n\n a"]


def test_first_marker_and_phrase(spark):
    rows = [(i, text) for i, (text, _, _) in enumerate(PHRASE_CASES)]
    rows += [(100 + i, text) for i, text in enumerate(NO_MARKER)] + [(200, None)]
    posts = spark.createDataFrame(rows, "post_id bigint, post string")
    got = {r.post_id: (r.marker, r.phrase) for r in mk.following_phrase(posts).collect()}
    assert got == {i: (m, p) for i, (_, m, p) in enumerate(PHRASE_CASES)}


def test_marker_position_counts_empty_tokens(spark):
    posts = spark.createDataFrame([(1, "a  b oh c")], "post_id bigint, post string")
    assert mk.first_marker(posts).first().pos == 4


def test_daily_report_zero_fills_every_day_and_class(spark):
    posts = spark.createDataFrame(
        [(1, "2026-01-01 10:00:00", "oh x"), (2, "2026-01-03 23:59:59", "mm")],
        "post_id bigint, posted_at string, post string",
    ).withColumn("posted_at", F.to_timestamp("posted_at"))
    rows = mk.daily_marker_report(posts).collect()
    assert len(rows) == 12
    assert sum(r.posts for r in rows) == 2


def test_days_are_utc_whatever_the_session_zone(spark):
    posts = spark.createDataFrame(
        [(1, "2026-01-01 23:30:00", "oh x"), (2, "2026-01-02 00:30:00", "mm")],
        "post_id bigint, posted_at string, post string",
    ).withColumn("posted_at", F.to_utc_timestamp(F.to_timestamp("posted_at"), "UTC"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc_rows = sorted(tuple(r) for r in mk.daily_marker_report(posts).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other_rows = sorted(tuple(r) for r in mk.daily_marker_report(posts).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc_rows == other_rows
    assert [r for r in utc_rows if r[2]] == [
        (datetime.date(2026, 1, 1), "OH", 1), (datetime.date(2026, 1, 2), "MM", 1)
    ]
