"""The phrase report and its relatives against plain Python over the same files."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from sparktally.operators import markers as mk
from sparktally.plans import csv_jobs, feed_jobs, place_jobs
from sparktally.streaming import feed_stream
from tests.csv_sequential import parse_file
from tests.test_murmur import scalar_murmur3
from tests.test_sketches import _marker_and_phrase, fm_brute_force

CLASSES = ("MM", "OH", "SIGH", "UM")


def csv_records(base):
    """Location and post of every well-formed record, parsed one character at a time."""
    table = pd.read_parquet(f"{base}/post_lines.parquet").sort_values(["source_file", "line_no"])
    return [(location, post) for _, lines in table.groupby("source_file")
            for _, location, post in parse_file(list(zip(lines.line_no, lines.line)))[0]]


def place_keys(base):
    places = pd.read_parquet(f"{base}/place_list.parquet").dropna(subset=["area"])
    return set(places.city + "," + places.area)


def passes_filter(keys):
    """Membership test of a 500,000-bit filter with 12 hashes over ``keys``."""
    def positions(text):
        return {scalar_murmur3(text.encode("utf-8"), seed) % 500_000 for seed in range(12)}

    bits = set().union(*map(positions, keys))
    return lambda text: positions(text) <= bits


def phrases_by_class(posts):
    found = collections.defaultdict(list)
    for post in posts:
        if hit := _marker_and_phrase(post):
            found[hit[0]].append(hit[1])
    return found


def estimates(phrases):
    return {name: fm_brute_force(phrases[name]) if phrases[name] else 0 for name in CLASSES}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_over_csv_posts(spark, request, folder):
    base = request.getfixturevalue(folder)
    records = csv_records(base)
    passes = passes_filter(place_keys(base))
    passing = {location for location in {r[0] for r in records} if passes(location)}
    got = {r.marker: r.distinct_phrases for r in csv_jobs.distinct_phrases_per_marker(spark, base).collect()}
    assert got == estimates(phrases_by_class(post for location, post in records if location in passing))


def test_exact_report_over_csv_posts(spark, small):
    keys = place_keys(small)
    phrases = phrases_by_class(post for location, post in csv_records(small) if location in keys)
    got = {r.marker: (r.occurrences, r.distinct_phrases)
           for r in csv_jobs.distinct_phrases_per_marker_exact(spark, small).collect()}
    assert got == {name: (len(phrases[name]), len(set(phrases[name]))) for name in CLASSES}


def test_streaming_report(spark, small):
    feed = pd.read_parquet(f"{small}/post_feed.parquet").dropna(subset=["location", "post"])
    passes = passes_filter(place_keys(small))
    passing = {location for location in feed.location.unique() if passes(location)}
    got = {r.marker: r.distinct_phrases
           for r in feed_stream.stream_distinct_phrases_per_marker(spark, small).collect()}
    assert got == estimates(phrases_by_class(feed.post[feed.location.isin(passing)]))


def test_estimate_accuracy(spark, small):
    feed = pd.read_parquet(f"{small}/post_feed.parquet").drop_duplicates("post_id").dropna(subset=["post"])
    phrases = phrases_by_class(feed.post)
    expected = {name: (len(set(found)), fm_brute_force(found)) for name, found in phrases.items()}
    got = {r.marker: (r.exact_distinct, r.fm_estimate, r.ratio)
           for r in feed_jobs.fm_estimate_accuracy(spark, small).collect()}
    assert got == {name: (exact, estimate, estimate / exact) for name, (exact, estimate) in expected.items()}


def test_word_count_over_csv_posts(spark, small):
    expected = collections.Counter(word for _, post in csv_records(small) for word in post.lower().split())
    assert {r.word: r["count"] for r in csv_jobs.word_count_csv_posts(spark, small).collect()} == dict(expected)


def test_false_positives_of_a_crowded_filter(spark, small, monkeypatch):
    # The usual filter admits next to nothing by mistake, so most of its other bits are set too.
    build = place_jobs.allow_list_filter
    crowd = spark.range(500_000).where("id % 20 != 0").toDF("position")
    monkeypatch.setattr(place_jobs, "allow_list_filter", lambda *table: build(*table).union(crowd).distinct())
    keys = place_keys(small)
    clear = {p for p in range(0, 500_000, 20)} - {
        scalar_murmur3(key.encode("utf-8"), seed) % 500_000 for key in keys for seed in range(12)}
    feed = pd.read_parquet(f"{small}/post_feed.parquet").drop_duplicates("post_id")
    posts = collections.Counter(feed.location.dropna())
    expected = {location: n for location, n in posts.items() if location not in keys and not any(
        scalar_murmur3(location.encode("utf-8"), seed) % 500_000 in clear for seed in range(12))}
    assert expected
    assert {r.location: r.posts for r in place_jobs.bloom_false_positives(spark, small).collect()} == expected


def test_report_from_two_csv_files_with_other_markers(spark, tmp_path):
    # Made-up posts and places.
    (tmp_path / "posts").mkdir()
    (tmp_path / "posts" / "a.csv").write_text(
        'location,post\n"Oslo,NO",wow that is big\n"Oslo,NO","so wow, that is\nnew"\n"Rome,IT",wow not listed\n'
        '"Lima,PE",yay we won it\n"Lima,PE",oh no\n"Lima,PE",broken "\n', encoding="utf-8")
    (tmp_path / "places.csv").write_text("Oslo,NO,capital\nLima,PE\nno area\n", encoding="utf-8")
    patterns = {"JOY": "ya+y", "AWE": r"wow(?= |\z)", "NONE": "zzz"}
    report = csv_jobs.distinct_phrases_from_files(
        spark, str(tmp_path / "posts"), str(tmp_path / "places.csv"), patterns)
    assert {r.marker: r.distinct_phrases for r in report.collect()} == {
        "AWE": fm_brute_force(["that is big"]), "JOY": fm_brute_force(["we won it"]), "NONE": 0}


def test_markers_of_other_classes(spark):
    posts = spark.createDataFrame([(1, "so YAAY we won"), (2, "oh wow"), (3, "wowza yay")], "post_id int, post string")
    found = mk.marked_only(posts, keep=("post_id",), patterns={"JOY": "ya+y", "AWE": r"wow(?= |\z)"}).collect()
    assert {(r.post_id, r.marker, r.pos, r.phrase) for r in found} == {
        (1, "JOY", 2, "we won"), (2, "AWE", 2, "null"), (3, "JOY", 2, "null")}
