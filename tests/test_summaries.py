"""Summaries saved batch by batch give what the whole data gives, within their stated bounds."""

from __future__ import annotations

import collections
import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktally.functions.murmur import murmur3_32, trailing_zeros
from sparktally.operators import sets
from sparktally.operators.counting_filter import change_filter, filter_uses, start_filter
from sparktally.operators.frequent import frequent_items, merge_summaries, summarize
from sparktally.operators.sketches import bloom_build
from sparktally.plans import feed_jobs, summary_jobs
from sparktally.sources.feed import read_post_feed


def _estimate(phrases):
    """The Flajolet-Martin estimate of a set of phrases, written out in NumPy."""
    if not phrases:
        return 0
    maxima = trailing_zeros(murmur3_32(sorted(phrases), np.arange(225))).max(axis=0)
    return int(2 ** np.median(maxima.reshape(9, 25).mean(axis=1)))


def test_rolling_estimates_equal_sketching_each_window(spark, small, tmp_path):
    feed = read_post_feed(spark, small).select("post_id", "posted_at", "post")
    table = str(tmp_path / "sketches")
    for batch in range(3):
        for _ in range(2):  # Saving a batch again changes nothing.
            summary_jobs.save_daily_sketches(feed.where(F.col("post_id") % 3 == batch), table, str(batch))
    got = {(row.day, row.marker): row.distinct_phrases for row in summary_jobs.rolling_estimates(spark, table).collect()}
    phrases = collections.defaultdict(set)
    dated = feed_jobs.following_phrase(spark, small).join(feed.select("post_id", F.to_date("posted_at").alias("day")), "post_id")
    for row in dated.distinct().collect():
        for later in range(7):
            phrases[row.day + datetime.timedelta(later), row.marker].add(row.phrase)
    first, last = feed.agg(F.to_date(F.min("posted_at")), F.to_date(F.max("posted_at"))).first()
    days = [first + datetime.timedelta(n) for n in range((last - first).days + 1)]
    assert got == {(day, marker): _estimate(phrases[day, marker]) for day in days for marker in ("MM", "OH", "SIGH", "UM")}


def test_rolling_estimates_of_odd_feeds(spark, tmp_path):
    schema = "posted_at timestamp, post string"
    day = datetime.datetime(2026, 1, 5, 12)
    summary_jobs.save_daily_sketches(spark.createDataFrame([], schema), str(tmp_path / "none"), "0")
    assert summary_jobs.rolling_estimates(spark, str(tmp_path / "none")).count() == 0
    posts = [(day, None), (day + datetime.timedelta(2), "um yes"), (None, "um no")]
    summary_jobs.save_daily_sketches(spark.createDataFrame(posts, schema), str(tmp_path / "few"), "0")
    rows = summary_jobs.rolling_estimates(spark, str(tmp_path / "few")).where("marker = 'UM'").orderBy("day").collect()
    assert [row.distinct_phrases for row in rows] == [0, 0, 1]


@pytest.mark.parametrize("batches", [1, 4])
def test_frequent_items_keep_their_bounds(spark, batches):
    draw = random.Random(batches)
    rows = [("x", f"p{int(draw.paretovariate(0.6)) % 900}") for _ in range(6000)] + [(None, "a"), (None, "a"), (None, "b"), ("y", None), ("y", None)]
    draw.shuffle(rows)
    counters, share = 100, 0.02
    parts = [spark.createDataFrame(rows[batch::batches], "place string, phrase string") for batch in range(batches)]
    summaries = [summarize(part, "place", "phrase", counters) for part in parts]
    merged = summaries[0]
    for one in summaries[1:]:
        merged = merge_summaries(merged.unionByName(one), "place", "phrase", counters)
    assert all(len(row.counters) <= counters for row in merged.collect())
    got = {(row.place, row.phrase): row for row in frequent_items(merged, "place", "phrase", share).collect()}
    true, totals = collections.Counter(rows), collections.Counter(place for place, _ in rows)
    for key, count in true.items():
        total = totals[key[0]]
        if count > 1 and count > share * total:
            assert key in got
        if key in got:
            assert got[key].at_least <= count <= got[key].at_most <= got[key].at_least + total / (counters + 1)
            assert count > 1 and count > (share - 1 / counters) * total
    assert {key for key in got if key[0] != "x"} == {(None, "a"), ("y", None)}


def test_filter_after_changes_equals_one_built_afresh(spark, tmp_path):
    table, schema = str(tmp_path / "filter"), "place string"
    frame = lambda names: spark.createDataFrame([(name,) for name in names], schema)
    bits, hashes = 400, 12
    start_filter(frame([f"p{n}" for n in range(50)] + ["p1", None]), table, bits, hashes)
    for _ in range(2):
        change_filter(frame(["p3", "new", "new", "late"]), table, "1", num_bits=bits, num_hashes=hashes)
        change_filter(frame(["p7", "late", "never there", None]), table, "2", remove=True, num_bits=bits, num_hashes=hashes)
    left = [f"p{n}" for n in range(50) if n != 7] + ["new"]
    uses = {row.position: row.uses for row in filter_uses(spark, table).collect()}
    assert set(uses) == {row.position for row in bloom_build(frame(left), "place", bits, hashes).collect()}
    assert sum(uses.values()) == hashes * len(left)
    change_filter(frame(["p7"]), table, "3", num_bits=bits, num_hashes=hashes)
    assert sum(row.uses for row in filter_uses(spark, table).collect()) == hashes * (len(left) + 1)


def test_tag_overlaps_are_close(spark):
    members = {"R": set(range(60_000)), "S": set(range(40_000, 90_000)), None: {5, 6}, "r": set()}
    halves = [
        spark.createDataFrame([(tag, sorted(own)[half::2] or None) for tag, own in members.items()], "tag string, elements array<bigint>")
        for half in range(2)
    ]
    summaries = sets.tag_summaries(halves[0]).unionByName(sets.tag_summaries(halves[1])).unionByName(sets.tag_summaries(halves[1]))
    rows = sets.tag_overlaps(sets.merge_tag_summaries(summaries)).collect()
    assert len(rows) == 12
    for row in rows:
        a, b = members[row.tag_a], members[row.tag_b]
        assert abs(row.in_both - len(a & b)) <= 0.03 * len(a | b) and abs(row.only_a - len(a - b)) <= 0.03 * len(a | b)


def test_saved_summary_jobs(spark, small):
    exact = collections.Counter()
    phrases = feed_jobs.following_phrase(spark, small).join(read_post_feed(spark, small).select("post_id", "location").distinct(), "post_id")
    exact.update((row.location, row.phrase) for row in phrases.collect())
    totals = collections.Counter()
    for (location, _), count in exact.items():
        totals[location] += count
    expected = sorted((str(k), count, count) for k, count in exact.items() if count > 1 and count > 0.002 * totals[k[0]])
    got = summary_jobs.frequent_phrases_by_location(spark, small).collect()
    assert sorted((str((row.location, row.phrase)), row.at_least, row.at_most) for row in got) == expected
