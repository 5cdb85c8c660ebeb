"""Bloom filter and Flajolet-Martin jobs against brute-force Python versions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from sparktally.operators.sketches import bloom_build, bloom_semi_join, fm_distinct
from sparktally.plans import csv_jobs, feed_jobs, place_jobs
from tests.test_murmur import scalar_murmur3


def fm_brute_force(values) -> int:
    """Flajolet-Martin over 225 seeds, nine means of 25, floor of 2 to the median."""
    registers = [0] * 225
    for value in set(values):
        data = value.encode("utf-8")
        for seed in range(225):
            h = scalar_murmur3(data, seed)
            z = 1 if h == 0 else ((h & -h).bit_length() - 1)
            registers[seed] = max(registers[seed], z)
    means = [np.mean(registers[g * 25:(g + 1) * 25]) for g in range(9)]
    return int(np.power(2, np.median(means)))


def test_fm_matches_brute_force_per_class(spark, small):
    phrases = feed_jobs.following_phrase(spark, small).toPandas()
    got = {r.marker: r.distinct_phrases for r in feed_jobs.fm_distinct_estimate(spark, small).collect()}
    expected = {m: fm_brute_force(g.phrase) for m, g in phrases.groupby("marker")}
    assert got == expected


def test_fm_ignores_repeats_and_keeps_single_value_groups(spark):
    rows = [("a", "x")] * 50 + [("a", "y"), ("b", "only")]
    df = spark.createDataFrame(rows, "k string, v string").repartition(3)
    got = {r.k: r.n for r in fm_distinct(df, ["k"], "v", "n").collect()}
    assert got == {"a": fm_brute_force(["x", "y"]), "b": fm_brute_force(["only"])}


def test_bloom_has_every_key_position_and_no_false_negatives(spark, small):
    keys = place_jobs.read_place_keys(spark, small).toPandas().location.tolist()
    positions = {r.position for r in place_jobs.allow_list_filter(spark, small).collect()}
    expected = {scalar_murmur3(k.encode("utf-8"), t) % 500_000 for k in keys for t in range(12)}
    assert positions == expected
    exact = {r.post_id for r in place_jobs.allowed_posts_exact(spark, small).collect()}
    bloom = {r.post_id for r in place_jobs.bloom_semi_join(spark, small).collect()}
    assert exact <= bloom


def test_bloom_false_positives_on_a_tiny_filter(spark):
    keys = spark.createDataFrame([(f"key{i}",) for i in range(40)], "location string")
    probes = spark.createDataFrame([(i, f"probe{i}") for i in range(400)] + [(999, "key3"), (1000, None)],
                                   "post_id bigint, location string")
    bits = bloom_build(keys, "location", num_bits=64, num_hashes=2)
    kept = {r.location for r in bloom_semi_join(probes, "location", bits, 64, 2).collect()}
    set_bits = {scalar_murmur3(f"key{i}".encode(), t) % 64 for i in range(40) for t in range(2)}
    expected = {f"probe{i}" for i in range(400)
                if all(scalar_murmur3(f"probe{i}".encode(), t) % 64 in set_bits for t in range(2))}
    assert kept == expected | {"key3"}


def test_main_job_reports_four_classes(spark, small):
    rows = csv_jobs.distinct_phrases_per_marker(spark, small).collect()
    assert sorted(r.marker for r in rows) == ["MM", "OH", "SIGH", "UM"]


def test_approximate_distinct_within_five_percent(spark, medium):
    exact = {r.marker: r.distinct_phrases for r in csv_jobs.distinct_phrases_per_marker_exact(spark, medium).collect()}
    approx = {r.marker: r.approx_distinct for r in csv_jobs.approx_distinct_phrases_per_marker(spark, medium).collect()}
    assert set(approx) == {"MM", "OH", "SIGH", "UM"}
    for marker, d in exact.items():
        assert abs(approx[marker] - d) <= 0.05 * d


def test_fm_words_by_lang_matches_brute_force(spark, small):
    import re
    from sparktally.functions.text import WHITESPACE_RUN

    feed = pd.read_parquet(f"{small}/post_feed.parquet").drop_duplicates("post_id")
    split = re.compile(WHITESPACE_RUN)
    expected = {}
    for lang, group in feed.groupby("lang", dropna=False):
        words = [w for p in group.post.dropna() for w in split.split(p.lower()) if w]
        if words:
            expected[None if pd.isna(lang) else lang] = fm_brute_force(words)
    got = {r.lang: r.distinct_words for r in feed_jobs.fm_distinct_words_by_lang(spark, small).collect()}
    assert got == expected


def _marker_and_phrase(post):
    """Brute-force first marker and phrase of a post, token by token."""
    import re

    tests = [("MM", r"mm+[.,!?]*\n?\Z"), ("OH", r"[oa]h"), ("SIGH", r"(?:ugh|(?:sigh(?:ed|ing|s)?|uh)[.,!?]*\n?\Z)"),
             ("UM", r"(?:um|(?:hm+|huh)[.,!?]*\n?\Z)")]
    tokens = post.split(" ")
    for i, token in enumerate(tokens):
        for name, pattern in tests:
            if re.match(pattern, token, re.I):
                rest = tokens[i + 1:i + 4]
                return name, " ".join(rest) if rest else "null"
    return None


def test_fm_per_location_and_per_day_match_brute_force(spark, small):
    feed = pd.read_parquet(f"{small}/post_feed.parquet").drop_duplicates("post_id")
    places = pd.read_parquet(f"{small}/place_list.parquet").dropna(subset=["area"])
    keys = set(places.city + "," + places.area)
    by_location, by_day = {}, {}
    for location, posted_at, post in zip(feed.location, feed.posted_at, feed.post):
        found = _marker_and_phrase(post) if post is not None else None
        if not found:
            continue
        by_day.setdefault((posted_at.date(), found[0]), []).append(found[1])
        if location in keys:
            by_location.setdefault((location, found[0]), []).append(found[1])
    got = {(r.location, r.marker): r.distinct_phrases for r in place_jobs.fm_phrases_per_location(spark, small).collect()}
    assert got == {k: fm_brute_force(v) for k, v in by_location.items()}
    from sparktally.streaming import feed_stream

    daily = {(r.day, r.marker): r.distinct_phrases for r in feed_stream.stream_daily_distinct_phrases(spark, small).collect()}
    assert daily == {k: fm_brute_force(v) for k, v in by_day.items()}


def test_top_phrases_break_ties_by_bytes(spark):
    from sparktally.operators.markers import top_phrases

    rows = [("OH", p) for p in ["b", "a", "a", "é", "Z", "null", "b"]]
    df = spark.createDataFrame(rows, "marker string, phrase string")
    got = [(r.rnk, r.phrase, r.occurrences) for r in top_phrases(df, 3).orderBy("rnk").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "Z", 1)]
