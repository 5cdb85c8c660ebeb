"""The configurable phrase estimate: every membership and method reports four classes."""

from __future__ import annotations

import pytest

from sparktally.plans import csv_jobs
from sparktally.plans.phrase_estimates import distinct_phrases
from sparktally.sources.places import allowed_keys, read_place_list


@pytest.mark.parametrize("membership", ["bloom", "exact"])
@pytest.mark.parametrize("method", ["fm", "hll", "exact"])
def test_four_classes_for_every_option(spark, small, membership, method):
    posts = csv_jobs.csv_posts(spark, small)
    keys = allowed_keys(read_place_list(spark, small))
    rows = distinct_phrases(posts, keys, membership, method).collect()
    assert sorted(r.marker for r in rows) == ["MM", "OH", "SIGH", "UM"]


def test_exact_method_matches_exact_job(spark, small):
    posts = csv_jobs.csv_posts(spark, small)
    keys = allowed_keys(read_place_list(spark, small))
    got = {r.marker: r.distinct_phrases for r in distinct_phrases(posts, keys, "exact", "exact").collect()}
    expected = {r.marker: r.distinct_phrases for r in csv_jobs.distinct_phrases_per_marker_exact(spark, small).collect()}
    assert got == expected


def test_unknown_option_is_refused(spark, small):
    posts = csv_jobs.csv_posts(spark, small)
    keys = allowed_keys(read_place_list(spark, small))
    with pytest.raises(ValueError):
        distinct_phrases(posts, keys, "fuzzy", "fm")
