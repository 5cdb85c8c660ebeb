"""User map/combine/reduce jobs: combiner use and task counts never change results."""

from __future__ import annotations

from pyspark.sql import types as T

from sparktally.operators.mapreduce import (
    MapReduceJob,
    flat_map,
    map_reduce,
    reduce_groups,
    sum_combiner,
    sum_reducer,
)
from sparktally.plans import feed_jobs, mapreduce_jobs, set_jobs
from tests.helpers import bag


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_same_with_and_without_combiner(spark, small):
    expected = _rows(feed_jobs.word_count(spark, small))
    for combine in (True, False):
        for maps, reduces in ((1, 1), (5, 3), (None, None)):
            job = mapreduce_jobs.map_reduce_word_count(spark, small, combine, maps, reduces)
            assert _rows(job) == expected


def test_set_difference_job_equals_literal_rule(spark, odd):
    expected = _rows(set_jobs.tagged_difference(spark, odd))
    for maps, reduces in ((2, 2), (7, 1)):
        assert _rows(set_jobs.map_reduce_set_difference(spark, odd, maps, reduces)) == expected


def test_user_map_reduce_counts_posts_per_word(spark, small):
    expected = sorted((r.word, r.posts) for r in feed_jobs.word_post_frequency(spark, small).collect())
    assert _rows(mapreduce_jobs.user_map_reduce(spark, small)) == expected


def test_reducer_none_gives_no_row_and_zero_is_kept(spark):
    pairs = spark.createDataFrame([(0, 1), (0, 1), (1, 1), (2, 5)], "key bigint, value bigint")
    def total_unless_one(key, values):
        total = sum(values)
        return None if key == 1 else (key, total)

    out = reduce_groups(pairs, total_unless_one, "key bigint, total bigint", partitions=3)
    assert _rows(out) == [(0, 2), (2, 5)]


def test_flat_map_zero_or_more_pairs(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "k bigint, v string")
    out = flat_map(df, lambda k, v: [(w, k) for w in (v or "").split()], T.StringType(), T.LongType(),
                   key="k", value="v")
    assert _rows(out) == [("a", 1), ("b", 1)]


def test_map_reduce_with_combiner_on_one_hot_key(spark):
    df = spark.range(0, 20000).selectExpr("id as k", "'same' as v")
    out = map_reduce(df, lambda k, v: [(v, 1)], sum_reducer, T.StringType(), T.LongType(),
                     "word string, n bigint", key="k", value="v", combiner=sum_combiner, map_tasks=4)
    assert _rows(out) == [("same", 20000)]


class _WordCount(MapReduceJob):
    key_type = T.StringType()
    value_type = T.LongType()
    schema = "word string, count bigint"

    def map(self, key, value):
        return [(w.lower(), 1) for w in (value or "").split()]

    def reduce(self, key, values):
        return key, sum(values)

    def combine(self, key, values):
        return [sum(values)]


def test_subclassed_job_with_and_without_combiner(spark):
    docs = spark.createDataFrame([(1, "a b A"), (2, "b"), (3, None)], "key bigint, value string")
    for job in (_WordCount(), _WordCount(4, 3, use_combiner=True)):
        assert _rows(job.run(docs)) == [("a", 2), ("b", 2)]


def test_reduce_groups_with_combiner_on_hot_key(spark):
    pairs = spark.range(0, 30000).selectExpr("cast(id % 2 as bigint) as key", "cast(1 as bigint) as value")
    out = reduce_groups(pairs, sum_reducer, "key bigint, total bigint", combiner=sum_combiner)
    assert _rows(out) == [(0, 15000), (1, 15000)]


def test_nulls_and_large_integers_stay_exact(spark):
    big = 2**53 + 1
    rows = spark.createDataFrame([(None, big), (None, None), (big, 1)], "key bigint, value bigint")
    seen = reduce_groups(rows, lambda k, vs: (k, str(sorted(vs, key=str))), "key bigint, seen string").collect()
    assert bag(seen) == bag([(None, f"[{big}, None]"), (big, "[1]")])


def test_composite_keys_with_a_combiner(spark):
    rows = spark.createDataFrame([((1, "a"), 2), ((1, "a"), 3), ((2, "a"), 4)], "key struct<i:int,s:string>, value bigint")
    total = reduce_groups(rows, lambda k, vs: (k[0], k[1], sum(vs)), "i int, s string, total bigint", combiner=sum_combiner)
    assert bag(total.collect()) == bag([(1, "a", 5), (2, "a", 4)])


def test_no_fixed_task_counts(spark, small):
    for job in (mapreduce_jobs.map_reduce_word_count, mapreduce_jobs.user_map_reduce, set_jobs.map_reduce_set_difference):
        plan = job(spark, small)._jdf.queryExecution().logical().toString()
        assert "Repartition " not in plan
