"""Physical plans: pruned scans, no Python or Cartesian products where none is needed."""

from __future__ import annotations

from sparktally.operators import words
from sparktally.plans import csv_jobs, feed_jobs, matrix_jobs, place_jobs, set_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_stays_in_the_jvm_and_reads_two_columns(spark, small):
    plan = _plan(feed_jobs.word_count(spark, small))
    assert "Python" not in plan and "MapInPandas" not in plan
    assert "ReadSchema: struct<post_id:bigint,post:string>" in plan
    assert "SortAggregate" not in plan


def test_marker_jobs_stay_in_the_jvm(spark, small):
    for job in (feed_jobs.following_phrase, feed_jobs.exact_phrase_counts, place_jobs.marker_share_by_location):
        plan = _plan(job(spark, small))
        assert "Python" not in plan and "MapInPandas" not in plan


def test_csv_parse_has_no_python_and_reads_the_lines_once(spark, small):
    posts = csv_jobs.csv_posts(spark, small)
    posts.collect()
    plan = _plan(posts).split("Initial Plan")[0]
    assert "Python" not in plan and plan.count("Scan parquet") == 1


def test_products_and_sets_have_no_cartesian_product(spark, small):
    for job in (matrix_jobs.sparse_matrix_product, matrix_jobs.labelled_matrix_product,
                matrix_jobs.grid_gram_product, set_jobs.set_difference, feed_jobs.daily_marker_report):
        plan = _plan(job(spark, small))
        assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_top_phrases_limit_before_shuffle(spark, small):
    plan = _plan(csv_jobs.top_phrases_per_marker(spark, small))
    assert "WindowGroupLimit" in plan


def test_allow_list_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(place_jobs.allowed_posts_exact(spark, small))
    assert "isnotnull(location" in plan


def test_words_of_posts_are_counted_before_they_are_listed(spark, small):
    after = _plan(feed_jobs.term_counts_per_post(spark, small)).split("Generate")[0]
    assert "Aggregate" not in after and "Exchange" not in after


def test_word_post_frequency_groups_listed_words_by_word_only(spark, small):
    after = _plan(feed_jobs.word_post_frequency(spark, small)).split("Generate")[0]
    assert "HashAggregate" in after and "post_id" not in after


def test_words_of_more_posts_are_counted_by_more_tasks(spark, small, monkeypatch):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging), spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(words, "TASK_POSTS", 50)
    spark.conf.set(merging, "false")
    try:
        files = feed_jobs.word_post_frequency(spark, small).inputFiles()
    finally:
        spark.conf.set(merging, before[0])
    assert len(files) >= 20 and spark.conf.get("spark.sql.shuffle.partitions") == before[1]
