"""Streams resume from saved progress: two runs with a stop between equal one run."""

from __future__ import annotations

import pandas as pd

from sparktally.plans import csv_jobs, feed_jobs
from sparktally.sources.feed import POST_FEED_SCHEMA
from sparktally.sources.places import allowed_keys, read_place_list
from sparktally.streaming import feed_stream
from sparktally.streaming.file_stream import ingest_csv_drop_folder
from tests.helpers import bag


def _stage(spark, base, folder, parts):
    """Split the feed by arrival into ``parts`` parquet files; return their paths in order."""
    feed = pd.read_parquet(f"{base}/post_feed.parquet")
    chunks = [feed.iloc[k * len(feed) // parts:(k + 1) * len(feed) // parts] for k in range(parts)]
    paths = []
    for k, chunk in enumerate(chunks):
        path = f"{folder}/staged/part-{k:03d}.parquet"
        spark.createDataFrame(chunk, POST_FEED_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.parquet(dst)


def test_ingest_resumes_without_loss_or_duplicates(spark, small, tmp_path):
    staged = _stage(spark, small, str(tmp_path), 3)
    drop, out = f"{tmp_path}/drop", f"{tmp_path}/out"
    for k, path in enumerate(staged[:2]):
        _copy(spark, path, f"{drop}/batch-{k}")
    feed_stream.ingest_feed(spark, spark.readStream.schema(POST_FEED_SCHEMA).option("recursiveFileLookup", True)
                            .option("maxFilesPerTrigger", 1).parquet(drop), out)
    _copy(spark, staged[2], f"{drop}/batch-2")
    result = feed_stream.ingest_feed(
        spark, spark.readStream.schema(POST_FEED_SCHEMA).option("recursiveFileLookup", True).parquet(drop), out
    )
    expected = feed_jobs.read_distinct_posts(spark, small)
    assert sorted(result.collect()) == sorted(expected.collect())


def test_word_count_state_survives_restart(spark, small, tmp_path):
    staged = _stage(spark, small, str(tmp_path), 2)
    drop, out = f"{tmp_path}/drop", f"{tmp_path}/out"
    reader = lambda: spark.readStream.schema(POST_FEED_SCHEMA).option("recursiveFileLookup", True).parquet(drop)
    _copy(spark, staged[0], f"{drop}/batch-0")
    feed_stream.running_word_count(spark, reader(), out)
    _copy(spark, staged[1], f"{drop}/batch-1")
    # The second half redelivers some first-half posts; they must count once.
    _copy(spark, staged[0], f"{drop}/batch-again")
    result = feed_stream.running_word_count(spark, reader(), out)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, feed_jobs.word_count(spark, small).collect()))


def test_phrase_estimate_registers_survive_restart(spark, small, tmp_path):
    staged = _stage(spark, small, str(tmp_path), 2)
    drop, out = f"{tmp_path}/drop", f"{tmp_path}/out"
    keys = allowed_keys(read_place_list(spark, small))
    reader = lambda: spark.readStream.schema(POST_FEED_SCHEMA).option("recursiveFileLookup", True).parquet(drop)
    _copy(spark, staged[0], f"{drop}/batch-0")
    feed_stream.running_phrase_estimate(spark, reader(), keys, out)
    _copy(spark, staged[1], f"{drop}/batch-1")
    result = {r.marker: r.distinct_phrases for r in feed_stream.running_phrase_estimate(spark, reader(), keys, out).collect()}
    one_run = {r.marker: r.distinct_phrases
               for r in feed_stream.stream_distinct_phrases_per_marker(spark, small).collect()}
    assert result == one_run and set(result) == {"MM", "OH", "SIGH", "UM"}


def test_csv_drop_folder_takes_each_file_once(spark, odd, tmp_path):
    lines = pd.read_parquet(f"{odd}/post_lines.parquet").sort_values(["source_file", "line_no"])
    drop, out = tmp_path / "drop", str(tmp_path / "out")
    names = sorted(lines.source_file.unique())
    def write(subset):
        for name in subset:
            path = drop / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\n".join(lines[lines.source_file == name].line) + "\n", encoding="utf-8")
    write(names[:1])
    ingest_csv_drop_folder(spark, str(drop), out)
    write(names[1:])
    result = ingest_csv_drop_folder(spark, str(drop), out)
    expected = csv_jobs.csv_posts(spark, odd)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    quarantined = spark.read.parquet(f"{out}/quarantine").select("source_file", "line_no", "lines", "reason")
    assert sorted(map(tuple, quarantined.collect())) == sorted(map(tuple, csv_jobs.post_csv_rejects(spark, odd).collect()))


def test_merging_a_batch_again_changes_nothing(spark, small, tmp_path):
    target = str(tmp_path / "posts")
    feed = feed_stream.read_post_feed(spark, small)
    half = feed.where("received_at < '2026-02-01'")
    feed_stream.create_posts_table(spark, target)
    feed_stream.merge_batch(spark, half, target)
    first = sorted(spark.read.parquet(target).collect())
    feed_stream.merge_batch(spark, half, target)
    assert sorted(spark.read.parquet(target).collect()) == first
    feed_stream.merge_batch(spark, feed, target)
    expected = feed_jobs.read_distinct_posts(spark, small)
    assert sorted(spark.read.parquet(target).collect()) == sorted(expected.collect())


def test_feed_stream_reads_a_folder_of_parts(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/post_feed.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/post_feed.parquet")
    spark.read.parquet(f"{small}/place_list.parquet").write.parquet(f"{tmp_path}/place_list.parquet")
    for job in (feed_stream.ingest_post_feed_stream, feed_stream.stream_word_count, feed_stream.stream_allowed_posts):
        assert bag(job(spark, str(tmp_path)).collect()) == bag(job(spark, small).collect())


def test_allowed_posts_resume_from_their_folder(spark, small, tmp_path):
    first = feed_stream.stream_allowed_posts(spark, small, f"{tmp_path}/out").count()
    assert first and feed_stream.stream_allowed_posts(spark, small, f"{tmp_path}/out").count() == first


def test_dropped_file_names_may_hold_spaces(spark, tmp_path):
    folder = tmp_path / "drop in"
    folder.mkdir()
    (folder / "a b+c.csv").write_text('"Rome, IT",hello\n')
    rows = ingest_csv_drop_folder(spark, str(folder), f"{tmp_path}/tables").collect()
    assert [r.source_file for r in rows] == ["a b+c.csv"]


def test_bursts_are_corrected_by_late_posts_after_a_restart(spark, small, tmp_path):
    staged = _stage(spark, small, str(tmp_path), 3)
    drop, out = f"{tmp_path}/drop", f"{tmp_path}/out"
    reader = lambda: spark.readStream.schema(POST_FEED_SCHEMA).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(drop)
    for k, path in enumerate((staged[1], staged[0])):
        _copy(spark, path, f"{drop}/batch-{k}")
    feed_stream.publish_bursts(spark, reader(), out)
    for k, path in enumerate((staged[2], staged[0])):
        _copy(spark, path, f"{drop}/batch-late-{k}")
    got = feed_stream.publish_bursts(spark, reader(), out)
    assert bag(got.collect()) == bag(feed_stream.stream_location_bursts(spark, small).collect())


def test_bursts_of_hours(spark):
    hours = [("a", 1, 3), ("a", 2, 9), ("a", 3, 2), ("a", 30, 4), ("b", 7, 2), ("c", 5, 60), ("c", 6, 3)]
    rows = feed_stream.bursts(spark.createDataFrame(hours, "location string, hour bigint, posts bigint")).collect()
    assert sorted((r.location, r.burst_start.hour, r.burst_end.hour, r.posts) for r in rows) == [
        ("a", 1, 3, 12), ("a", 6, 7, 4), ("c", 5, 6, 60),
    ]


def test_an_empty_feed_merges_to_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], POST_FEED_SCHEMA).write.parquet(f"{tmp_path}/post_feed.parquet")
    assert feed_stream.merge_posts_table(spark, str(tmp_path)).count() == 0
