"""Structured Streaming jobs over the post feed.

The feed is read with the file source in delivery order. Redeliveries are
dropped with keyed state on ``post_id`` (no watermark: a copy may come any
time later), aggregations keep their running values in state, and results
go to tables in the shared folder: append-only file sinks for row streams,
``foreachBatch`` rewrites for small running aggregates, and added versions of
the changed groups where there are many (words, locations). Each job here runs
until everything available is processed (``availableNow``) and returns the
table it wrote; started with another trigger, the same plan runs forever.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.functions.murmur import floor_mod, murmur3_32
from sparktally.functions.time import utc_day
from sparktally.operators import markers as mk
from sparktally.operators import words as wd
from sparktally.operators.sketches import BLOOM_BITS, BLOOM_HASHES, bloom_build, fm_estimate, fm_registers
from sparktally.sources.feed import POST_FEED_SCHEMA, read_post_feed
from sparktally.sources.places import allowed_keys, read_place_list
from sparktally.storage import append_batch, run_folder


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = "*",
                     files_per_trigger: int | None = None) -> DataFrame:
    """The feed files in ``folder`` whose names match ``pattern``, as a stream."""
    reader = spark.readStream.schema(POST_FEED_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def read_feed_table_stream(spark: SparkSession, base: str) -> DataFrame:
    """The feed table of the data folder ``base`` as a stream."""
    # A pattern, because a plain path to one file cannot be streamed; it matches a folder of parts too.
    return spark.readStream.schema(POST_FEED_SCHEMA).parquet(f"{base.rstrip('/')}/post_feed.parque[t]")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_distinct_posts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append each post once (first copy wins) to the parquet table ``table``."""
    distinct = stream.dropDuplicates(["post_id"])
    _run(distinct.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def write_running(aggregate: DataFrame, table: str, checkpoint: str, finish=lambda df: df) -> None:
    """Keep ``aggregate`` in state and rewrite ``table`` with ``finish(all groups)`` each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(table)

    _run(aggregate.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def write_running_counts(counts: DataFrame, table: str, checkpoint: str) -> None:
    """Keep ``counts`` in state and add only the groups that changed to ``table``, per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a failure replaces its own rows.
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def latest_counts(spark: SparkSession, table: str, key: str, count: str) -> DataFrame:
    """The current ``count`` of every ``key`` of a table of :func:`write_running_counts`.
    Running counts only grow, so the largest is the latest."""
    return spark.read.parquet(table).groupBy(key).agg(F.max(count).alias(count))


def ingest_feed(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Write the feed ``stream`` into ``folder``/posts, one row per post_id."""
    append_distinct_posts(stream, f"{folder}/posts", f"{folder}/checkpoint")
    return spark.read.schema(POST_FEED_SCHEMA).parquet(f"{folder}/posts")


def ingest_post_feed_stream(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the feed as a stream into a clean posts table, dropping redeliveries."""
    return ingest_feed(spark, read_feed_table_stream(spark, base), run_folder(spark, "posts_stream"))


def merge_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Upsert ``batch`` into the parquet table ``target`` keyed by ``post_id``.

    New post_ids are appended; present ones are left as they are (their
    copies are identical, so a distinct over whole rows keeps one of each),
    and merging a batch again adds nothing.
    """
    existing = spark.read.schema(POST_FEED_SCHEMA).parquet(target).select("post_id")
    fresh = batch.select(*POST_FEED_SCHEMA.fieldNames()).distinct().join(existing, "post_id", "left_anti")
    fresh.select(*POST_FEED_SCHEMA.fieldNames()).write.mode("append").parquet(target)


def create_posts_table(spark: SparkSession, target: str) -> None:
    """Create the empty posts table that :func:`merge_batch` merges into."""
    spark.createDataFrame([], POST_FEED_SCHEMA).write.mode("errorifexists").parquet(target)


def merge_posts_table(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """Merge the feed into a posts table in ``batches`` time slices of ``received_at``,
    merging one slice twice, and return the table."""
    feed = read_post_feed(spark, base)
    bounds = feed.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    target = f"{run_folder(spark, 'posts_merge')}/posts"
    create_posts_table(spark, target)
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.read.schema(POST_FEED_SCHEMA).parquet(target)
    step = (hi - lo) / batches
    edges = [lo + step * k for k in range(batches)] + [None]
    slices = []
    for start, end in zip(edges[:-1], edges[1:]):
        cond = F.col("received_at") >= F.lit(start)
        if end is not None:
            cond = cond & (F.col("received_at") < F.lit(end))
        slices.append(feed.where(cond))
    for part in slices + slices[1:2]:
        merge_batch(spark, part, target)
    return spark.read.schema(POST_FEED_SCHEMA).parquet(target)


def running_word_count(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Keep word counts of the feed ``stream`` (each post once) in state; table in ``folder``/counts."""
    counts = wd.word_count(stream.dropDuplicates(["post_id"]).select("post"))
    write_running_counts(counts, f"{folder}/counts", f"{folder}/checkpoint")
    return latest_counts(spark, f"{folder}/counts", "word", "count")


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts over the feed stream; each post counts once."""
    return running_word_count(spark, read_feed_table_stream(spark, base), run_folder(spark, "word_count_stream"))


def stream_hourly_marker_counts(spark: SparkSession, base: str) -> DataFrame:
    """Posts per posting hour and first-marker class; late posts count in their hour."""
    folder = run_folder(spark, "hourly_marker_stream")
    stream = read_feed_table_stream(spark, base).dropDuplicates(["post_id"])
    marked = mk.marked_only(stream.select("posted_at", "post"), keep=("posted_at",))
    counts = marked.groupBy(F.window("posted_at", "1 hour"), "marker").agg(F.count(F.lit(1)).alias("posts"))
    finish = lambda df: df.select(F.col("window.start").alias("window_start"), "marker", "posts")
    write_running(counts, f"{folder}/counts", f"{folder}/checkpoint", finish)
    return spark.read.parquet(f"{folder}/counts")


def bursts(hourly: DataFrame, least_posts: int = 3, times_usual: int = 4) -> DataFrame:
    """Runs of busy hours per location: ``location, burst_start, burst_end, posts``.

    ``hourly`` has ``location``, ``hour`` (hours since 1970) and ``posts``, one row per location and hour with posts. An
    hour is busy with at least ``least_posts`` posts, and ``times_usual`` times the mean hour of the 24 hours before.
    """
    in_order = Window.partitionBy("location").orderBy("hour")
    before = F.coalesce(F.sum("posts").over(in_order.rangeBetween(-24, -1)), F.lit(0))
    compared = hourly.withColumn("_before", before)
    busy = compared.where((F.col("posts") >= least_posts) & (24 * F.col("posts") >= times_usual * F.col("_before")))
    # Successive hours of a run keep the same distance to their row numbers.
    runs = busy.withColumn("_run", F.col("hour") - F.row_number().over(in_order))
    hour = lambda number: F.timestamp_seconds(number * 3600)
    return runs.groupBy("location", "_run").agg(
        hour(F.min("hour")).alias("burst_start"), hour(F.max("hour") + 1).alias("burst_end"), F.sum("posts").alias("posts")
    ).drop("_run")


def publish_bursts(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Publish bursts of posts while the feed ``stream`` runs; return those that stand now.

    Hourly counts per location are the stream's state. A batch saves the counts that it changed and publishes the bursts of
    the locations concerned anew, so a late post also corrects or withdraws a burst. A location's latest publication holds.
    """
    counts, published = f"{folder}/hours", f"{folder}/bursts"
    posts = stream.where("location is not null").select("post_id", "posted_at", "location").dropDuplicates(["post_id"])
    hour = F.floor(F.unix_micros("posted_at") / F.lit(3_600_000_000)).alias("hour")
    hourly = posts.groupBy("location", hour).agg(F.count(F.lit(1)).alias("posts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        append_batch(batch, counts, str(batch_id))
        touched = session.read.parquet(f"{counts}/batch={batch_id}").select("location").distinct()
        # Running counts only grow, so the largest is the latest.
        saved = session.read.parquet(counts).join(touched, "location", "left_semi")
        standing = bursts(saved.groupBy("location", "hour").agg(F.max("posts").alias("posts")))
        # A location without bursts is published too: it may have had one before.
        listed = touched.join(standing, "location", "left").groupBy("location").agg(
            F.collect_list(F.when(F.col("posts").isNotNull(), F.struct("burst_start", "burst_end", "posts"))).alias("bursts")
        )
        append_batch(listed, published, str(batch_id))

    _run(hourly.writeStream.outputMode("update").foreachBatch(publish), f"{folder}/checkpoint")
    latest = spark.read.parquet(published).groupBy("location").agg(F.max_by("bursts", "batch").alias("bursts"))
    return latest.select("location", F.inline("bursts"))


def stream_location_bursts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Sudden bursts of posts from one place, each once, over the feed read as a stream.

    Given the ``folder`` of an earlier run, it goes on where that run stopped.
    """
    return publish_bursts(spark, read_feed_table_stream(spark, base), folder or run_folder(spark, "location_bursts"))


def stream_allowed_posts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Route feed posts whose location is exactly an allowed key into their own table.

    Given the ``folder`` of an earlier run, it goes on where that run stopped.
    """
    folder = folder or run_folder(spark, "allowed_posts_stream")
    keys = allowed_keys(read_place_list(spark, base))
    stream = read_feed_table_stream(spark, base).select(
        "post_id", "location", "posted_at", "post"
    )
    admitted = stream.join(keys, "location", "left_semi")
    _run(
        admitted.dropDuplicates(["post_id"]).writeStream.format("parquet")
        .option("path", f"{folder}/posts").outputMode("append"),
        f"{folder}/checkpoint",
    )
    return spark.read.parquet(f"{folder}/posts").select("post_id", "location", "posted_at", "post")


def stream_rejected_locations(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Running post counts per location that is no allowed key (null is one row).

    Given the ``folder`` of an earlier run, it goes on where that run stopped.
    """
    folder = folder or run_folder(spark, "rejected_locations_stream")
    posts = read_feed_table_stream(spark, base).select("post_id", "location").dropDuplicates(["post_id"])
    rejected = posts.join(allowed_keys(read_place_list(spark, base)).withColumn("listed", F.lit(True)), "location", "left")
    counts = rejected.where("listed is null").groupBy("location").agg(F.count(F.lit(1)).alias("posts"))
    write_running_counts(counts, f"{folder}/counts", f"{folder}/checkpoint")
    return latest_counts(spark, f"{folder}/counts", "location", "posts")


def _bloom_bits(spark: SparkSession, keys: DataFrame, num_bits: int) -> np.ndarray:
    """The filter as a bit array on the Spark driver. Its size is ``num_bits`` bits,
    fixed whatever the data size, so it ships to tasks as a small broadcast."""
    bits = np.zeros(num_bits, dtype=bool)
    positions = [r["position"] for r in bloom_build(keys, "location").toLocalIterator()]
    bits[np.asarray(positions, dtype=np.int64)] = True
    return bits


def bloom_admit(df: DataFrame, column: str, bits_broadcast, num_hashes: int = BLOOM_HASHES) -> DataFrame:
    """Rows whose ``column`` has all its filter positions set (works on streams).

    Each Arrow batch hashes only its distinct values, then keeps the rows
    whose value passed.
    """
    seeds = np.arange(num_hashes, dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = bits_broadcast.value
        for batch in batches:
            values = batch[column].dropna().unique()
            if len(values) == 0:
                continue
            pos = floor_mod(murmur3_32(values.tolist(), seeds), len(bits))
            passing = set(values[bits[pos].all(axis=1)].tolist())
            yield batch[batch[column].isin(passing)]

    return df.mapInPandas(run, df.schema)


def _fm_report(by: list[str], zero_fill: bool):
    def finish(registers: DataFrame) -> DataFrame:
        estimate = fm_estimate(registers, by, "distinct_phrases")
        if not zero_fill:
            return estimate
        return mk.zero_fill(estimate, mk.marker_classes(registers.sparkSession), "marker", ["distinct_phrases"])

    return finish


def stream_distinct_phrases_per_marker(spark: SparkSession, base: str) -> DataFrame:
    """The phrase-estimate job over the feed stream, admitted by the allow-list filter.

    The filter is built once from the place list. Per-class registers (max
    trailing zeros per seed) are the streaming state; redeliveries cannot
    raise a maximum, so they need no de-duplication.
    """
    keys = allowed_keys(read_place_list(spark, base))
    return running_phrase_estimate(
        spark, read_feed_table_stream(spark, base), keys, run_folder(spark, "phrases_per_marker_stream")
    )


def running_phrase_estimate(spark: SparkSession, stream: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """Per-class phrase estimate over the posts of ``stream`` admitted by the filter over
    ``keys``; registers live in state, the four-class report in ``folder``/estimate."""
    bits = spark.sparkContext.broadcast(_bloom_bits(spark, keys, BLOOM_BITS))
    admitted = bloom_admit(stream.select("location", "post"), "location", bits)
    phrases = mk.following_phrase(admitted, keep=())
    registers = fm_registers(phrases, ["marker"], "phrase")
    write_running(registers, f"{folder}/estimate", f"{folder}/checkpoint", _fm_report(["marker"], True))
    return spark.read.parquet(f"{folder}/estimate")


def stream_daily_distinct_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Daily Flajolet-Martin estimate of distinct phrases per class, late posts in their day."""
    folder = run_folder(spark, "daily_phrases_stream")
    stream = read_feed_table_stream(spark, base).select(
        utc_day(F.col("posted_at")).alias("day"), "post"
    )
    phrases = mk.following_phrase(stream, keep=("day",))
    registers = fm_registers(phrases, ["day", "marker"], "phrase")
    write_running(registers, f"{folder}/estimate", f"{folder}/checkpoint", _fm_report(["day", "marker"], False))
    return spark.read.parquet(f"{folder}/estimate")
