"""Jobs that keep small summaries of past data and merge new batches into them.

Each summary table holds one folder per batch. A report reads the summaries only, so
a new day of posts costs the reading of that day, and a batch saved twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import MARKER_TOKEN_PATTERNS
from sparktally.functions.time import utc_day
from sparktally.operators import markers as mk
from sparktally.operators import sets
from sparktally.operators.frequent import frequent_items, merge_summaries, summarize
from sparktally.operators.sketches import fm_estimate, fm_registers, merge_registers
from sparktally.plans.set_jobs import read_tagged_sets
from sparktally.sources.feed import read_distinct_posts, read_post_feed
from sparktally.storage import append_batch, run_folder

DAILY_SKETCHES_SCHEMA = "day date, marker string, registers array<tinyint>, batch string"
#: A phrase is frequent from this share of its location's phrases; counts are this share of them off at most.
FREQUENT_SHARE, COUNT_ERROR = 0.002, 0.0002


def save_daily_sketches(posts: DataFrame, table: str, batch: str, patterns: mk.Patterns = MARKER_TOKEN_PATTERNS) -> None:
    """Save the Flajolet-Martin registers of ``posts`` (``posted_at``, ``post``) per UTC day and marker class.

    The first and last day of the batch are saved too, without a marker, so that a report knows its calendar.
    """
    dated = posts.select(utc_day(F.col("posted_at")).alias("day"), "post")
    registers = fm_registers(mk.following_phrase(dated, keep=("day",), patterns=patterns), ["day", "marker"], "phrase")
    ends = dated.agg(F.array(F.min("day"), F.max("day")).alias("ends")).select(F.explode("ends").alias("day")).where("day is not null")
    append_batch(registers.unionByName(ends, allowMissingColumns=True), table, batch)


def rolling_estimates(spark: SparkSession, table: str, days: int = 7, patterns: mk.Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """For every day and marker class, the estimated distinct phrases of the ``days`` days up to it, from saved sketches."""
    saved = spark.read.schema(DAILY_SKETCHES_SCHEMA).parquet(table)
    window = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    merged = merge_registers(saved.where("marker is not null").select(window, "marker", "registers"), ["day", "marker"])
    calendar = saved.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    grid = calendar.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.explode(F.array(*map(F.lit, patterns))).alias("marker")
    )
    counted = grid.join(fm_estimate(merged, ["day", "marker"]), ["day", "marker"], "left")
    return counted.select("day", "marker", F.coalesce("distinct_phrases", F.lit(0).cast("bigint")).alias("distinct_phrases"))


def rolling_distinct_phrases(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Estimated distinct phrases per class over the last ``days`` days, for every day of the feed.

    Redelivered posts cannot raise a register, so the feed is read as it is.
    """
    table = run_folder(spark, "daily_sketches")
    save_daily_sketches(read_post_feed(spark, base).select("posted_at", "post"), table, "feed")
    return rolling_estimates(spark, table, days)


def save_phrase_summaries(posts: DataFrame, table: str, batch: str, error: float = COUNT_ERROR) -> None:
    """Save each location's most frequent phrases among ``posts`` (``location``, ``post``; each post once)."""
    phrases = mk.following_phrase(posts, keep=("location",))
    append_batch(summarize(phrases, "location", "phrase", round(1 / error)), table, batch)


def frequent_phrases(spark: SparkSession, table: str, share: float = FREQUENT_SHARE, error: float = COUNT_ERROR) -> DataFrame:
    """Phrases that make up more than ``share`` of their location's phrases, from the saved summaries."""
    merged = merge_summaries(spark.read.parquet(table), "location", "phrase", round(1 / error))
    return frequent_items(merged, "location", "phrase", share)


def frequent_phrases_by_location(spark: SparkSession, base: str, batches: int = 2) -> DataFrame:
    """Each location's frequent phrases with bounds of their counts (null locations are one group).

    The posts are dealt into ``batches`` by their id, as if they arrived one after the other.
    """
    table = run_folder(spark, "phrase_summaries")
    posts = read_distinct_posts(spark, base, "location", "post")
    for batch in range(batches):
        save_phrase_summaries(posts.where(F.pmod("post_id", F.lit(batches)) == batch), table, str(batch))
    return frequent_phrases(spark, table)


def tag_overlap_estimate(spark: SparkSession, base: str, batches: int = 2) -> DataFrame:
    """Estimated sizes of the common part and the difference of any two tags' elements.

    The collections arrive in ``batches``; each leaves one sketch per tag, and only sketches are merged and compared.
    """
    table = run_folder(spark, "tag_summaries")
    tagged = read_tagged_sets(spark, base)
    for batch in range(batches):
        append_batch(sets.tag_summaries(tagged.where(F.pmod("set_id", F.lit(batches)) == batch)), table, str(batch))
    return sets.tag_overlaps(sets.merge_tag_summaries(spark.read.parquet(table)))
