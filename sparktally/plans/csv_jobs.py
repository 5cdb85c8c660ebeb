"""Jobs over the dropped CSV post files (held as a table of raw lines).

The main job, :func:`distinct_phrases_per_marker`, parses the files, admits
posts whose location passes the allow-list Bloom filter, takes the phrase
after each post's first interjection and estimates the distinct phrases per
class with Flajolet-Martin, reporting all four classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import MARKER_TOKEN_PATTERNS
from sparktally.operators import markers as mk
from sparktally.operators import words as wd
from sparktally.operators.sketches import bloom_build, bloom_semi_join
from sparktally.plans.phrase_estimates import distinct_phrases
from sparktally.sources.places import allowed_keys, read_place_csv, read_place_list
from sparktally.sources.post_csv import (
    PARSED_SCHEMA,
    accepted_records,
    parse_post_lines,
    read_post_csv_folder,
    read_post_lines,
    rejected_records,
)
from sparktally.storage import run_folder


def parsed_post_csv(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the dropped CSV files, with a reason for rejected ones."""
    return parse_post_lines(read_post_lines(spark, base))


def save_parsed(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """Save every record in the shared folder, accepted and quarantined side by side
    (partitioned by ``outcome``); return the saved table.

    Jobs that use the records twice read this table instead of parsing again.
    """
    folder = run_folder(spark, "post_csv")
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    parsed.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(folder)
    return spark.read.schema(f"{PARSED_SCHEMA}, outcome string").parquet(folder)


def saved_records(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """The accepted records of ``parsed``, saved beside the quarantined ones."""
    return accepted_records(save_parsed(spark, parsed).where(F.col("outcome") == "accepted"))


def read_post_csv(spark: SparkSession, base: str) -> DataFrame:
    """Parse the raw lines into records; rejected records go to a quarantine table.
    Returns the accepted records of the saved table."""
    return saved_records(spark, parsed_post_csv(spark, base))


def post_csv_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine report: rejected records with their line count and reason."""
    return rejected_records(parsed_post_csv(spark, base))


def csv_posts(spark: SparkSession, base: str) -> DataFrame:
    """Accepted CSV records (lazy, not saved): ``location``, ``post`` and their file position."""
    return accepted_records(parsed_post_csv(spark, base))


def word_count_csv_posts(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies over the posts of the dropped CSV files; every record counts.
    Malformed records are quarantined in the saved parse."""
    return wd.word_count(read_post_csv(spark, base))


def allowed_csv_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Phrases of CSV records whose location equals an allowed key exactly."""
    keys = allowed_keys(read_place_list(spark, base))
    admitted = read_post_csv(spark, base).join(keys, "location", "left_semi")
    return mk.following_phrase(admitted, keep=())


def distinct_phrases_per_marker(spark: SparkSession, base: str) -> DataFrame:
    """Flajolet-Martin distinct phrases per class over CSV posts that pass the
    allow-list Bloom filter; all four classes, 0 where a class has no phrase."""
    keys = allowed_keys(read_place_list(spark, base))
    # The records feed both the probe of their distinct locations and the
    # semi-join, so they are parsed once into a saved table.
    records = read_post_csv(spark, base)
    return distinct_phrases(records, keys, membership="bloom", method="fm")


def distinct_phrases_from_files(spark: SparkSession, posts: str, places: str,
                                patterns: mk.Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """The same report from plain CSV files: ``posts`` (location, post) and ``places``
    (city, area), with the marker classes that ``patterns`` defines."""
    records = saved_records(spark, read_post_csv_folder(spark, posts))
    keys = allowed_keys(read_place_csv(spark, places))
    return distinct_phrases(records, keys, membership="bloom", method="fm", patterns=patterns)


def distinct_phrases_per_marker_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact occurrences and distinct phrases per class over CSV posts from allowed
    locations (exact key match); all four classes, zero-filled."""
    counts = mk.exact_phrase_counts(allowed_csv_phrases(spark, base))
    return mk.zero_fill(counts, mk.marker_classes(spark), "marker", ["occurrences", "distinct_phrases"])


def approx_distinct_phrases_per_marker(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct phrases per class with HyperLogLog++ (1% relative standard
    deviation): fixed-size sketches merged map-side, all four classes reported."""
    keys = allowed_keys(read_place_list(spark, base))
    estimate = distinct_phrases(read_post_csv(spark, base), keys, membership="exact", method="hll")
    return estimate.withColumnRenamed("distinct_phrases", "approx_distinct")


def post_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """What became of the lines of each CSV post file: skipped, rejected, or accepted records, how many of those the
    allow-list filter admits, and how many of these have a marker.

    Each record and line is counted once; the counts of a file then meet in one small row per file.
    """
    raw = read_post_lines(spark, base)
    lines = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    parsed = save_parsed(spark, parse_post_lines(raw))
    accepted = F.col("reason").isNull()
    taken = parsed.groupBy("source_file").agg(
        F.sum("lines").alias("taken"), F.sum(F.when(~accepted, F.col("lines"))).alias("rejected_lines"),
        F.count(F.when(accepted, 1)).alias("records"),
    )
    records = accepted_records(parsed.where(F.col("outcome") == "accepted"))
    keys = allowed_keys(read_place_list(spark, base))
    admitted = bloom_semi_join(records, "location", bloom_build(keys, "location"))
    passed = mk.with_markers(admitted.select("source_file", "post")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("admitted"), F.count("marker").alias("with_marker")
    )
    counts = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("taken", "rejected_lines", "records", "admitted", "with_marker")}
    whole = lines.join(taken, "source_file", "left").join(passed, "source_file", "left").withColumns(counts)
    skipped = (F.col("lines") - F.col("taken")).alias("skipped_lines")
    return whole.select("source_file", "lines", skipped, "rejected_lines", "records", "admitted", "with_marker")


def top_phrases_per_marker(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent phrases per class among CSV posts from allowed locations."""
    return mk.top_phrases(allowed_csv_phrases(spark, base), 10)
