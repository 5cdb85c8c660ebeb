"""Interjection markers and the phrases that follow them.

A post's first marker is its leftmost token (tokens split at single spaces)
in one of the classes MM, OH, SIGH and UM; its phrase is the up to three
tokens after it. All steps are JVM expressions evaluated in the scan stage.

Other classes can be counted by passing ``patterns``: class names, each with
the regular expression that the start of its tokens matches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.text import (
    MARKER_TOKEN_PATTERNS,
    following_tokens,
    marker_class,
    marker_position,
    text_before_marker,
    token_at,
)
from sparktally.functions.time import utc_day


Patterns = Mapping[str, str]


def marker_classes(spark, patterns: Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """The marker classes as a one-column table, for zero-filled reports."""
    return spark.createDataFrame([(m,) for m in patterns], "marker string")


def _scanned(posts: DataFrame, text: str, patterns: Patterns) -> DataFrame:
    """``posts`` with ``_before`` (text before the first marker) and ``_token`` (the
    token after it). Kept as separate projections: Catalyst does not merge a
    projection into one that would evaluate the expensive scan twice."""
    keep = [c for c in posts.columns if c not in ("_before", "_token")]
    scanned = posts.select(*keep, text_before_marker(F.col(text), patterns).alias("_before"))
    return scanned.select(*keep, "_before", token_at(F.col(text), F.col("_before")).alias("_token"))


def with_markers(posts: DataFrame, text: str = "post", patterns: Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """Add ``marker``, ``pos`` and ``phrase`` columns (null where a post has no marker)."""
    scanned = _scanned(posts, text, patterns)
    marker = marker_class(F.col("_token"), patterns)
    found = F.col("marker").isNotNull()
    classed = scanned.select(*posts.columns, "_before", "_token", marker.alias("marker"))
    return classed.select(
        *posts.columns, "marker",
        F.when(found, marker_position(F.col("_before"))).alias("pos"),
        F.when(found, following_tokens(F.col(text), F.col("_before"), F.col("_token"))).alias("phrase"),
    )


def marked_only(posts: DataFrame, text: str = "post", keep: tuple[str, ...] | None = None,
                patterns: Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """Only posts with a marker: the ``keep`` columns, ``marker``, ``pos`` and ``phrase``.

    The rows without a marker are dropped by a generator rather than a
    filter: a filter would be pushed below the projections and evaluate the
    full-text scan a second time.
    """
    keep = list(posts.columns) if keep is None else list(keep)
    scanned = _scanned(posts.select(*dict.fromkeys(keep + [text])), text, patterns)
    marker = marker_class(F.col("_token"), patterns)
    classed = scanned.select(*keep, text, "_before", "_token", marker.alias("_marker"))
    row = F.struct(
        F.col("_marker").alias("marker"),
        marker_position(F.col("_before")).alias("pos"),
        following_tokens(F.col(text), F.col("_before"), F.col("_token")).alias("phrase"),
    )
    return classed.select(*keep, F.inline(F.when(F.col("_marker").isNotNull(), F.array(row))))


def first_marker(posts: DataFrame, doc: str = "post_id", text: str = "post",
                 patterns: Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """Per post with a marker: ``doc``, ``marker``, ``pos``."""
    return marked_only(posts, text, (doc,), patterns).select(doc, "marker", "pos")


def following_phrase(posts: DataFrame, text: str = "post", keep: tuple[str, ...] = ("post_id",),
                     patterns: Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """Per post with a marker: the ``keep`` columns, ``marker`` and ``phrase``."""
    return marked_only(posts, text, keep, patterns).select(*keep, "marker", "phrase")


def exact_phrase_counts(phrases: DataFrame, by: tuple[str, ...] = ("marker",)) -> DataFrame:
    """Per group: ``occurrences`` (rows) and ``distinct_phrases`` (binary-distinct texts).

    The distinct count is planned as a two-level aggregate (group, phrase)
    then group, so a hot group never funnels its raw rows into one task.
    """
    return phrases.groupBy(*by).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("phrase").alias("distinct_phrases"),
    )


def zero_fill(report: DataFrame, groups: DataFrame, key: str, fill_columns: list[str]) -> DataFrame:
    """Every row of ``groups`` with ``report``'s values, 0 where the report has none."""
    joined = groups.join(report, key, "left")
    return joined.select(
        key, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in fill_columns]
    )


def daily_marker_report(posts: DataFrame, calendar_source: DataFrame | None = None,
                        patterns: Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """For every day from the first to the last ``posted_at`` day and each class, the posts
    whose first marker has that class (0 when none).

    Counts are aggregated first (days x 4 rows); the calendar is a range of
    dates between the minimum and maximum ``posted_at`` of ``calendar_source``
    (``posts`` when not given), so the report is zero-filled with no further
    pass over the posts. Copies of a post do not change the bounds, so the
    raw feed can serve as the source and skip a second de-duplication.
    """
    source = posts if calendar_source is None else calendar_source
    counts = (
        marked_only(posts, keep=("posted_at",), patterns=patterns)
        .groupBy(utc_day(F.col("posted_at")).alias("day"), "marker")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    calendar = source.agg(
        utc_day(F.min("posted_at")).alias("lo"), utc_day(F.max("posted_at")).alias("hi")
    ).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    grid = calendar.select("day", F.explode(F.array(*[F.lit(m) for m in patterns])).alias("marker"))
    return grid.join(counts, ["day", "marker"], "left").select(
        "day", "marker", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")
    )


def marker_share(posts: DataFrame, by: str = "location", patterns: Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """Per group: its posts and how many carry each class first; ``no_marker`` counts the rest."""
    marked = with_markers(posts.select(by, "post"), patterns=patterns)
    counts = [
        F.count(F.when(F.col("marker") == m, 1)).alias(m.lower()) for m in patterns
    ]
    return marked.groupBy(by).agg(
        F.count(F.lit(1)).alias("posts"),
        *counts,
        F.count(F.when(F.col("marker").isNull(), 1)).alias("no_marker"),
    )


def top_phrases(phrases: DataFrame, n: int = 10) -> DataFrame:
    """Per class, the ``n`` most frequent phrases (ties by binary order) with ``rnk``.

    Phrase counts are aggregated first; the window then ranks at most one row
    per (class, phrase), partitioned by class.
    """
    counts = phrases.groupBy("marker", "phrase").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("marker").orderBy(F.col("occurrences").desc(), F.col("phrase").asc())
    return (
        counts.withColumn("rnk", F.row_number().over(w).cast("int"))
        .where(F.col("rnk") <= n)
        .select("marker", "rnk", "phrase", "occurrences")
    )
