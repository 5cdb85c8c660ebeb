"""Jobs that match feed posts against the place list (allow-list).

The allow-list is fixed in size and does not grow with the feed, so joins
against it are planned by adaptive execution from measured sizes (a
broadcast when small). The Bloom filter holds at most 500,000 positions by
construction and is broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import TOKEN_END, alike_place
from sparktally.operators import markers as mk
from sparktally.operators.sketches import BLOOM_BITS, BLOOM_HASHES, bloom_build, bloom_passing_keys, bloom_semi_join as semi_join
from sparktally.operators.sketches import fm_distinct
from sparktally.plans.reference_sql import DISTINCT_POSTS, TALK_TESTS, WHITESPACE_RUN_SQL, marked_posts
from sparktally.sources.feed import distinct_posts, read_post_feed
from sparktally.sources.places import allowed_keys, parse_place_csv, place_rejects, read_place_list
from sparktally.sources.post_csv import read_post_csv_folder, accepted_records, write_post_csv
from sparktally.storage import run_folder, shared_folder


# Interjections of surprise and objection, as an example of marker classes of one's own.
TALK_PATTERNS = {
    "ASK": r"[^ ]*\?" + TOKEN_END,
    "BUT": r"but[.,!?]*" + TOKEN_END,
    "NOW": r"now[.,!?]*" + TOKEN_END,
    "WOW": r"wo+w[.,!?]*" + TOKEN_END,
}


def read_place_keys(spark: SparkSession, base: str) -> DataFrame:
    """The allow-list: one row per distinct ``city,area`` key (lazy)."""
    return allowed_keys(read_place_list(spark, base))


def read_place_list_checked(spark: SparkSession, base: str) -> DataFrame:
    """Build the allow-list, quarantining place rows that lack an area.

    Both go to a new folder in the shared folder: ``quarantine`` (rows with
    their reason) and ``keys``; the saved keys are returned.
    """
    folder = run_folder(spark, "place_list")
    places = read_place_list(spark, base)
    place_rejects(places).write.parquet(f"{folder}/quarantine")
    allowed_keys(places).write.parquet(f"{folder}/keys")
    return spark.read.parquet(f"{folder}/keys")


def place_keys_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Build the allow-list from headerless place CSV files in ``path``.

    Every record is saved in the shared folder, those that give no key with their reason; the keys come from there.
    """
    folder = run_folder(spark, "place_csv")
    parse_place_csv(spark, path).write.parquet(folder)
    return allowed_keys(spark.read.parquet(folder).where("reason is null"))


def allow_list_filter(spark: SparkSession, base: str) -> DataFrame:
    """The 500,000-bit, 12-hash filter over the allow-list keys, as its set positions (lazy)."""
    return bloom_build(read_place_keys(spark, base), "location")


def bloom_filter_build(spark: SparkSession, base: str) -> DataFrame:
    """Build the allow-list filter, save it as a reusable table in the shared folder,
    and return the saved table (one row per set position)."""
    folder = run_folder(spark, "bloom_filter")
    allow_list_filter(spark, base).write.parquet(folder)
    return spark.read.parquet(folder)


def bloom_filter_fill(spark: SparkSession, base: str, bits: int = BLOOM_BITS, hashes: int = BLOOM_HASHES) -> DataFrame:
    """How full the allow-list filter is, and the share of unlisted places it would let through."""
    keys = read_place_keys(spark, base)
    counted = keys.agg(F.count(F.lit(1)).alias("keys"))
    filled = bloom_build(keys, "location", bits, hashes).agg(F.count_distinct("position").alias("bits_set"))
    ratio = F.col("bits_set") / F.lit(float(bits))
    # Both sides are one aggregated row.
    return counted.crossJoin(filled).select(
        "keys", "bits_set", ratio.alias("fill_ratio"), F.pow(ratio, F.lit(float(hashes))).alias("expected_fp_rate")
    )


def bloom_semi_join(spark: SparkSession, base: str) -> DataFrame:
    """Distinct feed posts whose location passes the allow-list filter."""
    posts = read_post_feed(spark, base).select("post_id", "location")
    kept = semi_join(posts, "location", allow_list_filter(spark, base))
    return distinct_posts(kept).select("post_id", "location")


def allowed_feed_posts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Distinct feed posts whose location equals an allowed key exactly.

    The semi-join runs before the de-duplication (copies share a location),
    so only admitted rows are shuffled by ``post_id``.
    """
    feed = read_post_feed(spark, base).select("post_id", "location", *columns)
    kept = feed.join(read_place_keys(spark, base), "location", "left_semi")
    return distinct_posts(kept)


def allowed_posts_exact(spark: SparkSession, base: str) -> DataFrame:
    """Distinct feed posts whose location is exactly an allowed key."""
    return allowed_feed_posts(spark, base, "posted_at", "post").select(
        "post_id", "location", "posted_at", "post"
    )


def bloom_false_positives(spark: SparkSession, base: str) -> DataFrame:
    """Locations the filter admits although no allowed key equals them, with post counts.

    Posts are counted per location once (one row per distinct location,
    checkpointed); the filter probe and both joins work on those counts.
    """
    shared_folder(spark)
    posts = distinct_posts(read_post_feed(spark, base).select("post_id", "location"))
    counts = (
        posts.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("posts"))
        .checkpoint(eager=True)
    )
    passing = bloom_passing_keys(counts, "location", allow_list_filter(spark, base))
    return (
        counts.join(passing, "location", "left_semi")
        .join(read_place_keys(spark, base), "location", "left_anti")
        .select("location", "posts")
    )


def rejected_locations(spark: SparkSession, base: str) -> DataFrame:
    """Locations of distinct posts that are not allowed keys (null is one row), with post counts.

    Null locations can never match, so they skip the anti-join.
    """
    posts = distinct_posts(read_post_feed(spark, base).select("post_id", "location"))
    counts = posts.groupBy("location").agg(F.count(F.lit(1)).alias("posts"))
    return counts.join(read_place_keys(spark, base), "location", "left_anti")


def recover_near_miss_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose location misses the allow-list by letter case or stray white space only, with the place meant.

    Where several listed places are alike, the one most posts name exactly is meant, then the first in binary order. Posts
    are counted per location first, so only distinct locations are compared; each post then finds its
    location in that short table.
    """
    feed = read_post_feed(spark, base).select("post_id", "location").where("location is not null")
    counts = distinct_posts(feed).groupBy("location").agg(F.count(F.lit(1)).alias("posts"))
    shared_folder(spark)
    counts = counts.checkpoint(eager=True)
    keys = read_place_keys(spark, base)
    used = keys.join(counts, "location", "left").select(
        alike_place(F.col("location")).alias("_alike"), F.struct(-F.coalesce("posts", F.lit(0)), "location").alias("_key")
    )
    meant = used.groupBy("_alike").agg(F.min("_key")["location"].alias("allowed_location"))
    missed = counts.join(keys, "location", "left_anti").select("location", alike_place(F.col("location")).alias("_alike"))
    found = missed.join(meant, "_alike").select("location", "allowed_location")
    return distinct_posts(feed.join(found, "location")).select("post_id", "location", "allowed_location")


def custom_marker_phrases(spark: SparkSession, base: str, patterns: mk.Patterns = TALK_PATTERNS) -> DataFrame:
    """Posts and distinct following phrases per marker class of ``patterns``, over posts from allowed locations.

    ``patterns`` names each class and gives the regular expression that the start of its tokens matches. A token of
    several classes belongs to the first; a class without posts gets zeros.
    """
    phrases = mk.following_phrase(allowed_feed_posts(spark, base, "post"), keep=(), patterns=patterns)
    classes = mk.marker_classes(spark, patterns)
    return mk.zero_fill(mk.exact_phrase_counts(phrases), classes, "marker", ["occurrences", "distinct_phrases"])


def distinct_phrases_per_location(spark: SparkSession, base: str) -> DataFrame:
    """Exact posts and distinct phrases per allowed location and marker class."""
    phrases = mk.following_phrase(allowed_feed_posts(spark, base, "post"), keep=("location",))
    return mk.exact_phrase_counts(phrases, by=("location", "marker")).withColumnRenamed(
        "occurrences", "posts"
    )


def fm_phrases_per_location(spark: SparkSession, base: str) -> DataFrame:
    """Flajolet-Martin estimate of distinct phrases per allowed location and class."""
    phrases = mk.following_phrase(allowed_feed_posts(spark, base, "post"), keep=("location",))
    return fm_distinct(phrases, ["location", "marker"], "phrase", "distinct_phrases")


def marker_share_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Per allowed location: posts, posts per first-marker class, and posts with none."""
    return mk.marker_share(allowed_feed_posts(spark, base, "post"), by="location")


def export_allowed_posts_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write allowed posts as headerless two-field CSV files, then read them back.

    The files go to a new folder under the shared folder; the result is the
    records parsed back from it, which equal the written ``(location, post)``
    pairs with a null post read as empty text.
    """
    folder = run_folder(spark, "allowed_posts_csv")
    write_post_csv(allowed_posts_exact(spark, base).select("location", "post"), folder)
    return accepted_records(read_post_csv_folder(spark, folder)).select("location", "post")


# DuckDB reference SQL over the raw tables (registered as views under their names).
ALLOWED_KEYS_SQL = "select distinct city || ',' || area as location from place_list where area is not null"
ALLOWED_POSTS_EXACT_SQL = f"""
select post_id, location, posted_at, post from {DISTINCT_POSTS}
where location in ({ALLOWED_KEYS_SQL})"""
REJECTED_LOCATIONS_SQL = f"""
select location, count(*) as posts from {DISTINCT_POSTS}
where location is null or location not in ({ALLOWED_KEYS_SQL})
group by location"""
_ALIKE = (
    f"regexp_replace(regexp_replace(lower(location), '^' || {WHITESPACE_RUN_SQL} || '|' || {WHITESPACE_RUN_SQL} || '$', '', 'g'), "
    f"'(?:' || {WHITESPACE_RUN_SQL} || ')?,(?:' || {WHITESPACE_RUN_SQL} || ')?', ',', 'g')"
)
RECOVER_NEAR_MISS_POSTS_SQL = f"""
with posts as (select post_id, location from {DISTINCT_POSTS}),
keys as ({ALLOWED_KEYS_SQL}),
meant as (
  select {_ALIKE} as alike, location as allowed_location
  from keys left join (select location, count(*) as n from posts group by location) using (location)
  qualify row_number() over (partition by alike order by coalesce(n, 0) desc, location) = 1)
select post_id, location, allowed_location from posts join meant on {_ALIKE} = alike
where location not in (select location from keys)"""
CUSTOM_MARKER_PHRASES_SQL = f"""
select k.marker, count(p.marker) as occurrences, count(distinct phrase) as distinct_phrases
from (values ('ASK'), ('BUT'), ('NOW'), ('WOW')) k(marker)
left join {marked_posts(f"({ALLOWED_POSTS_EXACT_SQL})", "post_id", TALK_TESTS)} p on p.marker = k.marker
group by k.marker"""
DISTINCT_PHRASES_PER_LOCATION_SQL = f"""
select location, marker, count(*) as posts, count(distinct phrase) as distinct_phrases
from {marked_posts(f"({ALLOWED_POSTS_EXACT_SQL})", "location")}
where marker is not null group by location, marker"""
MARKER_SHARE_BY_LOCATION_SQL = f"""
select location, count(*) as posts,
       count(*) filter (where marker = 'MM') as mm, count(*) filter (where marker = 'OH') as oh,
       count(*) filter (where marker = 'SIGH') as sigh, count(*) filter (where marker = 'UM') as um,
       count(*) filter (where marker is null) as no_marker
from {marked_posts(f"({ALLOWED_POSTS_EXACT_SQL})", "location")}
group by location"""
EXPORT_ALLOWED_POSTS_CSV_SQL = f"select location, coalesce(post, '') as post from ({ALLOWED_POSTS_EXACT_SQL})"
