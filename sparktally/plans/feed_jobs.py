"""Jobs over the post feed: words, markers, phrases and their sketches.

Every job first takes each ``post_id`` once (copies of a post are
identical), projecting only the columns it needs so the de-duplication
shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.time import utc_day
from sparktally.operators import markers as mk
from sparktally.operators import words as wd
from sparktally.operators.cooccurrence import cooccurrence
from sparktally.operators.sketches import fm_distinct
from sparktally.plans.reference_sql import DISTINCT_POSTS, POST_WORDS as DISTINCT_POSTS_WORDS, marked_posts
from sparktally.sources.feed import read_distinct_posts, read_post_feed
from sparktally.storage import shared_folder


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each lower-cased, white-space separated word over distinct posts."""
    return wd.word_count(read_distinct_posts(spark, base, "post"))


def tokenize_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per word occurrence of each distinct post, with its 1-based position."""
    return wd.tokenize(read_distinct_posts(spark, base, "post"))


def term_counts_per_post(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word within each distinct post."""
    return wd.term_counts(read_distinct_posts(spark, base, "post"))


def sorted_word_count(spark: SparkSession, base: str) -> DataFrame:
    """The word count in ascending binary word order, with each row's place."""
    return wd.sorted_word_count(word_count(spark, base))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent words, ties broken by binary word order."""
    return wd.top_words(word_count(spark, base), 100)


def word_post_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Per word: distinct posts holding it and total occurrences."""
    return wd.word_post_frequency(read_distinct_posts(spark, base, "post"), rows=read_post_feed(spark, base).count())


def word_count_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies per verbatim location string (null is one group)."""
    return wd.word_count_by(read_distinct_posts(spark, base, "location", "post"), "location")


def word_count_by_lang(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies per declared language (null is one group)."""
    return wd.word_count_by(read_distinct_posts(spark, base, "lang", "post"), "lang")


def first_marker(spark: SparkSession, base: str) -> DataFrame:
    """Leftmost interjection token of each distinct post: class and token index."""
    return mk.first_marker(read_distinct_posts(spark, base, "post"))


def following_phrase(spark: SparkSession, base: str) -> DataFrame:
    """The up to three tokens after each distinct post's first marker."""
    return mk.following_phrase(read_distinct_posts(spark, base, "post"))


def exact_phrase_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per class: posts with that first marker and distinct following phrases."""
    return mk.exact_phrase_counts(following_phrase(spark, base))


def daily_marker_report(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled posts per posting day and first-marker class."""
    return mk.daily_marker_report(
        read_distinct_posts(spark, base, "posted_at", "post"),
        calendar_source=read_post_feed(spark, base).select("posted_at"),
    )


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Posts delivered more than once, with their number of deliveries."""
    feed = read_post_feed(spark, base)
    return (
        feed.groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def late_arrival_report(spark: SparkSession, base: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC posting day: distinct posts, posts whose first delivery came more than
    ``late_after_seconds`` after posting, and the largest delay in seconds.

    Sizing a stream's watermark needs exactly this: how late do posts come?
    Each post counts once, at its first delivery.
    """
    feed = read_post_feed(spark, base).select("post_id", "posted_at", "received_at")
    first = feed.groupBy("post_id").agg(F.min("posted_at").alias("posted_at"), F.min("received_at").alias("received_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("posted_at")) / F.lit(1_000_000.0)
    return (
        first.select(utc_day(F.col("posted_at")).alias("day"), delay.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("_delay") > late_after_seconds, 1)).alias("late_posts"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def fm_distinct_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Flajolet-Martin estimate (225 seeds) of distinct phrases per class, all posts."""
    return fm_distinct(following_phrase(spark, base), ["marker"], "phrase", "distinct_phrases")


def fm_estimate_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per class: exact distinct phrases, the Flajolet-Martin estimate and their ratio."""
    shared_folder(spark)
    # Both counts read the phrases: they are computed once and checkpointed.
    phrases = following_phrase(spark, base).checkpoint(eager=True)
    exact = phrases.groupBy("marker").agg(F.count_distinct("phrase").alias("exact_distinct"))
    estimate = fm_distinct(phrases, ["marker"], "phrase", "fm_estimate")
    return exact.join(estimate, "marker").select(
        "marker",
        "exact_distinct",
        "fm_estimate",
        (F.col("fm_estimate") / F.col("exact_distinct")).cast("double").alias("ratio"),
    )


def fm_distinct_words_by_lang(spark: SparkSession, base: str) -> DataFrame:
    """Flajolet-Martin estimate of the vocabulary size per declared language."""
    occurrences = wd.word_occurrences(read_distinct_posts(spark, base, "lang", "post"), keep=("lang",))
    return fm_distinct(occurrences, ["lang"], "word", "distinct_words", distinct_first=True)


def word_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Word-pair weights: the post-word count matrix times its transpose."""
    return cooccurrence(read_distinct_posts(spark, base, "post"))


def word_cooccurrence_top(spark: SparkSession, base: str, partners: int = 10) -> DataFrame:
    """Each word's ``partners`` strongest co-occurring words, ties in binary word order."""
    return cooccurrence(read_distinct_posts(spark, base, "post"), partners=partners)


# DuckDB reference SQL over the raw tables (registered as views under their names).
WORD_COUNT_SQL = f"select word, count(*) as count from {DISTINCT_POSTS_WORDS} group by word"
TOKENIZE_POSTS_SQL = f"select post_id, cast(pos as integer) as pos, word from {DISTINCT_POSTS_WORDS}"
TERM_COUNTS_PER_POST_SQL = (
    f"select post_id, word, count(*) as count from {DISTINCT_POSTS_WORDS} group by post_id, word"
)
SORTED_WORD_COUNT_SQL = (
    f"select row_number() over (order by word) as ord, word, count(*) as count "
    f"from {DISTINCT_POSTS_WORDS} group by word order by ord"
)
TOP_WORDS_SQL = (
    f"select cast(row_number() over (order by count(*) desc, word) as integer) as rnk, word, "
    f"count(*) as count from {DISTINCT_POSTS_WORDS} group by word order by rnk limit 100"
)
WORD_POST_FREQUENCY_SQL = (
    f"select word, count(distinct post_id) as posts, count(*) as occurrences "
    f"from {DISTINCT_POSTS_WORDS} group by word"
)
WORD_COUNT_BY_LOCATION_SQL = (
    f"select location, word, count(*) as count from {DISTINCT_POSTS_WORDS} group by location, word"
)
WORD_COUNT_BY_LANG_SQL = f"select lang, word, count(*) as count from {DISTINCT_POSTS_WORDS} group by lang, word"
FIRST_MARKER_SQL = (
    f"select post_id, marker, cast(pos as integer) as pos from {marked_posts(DISTINCT_POSTS, 'post_id')} "
    f"where marker is not null"
)
FOLLOWING_PHRASE_SQL = (
    f"select post_id, marker, phrase from {marked_posts(DISTINCT_POSTS, 'post_id')} where marker is not null"
)
EXACT_PHRASE_COUNTS_SQL = (
    f"select marker, count(*) as occurrences, count(distinct phrase) as distinct_phrases "
    f"from {marked_posts(DISTINCT_POSTS, 'post_id')} where marker is not null group by marker"
)
DAILY_MARKER_REPORT_SQL = f"""
with m as (select cast(posted_at at time zone 'UTC' as date) as day, marker
           from {marked_posts(DISTINCT_POSTS, 'posted_at')}),
     days as (select cast(unnest(generate_series(min(day), max(day), interval 1 day)) as date) as day from m),
     grid as (select day, marker from days cross join (values ('MM'), ('OH'), ('SIGH'), ('UM')) k(marker))
select g.day, g.marker, count(m.marker) as posts
from grid g left join m on g.day = m.day and g.marker = m.marker
group by g.day, g.marker"""
DUPLICATE_DELIVERY_REPORT_SQL = (
    "select post_id, count(*) as deliveries from post_feed group by post_id having count(*) > 1"
)
WORD_COOCCURRENCE_SQL = f"""
with t as (select post_id, word, count(*) as c from {DISTINCT_POSTS_WORDS} group by post_id, word)
select a.word as w1, b.word as w2, sum(a.c * b.c) as weight, count(*) as posts
from t a join t b on a.post_id = b.post_id and a.word < b.word
group by a.word, b.word"""
WORD_COOCCURRENCE_TOP_SQL = f"""
with pairs as ({WORD_COOCCURRENCE_SQL}),
sides as (select w1 as word, w2 as partner, weight, posts from pairs
         union all select w2, w1, weight, posts from pairs)
select word, cast(row_number() over (partition by word order by weight desc, partner) as integer) as rnk,
       partner, weight, posts
from sides qualify rnk <= 10"""
HOURLY_MARKER_COUNTS_SQL = f"""
select date_trunc('hour', posted_at) as window_start, marker, count(*) as posts
from {marked_posts(DISTINCT_POSTS, 'posted_at')}
where marker is not null group by 1, 2"""
LOCATION_BURSTS_SQL = f"""
with hourly as (
  select location, epoch_us(posted_at) // 3600000000 as hour, count(*) as posts
  from {DISTINCT_POSTS} where location is not null group by all),
busy as (
  select *, hour - row_number() over (partition by location order by hour) as run
  from (select *, coalesce(sum(posts) over (partition by location order by hour range between 24 preceding and 1 preceding), 0) as before
        from hourly)
  where posts >= 3 and 24 * posts >= 4 * before)
select location, to_timestamp(min(hour) * 3600) as burst_start, to_timestamp((max(hour) + 1) * 3600) as burst_end,
       cast(sum(posts) as bigint) as posts
from busy group by location, run"""
LATE_ARRIVAL_REPORT_SQL = """
select cast(posted_at at time zone 'UTC' as date) as day, count(*) as posts,
       count(*) filter (where delay > 3600) as late_posts, max(delay) as max_delay_seconds
from (select min(posted_at) as posted_at,
             (epoch_us(min(received_at)) - epoch_us(min(posted_at))) / 1000000.0 as delay
      from post_feed group by post_id)
group by 1"""
DISTINCT_POSTS_SQL = f"select post_id, posted_at, received_at, location, lang, post from {DISTINCT_POSTS}"
