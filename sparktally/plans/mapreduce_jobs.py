"""Map/reduce jobs written with the user map/combine/reduce contract.

Each job reads real tables, so its work grows with them. The word-count job
is the classic example: the mapper emits ``(word, 1)`` per word, and the
combiner and the reducer add counts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparktally.functions.text import WHITESPACE_RUN
from sparktally.operators.mapreduce import flat_map, map_reduce, register_mapper, sum_combiner, sum_reducer
from sparktally.operators.markers import marked_only
from sparktally.plans.reference_sql import DISTINCT_POSTS, marked_posts
from sparktally.sources.feed import read_distinct_posts, read_post_feed

# The same 29 white-space characters as the JVM word split, for Python mappers.
_WORD_SPLIT = re.compile(WHITESPACE_RUN)


def split_words(text: str | None) -> list[str]:
    """Lower-cased words of ``text`` split on the 29 white-space characters."""
    if text is None:
        return []
    return [w for w in _WORD_SPLIT.split(text.lower()) if w]


def emit_word_ones(post_id, text):
    """Mapper: ``(word, 1)`` for every word of a post."""
    return [(w, 1) for w in split_words(text)]


def map_reduce_word_count(spark: SparkSession, base: str, use_combiner: bool = True,
                          map_tasks: int | None = None, reduce_tasks: int | None = None) -> DataFrame:
    """Word count over distinct posts as a user map/combine/reduce job."""
    posts = read_distinct_posts(spark, base, "post")
    return map_reduce(
        posts, emit_word_ones, sum_reducer, T.StringType(), T.LongType(), "word string, count bigint",
        key="post_id", value="post", combiner=sum_combiner if use_combiner else None,
        map_tasks=map_tasks, reduce_tasks=reduce_tasks,
    )


def emit_distinct_words(post_id, text):
    """Mapper: ``(word, 1)`` once per distinct word of a post."""
    return [(w, 1) for w in set(split_words(text))]


def user_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """A user mapper over distinct feed posts: one ``(word, 1)`` pair per word occurrence."""
    posts = read_distinct_posts(spark, base, "post")
    return flat_map(posts, emit_word_ones, T.StringType(), T.LongType(), key="post_id", value="post")


def _one_per_row(post_id, received_at):
    """Mapper: one delivery per feed row."""
    return [(post_id, 1)]


def _redelivered(post_id, counts):
    """Reducer: the number of deliveries of a post, or no row for a post delivered once."""
    n = sum(counts)
    return (post_id, n) if n > 1 else None


def user_grouped_reduce(spark: SparkSession, base: str) -> DataFrame:
    """A user reducer over the raw feed keyed by ``post_id``: each redelivered post with
    its number of deliveries; posts delivered once give no row.

    The combiner adds deliveries inside each map task, so a post delivered
    millions of times reaches its reducer as one partial count per task.
    """
    feed = read_post_feed(spark, base).select("post_id", "received_at")
    return map_reduce(
        feed, _one_per_row, _redelivered, T.LongType(), T.LongType(), "post_id bigint, deliveries bigint",
        key="post_id", value="received_at", combiner=sum_combiner,
    )


def user_map_reduce(spark: SparkSession, base: str, map_tasks: int | None = None,
                    reduce_tasks: int | None = None) -> DataFrame:
    """A user map/combine/reduce job: per word, the number of distinct posts holding it."""
    posts = read_distinct_posts(spark, base, "post")
    return map_reduce(
        posts, emit_distinct_words, sum_reducer, T.StringType(), T.LongType(),
        "word string, posts bigint", key="post_id", value="post",
        combiner=sum_combiner, map_tasks=map_tasks, reduce_tasks=reduce_tasks,
    )


def previous_markers():
    """SQL mapper: each marked post with its marker and that of the marked post before it in the group."""
    before = None

    def each(post):
        nonlocal before
        yield post.post_id, post.marker, before
        before = post.marker

    return each


def sql_user_mapper(spark: SparkSession, base: str) -> DataFrame:
    """Each post's marker and the previous one from the same location, by a user mapper called from SQL.

    Posts without a marker would give nothing, so Spark leaves them out before the mapper sees the rest.
    """
    register_mapper(spark, "previous_markers", previous_markers, "post_id bigint, marker string, previous_marker string")
    posts = marked_only(read_distinct_posts(spark, base, "location", "posted_at", "post"), keep=("post_id", "location", "posted_at"))
    return spark.sql(
        "select * from previous_markers(table(select post_id, posted_at, location, marker from {posts})"
        " partition by location order by (posted_at, post_id))",
        posts=posts,
    )


# DuckDB reference SQL over the raw tables (registered as views under their names).
SQL_USER_MAPPER_SQL = f"""
select post_id, marker, lag(marker) over (partition by location order by posted_at, post_id) as previous_marker
from {marked_posts(DISTINCT_POSTS, "post_id, location, posted_at")} where marker is not null"""
