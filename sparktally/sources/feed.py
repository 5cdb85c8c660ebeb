"""The post feed: short public posts as a feed delivers them.

A feed may redeliver a post; every copy carries the same ``post_id`` and the
same values, so keeping any one copy per ``post_id`` gives the clean posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparktally.storage import table_path

POST_FEED_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), False),
        T.StructField("posted_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("location", T.StringType(), True),
        T.StructField("lang", T.StringType(), True),
        T.StructField("post", T.StringType(), True),
    ]
)


def read_post_feed(spark: SparkSession, base: str) -> DataFrame:
    """The raw feed table in ``base``, redeliveries included."""
    return spark.read.schema(POST_FEED_SCHEMA).parquet(table_path(base, "post_feed"))


def distinct_posts(feed: DataFrame, *columns: str) -> DataFrame:
    """One row per ``post_id``, keeping only ``columns`` (all columns when none).

    Copies of a post are identical, so a distinct over the projected row is
    one row per ``post_id``. Unlike keeping the first row per id (a sort-based
    aggregate, since its buffers hold strings), this is a hash aggregate: the
    partial step collapses copies inside each task before any exchange, so
    even a post delivered millions of times costs one row per task, and
    nothing is sorted.
    """
    if columns:
        cols = ["post_id"] + [c for c in columns if c != "post_id"]
        feed = feed.select(*cols)
    return feed.distinct()


def read_distinct_posts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The clean feed of ``base``: each post once."""
    return distinct_posts(read_post_feed(spark, base), *columns)
