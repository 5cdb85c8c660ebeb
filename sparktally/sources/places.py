"""The place list: the allow-list of post locations.

A place key is ``city || ',' || area`` taken verbatim, the same text a post
carries in its ``location``. The list has a fixed size that does not grow
with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.sources.post_csv import read_post_csv_folder
from sparktally.storage import table_path

PLACE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType(), False),
        T.StructField("area", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)


def read_place_list(spark: SparkSession, base: str) -> DataFrame:
    """The raw place list table in ``base``."""
    return spark.read.schema(PLACE_LIST_SCHEMA).parquet(table_path(base, "place_list"))


def parse_place_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of headerless place CSV files, quoted as in post files: ``source_file``, ``line_no``, ``city``,
    ``area`` and, for a record without two well-formed fields, the ``reason`` why it gives no key."""
    records = read_post_csv_folder(spark, path, header=None)
    return records.select("source_file", "line_no", F.col("location").alias("city"), F.col("post").alias("area"), "reason")


def read_place_csv(spark: SparkSession, path: str) -> DataFrame:
    """``city`` and ``area`` of the well-formed records of headerless place CSV files."""
    return parse_place_csv(spark, path).where("reason is null").select("city", "area")


def allowed_keys(places: DataFrame, sep: str = ",") -> DataFrame:
    """Distinct location keys ``city || sep || area``; rows without an area give none."""
    return (
        places.where(F.col("area").isNotNull())
        .select(F.concat(F.col("city"), F.lit(sep), F.col("area")).alias("location"))
        .distinct()
    )


def place_rejects(places: DataFrame) -> DataFrame:
    """Place rows that cannot form a key, with the reason (quarantine)."""
    return places.where(F.col("area").isNull()).select(
        "city", "area", "note", F.lit("missing_area").alias("reason")
    )


def read_allowed_keys(spark: SparkSession, base: str) -> DataFrame:
    """The allow-list keys of the place list in ``base``."""
    return allowed_keys(read_place_list(spark, base))
