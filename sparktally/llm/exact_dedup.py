"""Exact duplicates: equal texts grouped by a 128-bit hash and compared byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.rows import documents

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text compared: every white-space run becomes one space, null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def content_hash(content: Column) -> Column:
    """128-bit content hash (MD5) as 16 bytes."""
    return F.unhex(F.md5(content.cast("binary")))


def duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hash_content: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per distinct normalised text: ``content_hash, text_sha256, keep_id, group_size``.

    Rows meet by hash, and the whole text is part of the grouping key, so texts whose hashes
    collide stay apart. The map-side aggregate leaves one row per task and distinct text, which
    keeps a text with very many copies from filling one task. ``keep_id`` is the smallest id
    (null only when no copy has an id).
    """
    content = normalised(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("id"), content.alias("content"))
    return (
        rows.groupBy(hash_content(F.col("content")).alias("content_hash"), "content")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hash_content: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Every row's verdict: ``<id>, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after white-space runs become one space; null counts as empty.
    Only ids and hashes travel to the groups: a row finds its group by content hash and SHA-256.
    ``kept`` is true for the row holding the smallest id; a row delivered twice under that id is
    true both times, and a row without an id is kept only if no copy has one. An empty table gives an
    empty result, and other columns of ``docs`` are not read.
    """
    groups = duplicate_groups(docs, id_column, text_column, hash_content)
    rows = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("content"))
    keys = rows.select(
        "id", hash_content(F.col("content")).alias("content_hash"), F.sha2("content", 256).alias("text_sha256")
    )
    return keys.join(groups, ["content_hash", "text_sha256"]).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents that stay, one per distinct text, with the columns of ``docs`` unchanged.

    Of equal texts the row with the smallest id stays; of rows that also share that id, one does.
    The survivors are found by id and hash together, so a text with many copies is no hot key.
    """
    groups = duplicate_groups(docs, id_column, text_column)
    content = normalised(F.col(text_column))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        content_hash(content).alias("content_hash"),
    )
    keep = groups.select(F.col("keep_id"), F.col("content_hash").alias("keep_hash"))
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("content_hash") == F.col("keep_hash"))
    one = F.row_number().over(Window.partitionBy("id", "content_hash").orderBy("id"))
    kept = rows.join(keep, same, "left_semi").withColumn("copy", one).filter("copy = 1")
    return kept.select("row.*")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the copy that stays."""
    return exact_duplicates(documents(spark, folder))


EXACT_DUPLICATES_SQL = r"""
with texts as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as content
    from documents
)
select doc_id, min(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = min(doc_id) over same as kept, sha256(content) as text_sha256
from texts
window same as (partition by content)
"""
