"""Word tokenization and word-frequency operators.

Every operator explodes words inside the scan stage and aggregates with
built-in hash aggregates, so Spark combines counts map-side before the
shuffle; a hot word or a hot location costs one partial row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.text import words
from sparktally.storage import run_folder, save_freed, shared_folder

#: Posts whose words a task counts, about.
TASK_POSTS = 250_000


def tokenize(posts: DataFrame, doc: str = "post_id", text: str = "post") -> DataFrame:
    """One row per word occurrence: ``doc``, 1-based ``pos`` among non-empty words, ``word``."""
    return posts.select(doc, F.posexplode(words(F.col(text))).alias("pos", "word")).select(
        doc, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def word_occurrences(posts: DataFrame, text: str = "post", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns carried along."""
    return posts.select(*keep, F.explode(words(F.col(text))).alias("word"))


def word_count(posts: DataFrame, text: str = "post") -> DataFrame:
    """Occurrences of each distinct word: ``word``, ``count``."""
    return word_occurrences(posts, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by(posts: DataFrame, by: str, text: str = "post") -> DataFrame:
    """Occurrences of each word within each value of ``by`` (null forms its own group)."""
    return (
        word_occurrences(posts, text, keep=(by,))
        .groupBy(by, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def counted_words(posts: DataFrame, doc: str = "post_id", text: str = "post") -> DataFrame:
    """One row per document: ``doc``, ``length`` (its number of words) and ``terms``, each ``word`` with its ``count``.

    Rows that share a ``doc`` are one document. Its words are sorted and counted inside its row: a table of the words of all
    documents in a task would take many times the memory of their texts.
    """
    whole = posts.groupBy(doc).agg(F.array_join(F.collect_list(text), "\n").alias("_text"))
    listed = whole.select(doc, F.sort_array(words(F.col("_text"))).alias("_words"))
    length = F.size("_words")
    # Where the next word in order is another one; no place in a text without words.
    begins = F.filter(
        F.when(length > 0, F.sequence(F.lit(0), length - 1)),
        lambda at: (at == 0) | (F.get("_words", at) != F.get("_words", at - 1)),
    )
    marked = listed.select(doc, "_words", length.alias("length"), begins.alias("_begins"))
    term = lambda at, place: F.struct(
        F.get("_words", at).alias("word"),
        (F.coalesce(F.get("_begins", place + 1), F.col("length")) - at).cast("bigint").alias("count"),
    )
    return marked.select(doc, "length", F.transform("_begins", term).alias("terms"))


def term_counts(posts: DataFrame, doc: str = "post_id", text: str = "post") -> DataFrame:
    """Occurrences of each word within each document: ``doc``, ``word``, ``count``."""
    return _listed(counted_words(posts, doc, text), doc)


def _listed(counted: DataFrame, doc: str) -> DataFrame:
    # A plain inline() would make the optimizer count the words once more, to leave out texts without any.
    return counted.select(doc, F.inline_outer("terms")).where("word is not null")


def word_post_frequency(posts: DataFrame, doc: str = "post_id", text: str = "post", rows: int = 0) -> DataFrame:
    """Per word, the number of documents holding it and its total occurrences.

    Built from per-document term counts, so the document count is a plain
    count of rows rather than a distinct count. The term counts are saved
    first, by more tasks where ``posts`` come from more ``rows``, so that no
    task holds more posts as the table grows.
    """
    path = f"{run_folder(posts.sparkSession, 'word_post_frequency')}/terms"
    counted = save_freed(counted_words(posts, doc, text), path, math.ceil(rows / TASK_POSTS))
    return (
        _listed(counted, doc)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("count").alias("occurrences"))
    )


def rank_by(df: DataFrame, key: str, out: str = "ord") -> DataFrame:
    """``df`` with ``out``: the 1-based rank of each row in ascending binary order of
    ``key`` (keys must be distinct).

    The rows are range-partitioned and sorted, then materialized as a
    checkpoint so that every later read sees the same partitions. A row's rank
    is its offset inside its partition plus the sizes of all earlier
    partitions; only the per-partition sizes (one row each) are combined, so
    no single task ever holds the whole table.
    """
    shared_folder(df.sparkSession)
    ordered = (
        df.repartitionByRange(F.col(key))
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1,
        )
        .checkpoint(eager=True)
    )
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "_part",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_offset"),
        )
    )
    # One row per partition: its size is bounded by the partition count.
    ranked = ordered.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_offset") + F.col("_local")).cast("bigint")
    )
    return ranked.drop("_part", "_local", "_offset")


def sorted_word_count(counts: DataFrame) -> DataFrame:
    """Word counts in ascending binary order of the word, with 1-based ``ord``."""
    return rank_by(counts, "word").select("ord", "word", "count").orderBy("ord")


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties broken by the word's binary order, with ``rnk``."""
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())).cast("int").alias("rnk"),
        "word",
        "count",
    )
