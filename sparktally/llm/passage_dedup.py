"""Passages repeated across documents: pasted text word by word, and whole paragraphs that are nearly alike."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.components import connected_components
from sparktally.llm.rows import documents, parts, saved
from sparktally.llm.similar_paragraphs import SHINGLE_WORDS, rolling, similar_paragraphs, word_hashes

#: Words compared from a paragraph's smallest shingle on.
PASSAGE_WORDS = 24
#: Passages that start in one paragraph; a repeat of this many words and PASSAGE_WORDS more is always found.
PARAGRAPH = 27


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values, by doubling."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def smallest_shingles(words: np.ndarray, passage: int = PASSAGE_WORDS, paragraph: int = PARAGRAPH) -> np.ndarray:
    """First words of the passages that stand for a text's paragraphs.

    Every run of ``paragraph`` places is a paragraph and its MinHash is the smallest shingle hash there.
    Neighbouring paragraphs mostly share it, so a text has about two such places per paragraph length.
    """
    places = len(words) - passage + 1
    if places < 1:
        return np.empty(0, np.int64)
    shingles = rolling(words, SHINGLE_WORDS)[:places]
    size = min(paragraph, places)
    lowest = _sliding(shingles, size, np.minimum)
    edge = np.zeros(size - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate((edge, lowest, edge)), size, np.maximum) == shingles)


def runs_of_copies(first: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``first`` (ascending) of the first and last copy of each run, and whether it is its passage's first run.

    Copies of a passage that overlap or touch are one run, so text that repeats itself word by word gives few rows.
    """
    order = np.argsort(content, kind="stable")
    place, same = first[order], content[order]
    cut = np.flatnonzero((same[1:] != same[:-1]) | (place[1:] - place[:-1] > PASSAGE_WORDS)) + 1
    leads = np.concatenate(([True], same[cut] != same[cut - 1]))
    return order[np.concatenate(([0], cut))], order[np.concatenate((cut - 1, [len(order) - 1]))], leads


def passages(rows: DataFrame) -> DataFrame:
    """``id, first_word, end_word, leads, bucket, content`` of each passage of ``rows`` (``id, text``) that stands for some paragraph.

    ``bucket`` is the paragraph's MinHash, ``content`` a hash of the passage's words. Words are split at ASCII white space,
    without regard to the case of A-Z. Every place of a passage is given; copies without a gap between them share a row.
    ``leads`` marks the row with a passage's first place in the text.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            text = pc.ascii_trim_whitespace(pc.fill_null(part.column("text"), ""))
            split = pc.ascii_split_whitespace(pc.ascii_lower(text))
            words, offsets = word_hashes(split)
            offsets = offsets.tolist()
            found = []
            for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                first = smallest_shingles(own := words[a:b])
                if len(first):
                    content = rolling(own, PASSAGE_WORDS)[first]
                    start, last, leads = runs_of_copies(first, content)
                    bucket = rolling(own, SHINGLE_WORDS)[first[start]]
                    end = first[last] + PASSAGE_WORDS
                    found.append((np.full(len(start), row), first[start], end, leads, bucket, content[start]))
            if found:
                row, first, end, leads, bucket, content = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(row)),
                        pa.array(first.astype(np.int32)),
                        pa.array(end.astype(np.int32)),
                        pa.array(leads),
                        pa.array(bucket.view(np.int64)),
                        pa.array(content.view(np.int64)),
                    ],
                    names=["id", "first_word", "end_word", "leads", "bucket", "content"],
                )

    return rows.mapInArrow(read, "id bigint, first_word int, end_word int, leads boolean, bucket bigint, content bigint")


def _stretches(hits: DataFrame) -> DataFrame:
    """``id, node, first_word, end_word, kept``: the words that ``hits`` cover, cut where kept and other words meet.

    A hit that is ``kept`` keeps its first PASSAGE_WORDS words, whatever else covers them. Other words are kept
    where no hit that is a ``copy`` covers them; scraps of them beside copies, shorter than a passage, are left out.
    """
    names = ("at", "covers", "copies", "keeps")
    event = lambda *values: F.struct(*(value.alias(name) for value, name in zip(values, names, strict=True)))
    first, end, none = F.col("first_word"), F.col("end_word"), F.lit(0)
    copy, keeps = F.col("copy").cast("int"), F.col("kept").cast("int")
    events = F.array(
        event(first, F.lit(1), copy, keeps), event(end, F.lit(-1), -copy, none), event(first + PASSAGE_WORDS, none, none, -keeps)
    )
    in_text = Window.partitionBy("id").orderBy("at")
    apart = (F.lag("next").over(in_text) < F.col("at")) | (F.lag("kept").over(in_text) != F.col("kept"))
    return (
        hits.select("id", "node", F.inline(events))
        .filter("covers <> 0 or keeps <> 0")
        .select(
            "id", "node", "at", F.lead("at").over(in_text).alias("next"),
            F.sum("covers").over(in_text).alias("covers"),
            ((F.sum("keeps").over(in_text) > 0) | (F.sum("copies").over(in_text) == 0)).alias("kept"),
        )
        .filter("next > at and covers > 0")
        .withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("opens").over(in_text))
        .groupBy("id", "stretch")
        .agg(
            F.min("node").alias("node"), F.min("at").alias("first_word"), F.max("next").alias("end_word"), F.max("kept").alias("kept")
        )
        .filter(~F.col("kept") | (F.col("end_word") - F.col("first_word") >= PASSAGE_WORDS))
    )


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, first_word, end_word, cluster_id, kept``: stretches of text that other documents hold too.

    A repeat of PARAGRAPH + PASSAGE_WORDS - 1 = 50 words is always found and one under PASSAGE_WORDS never. Paragraphs collide on
    their MinHash, and colliding ones count as repeats when the PASSAGE_WORDS words from there on are the same.
    Every such passage is kept whole at its first place in the document with the smallest id that holds it.
    Paragraphs (lines) of PASSAGE_WORDS or more also count as repeats when the Jaccard similarity of their word shingles is
    0.8 or more; the one in the smallest id stays. ``kept`` marks what stays; all other words are copies, or near copies, of
    words kept elsewhere, so removing them leaves one copy of each passage.

    Overlapping repeats in a document join (words counted from 0, end exclusive) and are cut only where ``kept`` changes.
    Repeats that overlap or share a passage, directly or over others, form a cluster, named by the smallest id in it.

    Documents without repeats, null and short texts have no row. Rows that share an id are one document, and
    rows without an id are left out. No pairs of documents are built: a passage found in very many is one aggregated row.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.filter("id is not null")
    marks = saved(passages(rows), "passages")
    shared = (
        marks.groupBy("bucket", "content")
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
        .filter("lowest < highest")
        .select("bucket", "content", "lowest")
    )
    in_text = Window.partitionBy("id").orderBy("first_word", "content")
    before = F.max("end_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    pasted = marks.join(shared, ["bucket", "content"]).select(
        "id", "first_word", "end_word", "content", F.lit(True).alias("copy"),
        (F.col("leads") & (F.col("id") == F.col("lowest"))).alias("kept"),
    )
    alike = similar_paragraphs(rows, PASSAGE_WORDS).select(
        "id", "first_word", "end_word", "content", (~F.col("first")).alias("copy"), F.lit(False).alias("kept")
    )
    hits = saved(
        pasted.unionByName(alike)
        .withColumn("opens", F.coalesce(F.col("first_word") > before, F.lit(True)))
        .withColumn("stretch", F.sum(F.col("opens").cast("int")).over(in_text))
        .withColumn("node", F.min("content").over(Window.partitionBy("id", "stretch")))
        .select("id", "first_word", "end_word", "copy", "kept", "content", "node"),
        "repeated-passages",
    )
    roots = connected_components(hits.select(F.col("content").alias("a"), F.col("node").alias("b")))
    named = _stretches(hits).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = named.groupBy("root").agg(F.min("id").alias("cluster_id"))
    return named.join(lowest, "root").select(F.col("id").alias(id_column), "first_word", "end_word", "cluster_id", "kept")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of a document that other documents repeat, with its cluster."""
    return repeated_passages(documents(spark, folder))
