"""Benchmark decontamination: one Aho-Corasick scan of every text for passages of test items."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.rows import documents, parts, saved
from sparktally.storage import table_path

#: What a word is: ASCII letters and digits and every character beyond ASCII.
WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")
#: The same in lower-cased text.
WORD_SQL = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Per byte of UTF-8: A-Z in lower case, other ASCII outside words as a space.
FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
#: Characters of benchmark windows that one automaton may hold (about 1 KB of memory per 10).
AUTOMATON_CHARS = 4_000_000

FOUND = "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
ARROW_FOUND = pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]))


def _words(text: Column) -> Column:
    text = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(text, F.lit(WORD_SQL), F.lit(0))


def windows(benchmark: DataFrame, item_column: str, text_column: str, window_words: int) -> DataFrame:
    """``passage, item_id``: every run of ``window_words`` words of an item, or all of a shorter one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    return (
        benchmark.select(F.col(item_column).cast("string").alias("item_id"), _words(F.col(text_column)).alias("words"))
        .filter("size(words) > 0")
        .select("item_id", "words", F.explode(starts).alias("at"))
        .select(F.array_join(F.slice("words", F.col("at") + 1, F.lit(window_words)), " ").alias("passage"), "item_id")
        .distinct()
    )


@lru_cache(maxsize=1)
def _automaton(passages: tuple[tuple[str, tuple[str | None, ...]], ...]) -> ahocorasick.Automaton:
    """Automaton over passages with a space at either end, so that matches are whole words."""
    automaton = ahocorasick.Automaton()
    for number, (passage, items) in enumerate(passages):
        automaton.add_word(f" {passage} ", (number, len(passage), passage.count(" ") + 1, items))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton | None) -> tuple[int, list[tuple[int, int]], set[str | None]]:
    """Number of words of ``text``, (first word, end word) of each passage in it, and the items these come from."""
    words = (text or "").encode().translate(FOLD).split()
    if not words or automaton is None:
        return len(words), [], set()
    joined = f" {b' '.join(words).decode()} "
    found, sources, at, word = [], {}, 0, 0
    for last, (number, chars, size, items) in automaton.iter(joined):
        start = last - chars - 1
        # the spaces up to the passage's first one are as many as the words before it
        word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
        at = start
        found.append((word, word + size))
        sources[number] = items
    return len(words), found, set().union(*sources.values())


def contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = 10,
    automaton_chars: int = AUTOMATON_CHARS,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``n_words``, and the ``spans`` and ``item_ids`` of benchmark passages in each text.

    A passage is ``window_words`` successive words of an item, or all of an item with fewer; words
    are compared without case and punctuation. A span gives a passage's words (from 0, end exclusive) and its
    place in the original text (code points, end exclusive), once however many items hold the passage;
    ``item_ids`` names these items, each once. Null and empty texts have no words; items
    without words match nothing; a null item id is kept as null. Columns of ``docs`` already named
    ``n_words``, ``spans`` or ``item_ids`` are replaced.

    All windows go into one automaton while they and their items' ids have at most ``automaton_chars`` characters. A
    larger benchmark is dealt into as many automata as it needs, used one after another, so no worker ever holds more
    than one. Each saves only what it finds, by the text's digest, and all findings are joined to ``docs`` once.
    """
    passages = windows(benchmark, item_column, item_text_column, window_words)
    chars = F.length("passage") + F.coalesce(F.length("item_id"), F.lit(0))
    turns = max(1, -(-(passages.agg(F.sum(chars)).first()[0] or 0) // automaton_chars))
    docs = docs.drop("n_words", "spans", "item_ids")
    shown = docs.select(keep or "*").columns
    if turns == 1:
        return _scanned(docs, passages, text_column, shown)[0]
    passages = saved(passages, "benchmark-passages")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text"))
    found = []
    for turn in range(turns):
        own = passages.filter(F.pmod(F.xxhash64("passage", "item_id"), F.lit(turns)) == turn)
        hits, held = _scanned(texts, own, "text", ["digest"])
        found.append(saved(hits.filter("size(spans) > 0").dropDuplicates(["digest"]), "found-passages"))
        held.unpersist()
    whole = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
    hits = reduce(DataFrame.unionByName, found).groupBy("digest").agg(whole("spans"), whole("item_ids"))
    n_words = F.size(_words(text)).cast("bigint")
    rows = docs.select(F.struct(*shown).alias("row"), n_words.alias("n_words"), F.sha2(text, 256).alias("digest"))
    listed = lambda name, kind: F.coalesce(name, F.array().cast(kind)).alias(name)
    return rows.join(hits, "digest", "left").select(
        "row.*", "n_words", listed("spans", FOUND), listed("item_ids", "array<string>")
    )


def _scanned(docs: DataFrame, passages: DataFrame, text_column: str, names: list[str]) -> tuple[DataFrame, Broadcast]:
    """Columns ``names`` of ``docs`` with what one automaton over ``passages`` finds, and its broadcast passages."""
    items = F.collect_list(F.coalesce("item_id", F.lit("\x00"))).alias("items")
    listed = passages.groupBy("passage").agg(items).toLocalIterator()
    passed = docs.sparkSession.sparkContext.broadcast(
        tuple((passage, tuple(None if item == "\x00" else item for item in own)) for passage, own in listed)
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(passed.value) if passed.value else None
        for part in parts(batches, text_column):
            counts, spans, sources = [], [], []
            for text in part.column(text_column).to_pylist():
                n_words, found, own = scan(text, automaton)
                places = [m.span() for m in WORD.finditer(text)] if found else []
                counts.append(n_words)
                spans.append([dict(first_word=a, end_word=b, start=places[a][0], end=places[b - 1][1]) for a, b in found])
                sources.append(sorted(own, key=lambda item: (item is None, item or "")))
            made = [pa.array(counts, pa.int64()), pa.array(spans, ARROW_FOUND), pa.array(sources, pa.list_(pa.string()))]
            columns = [part.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns + made, names=[*names, "n_words", "spans", "item_ids"])

    none = F.array()
    schema = docs.select(
        *names, F.lit(0).cast("bigint").alias("n_words"), none.cast(FOUND).alias("spans"), none.cast("array<string>").alias("item_ids")
    ).schema
    return docs.mapInArrow(read, schema), passed


def contamination_summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per text: its words, the words inside test passages, and the items they come from."""
    hit = F.flatten(F.transform("spans", lambda s: F.sequence(s["first_word"], s["end_word"] - 1)))
    items = F.array_sort("item_ids")
    n_hit = F.size(F.array_distinct(hit)).cast("bigint")
    return found.select(
        id_column,
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no passage of the benchmark, columns unchanged."""
    rows = docs.select(F.col(options.get("text_column", "text")).cast("string").alias("text"), F.struct("*").alias("row"))
    options["text_column"] = "text"
    return contaminated_spans(rows, benchmark, keep=["row"], **options).filter("size(spans) = 0").select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that also stand in a benchmark item, and how many items it leaks."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = contaminated_spans(documents(spark, folder).select("doc_id", "text"), benchmark, keep=["doc_id"])
    return contamination_summary(found)
