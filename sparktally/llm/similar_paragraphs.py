"""Paragraphs that are nearly alike: MinHash bands propose them, their exact Jaccard similarity decides."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.rows import parts, record_batches, saved

SHINGLE_WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bands and MinHash rows in each; two paragraphs with Jaccard 0.8 share a band in 99.9 % of cases.
BANDS, BAND_ROWS = 10, 3
FACTORS = np.random.default_rng(0).integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
#: Distinct paragraphs of one band value compared in a task; more are split into pairs of such shards.
SHARD = 1024
#: Bits of the filter that spares most paragraphs without a twin; a full one only costs time.
FILTER_BITS = 1 << 24


def mixed(total: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``total``."""
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word hashes."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size):
        total = total * BASE + words[place : place + len(total)]
    return mixed(total)


def word_hashes(split: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a list column, and where each row's words start and end."""
    coded = split.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist()], np.uint64)
    offsets = split.offsets.to_numpy().astype(np.int64)
    return hashes[coded.indices.to_numpy()], offsets - offsets[0]


class Paragraphs:
    """The lines of at least ``least`` words in a batch of texts."""

    def __init__(self, texts: pa.Array, least: int):
        lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        said = pc.ascii_trim_whitespace(pc.ascii_lower(lines.flatten()))
        full = pc.greater(pc.binary_length(said), 0)
        row = pc.list_parent_indices(lines).to_numpy()[full.to_numpy(zero_copy_only=False)]
        words, offsets = word_hashes(pc.ascii_split_whitespace(said.filter(full)))
        long = np.flatnonzero(np.diff(offsets) >= least)
        start, end = offsets[long], offsets[long + 1]
        #: Row of the text, and words counted from its first one.
        self.row = row[long]
        self.first_word = start - offsets[np.searchsorted(row, self.row)]
        self.end_word = self.first_word + end - start
        self.shingles = np.append(rolling(words, SHINGLE_WORDS), np.uint64(0))
        self.start, self.end = start, end - SHINGLE_WORDS + 1
        self.edges = np.stack((self.start, self.end), 1).ravel()
        weight = np.arange(len(self.shingles), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # weights count from the paragraph's start, so that equal paragraphs are equal wherever they are
        total, placed = self._over(np.add, self.shingles), self._over(np.add, self.shingles * weight)
        self.content = mixed(placed - total * np.uint64(2) * self.start.astype(np.uint64))

    def _over(self, pick: np.ufunc, values: np.ndarray) -> np.ndarray:
        return pick.reduceat(values, self.edges)[::2] if len(self.edges) else np.empty(0, np.uint64)

    def bands(self) -> np.ndarray:
        """A hash of each band's MinHash rows: ``[band, paragraph]``."""
        lowest = [self._over(np.minimum, self.shingles * factor) for factor in FACTORS]
        hashes = np.zeros((BANDS, len(self.start)), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
        for place in range(BAND_ROWS):
            hashes = mixed(hashes * BASE + np.stack(lowest[place::BAND_ROWS]))
        return hashes


def nearest_kept(texts: list[np.ndarray], stays: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(own, keeper, head, tail) of each paragraph that gives way to an earlier one, given by their shingles in order.

    The first one left is a keeper, and all others with a Jaccard similarity of 0.8 or more to it give way, unless they are
    known to stay. ``head`` and ``tail`` are the words before and after all that a paragraph shares with its keeper.
    """
    sets = [np.unique(text) for text in texts]
    sizes, left = np.array(list(map(len, sets))), np.arange(len(sets))
    while len(left) > 1:
        keeper, left = left[0], left[1:]
        inside = np.isin(np.concatenate([sets[i] for i in left]), sets[keeper])
        both = np.add.reduceat(inside.astype(np.int64), np.cumsum(sizes[left]) - sizes[left])
        near = (5 * both >= 4 * (sizes[left] + sizes[keeper] - both)) & ~stays[left]
        for own in left[near].tolist():
            shared = np.flatnonzero(np.isin(texts[own], sets[keeper]))
            yield own, int(keeper), int(shared[0]), len(texts[own]) - 1 - int(shared[-1])
        left = left[~near]


def joining_pairs(texts: list[np.ndarray], given: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Pairs with a Jaccard similarity of 0.8 or more that, beside those ``given``, join all texts alike, directly or over others.

    ``given`` holds every text that gave way, with its keeper; texts that gave way to none are unlike each other.
    """
    group = np.arange(len(texts))
    for own, keeper in given:
        group[own] = keeper
    if not given or (group == group[0]).all():
        return
    sets = [np.unique(text) for text in texts]
    sizes = np.array(list(map(len, sets)))
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    for own, _ in given:
        held = np.zeros(len(codes), np.int64)
        held[codes[starts[own] : starts[own] + sizes[own]]] = 1
        both = np.add.reduceat(held[codes], starts)
        near = np.flatnonzero((5 * both >= 4 * (sizes + sizes[own] - both)) & (group != group[own]))
        if len(near):
            others, first = np.unique(group[near], return_index=True)
            yield from ((own, other) for other in near[first].tolist())
            group[np.isin(group, others)] = group[own]


def _band_rows(rows: DataFrame, least: int) -> DataFrame:
    """``bucket, content`` for each band of each paragraph; of many copies in a batch, two stand for all."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            found = Paragraphs(part.column("text"), least)
            order = np.argsort(found.content, kind="stable")
            content = found.content[order]
            few = np.append([True, True], content[2:] != content[:-2])[: len(order)]
            buckets = found.bands()[:, order[few]]
            columns = [buckets.ravel().view(np.int64), np.tile(content[few], BANDS).view(np.int64)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["bucket", "content"])

    return rows.mapInArrow(read, "bucket bigint, content bigint")


def _places(rows: DataFrame, twins: DataFrame, least: int) -> DataFrame:
    """``id, first_word, end_word, content, shingles`` of paragraphs with a twin, and of a few others.

    Copies in a batch give their shingles once.
    """
    slot = F.col("content").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")
    bits = (
        twins.select(slot)
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    held = rows.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            found = Paragraphs(part.column("text"), least)
            slots = found.content & np.uint64(FILTER_BITS - 1)
            some = np.flatnonzero(held.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
            shingles = [None] * len(some)
            for at in np.unique(found.content[some], return_index=True)[1].tolist():
                shingles[at] = found.shingles[found.start[some[at]] : found.end[some[at]]].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(found.row[some])),
                    pa.array(found.first_word[some].astype(np.int32)),
                    pa.array(found.end_word[some].astype(np.int32)),
                    pa.array(found.content[some].view(np.int64)),
                    pa.array(shingles, pa.binary()),
                ],
                names=["id", "first_word", "end_word", "content", "shingles"],
            )

    return rows.mapInArrow(read, "id bigint, first_word int, end_word int, content bigint, shingles binary")


def _links(filed: DataFrame, sets: DataFrame, joining: bool) -> DataFrame:
    """``content, keeper, keeper_id, head, tail``: in every band value, which paragraph gives way to which.

    Those known to stay come first, then those of smaller ids. With ``joining``, rows without a ``keeper_id`` are pairs that
    are alike too, though neither gives way to the other: enough of them to join all that are alike over others.
    """
    cells = (
        filed.withColumn("own", F.pmod(F.xxhash64("content"), F.col("shards")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1)))
        .filter("shards = 1 or own <> other")
        .select("content", (~F.col("stays")).alias("waits"), F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
        .join(sets.select("content", "id", "shingles"), "content")
        .select("cell", "waits", "id", "content", "shingles")
        .repartition("cell")
        .sortWithinPartitions("cell", "waits", "id", "content")
    )
    schema = pa.schema([("content", pa.int64()), ("keeper", pa.int64()), ("keeper_id", pa.int64()), ("head", pa.int32()), ("tail", pa.int32())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> Iterator[tuple]:
            rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
            for _, cell in groupby(rows, lambda row: row[0]):
                _, waits, ids, content, shingles = zip(*cell, strict=True)
                texts = [np.frombuffer(own, np.uint64) for own in shingles]
                given = []
                for own, keeper, head, tail in nearest_kept(texts, ~np.array(waits)):
                    given.append((own, keeper))
                    yield content[own], content[keeper], ids[keeper], head, tail
                if joining and len(texts) > 2:
                    yield from ((content[own], content[other], None, None, None) for own, other in joining_pairs(texts, given))

        return record_batches(links(), schema)

    return cells.mapInArrow(search, "content bigint, keeper bigint, keeper_id bigint, head int, tail int")


def _keepers(filed: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``content, keeper, head, tail`` of every paragraph that is alike to one that stays, and all pairs ``own, other`` found alike.

    A paragraph that gives way to none stays. One whose keepers all give way themselves is compared again, with those
    that stay and with others like it, until none is left that is alike to another.
    """
    filed, done = filed.withColumn("stays", F.lit(False)), None
    while True:
        links = saved(_links(filed, sets, joining=done is None), "paragraph-links")
        if done is None:
            alike = links.select(F.col("content").alias("own"), F.col("keeper").alias("other"))
            links = links.filter("keeper_id is not null")
        settled = links.join(links.select(F.col("content").alias("keeper")).distinct(), "keeper", "left_anti")
        first = F.min(F.struct("keeper_id", "keeper", "head", "tail")).alias("first")
        near = saved(settled.groupBy("content").agg(first).select("content", "first.keeper", "first.head", "first.tail"), "paragraph-keepers")
        done = near if done is None else done.unionByName(near)
        rest = saved(links.join(near, "content", "left_anti").select("content").distinct(), "paragraphs-left")
        if rest.isEmpty():
            return done, alike
        buckets = filed.join(rest, "content", "left_semi").select("bucket").distinct()
        left = filed.drop("stays").join(near, "content", "left_anti").join(buckets, "bucket", "left_semi")
        waiting = rest.withColumn("waits", F.lit(True))
        filed = saved(
            left.join(waiting, "content", "left").withColumn("stays", F.col("waits").isNull()).drop("waits"), "paragraph-bands"
        )


def similar_paragraphs(rows: DataFrame, least: int, shard: int = SHARD) -> DataFrame:
    """``id, first_word, end_word, content, first`` of paragraphs (lines) that other texts of ``rows`` (``id, text``) hold too.

    Paragraphs of at least ``least`` words are alike when the Jaccard similarity of their word shingles is 0.8 or more.
    ``first`` marks those that stay, each in the text with the smallest id that holds it; others with the same ``content`` are
    alike to it, or to one that gave way to it. So a paragraph may have several rows, and all that are alike, directly or over
    others, are joined by ``content`` and place. Words at their ends that the one that stays lacks are left out.
    """
    bucket = Window.partitionBy("bucket")
    twins = saved(
        _band_rows(rows, least)
        .select(
            "bucket", "content", F.min("content").over(bucket).alias("low"), F.max("content").over(bucket).alias("high"),
            F.count(F.lit(1)).over(bucket).alias("n"),
        )
        .filter("n > 1"),
        "paragraph-bands",
    )
    places = saved(_places(rows, twins, least), "paragraphs")
    filed = twins.filter("low < high").select("bucket", "content", F.ceil(F.col("n") / shard).alias("shards")).distinct()
    filed = saved(filed, "paragraph-bands")
    sets = (
        places.join(filed.select("content").distinct(), "content", "left_semi")
        .groupBy("content")
        .agg(F.min("id").alias("id"), F.max("shingles").alias("shingles"))
    )
    keepers, alike = _keepers(filed, saved(sets, "paragraph-shingles"))
    named = places.drop("shingles").join(keepers, "content", "left").select(
        "id",
        (F.col("first_word") + F.coalesce("head", F.lit(0))).alias("first_word"),
        (F.col("end_word") - F.coalesce("tail", F.lit(0))).alias("end_word"),
        F.col("content").alias("own"),
        F.coalesce("keeper", "content").alias("content"),
        F.coalesce(F.col("keeper") == F.col("content"), F.lit(True)).alias("same"),
    )
    lowest = named.filter("same").groupBy("content").agg(F.min("id").alias("lowest"))
    place = F.min(F.when(F.col("same"), F.col("first_word"))).over(Window.partitionBy("id", "content"))
    first = F.col("same") & (F.col("id") == F.col("lowest")) & (F.col("first_word") == place)
    told = named.join(lowest, "content").select("id", "first_word", "end_word", "own", "content", first.alias("first"))
    # Who is alike to a paragraph that gave way to another one is named after that one too.
    kept = keepers.select(F.col("content").alias("own"), "keeper")
    both = alike.unionByName(alike.select(F.col("other").alias("own"), F.col("own").alias("other")))
    ends = both.join(kept, "own", "left").withColumnRenamed("keeper", "own_keeper")
    ends = ends.join(kept.select(F.col("own").alias("other"), "keeper"), "other", "left")
    ends = ends.select("own", F.coalesce("own_keeper", "own").alias("named"), F.coalesce("keeper", "other").alias("also"))
    also = ends.filter("named <> also").select("own", "also").distinct()
    joined = told.join(also, "own").select("id", "first_word", "end_word", F.col("also").alias("content"), "first")
    rows = told.drop("own").unionByName(joined)
    shared = rows.groupBy("content").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    return rows.join(shared, "content").select("id", "first_word", "end_word", "content", "first")
