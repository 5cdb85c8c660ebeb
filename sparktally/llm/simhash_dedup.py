"""Near-duplicates by SimHash: 64-bit fingerprints searched within a few bits through BK-trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.components import connected_components, join_sets
from sparktally.llm.rows import documents, parts, saved

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Seed of the shingle hash.
SEED = 42
#: Shingles counted at a time, so a very long text needs little memory.
SHINGLES_AT_ONCE = 1 << 15
#: Fingerprints of one bucket that share a tree; a larger bucket is split into pairs of such shards.
SHARD = 8192
#: Fingerprints whose trees are grown and searched together in a task.
ROWS_PER_SEARCH = 1 << 16
#: Pairs of a query and a tree node looked at together.
STEPS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles (repeats included).

    A-Z is lower-cased and words are split at ASCII white space. A bit is set when more than half of the
    shingle hashes (XXH64) have it. A text with fewer words is one shingle; one without words has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        some = slice(i, i + SHINGLES_AT_ONCE)
        shingles = map(joined.__getitem__, map(slice, starts[some].tolist(), ends[some].tolist()))
        hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED))), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint`` for every row; null text counts as empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            prints = [fingerprint(text, shingle_words) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(prints, pa.int64())], names=["id", "fingerprint"]
            )

    return rows.mapInArrow(read, rows.select("id", F.lit(0).cast("bigint").alias("fingerprint")).schema)


class Forest:
    """BK-trees over 64-bit codes, one per bucket, all grown and searched at once.

    A node's children are keyed by their Hamming distance to it, so ``child[node, d]`` is the
    subtree of the codes at distance ``d``. A search within ``radius`` of a query at distance ``d``
    from a node need only follow the edges from ``d - radius`` to ``d + radius``.
    """

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        """``buckets`` numbers each code's tree, from 0 without gaps."""
        self.codes = codes
        self.child = np.full((len(codes), 65), -1, np.int32)
        _, first, group = np.unique(buckets, return_index=True, return_inverse=True)
        self.root = first[group]
        rest, parent = np.arange(len(codes)), self.root
        while (below := rest != parent).any():
            rest, parent = rest[below], parent[below]
            edge = np.bitwise_count(codes[rest] ^ codes[parent]).astype(np.int64)
            _, first, group = np.unique(parent * 65 + edge, return_index=True, return_inverse=True)
            self.child[parent[first], edge[first]] = rest[first]
            parent = rest[first][group]

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, code) within ``radius``, as positions; queries are positions of codes."""
        edges = np.arange(-radius, radius + 1)
        waiting = [(queries, self.root[queries])]
        while waiting:
            query, node = waiting.pop()
            if len(query) > STEPS_AT_ONCE:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(np.int64)
            hit = (distance <= radius) & (query != node)
            yield query[hit], node[hit]
            follow = distance[:, None] + edges
            inside = (follow >= 0) & (follow <= 64)
            below = np.where(inside, self.child[node[:, None], follow.clip(0, 64)], -1)
            at, edge = np.nonzero(below >= 0)
            if at.size:
                waiting.append((query[at], below[at, edge].astype(np.int64)))


def near_links(buckets: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect exactly the codes connected within their buckets; one per code at most."""
    forest, label = Forest(buckets, codes), np.arange(len(codes))
    for query, node in forest.near(np.arange(len(codes)), radius):
        join_sets(label, query, node)
    linked = label != np.arange(len(codes))
    return codes[linked], codes[label[linked]]


def _block_keys(radius: int) -> list:
    """Bucket keys of a fingerprint: each pair of ``radius + 2`` equal blocks of its bits.

    ``radius`` differing bits touch that many blocks at most, so two near fingerprints agree on
    two whole blocks and meet in one bucket at least.
    """
    blocks, keys = radius + 2, []
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    for i in range(blocks):
        for j in range(i + 1, blocks):
            mask = masks[i] | masks[j]
            mask -= (mask >> 63) << 64  # as a signed 64-bit number
            keys.append(F.xxhash64(F.lit(i), F.lit(j), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint"))))
    return keys


def linked_fingerprints(prints: DataFrame, radius: int = 3, shard: int = SHARD) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints, connecting all that lie within ``radius`` bits.

    Each fingerprint is filed under every pair of bit blocks. A bucket of more than ``shard`` codes is cut
    into shards, and every pair of shards becomes a cell of its own: each shard's tree thus
    reaches all codes of the bucket without any task holding it whole. A task sends one
    link per code and cell, however many neighbours the code has.
    """
    if not 0 <= radius <= 9:
        raise ValueError("radius must be between 0 and 9 bits")
    codes = prints.select("fingerprint").distinct()
    filed = codes.select("fingerprint", F.explode(F.array(*_block_keys(radius))).alias("bucket"))
    sizes = filed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / shard).alias("shards"), F.count(F.lit(1)).alias("n"))
    member = F.pmod(F.xxhash64("fingerprint", F.lit("shard")), F.col("shards"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1)).alias("other")
    cells = (
        filed.join(sizes.filter("n > 1"), "bucket")
        .select("fingerprint", "bucket", "shards", member.alias("own"), other)
        .filter("shards = 1 or own <> other")
        .select("fingerprint", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, code in _whole_cells(batches):
            a, b = near_links(np.unique(cell, return_inverse=True)[1], code.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"]
            )

    return cells.mapInArrow(search, "a bigint, b bigint")


def _whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows sorted by cell, in runs of about ROWS_PER_SEARCH that never cut a cell."""
    cells, codes = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate((cells, batch.column("cell").to_numpy()))
        codes = np.concatenate((codes, batch.column("fingerprint").to_numpy()))
        if len(cells) >= ROWS_PER_SEARCH and cells[0] != cells[-1]:
            cut = int(np.searchsorted(cells, cells[-1]))
            yield cells[:cut], codes[:cut]
            cells, codes = cells[cut:], codes[cut:]
    if len(cells):
        yield cells, codes


def simhash_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """``<id>, fingerprint, component_id`` for every row: its group of near-duplicates.

    Fingerprints link when they differ in at most ``radius`` bits; ``component_id`` is the smallest id
    reachable over links, the row's own included. Equal fingerprints are one node of the graph, so
    copies are never expanded into pairs. Null, empty and blank texts share fingerprint 0, which
    links like any other. Rows without an id take part, but never name a component that has one.
    Other columns of ``docs`` are not read.
    """
    prints = saved(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    roots = connected_components(linked_fingerprints(prints, radius))
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    named = firsts.join(roots, firsts.fingerprint == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id"
    )
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; columns unchanged.

    Rows delivered twice under one id stay or go together. Rows without an id stay only where
    no row of their group has one.
    """
    groups = simhash_components(docs, id_column, text_column, shingle_words, radius)
    gone = groups.filter(~F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("gone_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    return rows.join(gone.distinct(), F.col("id").eqNullSafe(F.col("gone_id")), "left_anti").select("row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash_components(documents(spark, folder))
