"""Hard negatives: for anchors and their nearest rows of the same label, near rows of other labels.

Scores are inner products of integer vectors. Rows are dealt into tiles; every anchor visits every tile, where
Strassen's recursive multiplication gives its scores with all rows of the tile. What a tile finds best goes
into small heaps, which are merged per anchor.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.rows import record_batches, saved

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Nearest rows of the anchor's label, and rows of other labels for each of them.
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
WINDOW = (30, 90)
#: Rows that meet in one tile, on average, and anchors multiplied with them at a time.
TILE_ROWS, TILE_ANCHORS = 8192, 256
#: Matrices with a side up to this long are multiplied directly.
SMALL = 32
#: Largest component after scaling: scores of some thousand components then fit 64 bits.
LARGEST = 1 << 24


def _padded(matrix: np.ndarray, rows: int, columns: int) -> np.ndarray:
    return np.pad(matrix, ((0, rows - matrix.shape[0]), (0, columns - matrix.shape[1])))


def product(a: np.ndarray, b: np.ndarray, small: int = SMALL) -> np.ndarray:
    """``a @ b`` of int64 matrices by Strassen's seven products of half the size.

    Odd sides get a row or column of zeros. Sums may leave the range of int64 and come back, as its arithmetic is
    exact modulo 2**64; only the result has to fit.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= small:
        return _direct(a, b)
    r, k, c = (rows + 1) // 2, (inner + 1) // 2, (columns + 1) // 2
    a, b = _padded(a, 2 * r, 2 * k), _padded(b, 2 * k, 2 * c)
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    m1 = product(a11 + a22, b11 + b22, small)
    m2 = product(a21 + a22, b11, small)
    m3 = product(a11, b12 - b22, small)
    m4 = product(a22, b21 - b11, small)
    m5 = product(a11 + a12, b22, small)
    m6 = product(a21 - a11, b11 + b12, small)
    m7 = product(a12 - a22, b21 + b22, small)
    whole = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return whole[:rows, :columns]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product in floating point where every partial sum is a whole number below 2**53, else in int64."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def usable_rows(vectors: DataFrame, anchor: Column, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id, label, vector, anchor`` of the rows that take part, one per id."""
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    # A null component or vector makes the test null, which a filter refuses; so does NaN, which is above all numbers.
    sound = F.forall("vector", lambda x: F.abs(x.cast("double")) < LARGEST / SCALE)
    whole = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Scaled vectors as rows, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), max(lengths, default=0)), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(values * SCALE)
    return matrix


class Tile:
    """Rows that anchors are compared with, in order of id."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        self.ids = rows.column("id").to_numpy()
        self.labels = rows.column("label").to_numpy(zero_copy_only=False)
        self.vectors = _matrix(rows.column("vector"))

    def ranked(self, vectors: np.ndarray, among: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(falling scores, ids) of the rows ``among`` for each of ``vectors``, smaller ids first on ties."""
        ids, own = self.ids[among], self.vectors[among]
        width = max(vectors.shape[1], own.shape[1])
        scores = product(_padded(vectors, len(vectors), width), _padded(own, len(own), width).T)
        order = np.argsort(-scores, axis=1, kind="stable")
        return zip(np.take_along_axis(scores, order, 1), ids[order], strict=True)


def _positives(tile: Tile, anchors: pa.RecordBatch, size: int) -> Iterator[tuple]:
    """(anchor, scores, ids) of the tile's nearest rows of each anchor's label."""
    for label, rows in _by_label(anchors):
        names = rows.column("id").to_pylist()
        for anchor, (scores, ids) in zip(names, tile.ranked(_matrix(rows.column("vector")), tile.labels == label), strict=True):
            other = np.flatnonzero(ids[: size + 1] != anchor)[:size]
            if other.size:
                yield anchor, scores[other].tolist(), ids[other].tolist()


def _negatives(tile: Tile, anchors: pa.RecordBatch, size: int, window: tuple[int, int]) -> Iterator[tuple]:
    """(anchor, positive, its score, scores, ids) of the tile's best rows of other labels within each positive's window."""
    for label, rows in _by_label(anchors):
        names, positives = rows.column("id").to_pylist(), zip(rows.column("ids").to_pylist(), rows.column("scores").to_pylist(), strict=True)
        ranked = tile.ranked(_matrix(rows.column("vector")), tile.labels != label)
        for anchor, own, (scores, ids) in zip(names, positives, ranked, strict=True):
            for positive, score in zip(*own, strict=True):
                # Whole scores n with low * score <= 100 * n <= high * score.
                least, most = -(-window[0] * score // 100), window[1] * score // 100
                start, end = np.searchsorted(-scores, (-most, -least + 1))
                end = min(end, start + size)
                if start < end:
                    yield anchor, positive, score, scores[start:end].tolist(), ids[start:end].tolist()


def _by_label(anchors: pa.RecordBatch) -> Iterator[tuple[object, pa.RecordBatch]]:
    labels = anchors.column("label").to_numpy(zero_copy_only=False)
    for label in np.unique(labels):
        yield label, anchors.filter(pa.array(labels == label))


def _meetings(batches: Iterable[pa.RecordBatch], anchors_at_once: int) -> Iterator[tuple[Tile, pa.RecordBatch]]:
    """Every tile with some of its anchors at a time; a tile's own rows come before its anchors."""
    held: list[pa.RecordBatch] = []
    tile = number = None
    for batch in batches:
        slot, visits = batch.column("slot").to_numpy(), batch.column("visits").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(slot) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *edges], [*edges, len(slot)], strict=True):
            if slot[start] != number:
                held, tile, number = [], None, slot[start]
            if not visits[start]:
                held.append(batch.slice(start, end - start))
            elif held:
                tile = tile or Tile(held)
                for first in range(start, end, anchors_at_once):
                    yield tile, batch.slice(first, min(anchors_at_once, end - first))


def _visits(rows: DataFrame, anchors: DataFrame, tiles: int, found: Callable[..., Iterator[tuple]], schema: pa.Schema, names: str) -> DataFrame:
    """What ``found`` gives for every anchor in every tile of ``rows``."""
    columns = [name for name in anchors.columns if name != "anchor"]
    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(tiles)).alias("slot"), F.lit(False).alias("visits"), "id", "label", "vector")
    slots = F.sequence(F.lit(0).cast("bigint"), F.lit(tiles - 1).cast("bigint"))
    guests = anchors.select(F.explode(slots).alias("slot"), F.lit(True).alias("visits"), *columns)
    met = own.unionByName(guests, allowMissingColumns=True).repartition("slot").sortWithinPartitions("slot", "visits", "id")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(chain.from_iterable(found(*pair) for pair in _meetings(batches, TILE_ANCHORS)), schema)

    return met.mapInArrow(compare, names)


def merged(heaps: DataFrame, keys: list[str], size: int) -> DataFrame:
    """One heap per key: the ``size`` best of all ``scores`` and ``ids`` under it, smaller ids first on ties."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            parts = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)
            for key, own in groupby(parts, lambda row: row[:-2]):
                heap: list[tuple[int, int]] = []
                for *_, scores, ids in own:
                    heap = heapq.nsmallest(size, chain(heap, zip((-score for score in scores), ids, strict=True)))
                yield *key, [-score for score, _ in heap], [name for _, name in heap]

        return record_batches(rows(), schema)

    schema = _heap_schema(keys)
    return heaps.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, heaps.schema)


def _heap_schema(keys: list[str]) -> pa.Schema:
    lists = [(name, pa.list_(pa.int64())) for name in ("scores", "ids")]
    return pa.schema([*((key, pa.int64()) for key in keys), *lists])


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for rows where ``anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores. For each, the first
    ``negatives`` rows of other labels come back whose score is between ``window`` percent of the positive's; there is
    none for a negative positive score. Ties go to the smaller id.

    Rows without id, label or vector, or with a component that is null, not finite or 65,536 and more, take no part. Of
    rows that share an id, the one with the least label and vector counts. Shorter vectors are filled up with zeros.
    Every anchor is compared with every row, so the work grows with anchors times rows; a task holds one
    tile of about ``tile_rows`` rows, whatever the labels.
    """
    rows = saved(usable_rows(vectors, anchor, id_column, vector_column, label_column), "hard_negatives")
    tiles = max(1, -(-rows.count() // tile_rows))
    anchors = rows.where("anchor")
    lists = "scores array<bigint>, ids array<bigint>"
    near = merged(
        _visits(rows, anchors, tiles, lambda tile, some: _positives(tile, some, positives), _heap_schema(["id"]), f"id bigint, {lists}"),
        ["id"], positives,
    )
    keys = ["anchor_id", "positive_id", "positive_score"]
    far = _visits(
        rows, anchors.join(near, "id"), tiles, lambda tile, some: _negatives(tile, some, negatives, window),
        _heap_schema(keys), ", ".join(f"{key} bigint" for key in keys) + f", {lists}",
    )
    ranked = merged(far, keys, negatives).select(*keys, F.posexplode(F.arrays_zip("scores", "ids")).alias("place", "row"))
    return ranked.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.ids").alias("negative_id"),
        "positive_score", F.col("row.scores").alias("negative_score"),
    )
