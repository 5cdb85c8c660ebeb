"""Text quality by a small byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.rows import crc_fold, documents, parts
from sparktally.storage import table_path

#: Bytes of a chunk; the next chunk starts half a chunk later.
CHUNK = 16
HALF = CHUNK // 2
#: A chunk is also compared with the text this many bytes before it.
LAGS = range(2, 33)
GAP = b"\xff" * 32
#: Equal bytes that ordinary text reaches too.
COMMON = 10
FILTERS = 12
#: Labelled texts of each class that training looks at.
TEXTS_PER_CLASS = 1200


def chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts: their bytes, how far each repeats earlier text, and each text's first.

    Every text is filled up with zero bytes to whole halves and one more, so chunk ``i`` is halves ``i`` and
    ``i + 1`` and an empty text still has one chunk. Repetition counts the bytes of a chunk that equal those at
    one of the LAGS, the best of them, as far as that is more than COMMON. Before each text stand as many bytes as
    the longest lag, of a value that no text holds, so nothing depends on the texts around it.
    """
    data = [(text or "").encode() for text in texts]
    halves = np.array([max(1, -(-len(own) // HALF)) for own in data])
    joined = b"".join(GAP + own.ljust((n + 1) * HALF, b"\0") for own, n in zip(data, halves.tolist(), strict=True))
    flat = np.frombuffer(joined, np.uint8)
    most = np.zeros(len(flat) // HALF - 1, np.uint8)
    same = np.zeros(len(flat), np.uint8)
    for lag in LAGS:
        np.equal(flat[lag:], flat[:-lag], out=same[lag:].view(bool))
        same[:lag] = 0
        equal = np.bitwise_count(same.view(np.uint64))
        np.maximum(most, equal[:-1] + equal[1:], out=most)
    first = np.cumsum(halves) - halves
    before = len(GAP) // HALF
    at = np.arange(halves.sum()) + np.repeat(np.arange(len(texts)) * (before + 1) + before, halves)
    matrix = flat.reshape(-1, HALF)
    return np.concatenate((matrix[at], matrix[at + 1]), axis=1), np.maximum(most[at].astype(np.float32) - COMMON, 0) / 2, first


@dataclass
class QualityNet:
    """Filters over chunks (a weight per place and byte, and one for repetition), max-pooled and combined."""

    table: np.ndarray
    repeat: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @staticmethod
    def start(seed: int = 0) -> QualityNet:
        """An untrained network."""
        draw = np.random.default_rng(seed)
        return QualityNet(
            draw.normal(0, 0.1, (CHUNK, 256, FILTERS)).astype(np.float32),
            draw.normal(0, 0.5, FILTERS).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            draw.normal(0, 0.3, FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        )

    def respond(self, bytes_: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Every filter's response to every chunk."""
        found = repeats[:, None] * self.repeat + self.bias
        for place in range(CHUNK):
            found += self.table[place][bytes_[:, place]]
        return found

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is of good quality."""
        bytes_, repeats, first = chunks(texts)
        pooled = np.maximum.reduceat(self.respond(bytes_, repeats), first, axis=0)
        # Summed row by row: a matrix product may round a text differently in another batch.
        return 1 / (1 + np.exp(-((np.tanh(pooled).astype(np.float64) * self.output).sum(axis=1) + self.offset[0])))


def fit(texts: list[str], good: list[int], passes: int = 12, batch: int = 32, seed: int = 0) -> QualityNet:
    """Train by gradient descent (Adam); through the maximum, each filter learns from one chunk of a text.

    Without any text to learn from, the network gives every text an even chance.
    """
    net, draw = QualityNet.start(seed), np.random.default_rng(seed)
    if not texts:
        net.output[:] = 0
        return net
    truth = np.array(good, np.float32)
    share = np.where(truth == 1, 0.5 / max(1, truth.sum()), 0.5 / max(1, (1 - truth).sum())) * len(truth)
    weights = [net.table, net.repeat, net.bias, net.output, net.offset]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for turn in range(passes):
        order = draw.permutation(len(texts))
        for some in (order[i : i + batch] for i in range(0, len(order), batch)):
            bytes_, repeats, first = chunks([texts[i] for i in some])
            found = net.respond(bytes_, repeats)
            ends = np.append(first[1:], len(found))
            best = np.stack([a + found[a:b].argmax(0) for a, b in zip(first, ends, strict=True)])
            pooled = np.tanh(np.take_along_axis(found, best, 0))
            chance = 1 / (1 + np.exp(-(pooled @ net.output + net.offset)))
            error = ((chance - truth[some]) * share[some] / len(some)).astype(np.float32)
            back = error[:, None] * net.output * (1 - pooled**2)
            slopes = [1e-4 * net.table, (back * repeats[best]).sum(0), back.sum(0), error @ pooled, error.sum()[None]]
            for place in range(CHUNK):
                np.add.at(slopes[0][place], (bytes_[best, place], np.arange(FILTERS)), back)
            step += 1
            for w, m, s, slope in zip(weights, mean, square, slopes, strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                rate = 0.01 * (1 - turn / passes)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return net


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    per_class: int = TEXTS_PER_CLASS,
) -> list[tuple]:
    """At most ``per_class`` (id, text, label) rows of each class, drawn by hash of their ids."""
    marked = labels.filter(learn).select(F.col(id_column).alias("drawn_id"), F.col(label_column).alias("label"))
    order = F.xxhash64("drawn_id")
    ids = [marked.filter(F.col("label") == k).orderBy(order, "drawn_id").limit(per_class) for k in (0, 1)]
    drawn = docs.join(F.broadcast(ids[0].unionByName(ids[1])), F.col(id_column) == F.col("drawn_id"))
    found = drawn.select("drawn_id", F.coalesce(F.col(text_column), F.lit("")).alias("text"), "label")
    return [tuple(row) for row in found.orderBy("drawn_id", "label").toLocalIterator()]


def score_quality(docs: DataFrame, net: QualityNet, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, score, predicted`` for every row, from its whole text alone.

    ``score`` is the chance of good quality and ``predicted`` is 1 from a half on. Null counts as an empty text,
    which has a score like any other. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).cast("string").alias("text_to_judge"))
    held = docs.sparkSession.sparkContext.broadcast(net)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 1, 1 << 20):
            scores = held.value.score(part.column(1).to_pylist())
            columns = [part.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "score", "predicted"])

    made = rows.select(id_column, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    return rows.mapInArrow(read, made.schema)


def drop_low_quality(docs: DataFrame, net: QualityNet, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, columns unchanged."""
    rows = docs.select(F.col(text_column).cast("string").alias("text"), F.struct("*").alias("row"))
    held = docs.sparkSession.sparkContext.broadcast(net)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 0, 1 << 20):
            keep = pa.array(held.value.score(part.column(0).to_pylist()) >= least)
            yield part.select([1]).filter(keep)

    return rows.mapInArrow(read, rows.select("row").schema).select("row.*")


def learned_net(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> QualityNet:
    """A network trained on a sample of the labelled documents that ``learn`` admits."""
    sample = labelled_sample(docs, labels, F.lit(True) if learn is None else learn)
    return fit([text for _, text, _ in sample], [label for *_, label in sample])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from a sample of two thirds of the labelled ones.

    ``held_out`` marks the third (by CRC-32 of the id) that is never learned from.
    """
    docs, held_out = documents(spark, folder), crc_fold("doc_id", 3) == 1
    net = learned_net(docs, spark.read.parquet(table_path(folder, "labels")), ~held_out)
    found = score_quality(docs, net)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
