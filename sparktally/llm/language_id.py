"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.rows import crc_fold, documents, parts

#: Hashed n-gram features.
BUCKETS = 1 << 13
#: Labelled texts per language, and in all, that training looks at.
TEXTS_PER_LANGUAGE = 300
TEXTS = 3000
#: Bytes of n-grams looked at together.
BYTES_AT_ONCE = 1 << 20
UNKNOWN = "und"
LETTER = r"\p{L}"


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A +1/-1 codeword per language, one bit per binary problem.

    Up to six languages get every way to part them in two; more get ``10 log2`` random
    bits, the best of 200 draws by its smallest distance between two words.
    """
    if languages <= 1:
        return np.ones((languages, 1), np.float32)
    if languages <= 6:
        ways = np.arange(1, 1 << (languages - 1))
        return np.where((ways[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1).astype(np.float32)
    bits, draw = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(seed)
    best, apart = None, -1
    for _ in range(200):
        code = draw.choice([-1, 1], (languages, bits)).astype(np.float32)
        closest = ((bits - code @ code.T) / 2 + bits * np.eye(languages)).min()
        if closest > apart and (np.abs(code.sum(0)) < languages).all():
            best, apart = code, closest
    return best


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte bigrams and trigrams of all texts (2 per byte), and where each text's bytes begin.

    Texts are lower-cased and begin with two blanks, before which only blanks are seen, never another text.
    """
    texts = pc.binary_join_element_wise("  ", pc.utf8_lower(texts), "")
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = data[offsets[0] : offsets[-1]].astype(np.uint32)
    before, third = np.append(np.uint32(32), data[:-1]), np.append(np.uint32([32, 32]), data[:-2])[: len(data)]
    starts = offsets[:-1] - offsets[0]
    before[starts] = third[starts] = third[starts + 1] = 32
    two = (data * np.uint32(0x9E3779B1)) ^ (before * np.uint32(0x85EBCA77))
    three = two ^ (third * np.uint32(0xC2B2AE3D))
    mix = lambda x: ((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.stack((mix(two), mix(three)), axis=1), offsets - offsets[0]


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier per code bit, its weight in decoding, and the codewords."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray
    ambiguous_below: float = 0.2

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Each bit classifier's margin for each text: its bias plus the mean weight of all n-grams."""
        grams, offsets = ngrams(texts)
        sums = np.zeros((len(texts), len(self.bias)), np.float64)
        for start in range(0, len(grams), BYTES_AT_ONCE):
            some = grams[start : start + BYTES_AT_ONCE]
            own = self.weights[some[:, 0]] + self.weights[some[:, 1]]
            inside = np.clip(offsets, start, start + len(some)) - start
            full = np.flatnonzero(inside[1:] > inside[:-1])
            sums[full] += np.add.reduceat(own, inside[full], axis=0, dtype=np.float64)
        return sums / np.maximum(1, 2 * np.diff(offsets))[:, None] * SCALE + self.bias

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(language, score, ambiguous) of each text, by the codeword with the least weighted loss."""
        if not self.languages:
            return np.full(len(margins), -1), np.zeros(len(margins)), np.ones(len(margins), bool)
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        chance /= chance.sum(1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        second = ranked[:, -2] if chance.shape[1] > 1 else np.zeros(len(chance))
        return loss.argmin(1), ranked[:, -1], ranked[:, -1] - second < self.ambiguous_below


#: Brings mean weights to a range where training moves quickly.
SCALE = 100.0


def fit(texts: list[str], languages: list[str], steps: int = 80) -> LanguageModel:
    """Train the bit classifiers by logistic regression on the n-gram frequencies of ``texts``.

    Without any text to learn from, every text is of unknown language.
    """
    names = tuple(sorted(set(languages)))
    code = codewords(len(names))
    if not names:
        return LanguageModel(names, code, np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), np.ones(1))
    grams, offsets = ngrams(pa.array(texts, pa.string()))
    features = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        features[row] = np.bincount(grams[a:b].ravel(), minlength=BUCKETS) * (SCALE / (2 * (b - a)))
    truth = code[[names.index(name) for name in languages]]
    own = np.unique(languages, return_inverse=True)[1]
    share = (1 / np.bincount(own))[own][:, None] / len(names)
    weights, bias = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    speed, step = np.zeros_like(weights), 4 / max(1e-6, float((features**2).sum(1).mean()))
    for _ in range(steps):
        ahead = weights + 0.9 * speed
        pull = share * truth / (1 + np.exp(np.clip(truth * (features @ ahead + bias), -30, 30)))
        speed = 0.9 * speed + step * (features.T @ pull.astype(np.float32) - 1e-5 * ahead)
        weights, bias = weights + speed, bias + pull.sum(0).astype(np.float32)
    right = ((truth * (features @ weights + bias) > 0) * share).sum(0)
    trust = np.clip(2 * right - 1, 0.05, 1)
    return LanguageModel(names, code, weights, bias, trust / trust.mean())


def labelled_sample(
    docs: DataFrame,
    learn: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    per_language: int = TEXTS_PER_LANGUAGE,
    texts: int = TEXTS,
) -> list[tuple[str, str]]:
    """At most ``per_language`` (text, language) rows of each language, ``texts`` in all.

    Ids are drawn first, by their hash; only the drawn rows' texts are then read.
    """
    order = F.xxhash64(F.col(id_column))
    ids = (
        docs.filter(learn & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
        .select(F.col(id_column).alias("drawn_id"), F.col(lang_column).alias("own"), order.alias("place"))
        .withColumn("turn", F.row_number().over(Window.partitionBy("own").orderBy("place", "drawn_id")))
        .filter(F.col("turn") <= per_language)
        .orderBy("turn", "own")
        .limit(texts)
        .select("drawn_id")
        .distinct()
    )
    drawn = docs.join(F.broadcast(ids), F.col(id_column) == F.col("drawn_id"), "left_semi")
    found = drawn.filter(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    return [tuple(row) for row in found.select(id_column, text_column, lang_column).orderBy(id_column).toLocalIterator()]


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, lang_pred, score, ambiguous`` for every row, from its whole text alone.

    ``score`` is the share of the nearest codeword among all; ``ambiguous`` marks a close second. A null
    text or one without any letter is ``und`` with score 0. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).cast("string").alias("text_to_judge"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*held.value.languages, UNKNOWN], object)
        for part in parts(batches, 1):
            texts = pc.fill_null(part.column(1), "")
            lettered = pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
            nearest, score, close = held.value.decode(held.value.margins(texts))
            columns = [
                pa.array(names[np.where(lettered, nearest, -1)], pa.string()),
                pa.array(np.where(lettered, score, 0.0)),
                pa.array(close | ~lettered),
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *columns], names=[id_column, "lang_pred", "score", "ambiguous"]
            )

    made = rows.select(
        id_column, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")
    )
    return rows.mapInArrow(read, made.schema)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from a sample of three quarters of the labelled ones.

    ``held_out`` marks the quarter (by CRC-32 of the id) that is never learned from.
    """
    docs = documents(spark, folder)
    held_out = crc_fold("doc_id", 4) == 2
    sample = labelled_sample(docs, ~held_out)
    model = fit([text for _, text, _ in sample], [lang for *_, lang in sample])
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
