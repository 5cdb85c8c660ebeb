"""License scan: ordered signatures, tried where their keyword occurs, with overlaps resolved by rank."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.license_rules import MENTIONS, NAMES, PHRASES, TEXTS
from sparktally.llm.rows import documents, parts

#: How surely each kind of signature means its license.
CONFIDENCE = ((TEXTS, 1.0), (NAMES, 0.9), (MENTIONS, 0.6))
PHRASE_CONFIDENCE = 0.5

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The same words in UTF-8: letters A-Z become lower case, other ASCII signs become spaces.
_SPACED = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in bytes(range(256)).lower())


class Signature(NamedTuple):
    rank: int
    label: str
    pattern: re.Pattern[bytes]
    confidence: float
    phrase: bool = False


class Detection(NamedTuple):
    """Words ``first`` to before ``end`` that a signature matched."""

    first: int
    end: int
    signature: Signature


@cache
def signatures() -> dict[bytes, list[Signature]]:
    """All signatures by keyword; a lower rank wins over a higher one."""
    lines = [(*line.split(" ; "), sure) for table, sure in CONFIDENCE for line in table.strip().splitlines()]
    by_keyword: dict[bytes, list[Signature]] = {}
    for rank, (label, keyword, pattern, sure) in enumerate(lines):
        by_keyword.setdefault(keyword.encode(), []).append(Signature(rank, label, _whole_words(pattern), sure))
    for phrase, label in PHRASES.items():
        keyword = max(phrase.split(), key=len)
        by_keyword.setdefault(keyword.encode(), []).append(Signature(len(lines), label, _whole_words(phrase), PHRASE_CONFIDENCE, True))
    return by_keyword


def _whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<= )(?:{pattern})(?= )".encode())


def unsuppressed(found: Iterable[Detection]) -> list[Detection]:
    """Detections in order of place, without those that lie within one of a lower rank.

    Fixed phrases always stay and suppress nothing. One sweep by place compares each detection only with those
    still open where it begins.
    """
    kept: list[Detection] = []
    open_ones: list[Detection] = []
    for one in sorted(found, key=lambda d: (d.first, -d.end, d.signature.rank)):
        open_ones = [other for other in open_ones if other.end > one.first]
        if one.signature.phrase:
            kept.append(one)
            continue
        if not any(other.end >= one.end and other.signature.rank < one.signature.rank for other in open_ones):
            kept.append(one)
        open_ones.append(one)
    return kept


def detections(text: bytes) -> tuple[int, list[Detection]]:
    """Number of words of a UTF-8 text, and what its words say about licenses."""
    words = text.translate(_SPACED).split()
    line = b" %b " % b" ".join(words)
    found = []
    for keyword, own in signatures().items():
        if keyword in line:
            for signature in own:
                at = first = 0
                for match in signature.pattern.finditer(line):
                    first += line.count(b" ", at, match.start())
                    at = match.start()
                    found.append(Detection(first - 1, first + match[0].count(b" "), signature))
    return len(words), unsuppressed(found)


def _places(text: str, found: list[Detection]) -> dict[int, tuple[int, int]]:
    """Code points where the first and last words of detections begin and end."""
    wanted = {place for one in found for place in (one.first, one.end - 1)}
    return {number: match.span() for number, match in enumerate(WORD.finditer(text)) if number in wanted}


FOUND = pa.list_(
    pa.struct(
        [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("first_word", pa.int64()), ("confidence", pa.float64()), ("phrase", pa.bool_())]
    )
)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches, 1):
        counts, all_found = [], []
        for text in part.column(1):
            n_words, found = detections(text.as_buffer().to_pybytes() if text.is_valid else b"")
            places = _places(text.as_py(), found) if found else {}
            counts.append(n_words)
            all_found.append(
                [
                    (one.signature.label, places[one.first][0], places[one.end - 1][1], one.first, one.signature.confidence, one.signature.phrase)
                    for one in found
                ]
            )
        columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(all_found, FOUND)]
        yield pa.RecordBatch.from_arrays(columns, names=[part.schema.names[0], "n_words", "licenses"])


def license_detections(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document ``<id>, n_words, licenses``: every license that its whole text states or names, in order of place.

    A detection has its ``label``, its place in the text (``start``, ``end`` in code points, and ``first_word`` from 0) and
    how surely it means the license. ``phrase`` marks the fixed phrases, which are reported wherever they stand; any
    other detection gives way to a higher-ranking one around it. Null texts count as empty and have no
    detections; rows that repeat are judged each by itself, and other columns are not read.
    """
    name = docs.select(id_column).schema[0]
    found = "array<struct<label: string, start: bigint, end: bigint, first_word: bigint, confidence: double, phrase: boolean>>"
    schema = f"`{name.name}` {name.dataType.simpleString()}, n_words bigint, licenses {found}"
    return docs.select(id_column, text_column).mapInArrow(_scan, schema)


def license_summary(detected: DataFrame) -> DataFrame:
    """One flat row per row of :func:`license_detections`.

    ``n_base`` counts the fixed phrases, ``first_word`` and ``last_word`` say where the first and the last of them begin;
    ``base_labels`` and ``labels`` list their labels and all labels; ``score`` is the surest detection, 0 without any.
    """
    phrases = F.filter("licenses", lambda one: one["phrase"])

    def listed(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda one: one["label"]))), ",")

    starts = F.transform(phrases, lambda one: one["first_word"])
    return detected.select(
        detected.columns[0], "n_words", F.size(phrases).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(phrases).alias("base_labels"), listed(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda one: one["confidence"])), F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document of the folder's ``documents`` table."""
    return license_summary(license_detections(documents(spark, folder)))
