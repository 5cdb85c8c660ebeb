"""License signatures on made-up notices, and the fixed phrases against a plain word search."""

from __future__ import annotations

import random
import re

import pytest

from sparktally.llm.license_rules import MENTIONS, NAMES, PHRASES, TEXTS
from sparktally.llm.license_scan import WORD, Detection, Signature, detections, license_detections, license_summary, signatures, unsuppressed


def labels(text):
    return [one.signature.label for one in detections(text.encode())[1] if not one.signature.phrase]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Licensed under the Apache License, Version 2.0 (the \"License\");", ["apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["licensed", "gpl-3.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("Creative Commons Attribution-ShareAlike", ["cc-by-sa"]),
        ("neither the name of the Example Group nor its members may be used to endorse or promote products derived from this software",
         ["bsd-3-clause"]),
        ("Apache helicopters and a submitter", []),
    ],
)
def test_notices(text, expected):
    assert labels(text) == expected


def test_every_signature_has_its_keyword():
    lines = [line.split(" ; ") for table in (TEXTS, NAMES, MENTIONS) for line in table.strip().splitlines()]
    assert len(lines) == sum(not one.phrase for own in signatures().values() for one in own) > 200
    assert len(set(map(tuple, lines))) == len(lines)


def test_lower_rank_wins_only_around_the_other():
    high, low, phrase = Signature(1, "a", None, 1.0), Signature(2, "b", None, 1.0), Signature(9, "c", None, 1.0, True)
    draw = random.Random(2)
    for _ in range(200):
        found = [Detection(start := draw.randint(0, 9), start + draw.randint(1, 6), draw.choice((high, low, phrase))) for _ in range(8)]
        kept = [
            one for one in found
            if one.signature.phrase or not any(
                other.first <= one.first and one.end <= other.end and other.signature.rank < one.signature.rank for other in found
            )
        ]
        assert sorted(unsuppressed(found)[i][:2] for i in range(len(kept))) == sorted(one[:2] for one in kept)


def test_phrases_equal_a_word_search(spark):
    draw = random.Random(1)
    bits = ["cc", "by", "CC BY", "general", "public", "license", "General-Public_License", "All rights reserved", "é", "1", " ", "reservedly"]
    texts = [draw.choice((" ", "-", ". ")).join(draw.choices(bits, k=draw.randint(0, 25))) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id bigint, text string, licenses string")
    detected = license_detections(docs)
    for row in license_summary(detected).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert tuple(row)[1:6] == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})),
        )
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    for row in detected.collect():
        for one in row.licenses:
            if one.phrase:
                assert " ".join(WORD.findall(texts[row.doc_id][one.start : one.end].lower())) in PHRASES


def test_odd_documents(spark):
    rows = [(None, "MIT License"), ("a", "MIT License"), ("a", "MIT License"), ("b", "word CC BY " * 100_000), ("c", None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = license_summary(license_detections(docs)).collect()
    assert sorted((row.doc_id or "", row.n_words, row.n_base, row.labels) for row in got) == [
        ("", 2, 0, "mit"), ("a", 2, 0, "mit"), ("a", 2, 0, "mit"), ("b", 300_000, 100_000, "cc-by"), ("c", 0, 0, ""),
    ]
    assert license_detections(docs.limit(0)).count() == 0
