"""Exact, SimHash and passage duplicates against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparktally.llm.components import connected_components
from sparktally.llm.exact_dedup import EXACT_DUPLICATES_SQL, drop_exact_duplicates, exact_duplicates
from sparktally.llm.passage_dedup import repeated_passages
from sparktally.llm.similar_paragraphs import joining_pairs, nearest_kept, similar_paragraphs
from sparktally.llm.simhash_dedup import (
    drop_near_duplicates,
    fingerprint,
    linked_fingerprints,
    near_links,
    simhash_components,
)
from tests.helpers import assert_same_rows

#: Ids, texts and columns whose names clash with those of results; nulls, copies and repeated rows.
ODD = [
    (1, "a  b", "x", 1), (2, "a\tb", "y", 2), (2, "a\tb", "y", 2), (3, None, None, None), (4, "", "z", 3),
    (None, "a b", "n", 4), (None, None, None, None), (5, " a b", "x", 5), (6, "long " * 50_000, "x", 6), (7, "É", "x", 7),
]
SCHEMA = "doc_id bigint, text string, keep_id string, fingerprint int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def _groups(pairs, members):
    """Smallest member reachable from each member, by plain repetition."""
    label = {m: m for m in members}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_exact_duplicates_of_odd_rows(odd_docs):
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd_docs).collect())
    assert got == [
        (0, 1, 4, False), (0, 3, 3, False), (1, 1, 4, True), (2, 1, 4, False), (2, 1, 4, False), (3, 3, 3, True),
        (4, 3, 3, False), (5, 5, 1, True), (6, 6, 1, True), (7, 7, 1, True),
    ]


def test_colliding_hashes_keep_texts_apart(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id bigint, text string")
    got = exact_duplicates(docs, hash_content=lambda text: F.lit(0)).collect()
    assert {(r.doc_id, r.keep_id, r.text_sha256) for r in got} == {
        (i, k, hashlib.sha256(t.encode()).hexdigest()) for i, k, t in ((1, 1, "a"), (2, 2, "b"), (3, 1, "a"))
    }


def test_dropping_exact_duplicates_keeps_columns(odd_docs):
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6, 7]


def test_exact_duplicates_match_reference_sql(spark, small, tmp_path):
    import duckdb

    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{small}/documents.parquet')")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert_same_rows(exact_duplicates(docs), con, EXACT_DUPLICATES_SQL, str(tmp_path))


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_bit_by_bit():
    draw = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "É ß x y z"]
    texts += [" ".join(draw.choices(["a", "B", "cc", "é"], k=draw.randint(1, 40))) for _ in range(50)]
    assert [fingerprint(t) % 2**64 for t in texts] == [_plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("shard", [8192, 7])
def test_trees_find_every_link(spark, shard):
    draw = random.Random(2)
    codes = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(200):
        codes.append(draw.choice(codes) ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 4))))
    codes = list(dict.fromkeys(c - (c >> 63 << 64) for c in codes))
    near = [(a, b) for a in codes for b in codes if a < b and ((a ^ b) % 2**64).bit_count() <= 3]
    links = linked_fingerprints(spark.createDataFrame([(c,) for c in codes], "fingerprint bigint"), 3, shard)
    assert _groups([tuple(r) for r in links.collect()], codes) == _groups(near, codes)
    a, b = near_links(np.zeros(len(codes), np.int64), np.array(codes, np.int64).view(np.uint64), 3)
    found = list(zip(a.view(np.int64).tolist(), b.view(np.int64).tolist(), strict=True))
    assert _groups(found, codes) == _groups(near, codes)


def test_simhash_components_of_odd_rows(odd_docs):
    got = {(r.doc_id, r.component_id) for r in simhash_components(odd_docs).collect()}
    assert {(3, 3), (4, 3), (1, 1), (2, 1), (5, 1), (None, 1), (None, 3)} <= got
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got})


def test_components_of_random_graphs(spark):
    draw = random.Random(3)
    pairs = [(draw.randint(0, 300), draw.randint(0, 300)) for _ in range(180)] + [(k, k + 1) for k in range(400, 440)]
    got = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    nodes = {n for pair in pairs if pair[0] != pair[1] for n in pair}
    assert len(got) == len(nodes)
    assert {r.node: r.root for r in got} == {n: r for n, r in _groups(pairs, set(range(441))).items() if n in nodes}


def test_repeated_passages(spark):
    draw = random.Random(4)
    words = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    shared, short = words(51), words(20)
    docs = [
        (1, f"{words(30)} {shared} {words(40)}"), (2, f"{words(7)} {shared.upper()}\n{words(3)}"), (3, words(200)),
        (4, f"{short} {words(60)}"), (5, f"{words(60)} {short}"), (6, None), (7, ""), (8, shared), (None, shared),
    ]
    got = repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.cluster_id, r.kept) for r in got} == {(1, 1, True), (2, 1, False), (8, 1, False)}
    for r in got:
        start = {1: 30, 2: 7, 8: 0}[r.doc_id]
        assert start <= r.first_word and r.end_word <= start + 51 and r.end_word - r.first_word >= 24


def _some_words(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def _left_over(docs, rows):
    """Words of each text without the stretches that are not kept."""
    gone = {(r.doc_id, at) for r in rows if not r.kept for at in range(r.first_word, r.end_word)}
    return {i: [w for at, w in enumerate((text or "").split()) if (i, at) not in gone] for i, text in docs}


def test_every_copy_of_a_passage_is_found(spark):
    draw = random.Random(5)
    shared = _some_words(draw, 60)
    docs = [(1, shared), (2, " ".join(f"{_some_words(draw, 50)} {shared}" for _ in range(3))), (3, "so " * 500), (4, "so " * 90)]
    got = repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted(r.first_word // 110 for r in got if r.doc_id == 2) == [0, 1, 2]
    assert max(r.end_word for r in got if r.doc_id == 3) == 500


def test_removal_leaves_every_passage_once(spark):
    draw = random.Random(6)
    whole = _some_words(draw, 200)
    part = " ".join(whole.split()[:100])
    docs = [(1, part), (2, whole), (3, f"{_some_words(draw, 9)} {whole}"), (4, f"{whole} {whole}"), (5, None)]
    got = repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    left = _left_over(docs, got)
    assert left[1] == part.split()
    assert left[2][-100:] == whole.split()[100:] and len(left[2]) < 150
    assert len(left[3]) < 70 and len(left[4]) < 110
    assert {r.cluster_id for r in got} == {1}


def test_nearly_equal_paragraphs(spark):
    draw = random.Random(7)
    docs, copies = [], 30
    for i in range(copies):
        line = _some_words(draw, 30 if i % 3 == 0 else 50)
        edited = line.split()
        if i % 3:
            edited[20] = "edited"
        docs.append((i, f"{_some_words(draw, 40)}\n{line}\n{_some_words(draw, 5)}"))
        docs.append((100 + i, f" {_some_words(draw, 12)}\n\n {' '.join(edited)}\r\n{_some_words(draw, 60)}"))
    got = repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    left = _left_over(docs, got)
    assert [len(left[i]) for i in range(copies)] == [len(text.split()) for i, text in docs if i < copies]
    assert [len(left[100 + i]) for i in range(copies)] == [72] * copies
    assert {r.cluster_id for r in got} == set(range(copies))


def test_paragraphs_unlike_the_kept_one_stay(spark):
    draw = random.Random(8)
    words = _some_words(draw, 100).split()
    change = lambda *places: " ".join("edited" + str(at) if at in places else word for at, word in enumerate(words))
    docs = [(1, change(10, 30)), (2, change(30, 50)), (3, change(50, 70, 90)), (4, change(50, 70, 90))]
    got = similar_paragraphs(spark.createDataFrame(docs, "id bigint, text string"), 24, shard=2).collect()
    assert {r.id: r.first for r in got} == {1: True, 2: False, 3: True, 4: False}


def test_paragraphs_alike_over_others_are_one_cluster(spark):
    draw = random.Random(10)
    words = _some_words(draw, 100).split()
    change = lambda *places: " ".join("edited" + str(at) if at in places else word for at, word in enumerate(words))
    # 1 and 3 are too different; both are alike to 2, which gives way to 1.
    docs = [(1, change(10, 30)), (2, change(30, 50)), (3, change(50, 70))]
    rows = similar_paragraphs(spark.createDataFrame(docs, "id bigint, text string"), 24).collect()
    assert {r.id: r.first for r in rows} == {1: True, 2: False, 3: True}
    named = {i: {r.content for r in rows if r.id == i} for i in (1, 2, 3)}
    assert named[1] & named[2] and named[2] & named[3]


def test_joining_pairs_join_all_that_are_alike():
    draw = np.random.default_rng(11)
    texts = [draw.choice(36, 30, replace=False).astype(np.uint64) for _ in range(60)]
    alike = lambda a, b: 5 * len(np.intersect1d(texts[a], texts[b])) >= 4 * len(np.union1d(texts[a], texts[b]))
    given = [(own, keeper) for own, keeper, _, _ in nearest_kept(texts, np.zeros(len(texts), bool))]
    pairs = list(joining_pairs(texts, given))
    assert all(alike(a, b) for a, b in pairs)

    def groups(links):
        group = list(range(len(texts)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == name) for name in group}

    every = [(a, b) for a in range(len(texts)) for b in range(a) if alike(a, b)]
    assert pairs and groups(given + pairs) == groups(every) != groups(given)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    for job in (exact_duplicates, drop_exact_duplicates, simhash_components, drop_near_duplicates, repeated_passages):
        assert job(none).count() == 0


def test_every_removed_paragraph_is_alike_to_one_that_stays(spark):
    draw = random.Random(9)
    texts = [_some_words(draw, 60).split() for _ in range(12)]
    for _ in range(90):
        edited = list(draw.choice(texts))
        for at in draw.sample(range(60), draw.randint(0, 2)):
            edited[at] = "edited" + str(draw.random())
        texts.append(edited)
    docs = [(i, " ".join(words)) for i, words in enumerate(texts)]
    rows = similar_paragraphs(spark.createDataFrame(docs, "id bigint, text string"), 24, shard=5).collect()
    gone = {r.id for r in rows if not r.first}
    sets = [{tuple(words[at : at + 5]) for at in range(56)} for words in texts]
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    stay = [i for i in range(len(texts)) if i not in gone]
    assert gone and all(any(alike(i, other) for other in stay) for i in gone)
    assert not any(alike(a, b) for a in stay for b in stay if a < b)
