"""Text operators against plain versions of the same rules, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from sparktally.llm import chat_format, language_id, private_data, quality
from sparktally.llm.decontaminate import contaminated_spans, contamination_summary
from sparktally.llm.private_data import KINDS, LONGEST, SEPARATORS, SpanField, luhn, span_features


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain_hits(text, items, size=10):
    """Words of the text, those inside a test passage, and the items that passages come from."""
    words, hit, sources = _plain_words(text), set(), set()
    for item, said in items:
        own = _plain_words(said)
        for at in range(max(1, len(own) - size + 1)):
            window = own[at : at + size]
            for start in range(len(words) - len(window) + 1):
                if window and words[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    sources.add(item)
    return len(words), hit, sources


@pytest.mark.parametrize("chars", [1_000_000, 300])
def test_contamination_equals_plain_search(spark, chars):
    draw = random.Random(1)
    said = lambda low, high: "".join(draw.choice(["A", "b", "é", "7"]) + draw.choice([" ", ", ", "-", "\n"]) for _ in range(draw.randint(low, high)))
    items = [(f"q{i}", said(0, 14)) for i in range(25)] + [("same 1", "b A b"), ("same 2", "b a, b"), ("none", None)]
    docs = [(i, said(0, 60)) for i in range(60)] + [(60, None), (61, items[0][1]), (61, items[0][1])]
    found = contaminated_spans(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id string, text string"),
        automaton_chars=chars,
    ).collect()
    report = contamination_summary(spark.createDataFrame(found, "doc_id bigint, text string, n_words bigint, spans array<struct<"
        "first_word: bigint, end_word: bigint, start: bigint, end: bigint>>, item_ids array<string>")).collect()
    assert len(found) == len(report) == len(docs)
    plain = {i: _plain_hits(text, items) for i, text in docs}
    for row in found:
        assert len(row.spans) == len(set(row.spans))
        for span in row.spans:
            assert _plain_words(row.text[span.start : span.end]) == _plain_words(row.text)[span.first_word : span.end_word]
    for row in report:
        n_words, hit, sources = plain[row.doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, len(hit), len(sources), bool(hit))
        assert row.items_sha256 == _digest(",".join(sorted(sources)))


def test_a_passage_of_many_items_is_one_span(spark):
    docs = spark.createDataFrame([(1, "so it goes " * 500)], "doc_id bigint, text string")
    items = spark.createDataFrame([(f"q{i}", "So it goes!") for i in range(800)], "item_id string, text string")
    row = contaminated_spans(docs, items).first()
    assert (len(row.spans), len(row.item_ids)) == (500, 800)


def _plain_score(net, text):
    """The network's score, computed chunk by chunk."""
    data = (text or "").encode()
    data += b"\0" * (max(1, -(-len(data) // quality.HALF)) * quality.HALF + quality.HALF - len(data))
    most = np.full(quality.FILTERS, -np.inf)
    for start in range(0, len(data) - quality.HALF, quality.HALF):
        own = range(start, start + quality.CHUNK)
        repeats = max(sum(at >= lag and data[at] == data[at - lag] for at in own) for lag in quality.LAGS)
        response = net.bias + net.repeat * max(repeats - quality.COMMON, 0) / 2
        most = np.maximum(most, response + sum(net.table[place, data[at]] for place, at in enumerate(own)))
    return 1 / (1 + math.exp(-(np.tanh(most) @ net.output + net.offset[0])))


def test_quality_scores_equal_plain_scores():
    texts = [None, "", "a", "ab" * 40, "Plain words of some length, said once.", "é" * 33, "x y z " * 50, "1234567", "12345678"]
    net = quality.fit(["some good words here", "zz zz zz zz zz zz zz"] * 6, [1, 0] * 6)
    np.testing.assert_allclose(net.score(texts), [_plain_score(net, text) for text in texts], rtol=1e-4)


def test_language_margins_and_codes_equal_plain_ones():
    names = ["cs", "de", "en", "fr", "it", "nl", "pl"]
    texts = ["dobrý den", "der Hund ist da", "the end of it", "le chien est là", "il cane dorme", "de hond slaapt", "pies śpi tu"]
    model = language_id.fit(texts * 3, names * 3)
    odd = ["", "a", "The END", *texts]
    margins = model.margins(pa.array(odd))
    for text, margin in zip(odd, margins, strict=True):
        data = [32, 32, *b"  ", *text.lower().encode()]
        seen = [
            gram
            for at in range(2, len(data))
            for gram in _plain_grams(data[at], data[at - 1], data[at - 2])
        ]
        plain = sum(model.weights[gram].astype(float) for gram in seen) / len(seen) * language_id.SCALE + model.bias
        np.testing.assert_allclose(margin, plain, atol=1e-4)
    nearest, score, _ = model.decode(margins)
    for margin, best, chance in zip(margins, nearest, score, strict=True):
        loss = [sum(t * math.log1p(math.exp(-m * bit)) for t, m, bit in zip(model.trust, margin, code)) for code in model.code]
        assert best == loss.index(min(loss))
        assert chance == pytest.approx(1 / sum(math.exp(min(loss) - own) for own in loss))
    assert [model.languages[i] for i in nearest[3:]] == names


def _plain_grams(last, before, first):
    two = (last * 0x9E3779B1 ^ before * 0x85EBCA77) % 2**32
    for value in (two, two ^ first * 0xC2B2AE3D % 2**32):
        yield ((value ^ value >> 15) * 0x2C1B3C6D % 2**32) >> (32 - (language_id.BUCKETS.bit_length() - 1))


def test_chat_digests_equal_plain_ones(spark):
    # made up: chat turns drawn from pieces of the template's own marks
    draw = random.Random(2)
    bits = ["</s>", "[INST]", "[/INST]", "[", "<", "/s>", "\N{SYMBOL FOR ESCAPE}", "ok", "\n", "é", " "]
    said = lambda: draw.choice([None, "", *("".join(draw.choices(bits, k=draw.randint(1, 9))) for _ in range(8))])
    rows = [(conv, turn, draw.choice(["user", "assistant", "system"]), said()) for conv in range(40) for turn in range(draw.randint(1, 7))]
    got = chat_format.chat_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert len(got) == 40
    for row in got:
        own = [(role, text or "") for conv, _, role, text in rows if conv == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own) and row.turns_sha256 == _digest("".join(f"{role}\n{text}\n" for role, text in own))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), _digest(learned))


def _plain_features(tokens):
    """What each segment says, told segment by segment."""
    name = lambda t: "d" if t[0] in "0123456789" else "a" if t[0].isalpha() else "s" if t.isspace() else t[0]
    kinds, rows = [name(token) for token in tokens], np.zeros((len(tokens), LONGEST, 24), np.float32)
    for end in range(len(tokens)):
        for start in range(max(0, end - LONGEST + 1), end + 1):
            own, said = kinds[start : end + 1], tokens[start : end + 1]
            left, right = (kinds[start - 1] if start else "s"), (kinds[end + 1] if end + 1 < len(kinds) else "s")
            groups = [token for token, kind in zip(said, own) if kind == "d"]
            sizes, digits = [len(group) for group in groups], "".join(groups)
            count, blanks, ats = len(digits), own.count("s"), own.count("@")
            dots = "".join(own).split("@")[-1].count(".")
            others = any(kind not in "das@" and kind not in SEPARATORS for kind in own)
            plain = not (others or ats or "a" in own)
            rows[end, end - start] = (
                1, left in "da", right in "da", own[0] in "as", own[-1] in "s." or own[0] in "s.", own[-1] == "d", own[0] == "+",
                own[0] == "(", ats == 1 and dots > 0 and not blanks and own[0] in "ad" and own[-1] == "a",
                ats > 1 or (ats == 1 and (blanks > 0 or dots == 0)), "a" in own, others, blanks > 1, plain and count < 7,
                plain and 10 <= count <= 12, plain and 13 <= count <= 15, plain and 14 <= count <= 19, count > 19,
                plain and 14 <= count <= 19 and luhn(digits),
                "".join(own) == "d.d.d.d" and all(int(group) <= 255 for group in groups),
                plain and len(groups) >= 3 and sizes[-2:] == [3, 4] and own[0] in "d+(", plain and len(groups) == 1,
                plain and len(groups) > 1 and set(sizes[:-1]) == {4}, (end - start) / LONGEST,
            )
    return rows


def test_segment_features_equal_plain_ones():
    draw = random.Random(3)
    bits = ["1", "23", "456", "7890", "12345678901234", "4111111111111111", "255", *" -.@+()_/\n", "a", "b.c", "é", "٣", "1.2.3.4"]
    for _ in range(300):
        tokens = private_data.TOKEN.findall("".join(draw.choices(bits, k=draw.randint(1, 30))))
        np.testing.assert_array_equal(span_features(tokens), _plain_features(tokens))


def _segmentations(n):
    """Every way to cut ``n`` tokens into entities of any kind and single tokens outside."""
    if n == 0:
        yield []
    for size in range(1, n + 1):
        for earlier in _segmentations(n - size):
            for kind in range(3 if size == 1 else 2):
                yield [*earlier, (n - size, n, kind if size == 1 else kind + 1)]


def _plain_weight(field, scores, cuts):
    total, before = 0.0, 0
    for start, end, kind in cuts:
        total, before = total + scores[end - 1, end - start - 1, kind] + field.follow[before, kind], kind
    return total


def test_best_segmentation_and_slopes_equal_trying_all():
    draw = np.random.default_rng(4)
    for text in ("a@b.c", "12 345", "+1 (2)", "7", "x 1.2"):
        tokens = private_data.TOKEN.findall(text)
        field = SpanField(draw.normal(size=(3, 24)), draw.normal(size=(3, 3)))
        features, every = span_features(tokens), list(_segmentations(len(tokens)))
        scores = field.potentials(features)
        weights = np.array([_plain_weight(field, scores, cuts) for cuts in every])
        best = every[int(weights.argmax())]
        assert field.best(iter(scores), len(tokens), -np.inf) == [cut for cut in best if cut[2]]
        # The slope is what the truth holds beyond what is expected over all segmentations.
        chance = np.exp(weights - np.logaddexp.reduce(weights))
        truth, wanted = every[len(every) // 3], np.zeros((3, 24))
        for cuts, share in [*zip(every, -chance), (truth, 1)]:
            for start, end, kind in cuts:
                wanted[kind] += share * features[end - 1, end - start - 1]
        np.testing.assert_allclose(field.slopes(features, truth)[0], wanted, atol=1e-6)


def test_personal_data_in_other_spellings():
    field = private_data.trained_field()
    # made-up numbers
    for text, said in (("tel 0049 30 1234567", "0049 30 1234567"), ("phone: 030/1234567", "030/1234567"), ("call (555) 123-4567.", "(555) 123-4567")):
        assert [(kind, text[a:b]) for kind, a, b in private_data.private_spans(text, field)[1]] == [("phone", said)]
    for text in ("20240131123456", "on 31/01/2024", "version 10.2", "@someone", "10000000 rows"):
        assert private_data.private_spans(text, field) == ([], [])
    assert {kind for kind, *_ in private_data.private_spans("a@b.cd, " * 100_000, field)[1]} <= set(KINDS)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    good = {i: prose(draw.randint(60, 200)) for i in range(80)}
    bad = {i: f"{draw.choice(words)} buy now $$$ " * draw.randint(10, 40) for i in range(100, 150)}
    question = prose(15)
    extra = {
        200: good[3].replace(" ", "  "),  # a copy but for white space
        201: f"{prose(60)} {question.upper()} {prose(60)}",  # quotes a test question
        202: good[5].lower(),  # the same words in another case
    }
    docs = [(i, text, "x") for i, text in {**good, **bad, **extra}.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in good)) for i in (*range(0, 80, 2), *range(100, 150, 2))]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == set(good)
    assert all(kept[i].decoded == text for i, text in good.items())
