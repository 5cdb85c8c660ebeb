"""Decontamination, codecs, packing, chats, personal data and classifiers on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sparktally.llm import chat_format, language_id, packed_tokens, private_data, quality
from sparktally.llm.decontaminate import contaminated_spans, contamination_summary, drop_contaminated
from sparktally.llm.packed_tokens import ByteTokenizer, best_fit, packed_sequences, rank_file
from sparktally.llm.sentencepiece_codec import MergeEncoder, encoded_documents, encoding_digests, model_bytes

ODD = [(1, None, "a"), (2, "", "b"), (3, "12 !?", None), (3, "12 !?", None), (None, "word", "c"), (4, "long text " * 30_000, "d")]
SCHEMA = "doc_id bigint, text string, score string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.mark.parametrize("chars", [10_000, 60])
def test_benchmark_passages(spark, chars):
    items = [("q1", " ".join(f"w{i}" for i in range(14))), ("q2", "Short item"), ("q3", "?!"), (None, "no id here"), ("q4", None)]
    docs = [
        (1, "x W3, w4 w5 w6 w7 w8 w9 w10 w11; w12 (w13) y"), (2, "a short-item b"), (3, "w1 w2 w3"), (4, None), (5, "shorts item"),
        (6, "No id. HERE"),
    ]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    items = spark.createDataFrame(items, "item_id string, text string")
    found = contaminated_spans(docs, items, automaton_chars=chars)
    spans = {r.doc_id: r for r in found.collect()}
    assert [spans[1].text[s.start : s.end].split()[0] for s in sorted(spans[1].spans, key=lambda s: s.start)] == ["W3,", "w4"]
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in contamination_summary(found).collect()} == {
        1: (13, 11, 1), 2: (4, 2, 1), 3: (3, 0, 0), 4: (0, 0, 0), 5: (2, 0, 0), 6: (3, 3, 1),
    }
    assert sorted(r.doc_id for r in drop_contaminated(docs, items, automaton_chars=chars).collect()) == [3, 4, 5]


def test_pieces_equal_the_library():
    encoder, draw = MergeEncoder(model_bytes()), random.Random(5)
    bits = ["a", "the", "ing", "  ", " ", "\n", "é", "▁", "日本", "\t", "\0", "!!", "THE", "0", "😀", "</s>", "<0x0A>", "x" * 40]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 50))) for _ in range(3000)] + [None, "", " ", "\n", "a" * 5000]
    for some in (texts[i : i + 50] for i in range(0, len(texts), 50)):
        ids, ends = encoder.encode(pa.array(some, pa.string()))
        for text, a, b in zip(some, ends[:-1], ends[1:], strict=True):
            assert ids[a:b].tolist() == encoder.library.encode(text or "")


def test_encoded_documents_of_odd_rows(odd_docs):
    rows = encoded_documents(odd_docs, model_bytes()).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in rows) == sorted((i or 0, t or "") for i, t, _ in ODD)
    assert sorted(r.n_tokens for r in encoding_digests(odd_docs, model_bytes()).collect()) == sorted(len(r.ids) for r in rows)


def test_best_fit_rows_are_full_and_whole():
    draw = random.Random(6)
    sizes = [draw.randint(1, 64) for _ in range(400)]
    rows = best_fit(sizes, 64)
    assert sorted(i for row in rows for i in row) == list(range(400))
    assert max(sum(sizes[i] for i in row) for row in rows) <= 64
    free: list[int] = []  # the same rule by plain search
    for size in sorted(sizes, reverse=True):
        room = [f for f in free if f >= size]
        if room:
            free.remove(min(room))
        free.append((min(room) if room else 64) - size)
    assert sorted(free) == sorted(64 - sum(sizes[i] for i in row) for row in rows)


def test_packed_rows_hold_every_token(odd_docs):
    rows = packed_sequences(odd_docs, rank_file(), length=128, block_tokens=1024).collect()
    tokenizer, pieces = ByteTokenizer(rank_file()), {}
    for r in rows:
        ids = np.frombuffer(r.input_ids, "<u2")
        assert len(ids) == 128 and r.position_resets == r.cu_seqlens[:-1] and r.cu_seqlens[-1] == r.n_tokens
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            pieces.setdefault((doc, start), []).append(ids[a:b].tolist())
    texts = {i: [x for (doc, _), own in sorted(((k, v) for k, v in pieces.items() if k[0] == i)) for x in own[0]] for i in (1, 2, 4)}
    assert texts == {i: tokenizer.encode(t).tolist() for i, t, _ in ODD if i in texts}
    assert len({r.sequence_id for r in rows}) == len(rows) and len(pieces[3, 0]) == 2


def test_chats_read_back(spark):
    # made up, with the template's own marks inside texts
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "␛</s>␛␛["), (2, 0, "assistant", None), (2, None, None, "x"),
        (None, 1, "user", "[[INST]"), (2, 0, "assistant", None),
    ]
    chats = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    template = chat_format.Template()
    texts = {}
    for r in sorted(chat_format.chat_segments(chats).collect(), key=lambda r: r.segment):
        texts.setdefault(r.conv_id, []).append(r)
    read = {conv: list(template.turns(r.text for r in own)) for conv, own in texts.items()}
    assert read == {
        1: [("user", turns[0][3]), ("assistant", turns[1][3])],
        2: [("", "x"), ("assistant", ""), ("assistant", "")],
        None: [("user", "[[INST]")],
    }
    assert [template.restore(r.text) for r in texts[1] if r.loss] == [turns[1][3]]
    digests = {r.conv_id: r for r in chat_format.chat_digests(chats).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[1].out_of_order) == (2, len(turns[1][3]), 0)
    assert digests[1].formatted_chars == sum(len(r.text) for r in texts[1]) and digests[2].out_of_order == 3


def _plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] * all(int(part) <= 255 for part in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [("card", *m.span())] * (14 <= len(digits) <= 19 and private_data.luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] * (10 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return sorted(found, key=lambda s: (s[1], private_data.KINDS.index(s[0])))


def test_personal_data_patterns():
    draw = random.Random(7)
    bits = ["1", "23", "456", "7890", "+", "+1", " ", "-", ".", "@", "a", "b.c", "_", "(", ")", "é", "\n", "255", "@x.y", "a@b.c"]
    for _ in range(20_000):
        text = "".join(draw.choices(bits, k=draw.randint(0, 16)))
        assert private_data.pattern_spans(text) == _plain_spans(text)


def test_long_lists_of_numbers_are_read_whole():
    field = private_data.trained_field()
    draw = random.Random(9)
    # made-up phone numbers
    numbers = [f"{draw.randint(200, 999)} {draw.randint(200, 999)} {draw.randint(1000, 9999)}" for _ in range(1500)]
    text = "1234, " + ", ".join(numbers)
    found = {text[start:end] for kind, start, end in private_data.field_spans(text, field) if kind == "phone"}
    assert set(numbers) <= found


def test_personal_data_field(odd_docs):
    field = private_data.trained_field()
    draw, right, total, wrong = random.Random(8), 0, 0, 0
    for _ in range(200):
        text, truth = private_data._made_line(draw)
        found = set(private_data.field_spans(text, field))
        right, total, wrong = right + len(found & set(truth)), total + len(truth), wrong + len(found - set(truth))
    assert right > 0.95 * total and wrong < 0.02 * total
    assert {len(r.spans) for r in private_data.find_private_data(odd_docs, field).collect()} == {0}


def test_held_out_languages(spark, small, odd_docs):
    report = language_id.language_report(spark, small).filter("held_out").select("doc_id", "lang_pred")
    truth = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    rows = report.join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)
    model = language_id.fit(["the end of it", "der Hund ist"], ["en", "de"])
    got = sorted((r.doc_id or 0, r.lang_pred) for r in language_id.identify_languages(odd_docs, model).collect())
    assert [lang for i, lang in got if i in (1, 2, 3)] == ["und"] * 4


def test_held_out_quality(spark, medium, odd_docs):
    report = quality.quality_report(spark, medium).filter("held_out").select("doc_id", "predicted")
    truth = spark.read.parquet(f"{medium}/labels.parquet")
    rows = report.join(truth, "doc_id").collect()
    assert sum(r.quality == r.predicted for r in rows) > 0.93 * len(rows)
    net = quality.QualityNet.start()
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_docs, net).collect())
    assert quality.drop_low_quality(odd_docs, net, least=0.0).columns == odd_docs.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert contaminated_spans(none, items).count() == 0
    assert packed_sequences(none, rank_file()).count() == encoded_documents(none, model_bytes()).count() == 0
    chats = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat_format.chat_segments(chats).count() == chat_format.chat_digests(chats).count() == 0


ALONE = [None, "", " ", "a", "ab" * 9, "Thanks a lot!", "Thanks a lot!", "the end", "é" * 40, "\0\0", "x" * 5000, "der Hund ist da", "\xff" * 3]


def _in_many_orders(judge):
    """Every odd text gets the same judgement alone, between others, and in shuffled batches."""
    alone = [judge([text])[0] for text in ALONE]
    draw = random.Random(6)
    for _ in range(30):
        order = draw.choices(range(len(ALONE)), k=draw.randint(1, 20))
        np.testing.assert_allclose(judge([ALONE[i] for i in order]), [alone[i] for i in order], rtol=1e-9)


def test_quality_of_a_text_ignores_its_neighbours():
    texts = ["good words in a row", "well said", "bad bad bad bad", "zz zz zz zz zz"] * 5
    net = quality.fit(texts, [1, 1, 0, 0] * 5)
    _in_many_orders(net.score)


def test_language_of_a_text_ignores_its_neighbours():
    model = language_id.fit(["the end of it", "der Hund ist", "le chien est"], ["en", "de", "fr"])
    _in_many_orders(lambda texts: model.margins(pa.array([text or "" for text in texts], pa.string())))


def test_nothing_to_learn_from(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    net = quality.learned_net(odd_docs.limit(0), labels)
    assert quality.score_quality(odd_docs.limit(0), net).count() == 0
    assert {row.score for row in quality.score_quality(odd_docs, quality.learned_net(odd_docs, labels)).collect()} == {0.5}
    model = language_id.fit([], [])
    assert {row.lang_pred for row in language_id.identify_languages(odd_docs, model).collect()} == {"und"}


def test_found_spans_never_touch_the_patterns_spans(monkeypatch):
    draw = random.Random(3)
    drawn = lambda: [("phone", start := draw.randint(0, 60), start + draw.randint(1, 9)) for _ in range(draw.randint(0, 7))]
    for _ in range(300):
        base, found = drawn(), drawn()
        monkeypatch.setattr(private_data, "pattern_spans", lambda text: base)
        monkeypatch.setattr(private_data, "field_spans", lambda text, field: found)
        free = [one for one in found if not any(a < one[2] and one[1] < b for _, a, b in base)]
        assert sorted(private_data.private_spans("", None)[1]) == sorted(base + free)


def test_long_white_space_is_cut_like_short(monkeypatch):
    tokenizer = ByteTokenizer(rank_file())
    runs = [" " * 40, "\n" * 30, " \n\t" * 20, "\u3000" * 12]
    texts = [before + run + after for run in runs for before in ("", "a", "a.") for after in ("", "b", "!", "b" + run + "1")]
    plain = [tokenizer.encode(text).tolist() for text in texts]
    monkeypatch.setattr(packed_tokens, "LONG_SPACE", re.compile(packed_tokens.LONG_SPACE.pattern.replace("10000", "12")))
    assert [tokenizer.encode(text).tolist() for text in texts] == plain
    monkeypatch.undo()
    assert len(tokenizer.encode("a" + " " * 5_000_000 + "b")) == 5_000_002
