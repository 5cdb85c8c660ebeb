"""Conversation repair against trying every edit, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from sparktally.llm.conversation_repair import (
    BEGIN,
    Path,
    Turn,
    _faults,
    _repaired,
    cheapest_edits,
    repair_report,
    repaired_conversations,
)

PROPER = re.compile(r"(s?(ua)+)?")


def tried_out(turns):
    """The cheapest (cost, audit) over all edits with at most two insertions in a row."""

    def ways(at, roles, inserted):
        if at == len(turns) and PROPER.fullmatch(roles):
            yield 0, ""
        if inserted < 2:
            for role in "ua":
                for cost, audit in ways(at, roles + role, inserted + 1):
                    yield cost + 3, "I" + audit
        if at < len(turns):
            role, _, fault = turns[at]
            for cost, audit in ways(at + 1, roles, 0):
                yield cost + 4, "D" + audit
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                for edit, to, price in (("K", role[:1], 0), ("R", "u", 3), ("R", "a", 3)):
                    if to and any(PROPER.fullmatch(roles + to + rest) for rest in ("", "a", "ua")):
                        for cost, audit in ways(at + 1, roles + to, 0):
                            yield cost + price + extra, edit + audit

    return min(ways(0, "", 0))


@cache
def drawn(count, most, seed=3):
    draw = random.Random(seed)
    roles, faults = ["user", "assistant", "system", "tool", ""], [None, None, None, "blank", "duplicate", "truncated"]
    return [[Turn(draw.choice(roles), "Hi.", draw.choice(faults)) for _ in range(draw.randint(0, most))] for _ in range(count)]


def test_cheapest_edits_equal_trying_all():
    for turns in drawn(250, 4):
        assert cheapest_edits(turns) == tried_out(turns)


def test_long_conversations_searched_in_pieces_give_the_same():
    for turns in drawn(60, 40):
        whole = _repaired(iter(turns), 1000)
        for size in (1, 3, 7):
            pieces = _repaired(iter(turns), size)
            assert pieces.path == whole.path == cheapest_edits(turns)
            assert pieces.written.hexdigest() == whole.written.hexdigest()


def test_first_faults_are_counted():
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "distinct"), 0)
    rows = [(None, "user", "Hi"), (2, "user", " \t"), (5, "user", "Hi"), (5, "assistant", "Hi"), (9, "assistant", "Yes. \n"), (9, "system", "Yes.")]
    assert [turn.fault for turn in _faults(rows, counts)] == ["truncated", "blank", "duplicate", "truncated", None, None]
    assert counts == {"gaps": 5, "blank": 1, "duplicate": 1, "truncated": 2, "illegal": 4, "distinct": 3}


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "How?", "x"), (1, 1, "assistant", "So.", "x"),
        (2, 0, "assistant", "Well.", None), (2, 0, "assistant", "Well.", None), (2, 1, None, None, None),
        (None, None, "user", "a" * 100_000 + ".", "x"), (None, 3, "assistant", "Fine.", "x"),
        (4, 0, "user", "Wait", "x"),
        *((5, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.", "x") for turn in range(2000)),
    ]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (7,), (7,)], "conv_id bigint")
    got = {row.conv_id: row for row in repair_report(chats, ids).collect()}
    assert {conv_id: (row.cost, row.audit) for conv_id, row in got.items()} == {
        1: (0, "KK"), 2: (11, "IKDD"), None: (0, "KK"), 4: (4, "D"), 5: (0, "K" * 2000), 7: (0, ""),
    }
    repaired = repaired_conversations(chats).orderBy("conv_id", "turn").collect()
    assert [tuple(row) for row in repaired if row.conv_id == 2] == [(2, 0, "user", "", "I"), (2, 1, "assistant", "Well.", "K")]
    for conv_id, row in got.items():
        lines = "\n".join(f"{turn.role}:{turn.text}" for turn in repaired if turn.conv_id == conv_id)
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert repair_report(chats.limit(0)).count() == repaired_conversations(chats.limit(0)).count() == 0


def test_no_turns_need_no_edits():
    assert cheapest_edits([]) == Path(0, "") == _repaired(iter([]), 5).path
    assert cheapest_edits([], BEGIN, (1,)) is None
