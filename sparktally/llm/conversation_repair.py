"""Conversation repair: the cheapest edits that give every conversation a proper turn order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
The edits form a lattice: a node says how many turns are dealt with and which role came last, and each edit is an
edge. A search from the beginning and one from the end (Dijkstra's algorithm both ways) meet on the cheapest paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.rows import parts, record_batches

#: Cost of each edit; an undeleted truncated turn costs ``TRUNCATED`` more.
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that one search covers; a longer conversation is searched piece by piece.
PIECE_TURNS = 512

# What came last: nothing yet, a system, a user or an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
FINISHED = (BEGIN, ASSISTANT)
# The turn that an inserted or relabelled turn becomes after each of these.
NEXT = (USER, USER, ASSISTANT, USER)
BEFORE = ((), (), (BEGIN, SYSTEM, ASSISTANT), (USER,))
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}
IN_ORDER = {"su", "ua", "au"}

WHITE_SPACE = "\t\n\x0b\x0c\r "
SENTENCE_ENDS = ".!?"


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None


class Path(NamedTuple):
    """Edits so far: their cost and their initials (``K`` keep, ``R`` relabel, ``D`` delete, ``I`` insert)."""

    cost: int
    audit: str


def _keeps(turn: Turn, last: int) -> int | None:
    """What comes last once ``turn`` is kept as it is, or None where its role may not follow."""
    role = INITIALS.get(turn.role[:1])
    return role if role == NEXT[last] or (role == SYSTEM and last == BEGIN) else None


def _edits(turns: list[Turn], at: int, last: int) -> Iterator[tuple[str, int, int, int]]:
    """(initial, cost, turns dealt with, last role) of every edit that can follow."""
    yield "I", INSERT, at, NEXT[last]
    if at == len(turns):
        return
    turn = turns[at]
    yield "D", DELETE, at + 1, last
    if turn.fault in (None, "truncated"):
        extra = TRUNCATED if turn.fault else 0
        yield "R", RELABEL + extra, at + 1, NEXT[last]
        kept = _keeps(turn, last)
        if kept is not None:
            yield "K", extra, at + 1, kept


def _edits_into(turns: list[Turn], at: int, last: int) -> Iterator[tuple[str, int, int, int]]:
    """The same edges read backwards: every edit that can lead to this node."""
    for before in BEFORE[last]:
        yield "I", INSERT, at, before
    if at:
        for before in (last, *BEFORE[last], *((BEGIN,) if last == SYSTEM else ())):
            for initial, cost, to, then in _edits(turns, at - 1, before):
                if to == at and then == last:
                    yield initial, cost, at - 1, before


def cheapest_edits(turns: list[Turn], first: int = BEGIN, ends: Iterable[int] = FINISHED) -> Path | None:
    """The cheapest edits from state ``first`` to any of ``ends``; of equally cheap ones, the least audit.

    Both searches take nodes by cost and then by turns passed, so a free edit never reaches a node that is
    already done. They go on until no crossing of the best cost can be left, and every crossing found
    is judged by its whole audit. Two audits of equal cost never begin with one another, since each further
    insertion costs something; so the least beginning and the least ending make the least whole.
    """
    found: tuple[dict, dict] = {(0, first): Path(0, "")}, {(len(turns), end): Path(0, "") for end in ends}
    heaps = [(0, 0, 0, first)], [(0, 0, len(turns), end) for end in ends]
    best = Path(0, "") if found[0].keys() & found[1].keys() else None
    done: tuple[set, set] = set(), set()
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best.cost):
        back = int(heaps[1][0] < heaps[0][0])
        _, _, at, last = heappop(heaps[back])
        if (at, last) in done[back]:
            continue
        done[back].add((at, last))
        path = found[back][at, last]
        for initial, cost, to, then in (_edits_into if back else _edits)(turns, at, last):
            further = Path(path.cost + cost, initial + path.audit if back else path.audit + initial)
            known = found[back].get((to, then))
            if known is None or further < known:
                found[back][to, then] = further
                if known is None or further.cost < known.cost:
                    heappush(heaps[back], (further.cost, len(turns) - to if back else to, to, then))
            met = found[1 - back].get((to, then))
            if met:
                audit = further.audit + met.audit if not back else met.audit + further.audit
                whole = Path(further.cost + met.cost, audit)
                best = whole if best is None else min(best, whole)
    return best


def edited(turns: Iterable[tuple[str, str]], audit: Iterable[str], last: int = BEGIN) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn left once the edits of ``audit`` are made to (role, text) ``turns``."""
    turns = iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        last = INITIALS[role[:1]] if edit == "K" else NEXT[last]
        yield edit, role if edit == "K" else ROLE[last], text


class _Repair:
    """The best repair of a conversation so far, for each role that may have come last."""

    def __init__(self, path: Path, written, lines: int) -> None:
        self.path, self.written, self.lines = path, written, lines

    def after(self, turns: list[Turn], path: Path, last: int) -> _Repair:
        written, lines = self.written.copy(), self.lines
        for _, role, text in edited((turn[:2] for turn in turns), path.audit, last):
            written.update((b"\n" if lines else b"") + f"{role}:{text}".encode())
            lines += 1
        return _Repair(self._whole(path), written, lines)

    def _whole(self, path: Path) -> Path:
        return Path(self.path.cost + path.cost, self.path.audit + path.audit)


def _repaired(turns: Iterator[Turn], piece_turns: int) -> _Repair:
    """The cheapest repair. Pieces of a long conversation are searched between every two states that can
    bound them, and only the best way to each state is carried on."""
    best = {BEGIN: _Repair(Path(0, ""), hashlib.sha256(), 0)}
    piece = list(islice(turns, piece_turns))
    while piece:
        following = list(islice(turns, piece_turns))
        ways: dict[int, tuple[Path, int, Path]] = {}
        for first, so_far in best.items():
            for ends in ((end,) for end in range(4)) if following else (FINISHED,):
                path = cheapest_edits(piece, first, ends)
                if path:
                    way = so_far._whole(path), first, path
                    ways[ends[0]] = min(ways.get(ends[0], way), way)
        best = {end: best[first].after(piece, path, first) for end, (_, first, path) in ways.items()}
        piece = following
    return best[BEGIN]


def _faults(rows: Iterable[tuple[int | None, str, str]], counts: dict[str, int]) -> Iterator[Turn]:
    """The turns with their first fault; ``counts`` is kept up to date on the way."""
    seen: set[bytes] = set()
    lowest = latest = before = None
    for turn, role, text in rows:
        if turn is not None and turn != latest:
            lowest, latest = turn if lowest is None else lowest, turn
            counts["distinct"] += 1
            counts["gaps"] = latest - lowest + 1 - counts["distinct"]
        counts["illegal"] += before is not None and before + role[:1] not in IN_ORDER
        before = role[:1]
        said = text.rstrip(WHITE_SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = None
        if not said:
            fault = "blank"
        elif key in seen:
            fault = "duplicate"
        elif said[-1] not in SENTENCE_ENDS:
            fault = "truncated"
        seen.add(key)
        if fault:
            counts[fault] += 1
        yield Turn(role, text, fault)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
REPORT_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), *((name, pa.int64()) for name in (*COUNTS, "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _ordered(conversations: DataFrame, first: DataFrame) -> DataFrame:
    """Each conversation whole and in turn order within one partition, after its rows of ``first``."""
    turns = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(1).alias("kind"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    return turns.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")


def _leading(rows: DataFrame, text) -> DataFrame:
    nothing = F.lit(None)
    return rows.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(0).alias("kind"), nothing.cast("bigint").alias("turn"),
        F.lit("").alias("role"), text.alias("text"),
    )


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(id, its rows) of each conversation, streamed: (kind, turn, role, text)."""
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in part.columns), strict=True) for part in parts(batches, "text")
    )
    for conv_id, own in groupby(rows, itemgetter(0)):
        yield conv_id, (row[1:] for row in own)


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Per conversation, its faults and its cheapest repair.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are not read. Columns of the result:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate``, ``truncated``: turns without text, turns that say the same in the same role as an earlier
      one, and turns that don't end a sentence; each turn counts at its first fault;
    - ``illegal``: neighbouring turns whose roles may not follow one another;
    - ``cost``, ``audit``: the edits, one letter each: keep, relabel, delete, insert;
    - ``repaired_sha256``: digest of the repaired ``role:text`` lines.

    Turns of equal number are ordered by role and text, null numbers come first, and a null role or text is empty. Rows
    without an id are one conversation. Conversations of ``conv_ids`` that have no rows get zeros and an empty
    audit. One task streams a conversation and keeps a short digest of each turn, not its text.
    """

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in _conversations(batches):
                counts = dict.fromkeys((*COUNTS, "distinct"), 0)
                repair = _repaired(_faults((row[1:] for row in own if row[0]), counts), piece_turns)
                yield conv_id, *(counts[name] for name in COUNTS), *repair.path, repair.written.hexdigest()

        return record_batches(rows(), REPORT_SCHEMA)

    ids = conversations.select("conv_id").limit(0) if conv_ids is None else conv_ids.select("conv_id").distinct()
    numbers = ", ".join(f"{name} bigint" for name in ("conv_id", *COUNTS, "cost"))
    return _ordered(conversations, _leading(ids, F.lit(""))).mapInArrow(report, f"{numbers}, audit string, repaired_sha256 string")


def repaired_conversations(conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """The repaired turns: ``conv_id, turn, role, text, edit``, numbered from 0.

    ``edit`` is ``K`` for a turn kept as it was, ``R`` for one whose role was changed, ``I`` for one that was
    missing. Odd rows are treated as in :func:`repair_report`; a conversation with nothing worth keeping has no rows.
    """
    audits = repair_report(conversations, piece_turns=piece_turns)
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *((name, pa.string()) for name in ("role", "text", "edit"))])

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in _conversations(batches):
                *_, audit = next(own)
                for turn, (edit, role, text) in enumerate(edited((row[2:] for row in own), audit)):
                    yield conv_id, turn, role, text, edit

        return record_batches(rows(), schema)

    return _ordered(conversations, _leading(audits, F.col("audit"))).mapInArrow(
        repair, "conv_id bigint, turn bigint, role string, text string, edit string"
    )
