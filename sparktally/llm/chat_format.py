"""Chat formatting: conversations checked turn by turn and written as text segments with loss flags."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.rows import parts

#: Rows put into one record batch.
ROWS_OUT = 1024


@dataclass(frozen=True)
class Template:
    """How turns are written, which may follow which, and whose text a model learns.

    A turn reads ``start role middle text end``. These three marks must not hold ``escape``, nor
    overlap themselves or each other. ``follows`` gives the states of the turn machine: the roles allowed
    after a role, where '' stands for the beginning.
    """

    start: str = "[INST]"
    middle: str = "[/INST]"
    end: str = "</s>"
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def protect(self, text: str) -> str:
        """The text with its escape signs doubled, and one put inside every control string."""
        text = text.replace(self.escape, self.escape * 2)
        for mark in (self.start, self.middle, self.end):
            text = text.replace(mark, mark[0] + self.escape + mark[1:])
        return text

    def restore(self, text: str) -> str:
        """The text that :meth:`protect` was given."""
        return self.escape.join(part.replace(self.escape, "") for part in text.split(self.escape * 2))

    def segments(self, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, bool, bool]]:
        """(text, loss, in order) of each segment of one conversation's (role, text) turns.

        Only the text of a learned role has the loss flag. A turn that the machine does not allow is
        written all the same, with ``in order`` false, and the machine goes on from its role.
        """
        state = ""
        for role, text in turns:
            in_order = role in self.follows.get(state, ())
            yield f"{self.start}{self.protect(role)}{self.middle}", False, in_order
            yield self.protect(text), role in self.learned, in_order
            yield self.end, False, in_order
            state = role

    def turns(self, texts: Iterable[str]) -> Iterator[tuple[str, str]]:
        """The (role, text) turns written in successive pieces of formatted text."""
        waiting: list[str] = []
        for text in texts:
            waiting.append(text)
            if self.end not in text:
                continue
            *whole, rest = "".join(waiting).split(self.end)
            for turn in whole:
                role, _, said = turn.removeprefix(self.start).partition(self.middle)
                yield self.restore(role), self.restore(said)
            waiting = [rest]


def _in_turn_order(conversations: DataFrame) -> DataFrame:
    """Rows with each conversation whole and in order within one partition."""
    return (
        conversations.select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            F.col("turn").cast("bigint").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple[str, str]]]]:
    """(id, turns) of each conversation, its turns streamed and never held together."""
    rows = chain.from_iterable(
        zip(*(part.column(name).to_pylist() for name in ("conv_id", "role", "text")), strict=True)
        for part in parts(batches, "text")
    )
    for conv_id, own in groupby(rows, itemgetter(0)):
        yield conv_id, ((role, text) for _, role, text in own)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)


def chat_segments(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """``conv_id, segment, text, loss, in_order``: the formatted text of every conversation in pieces.

    ``conversations`` has ``conv_id, turn, role, text``. Joining a conversation's segments by number (from 0) gives its
    formatted text; ``loss`` marks the pieces that a model learns to write. Turns of equal number are ordered by role
    and text; a null turn comes first, a null role or text is empty, and rows without conv_id are one conversation.
    A conversation streams through one task in constant memory, however long it is.
    """
    template = template or Template()
    schema = pa.schema(
        [("conv_id", pa.int64()), ("segment", pa.int64()), ("text", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())]
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (conv_id, number, *segment)
            for conv_id, turns in _conversations(batches)
            for number, segment in enumerate(template.segments(turns))
        )
        return _batches(rows, schema)

    return _in_turn_order(conversations).mapInArrow(
        write, "conv_id bigint, segment bigint, text string, loss boolean, in_order boolean"
    )


def chat_digests(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """What every conversation's formatted text says when read back, as counts and digests.

    ``turns_sha256`` covers role, line end, text and line end of each turn; ``loss_chars`` and ``loss_sha256`` the restored
    text under the loss flags; ``formatted_chars`` all segments; ``out_of_order`` counts the turns that the machine
    does not allow. Odd rows are treated as in :func:`chat_segments`.
    """
    template = template or Template()
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
            ("out_of_order", pa.int64()),
        ]
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv_id, *_digest(template, turns)) for conv_id, turns in _conversations(batches)), schema)

    return _in_turn_order(conversations).mapInArrow(
        read,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, out_of_order bigint",
    )


def _digest(template: Template, turns: Iterable[tuple[str, str]]) -> tuple[int, str, int, str, int, int]:
    said, learned = hashlib.sha256(), hashlib.sha256()
    loss_chars = formatted_chars = out_of_order = n_turns = 0

    def formatted() -> Iterator[str]:
        nonlocal loss_chars, formatted_chars, out_of_order
        for text, loss, in_order in template.segments(turns):
            formatted_chars += len(text)
            out_of_order += text == template.end and not in_order
            if loss:
                restored = template.restore(text)
                loss_chars += len(restored)
                learned.update(restored.encode())
            yield text

    for role, text in template.turns(formatted()):
        n_turns += 1
        said.update(f"{role}\n{text}\n".encode())
    return n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars, out_of_order
