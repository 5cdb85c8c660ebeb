"""Fixed-length training sequences: token ids packed best-fit and written as binary rows."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.rows import documents, parts

#: How the byte-level vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens packed together in a task; every such block leaves at most a few rows partly filled.
BLOCK_TOKENS = 1 << 22
PACKED = (
    "sequence_id bigint, input_ids binary, n_tokens int, cu_seqlens array<int>, "
    "position_resets array<int>, doc_ids array<bigint>, doc_starts array<bigint>"
)


#: White space as the split pattern sees it; the pattern's search fails on runs of about a million.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteTokenizer:
    """Byte-level BPE ids of texts, from a file of ranked tokens."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=merges, special_tokens={})
        self.end_id = len(merges)

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids as 16-bit numbers, closed by the end id; strings of special tokens are plain text.

        A very long run of white space is cut out as the split pattern would cut it: whole at the end of
        the text, and without its last character before a word.
        """
        text, ids, at = text or "", [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.library.encode_ordinary(text[at : run.start()])
            ids += self.unsplit.encode_ordinary(text[run.start() : end])
            at = end
        return np.array([*ids, *self.library.encode_ordinary(text[at:]), self.end_id], np.uint16)


class Capacities:
    """Open rows by free space: a segment tree finds the fullest row that still has room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, free: int, row: int) -> None:
        """Open a row that has ``free`` places left."""
        self.rows[free].append(row)
        self._change(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (free space, row) with the least free space of at least ``need``."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.rows[free].pop()

    def _change(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Pieces (by position) of each row: largest first, each into the fullest row with room for it."""
    open_rows, rows = Capacities(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = open_rows.take(sizes[piece])
        free, row = found if found else (length, len(rows))
        if not found:
            rows.append([])
        rows[row].append(piece)
        if free > sizes[piece]:
            open_rows.add(free - sizes[piece], row)
    return rows


def packed_sequences(
    docs: DataFrame,
    ranks: bytes,
    length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Rows of at most ``length`` token ids, ready for training without padding between documents.

    ``input_ids`` holds ``length`` little-endian 16-bit ids, of which ``n_tokens`` are used and the rest are the end id.
    Segment ``i`` of a row spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]``; positions restart at 0 at every offset in
    ``position_resets``. It continues document ``doc_ids[i]`` from its token ``doc_starts[i]``.

    Every document ends with the end id; a null or empty text is that id alone. A document longer than a row is split
    into full rows and a rest, so no token is lost. Pieces are packed best-fit-decreasing within blocks of about
    ``block_tokens`` tokens as a task reads them: nothing is shuffled and memory is bounded. ``sequence_id`` holds the
    task's number in its upper bits. Null ids stay null; other columns are not read.
    """
    if not 1 <= length <= block_tokens:
        raise ValueError("a row must hold at least one token and at most a block")
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, made = _tokenizer(ranks), TaskContext.get().partitionId() << 33
        for block in _blocks(batches, tokenizer, block_tokens):
            packed = _pack(block, length, tokenizer.end_id, made)
            made += packed.num_rows
            yield from (packed.slice(i, 512) for i in range(0, packed.num_rows, 512))

    return rows.mapInArrow(read, PACKED)


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> ByteTokenizer:
    return ByteTokenizer(ranks)


def _blocks(batches, tokenizer: ByteTokenizer, block_tokens: int) -> Iterator[list[tuple[int | None, int, np.ndarray]]]:
    """Runs of (document id, first token, tokens), each of about ``block_tokens`` tokens."""
    block, held = [], 0
    for part in parts(batches, "text"):
        for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
            ids = tokenizer.encode(text)
            for start in range(0, len(ids), block_tokens):
                block.append((doc, start, ids[start : start + block_tokens]))
                held += len(block[-1][2])
                if held >= block_tokens:
                    yield block
                    block, held = [], 0
    if block:
        yield block


def _pack(block: list[tuple[int | None, int, np.ndarray]], length: int, end_id: int, first_id: int) -> pa.RecordBatch:
    """One block's rows."""
    pieces = [
        (doc, start + at, ids[at : at + length]) for doc, start, ids in block for at in range(0, len(ids), length)
    ]
    rows = best_fit([len(ids) for _, _, ids in pieces], length)
    matrix = np.full((len(rows), length), end_id, "<u2")
    ends = []
    for line, row in zip(matrix, rows, strict=True):
        ids = np.concatenate([pieces[i][2] for i in row])
        line[: len(ids)] = ids
        ends.append([0, *np.cumsum([len(pieces[i][2]) for i in row]).tolist()])
    whole = matrix.tobytes()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(range(first_id, first_id + len(rows)), pa.int64()),
            pa.array([whole[i : i + 2 * length] for i in range(0, len(whole), 2 * length)], pa.binary()),
            pa.array([own[-1] for own in ends], pa.int32()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([own[:-1] for own in ends], pa.list_(pa.int32())),
            pa.array([[pieces[i][0] for i in row] for row in rows], pa.list_(pa.int64())),
            pa.array([[pieces[i][1] for i in row] for row in rows], pa.list_(pa.int64())),
        ],
        names=["sequence_id", "input_ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_starts"],
    )


def rank_file(path: str | None = None) -> bytes:
    """The rank file's content; the default is ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """All documents as packed training sequences of 4,096 tokens."""
    return packed_sequences(documents(spark, folder), rank_file(rank_path))
