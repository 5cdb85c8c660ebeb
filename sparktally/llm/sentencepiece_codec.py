"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.rows import documents, parts

#: How vocabularies write a space.
SPACE = "▁"
#: A word with the spaces before it, or a line end and the word right after it.
UNIT = re.compile("[ ]+[^ \n]*|\n[^ \n]*")
#: Signs that often follow a word; the word is remembered without them.
MARKS = ".,;:!?%&$#*|)"
#: Longer stems are merged one by one with a heap, shorter ones all together.
SHORT = 32
#: Stems in one text of the comparison with the library.
COMPARED = 256
NO_MERGE = np.iinfo(np.int64).max
#: Characters of the words that a worker remembers; beyond it starts afresh.
REMEMBERED_CHARS = 4_000_000


class UnitCache(dict):
    """Maps a unit of text to its encoding, filled a batch of unknown units at a time."""

    def __init__(self, encode: Callable[[list[str]], Iterable], remembered_chars: int = REMEMBERED_CHARS):
        self.encode, self.remembered_chars, self.chars = encode, remembered_chars, 0

    def learn(self, units: Iterable[str]) -> None:
        """Make sure that every one of ``units`` can be looked up until the next call."""
        if self.chars > self.remembered_chars:
            self.clear()
            self.chars = 0
        if new := list(set(units).difference(self)):
            self.update(zip(new, self.encode(new), strict=True))
            self.chars += sum(map(len, new))


class MergeEncoder:
    """Encodes texts exactly as the sentencepiece library does for a BPE model with byte fallback.

    A word starts as its characters. All adjacent pairs that form a piece stand in an agenda ordered by
    the piece's score, then from the left; the first is merged and its new neighbours enter, until none is left.
    Characters that are no piece become byte pieces. No piece of the vocabulary reaches over a
    line end or from a character to the space after it, so words are encoded apart and remembered, and so
    are their stems where no piece joins the stem to the signs after it. Whatever is merged anew is
    compared with the library's own encoding.
    """

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = lib.get_piece_size()
        special = (lib.is_control, lib.is_unknown, lib.is_byte, lib.is_unused)
        known = {lib.id_to_piece(i): i for i in range(self.size) if not any(test(i) for test in special)}
        self.bytes = [lib.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if (
            lib.normalize(" a  b\nﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b\nﬁ{SPACE}"
            or not all(map(lib.is_byte, self.bytes))
            or any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in known)
        ):
            raise ValueError("only BPE models with byte fallback, plain normalisation and word-wise pieces are supported")
        self.known = known = {piece.replace(SPACE, " "): i for piece, i in known.items()}
        self.inside = {piece[i : i + 2] for piece in known for i in range(len(piece) - 1)}
        scores = {i: lib.get_score(i) for i in known.values()}
        places = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.order = {i: places[score] for i, score in scores.items()}
        self.char = np.full(0x110000, -1, np.int64)
        self.char[:128] = self.bytes[:128]
        for piece, i in known.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
        pairs = {}
        for piece, i in known.items():
            for cut in range(1, len(piece)):
                a, b = known.get(piece[:cut]), known.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = i
        codes = sorted(pairs)
        self.pair = np.array([*codes, NO_MERGE], np.int64)
        self.merged = np.array([*(pairs[c] for c in codes), 0], np.int64)
        self.rank = np.array([*(self.order[pairs[c]] for c in codes), 0], np.int64)
        self.stems = UnitCache(self._encode_checked)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's begin (one offset more than texts).

        Null and empty texts have none.
        """
        words, coded = self._split(texts)
        encoded = self._encode_units(coded.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(encoded), np.int32)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        word = coded.indices.to_numpy()
        own = sizes[word]
        ends = np.concatenate(([0], np.cumsum(own)))
        shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        return flat[np.arange(ends[-1]) + np.repeat(shift, own)], ends[words]

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids, by the library."""
        return self.library.decode(ids.tolist())

    @staticmethod
    def _split(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Offsets of each text's units, and the units without the one space that starts each.

        A unit that starts with a line end has no such space.
        """
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        simple = pc.and_(pc.match_substring_regex(texts, "^[^ ]"), pc.invert(pc.match_substring(texts, "  ")))
        if pc.all(simple).as_py():
            units = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        else:
            units = pa.array(
                [
                    [unit.removeprefix(" ") for unit in UNIT.findall(f" {text}")] if text else []
                    for text in texts.to_pylist()
                ],
                pa.list_(pa.string()),
            )
        offsets = units.offsets.to_numpy()
        return offsets - offsets[0], units.flatten().dictionary_encode()

    def _encode_units(self, units: list[str]) -> list[bytes]:
        stems, marks = [], []
        for unit in units:
            unit = unit if unit[:1] == "\n" else f" {unit}"
            stem = unit.rstrip(MARKS)
            after = unit[len(stem) :]
            if after and stem and stem[-1] + after[0] in self.inside:
                stem, after = unit, ""
            stems.append(stem)
            marks.append(after)
        self.stems.learn(chain(stems, marks))
        look_up = self.stems.__getitem__
        return list(map(bytes.__add__, map(look_up, stems), map(look_up, marks)))

    def _encode_checked(self, stems: list[str]) -> list[bytes]:
        short = [stem for stem in stems if len(stem) <= SHORT]
        together = iter(self._merge_together(short))
        found = [next(together) if len(stem) <= SHORT else self._merge_one(stem) for stem in stems]
        line_end = self.bytes[10].to_bytes(4, "little")
        ours = np.frombuffer(line_end + line_end.join(found), np.int32)
        texts = ["\n" + "\n".join(stems[i : i + COMPARED]) for i in range(0, len(stems), COMPARED)]
        theirs = chain.from_iterable(ids[1:] for ids in self.library.encode(texts, num_threads=1))
        if not np.array_equal(ours, np.fromiter(theirs, np.int32)):
            raise ValueError("the model's library encodes some of these words differently")
        return found

    def _merge_one(self, unit: str) -> bytes:
        """Merge one unit, with the agenda in a heap and the symbols in a linked list."""
        symbols: list[str] = list(unit)
        after, before = list(range(1, len(unit) + 1)), list(range(-1, len(unit) - 1))
        agenda: list[tuple[int, int, str]] = []

        def propose(left: int) -> None:
            right = after[left] if left >= 0 else len(symbols)
            if right < len(symbols) and (piece := self.known.get(both := symbols[left] + symbols[right])) is not None:
                heapq.heappush(agenda, (self.order[piece], left, both))

        for left in range(len(unit) - 1):
            propose(left)
        while agenda:
            _, left, both = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != both:
                continue
            symbols[left], symbols[right] = both, ""
            after[left] = after[right]
            if after[right] < len(symbols):
                before[after[right]] = left
            propose(before[left])
            propose(left)
        ids = []
        for symbol in filter(None, symbols):
            piece = self.known.get(symbol)
            ids += [piece] if piece is not None else [self.bytes[byte] for byte in symbol.encode()]
        return np.array(ids, np.int32).tobytes()

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Agenda places of symbol pairs, NO_MERGE where they form no piece."""
        codes = left * self.size + right
        at = np.searchsorted(self.pair, codes)
        return np.where((self.pair[at] == codes) & (left >= 0) & (right >= 0), self.rank[at], NO_MERGE)

    def _merge_together(self, units: list[str]) -> list[bytes]:
        """Merge many short units at once: each round takes the first pair of every unit's agenda."""
        chars = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbol = np.where(self.char[chars] >= 0, self.char[chars], -1 - chars)
        unit = np.repeat(np.arange(len(units)), [len(u) for u in units])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        inner = unit[1:] == unit[:-1]
        place = np.append(np.where(inner, self._ranked(symbol[:-1], symbol[1:]), NO_MERGE), NO_MERGE)
        while len(symbol):
            starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            best = np.minimum.reduceat(place, starts)
            sizes = np.diff(np.append(starts, len(symbol)))
            going = np.repeat(best < NO_MERGE, sizes)
            if not going.all():
                done.append((unit[~going], symbol[~going]))
                symbol, unit, place = symbol[going], unit[going], place[going]
                keep = best < NO_MERGE
                best, sizes = best[keep], sizes[keep]
                if not len(symbol):
                    break
            first = np.flatnonzero(place == np.repeat(best, sizes))
            left = first[np.append(True, unit[first[1:]] != unit[first[:-1]])]
            at = np.searchsorted(self.pair, symbol[left] * self.size + symbol[left + 1])
            symbol[left] = self.merged[at]
            stays = np.ones(len(symbol), bool)
            stays[left + 1] = False
            left -= np.arange(len(left))
            symbol, unit, place = symbol[stays], unit[stays], place[stays]
            for pair in (left - 1, left):
                inside = (pair >= 0) & (pair + 1 < len(symbol))
                pair = pair[inside]
                same = unit[pair] == unit[pair + 1]
                place[pair[same]] = self._ranked(symbol[pair[same]], symbol[pair[same] + 1])
                place[pair[~same]] = NO_MERGE
            place[-1] = NO_MERGE
        if not done:
            return [b""] * len(units)
        owner, symbol = (np.concatenate(part) for part in zip(*done, strict=True))
        sort = np.argsort(owner, kind="stable")
        owner, symbol = owner[sort], symbol[sort]
        data, ends = symbol.astype(np.int32).tobytes(), np.cumsum(np.bincount(owner, minlength=len(units))) * 4
        found = [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        for i in np.unique(owner[symbol < 0]).tolist():
            ids = np.frombuffer(found[i], np.int32).tolist()
            found[i] = np.array(
                [x for s in ids for x in ([s] if s >= 0 else [self.bytes[byte] for byte in chr(-1 - s).encode()])],
                np.int32,
            ).tobytes()
        return found


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> MergeEncoder:
    return MergeEncoder(model)


def model_bytes(path: str | None = None) -> bytes:
    """The model file's content; the default is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(
    docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, ids, decoded`` for every row: piece ids without begin or end, and the text they decode to.

    The model's bytes travel with the job, so executors need no copy of its file. Null and empty texts
    have no ids and decode to an empty text. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).cast("string").alias("text_to_encode"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for part in parts(batches, 1):
            ids, ends = encoder.encode(part.column(1))
            column = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids))
            decoded = [encoder.decode(ids[a:b]) for a, b in pairwise(ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), column, pa.array(decoded, pa.string())], names=[id_column, "ids", "decoded"]
            )

    made = rows.select(id_column, F.array().cast("array<int>").alias("ids"), F.lit("").alias("decoded"))
    return rows.mapInArrow(read, made.schema)


def encoding_digests(
    docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, n_tokens, ids_sha256, decoded_sha256``: what :func:`encoded_documents` gives, as digests.

    They are taken beside the encoder, so ids and texts need not return from the Python workers.
    """
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).cast("string").alias("text_to_encode"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        decimal = [str(i) for i in range(encoder.size)]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for part in parts(batches, 1):
            ids, ends = encoder.encode(part.column(1))
            each = [ids[a:b] for a, b in pairwise(ends.tolist())]
            columns = [
                pa.array(np.diff(ends)),
                pa.array([digest(",".join(map(decimal.__getitem__, own.tolist()))) for own in each], pa.string()),
                pa.array([digest(encoder.decode(own)) for own in each], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *columns], names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    made = rows.select(
        id_column,
        F.lit(0).cast("bigint").alias("n_tokens"),
        F.lit("").alias("ids_sha256"),
        F.lit("").alias("decoded_sha256"),
    )
    return rows.mapInArrow(read, made.schema)


def encoding_report(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document's number of pieces, and digests of its ids and of the text they decode to."""
    return encoding_digests(documents(spark, folder), model_bytes(model_path))
