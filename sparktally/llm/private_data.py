"""Personal data: fixed patterns, and a semi-Markov conditional random field for other spellings."""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.rows import documents, parts

KINDS = ("email", "ip", "card", "phone")
#: (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]

LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _octet(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind's pattern, by start and then kind.

    A match that fails its check (numbers up to 255, card digits, phone length) is dropped and not tried again
    from a later start. Every search takes time in proportion to the text, whatever the text is.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        name = text[done:at]
        start = at - len(name) + len(name.rstrip(LOCAL))
        if start < at and (domain := DOMAIN.match(text, at)):
            found.append(("email", start, domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    for chain in DOTTED.finditer(text):
        if chain[0].count(".") >= 3:
            numbers, start = chain[0].split("."), chain.start()
            for i in range(0, len(numbers) - 3, 4):
                own = numbers[i : i + 4]
                end = start + sum(map(len, own)) + 3
                if all(map(_octet, own)):
                    found.append(("ip", start, end))
                start = end + 1
    for run in DIGITS.finditer(text):
        if run.end() - run.start() >= 14 and 14 <= len(digits := NO_DIGIT.sub("", run[0])) <= 19 and luhn(digits):
            found.append(("card", *run.span()))
    if "+" in text:
        for run in PHONE.finditer(text):
            if 10 <= len(NO_DIGIT.sub("", run[0])) <= 15:
                found.append(("phone", *run.span()))
    return _ordered(found)


def _ordered(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)
SEED = re.compile(r"[0-9@]\S*")
#: Tokens that one entity may have.
LONGEST = 14
#: Tokens whose features are held at a time.
TOKENS_AT_ONCE = 1024
OUTSIDE = 0
SEPARATORS = set(" -.()+/")


def _kind(token: str) -> str:
    return "d" if token[0] in string.digits else "a" if token[0].isalpha() else "s" if token.isspace() else token[0]


def span_features(tokens: list[str]) -> np.ndarray:
    """Whole-span features of every candidate segment: ``[end, length - 1, feature]``.

    What a segment holds is the difference of two running totals, so all segments are described together.
    """
    n = len(tokens)
    kind = np.array(["s", *map(_kind, tokens), "s"])
    ends, sizes = np.arange(n)[:, None], np.arange(LONGEST)[None]
    starts = np.maximum(ends - sizes, 0)
    own, last, left, right = kind[starts + 1], kind[ends + 1], kind[starts], kind[ends + 2]
    kind = kind[1:-1]
    digit = kind == "d"
    length = np.where(digit, [len(token) for token in tokens], 0)
    total = lambda values: np.append(0, np.cumsum(values))
    within = lambda totals: totals[ends + 1] - totals[starts]
    letters, blanks, ats, groups = (within(total(kind == one)) for one in "as@d")
    others = within(total(~np.isin(kind, ["d", "a", "s", "@", *SEPARATORS])))
    digits = total(length)
    count = within(digits)
    # Only dots behind the last @ count, and the last two numbers are the same for every segment with that end.
    latest = lambda found: np.maximum.accumulate(np.where(found, np.arange(n), -1))
    dots = total(kind == ".")
    dots = dots[ends + 1] - dots[np.maximum(starts, latest(kind == "@")[:, None] + 1)]
    number = latest(digit)
    before = np.where(number > 0, number[np.maximum(number - 1, 0)], -1)
    group, group_before = (np.where(at >= 0, length[at], 0)[:, None] for at in (number, before))
    not_four = within(total(digit & (length != 4))) - (group != 4)
    octet = np.array([own == "d" and _octet(token) for own, token in zip(kind.tolist(), tokens, strict=True)])
    dotted = np.zeros((n, LONGEST), bool)
    if n >= 7:
        dotted[6:, 6] = np.all([(octet if i % 2 == 0 else kind == ".")[i : n - 6 + i] for i in range(7)], axis=0)
    plain = (letters == 0) & (others == 0) & (ats == 0)
    card = plain & (count >= 14) & (count <= 19) & (ends >= sizes)
    checked, said = np.zeros_like(card), "".join(token for token, own in zip(tokens, digit.tolist(), strict=True) if own)
    for end, size in np.argwhere(card).tolist():
        checked[end, size] = luhn(said[digits[end - size] : digits[end + 1]])
    one_of = lambda values, some: np.isin(values, list(some))
    features = [
        ends >= 0,
        one_of(left, "da"),
        one_of(right, "da"),
        one_of(own, "as"),
        one_of(last, "s.") | one_of(own, "s."),
        last == "d",
        own == "+",
        own == "(",
        (ats == 1) & (dots > 0) & (blanks == 0) & one_of(own, "ad") & (last == "a"),
        (ats > 1) | ((ats == 1) & ((blanks > 0) | (dots == 0))),
        letters > 0,
        others > 0,
        blanks > 1,
        plain & (count < 7),
        plain & (count >= 10) & (count <= 12),
        plain & (count >= 13) & (count <= 15),
        card,
        count > 19,
        checked,
        dotted,
        plain & (groups >= 3) & (group == 4) & (group_before == 3) & one_of(own, "d+("),
        plain & (groups == 1),
        plain & (groups > 1) & (not_four == 0),
        sizes / LONGEST,
    ]
    return np.stack([np.where(ends >= sizes, own, 0) for own in features], axis=2).astype(np.float32)


@dataclass(frozen=True)
class SpanField:
    """Semi-Markov CRF: a weight per kind and span feature, and one per pair of neighbouring kinds."""

    weights: np.ndarray
    follow: np.ndarray

    def potentials(self, features: np.ndarray) -> np.ndarray:
        """Score of every segment as every kind; text outside entities goes token by token."""
        scores = features @ self.weights.T
        scores[:, 1:, OUTSIDE] = -np.inf
        for end in range(min(LONGEST, len(scores))):
            scores[end, end + 1 :] = -np.inf
        return scores

    def scored(self, tokens: list[str]) -> Iterator[np.ndarray]:
        """Potentials of all segments by their last token, some tokens at a time, each seen with its neighbours."""
        for start in range(0, len(tokens), TOKENS_AT_ONCE):
            before = max(0, start - LONGEST)
            end = min(start + TOKENS_AT_ONCE, len(tokens))
            yield self.potentials(span_features(tokens[before : end + 1]))[start - before : end - before]

    def best(self, scores: Iterator[np.ndarray], n: int, margin: float) -> list[tuple[int, int, int]]:
        """(first token, end token, kind) of the entities in the best segmentation of the next ``n`` tokens.

        ``scores`` gives the potentials of all segments by their last token. Boundaries and kinds are chosen together
        by dynamic programming over the entities' last tokens. An entity counts only where it beats the same tokens
        left outside by ``margin``.
        """
        kinds = len(self.weights)
        total, back = np.full((n + 1, kinds), -np.inf), np.zeros((n + 1, kinds, 3), np.int8)
        outside = np.zeros(n + 1)
        total[0, OUTSIDE] = 0
        every = np.arange(kinds)
        for end, score in enumerate(islice(scores, n), 1):
            outside[end] = outside[end - 1] + score[0, OUTSIDE] + self.follow[OUTSIDE, OUTSIDE]
            longest = min(LONGEST, end)
            before = total[end - longest : end][::-1, :, None] + self.follow
            own = before.max(1) + score[:longest]
            size = own.argmax(0)
            total[end] = own[size, every]
            back[end, :, 0], back[end, :, 1] = size + 1, before.argmax(1)[size, every]
            back[end, :, 2] = score[size, every] - (outside[end] - outside[end - size - 1]) > margin
        end = n
        found, kind = [], int(total[n].argmax())
        while end:
            size, earlier, counts = back[end, kind].tolist()
            if kind != OUTSIDE and counts:
                found.append((end - size, end, kind))
            end, kind = end - size, earlier
        return found[::-1]

    def slopes(self, features: np.ndarray, truth: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood of the true segmentation (forward and backward sums)."""
        scores = self.potentials(features)
        n, kinds = len(scores), len(self.weights)
        ahead, behind = np.full((n + 1, kinds), -np.inf), np.full((n + 1, kinds), -np.inf)
        ahead[0, OUTSIDE], behind[n] = 0, 0
        into = np.full((n + 1, kinds), -np.inf)
        for end in range(n + 1):
            if end:
                longest = min(LONGEST, end)
                ahead[end] = np.logaddexp.reduce(into[end - longest : end][::-1] + scores[end - 1, :longest], axis=0)
            into[end] = np.logaddexp.reduce(ahead[end][:, None] + self.follow, axis=0)
        chance = np.zeros_like(scores)
        steps = np.zeros_like(self.follow)
        whole = np.logaddexp.reduce(ahead[n])
        for start in range(n - 1, -1, -1):
            longest = min(LONGEST, n - start)
            sizes = np.arange(longest)
            tail = scores[start + sizes, sizes] + behind[start + 1 + sizes]
            chance[start + sizes, sizes] = np.exp(into[start] + tail - whole)
            after = np.logaddexp.reduce(tail, axis=0)
            behind[start] = np.logaddexp.reduce(self.follow + after, axis=1)
            steps -= np.exp(ahead[start][:, None] + self.follow + after - whole)
        earlier = OUTSIDE
        for start, end, kind in truth:
            chance[end - 1, end - start - 1, kind] -= 1
            steps[earlier, kind] += 1
            earlier = kind
        return -np.einsum("nlk,nlf->kf", chance, features), steps


def _made_line(draw: random.Random) -> tuple[str, list[Span]]:
    """A made-up line with entities in many spellings, and numbers that are none; all are invented."""
    digits = lambda n: "".join(draw.choices(string.digits, k=n))
    letters = lambda a, b: "".join(draw.choices(string.ascii_lowercase, k=draw.randint(a, b)))
    line, spans = "", []
    for _ in range(draw.randint(1, 3)):
        what = draw.choice([*KINDS, "none", "none"])
        if what == "email":
            name = letters(2, 8) + draw.choice(["", ".", "_", "-"]) + draw.choice([letters(1, 6), digits(2)])
            said = f"{name}@{letters(2, 8)}{draw.choice(['', digits(1)])}.{draw.choice(['', letters(3, 7) + '.'])}{letters(2, 3)}"
        elif what == "ip":
            said = ".".join(str(draw.randint(0, 255)) for _ in range(4))
        elif what == "card":
            body = digits(draw.choice([13, 14, 15, 15, 15]))
            body += next(d for d in string.digits if luhn(body + d))
            said = draw.choice(["", " ", "-", "."]).join(re.findall("..?.?.?", body))
        elif what == "phone":
            a, b, c = digits(3), digits(3), digits(4)
            said = draw.choice(["", f"+{draw.randint(1, 99)} ", "1-"])
            said += draw.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}"])
            if draw.random() < 0.3:  # with the prefixes of other countries
                said = draw.choice([f"00{draw.randint(10, 99)} {a[:2]} {b}{c}", f"0{a[:2]}/{b}{c}", f"0{a} {b}{c}"])
        else:
            code = "".join(draw.choices("0123456789abcdef", k=draw.randint(8, 40)))
            date = f"20{digits(2)}-{digits(2)}-{digits(2)}"
            said = draw.choice([digits(draw.randint(1, 13)), code, f"key={code}", f'"{code}"', date, f"{digits(1)}.{digits(1)}",
                                f"@{letters(3, 8)}", f"{digits(2)}:{digits(2)}", f"{date} {digits(2)}:{digits(2)}:{digits(2)}",
                                f"{digits(3)} {digits(3)} {digits(3)}", digits(20), f"{digits(4)} {digits(4)}",
                                f"20{digits(12)}", f"{digits(2)}/{digits(2)}/20{digits(2)}"])
        line += draw.choice(["", " ", f"{letters(1, 7)} ", f"{letters(1, 7)}: "]) if not line else f" {letters(1, 7)} "
        if what in KINDS:
            spans.append((what, len(line), len(line) + len(said)))
        line += said + draw.choice(["", "", ".", ",", f" {letters(1, 7)}"])
    return line, spans


def trained_field(lines: int = 700, passes: int = 8, seed: int = 0) -> SpanField:
    """A field trained on invented lines; the same arguments always give the same field."""
    draw, examples = random.Random(seed), []
    for _ in range(lines):
        text, spans = _made_line(draw)
        tokens = TOKEN.findall(text)
        place = dict(zip(np.cumsum([0, *map(len, tokens)]).tolist(), range(len(tokens) + 1), strict=True))
        truth, at = [], 0
        for kind, start, end in spans:
            truth += [(i, i + 1, OUTSIDE) for i in range(at, place[start])]
            truth.append((place[start], at := place[end], 1 + KINDS.index(kind)))
        truth += [(i, i + 1, OUTSIDE) for i in range(at, len(tokens))]
        if all(end - start <= LONGEST for start, end, _ in truth):
            examples.append((span_features(tokens), truth))
    kinds = len(KINDS) + 1
    field = SpanField(np.zeros((kinds, examples[0][0].shape[2])), np.zeros((kinds, kinds)))
    seen = [np.full_like(w, 1e-3) for w in (field.weights, field.follow)]
    for _ in range(passes):
        draw.shuffle(examples)
        for features, truth in examples:
            for weights, slope, square in zip((field.weights, field.follow), field.slopes(features, truth), seen, strict=True):
                square += slope**2
                weights += 0.5 * slope / np.sqrt(square)
    return field


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words with digits or an @, which is where entities can be."""
    start = end = -9
    for seed in SEED.finditer(text):
        first = seed.start()
        while first > max(end, 0) and seed.start() - first < 64 and not text[first - 1].isspace():
            first -= 1
        if first > end + 2:
            if end > start:
                yield start, end
            start = first
        end = seed.end()
    if end > start:
        yield start, end


def field_spans(text: str, field: SpanField, margin: float = 2.0) -> list[Span]:
    """Entities that the field finds in a text."""
    found, runs, tokens = [], [], []
    for start, end in _stretches(text):
        said = text[start:end]
        if "@" not in said and len(NO_DIGIT.sub("", said)) < 7 and said.count(".") < 3:
            continue
        start -= said[0] != "(" and text[max(0, start - 1) : start] in ("(", "+")
        own = TOKEN.findall(text[start:end])
        runs.append((start, len(tokens), len(own)))
        tokens += *own, "\0"
    scores = chain.from_iterable(field.scored(tokens))
    for start, first, size in runs:
        entities = field.best(scores, size, margin)
        next(scores)  # the sign behind the run
        if entities:
            places = (start + np.cumsum([0, *map(len, tokens[first : first + size])])).tolist()
            found += [(KINDS[kind - 1], places[a], places[b]) for a, b, kind in entities]
    return found


def private_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: these and what the field finds beside them."""
    text = text or ""
    base = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    # The field sees a word of letters where a pattern has matched, so it spends no time there.
    seen, at = [], 0
    for start, end in taken:
        seen += text[at:start], "x" * (end - max(at, start))
        at = max(at, end)
    seen.append(text[at:])
    starts, reach = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)]
    # Of the patterns' spans that begin before a found one ends, the farthest must end before it begins.
    free = [span for span in field_spans("".join(seen), field) if reach[bisect_left(starts, span[2])] <= span[1]]
    return base, _ordered(base + free)


def find_private_data(
    docs: DataFrame, field: SpanField, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``<id>, base, spans`` for every row: personal data found in the whole text.

    Both are arrays of (kind, start, end) in code points, end exclusive: ``base`` holds what the fixed patterns
    match, ``spans`` also what the field adds without touching those. Null and empty texts have none. Other
    columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).cast("string").alias("text_to_search"))
    held = docs.sparkSession.sparkContext.broadcast(field)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    as_rows = lambda spans: [dict(kind=kind, start=start, end=end) for kind, start, end in spans]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 1):
            both = [private_spans(text, held.value) for text in part.column(1).to_pylist()]
            columns = [pa.array([as_rows(own[i]) for own in both], span_type) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[id_column, "base", "spans"])

    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return rows.mapInArrow(read, rows.select(id_column, none.alias("base"), none.alias("spans")).schema)


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: pattern matches by kind, their digest, and all spans as text."""
    found = find_private_data(documents(spark, folder), trained_field())
    listed = lambda name: F.array_join(
        F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
