"""Column expressions for words, interjection markers and the phrases after them.

All of these run inside the JVM as built-in Spark expressions, so they stay
inside whole-stage code generation and never ship text to Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that separate words: U+0009..U+000D, U+001C..U+0020, U+0085,
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# Interjection classes, tried in this order on each token, ignoring case.
# "P" below is any run of the characters . , ! ? (possibly empty). Whole-token
# forms must end the token; a single final line feed may follow them.
#   MM    two or more m, then P
#   OH    any token starting with oh or ah
#   SIGH  any token starting with ugh; or sigh, sighed, sighing, sighs, uh, then P
#   UM    any token starting with um; or h then one or more m, or huh, then P
TOKEN_END = r"\n?(?= |\z)"
MARKER_TOKEN_PATTERNS = {
    "MM": r"m{2,}[.,!?]*" + TOKEN_END,
    "OH": r"[oa]h",
    "SIGH": r"(?:ugh|(?:sigh(?:ed|ing|s)?|uh)[.,!?]*" + TOKEN_END + ")",
    "UM": r"(?:um|(?:hm+|huh)[.,!?]*" + TOKEN_END + ")",
}
# Phrases hold up to this many tokens after the marker.
PHRASE_WIDTH = 3
# Text that stands for "no token follows the marker".
NO_PHRASE = "null"


def words(text: Column) -> Column:
    """Array of the lower-cased, white-space separated words of ``text``.

    Null text gives null (no words); punctuation stays part of a word.
    """
    return F.array_remove(F.split(F.lower(text), WHITESPACE_RUN, -1), "")


def alike_place(text: Column) -> Column:
    """A location without the slips people make in it: lower-cased, and without white space
    at its ends or beside a comma."""
    space = WHITESPACE_CLASS
    return F.regexp_replace(F.lower(text), rf"\A{space}+|{space}+\z|{space}++(?=,)|(?<=,){space}+", "")


def marker_class(token: Column, patterns: Mapping[str, str] = MARKER_TOKEN_PATTERNS) -> Column:
    """Class of a token already known to be a marker (first class that matches)."""
    tests = [F.when(token.rlike(r"(?isu)\A(?:" + pattern + ")"), name) for name, pattern in patterns.items()]
    return F.coalesce(*tests)


def text_before_marker(text: Column, patterns: Mapping[str, str] = MARKER_TOKEN_PATTERNS) -> Column:
    """The text before the first marker token (empty when the marker starts the text
    or when there is none): the one full scan of the text.

    ``patterns`` gives each class the Java regular expression that the start of its
    tokens matches, without capturing groups; tokens are split at single spaces.
    """
    first = r"(?su)\A(.*?)(?:\A|(?<= ))(?i:" + "|".join(patterns.values()) + ")"
    return F.regexp_extract(text, first, 1)


def token_at(text: Column, before: Column) -> Column:
    """The token that starts right after ``before`` (up to the next space)."""
    return F.regexp_extract(F.substring(text, F.length(before) + 1, F.length(text)), r"\A[^ ]*", 0)


def marker_position(before: Column) -> Column:
    """1-based token index of the marker: spaces before it, plus one."""
    return (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit(""))) + 1).cast("int")


def following_tokens(text: Column, before: Column, token: Column) -> Column:
    """Up to three tokens after the marker, joined by single spaces; ``null`` text
    when the marker is the last token. Empty tokens count."""
    consumed = F.length(before) + F.length(token)
    after = F.substring(text, consumed + 2, F.length(text))
    return F.when(consumed >= F.length(text), F.lit(NO_PHRASE)).otherwise(
        F.array_join(F.slice(F.split(after, " ", PHRASE_WIDTH + 1), 1, PHRASE_WIDTH), " ")
    )
