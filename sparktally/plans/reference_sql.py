"""Building blocks for the DuckDB reference SQL of the jobs (tests compare against it).

Each job module keeps its own reference query beside its code; these are the
shared pieces: the clean feed, its words, and the first-marker rule written
per token for DuckDB's regular expressions.
"""

# Each post once.
DISTINCT_POSTS = "(select * from post_feed qualify row_number() over (partition by post_id) = 1)"

# The 29 white-space characters, for DuckDB's regexp_split_to_array.
WHITESPACE_RUN_SQL = (
    r"'[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"
)

# One row per word occurrence of each distinct post, with its position.
POST_WORDS = f"""(
  select post_id, location, lang, posted_at, unnest(ws) as word,
         unnest(generate_series(1, len(ws))) as pos
  from (select *, list_filter(regexp_split_to_array(lower(post), {WHITESPACE_RUN_SQL}), lambda w: w <> '') as ws
        from {DISTINCT_POSTS})
)"""

# Token classes, matched against whole tokens (split at single spaces).
_MARKER_TESTS = [
    ("MM", r"(?is)^m{2,}[.,!?]*\n?$"),
    ("OH", r"(?is)^[oa]h"),
    ("SIGH", r"(?is)^(?:ugh|(?:sigh(?:ed|ing|s)?|uh)[.,!?]*\n?$)"),
    ("UM", r"(?is)^(?:um|(?:hm+|huh)[.,!?]*\n?$)"),
]
# The same for the classes of custom_marker_phrases.
TALK_TESTS = [
    ("ASK", r"(?is)\?\n?$"),
    ("BUT", r"(?is)^but[.,!?]*\n?$"),
    ("NOW", r"(?is)^now[.,!?]*\n?$"),
    ("WOW", r"(?is)^wo+w[.,!?]*\n?$"),
]


def marked_posts(source: str, keep: str, tests: list[tuple[str, str]] = _MARKER_TESTS) -> str:
    """Rows of ``source`` with ``marker``, ``pos`` and ``phrase`` (nulls when no marker)."""
    cases = " ".join(f"when regexp_matches(t, '{pattern}') then '{name}'" for name, pattern in tests)
    return f"""(
  select {keep}, classes[pos] as marker, pos,
         case when pos is null then null
              when pos = len(toks) then 'null'
              else array_to_string(toks[pos + 1:pos + 3], ' ') end as phrase
  from (
    select *, nullif(list_position(list_transform(classes, lambda c: c is not null), true), 0) as pos
    from (select *, list_transform(toks, lambda t: case {cases} end) as classes
          from (select *, string_split(post, ' ') as toks from {source}))
  )
)"""
