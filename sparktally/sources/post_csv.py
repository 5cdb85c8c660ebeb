"""Dropped CSV post files, held as a table of raw lines, parsed into records.

A record is two or more CSV fields: location, then post; further fields are
ignored. A field that starts with a double quote runs to the next quote that
is not doubled, and may continue over line breaks; quotes inside unquoted
fields are literal. After a closing quote only a comma or the record's end
may follow. Empty lines, and a first line exactly ``location,post``, are
skipped. Malformed records are quarantined with every line they took.

Parsing is done without Python, and the lines are read and shuffled once:
they are gathered into chunks of consecutive lines of a file, and one regular
expression cuts a chunk's text into records. A chunk that starts inside a
quoted field is read as if a quote stood before it. Which chunks do is found
from one small row per chunk: how many lines each leaves open, when it starts
afresh and when it starts inside a field. Only the records that cross a chunk
edge are put together afterwards, so a single huge file spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.functions.text import WHITESPACE_CLASS
from sparktally.storage import table_path

POST_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

HEADER = "location,post"
# Consecutive lines of a file that one task row holds.
CHUNK_LINES = 4096

# Building blocks of the CSV grammar (Java regex; possessive quantifiers keep the scan
# linear: a doubled quote is always read as one literal quote).
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = '(?:"' + _QUOTED_BODY + r'"|[^,"\n][^,\n]*+)?+'
_RECORD = _FIELD + "(?:," + _FIELD + ")*+"
# The fields before one that starts with a quote.
_EARLIER = "(?:" + _FIELD + ',)*+"' + _QUOTED_BODY
# Records that end within the text, each with its line feed: well formed ones, and ones
# where something other than a comma follows a closing quote.
_CLOSED = "(?:" + _RECORD + r"\n|" + _EARLIER + r'"[^,\n][^\n]*+\n)'
CLOSED_RECORDS = r"\A" + _CLOSED + "*+"
# The next record of a text, closed or still open at its end.
NEXT_RECORD = _CLOSED + "|" + _EARLIER + r"\z"
COMPLETE = r"\A" + _RECORD + r"\z"
# The first two fields of a complete record.
TWO_FIELDS = r"(?s)\A(" + _FIELD + "),(" + _FIELD + r")(?:,.*)?\z"

PARSED_SCHEMA = "source_file string, line_no bigint, lines bigint, location string, post string, reason string"
RECORD_COLUMNS = ["source_file", "line_no", "location", "post"]
REJECT_COLUMNS = ["source_file", "line_no", "lines", "reason"]


def read_post_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw line table in ``base``."""
    return spark.read.schema(POST_LINES_SCHEMA).parquet(table_path(base, "post_lines"))


def _unquote(field: Column) -> Column:
    """Field text: a quoted field loses its outer quotes and doubled quotes become one."""
    inner = F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _line_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def _chunks(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """One row per chunk of a file: its number and its sorted ``_lines``."""
    number = F.coalesce(F.floor((F.col("line_no") - 1) / chunk_lines), F.lit(0))
    # Every use of the chunks needs the whole ``_lines`` column and no other filter, so that
    # Spark recognises the shuffle behind it as one and runs it once.
    return (
        lines.where(F.col("source_file").isNotNull() & F.col("line_no").isNotNull())
        .groupBy("source_file", number.alias("_chunk"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    )


def _chunk_text() -> Column:
    """A chunk's lines, each ended by a line feed."""
    return F.concat(F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"), F.lit("\n"))


def _chunk_edges(chunks: DataFrame) -> DataFrame:
    """How each chunk meets its neighbours: one small row per chunk.

    ``_inside``: it starts inside a quoted field, of the record that began at line ``_carried``;
    ``_leaves_open``: so does the next; ``_unclosed``: first line of the record still open at the
    file's end, if any.
    """
    text = _chunk_text()
    tails = chunks.select(
        "source_file", "_chunk", (F.col("_lines")[0]["line_no"] + F.size("_lines")).alias("_end"),
        F.size("_lines").alias("_size"),
        F.regexp_replace(text, CLOSED_RECORDS, "").alias("_afresh"),
        F.regexp_replace(F.concat(F.lit('"'), text), CLOSED_RECORDS, "").alias("_within"),
    )
    tails = tails.select(
        "source_file", "_chunk", "_end", "_size",
        _line_count(F.col("_afresh")).alias("_afresh"), _line_count(F.col("_within")).alias("_within"),
    )
    file = Window.partitionBy("source_file").orderBy("_chunk")
    earlier = file.rowsBetween(Window.unboundedPreceding, -1)
    whole = file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The last chunk whose end does not depend on its start sets the state, and every chunk
    # since then that turns its state round flips it.
    afresh, within = (F.col("_afresh") > 0).cast("int"), (F.col("_within") > 0).cast("int")
    turned = tails.withColumn("_turns", F.coalesce(F.sum((afresh > within).cast("int")).over(earlier), F.lit(0)))
    settled = F.last(F.when(afresh == within, afresh - F.col("_turns")), ignorenulls=True).over(earlier)
    states = turned.withColumn("_inside", (F.coalesce(settled, F.lit(0)) + F.col("_turns")) % 2 != 0)
    left_open = F.when(F.col("_inside"), F.col("_within")).otherwise(F.col("_afresh"))
    states = states.withColumn("_open", left_open)
    # A field open from the chunk's start to its end belongs to a record of an earlier chunk.
    begun = (F.col("_open") > 0) & ~(F.col("_inside") & (F.col("_open") == F.col("_size")))
    states = states.withColumn("_begun", F.when(begun, F.col("_end") - F.col("_open")))
    return states.select(
        "source_file", "_chunk", "_inside", (F.col("_open") > 0).alias("_leaves_open"),
        F.last("_begun", ignorenulls=True).over(earlier).alias("_carried"),
        F.when(F.last("_open").over(whole) > 0, F.max("_begun").over(whole)).alias("_unclosed"),
    )


def _pieces(chunks: DataFrame, header: str | None) -> DataFrame:
    """The records of each chunk, or the parts of them that lie in it (``_crosses``):
    ``source_file``, ``line_no`` of the record, ``_chunk``, ``lines`` and ``_text``."""
    text = F.concat(F.when(F.col("_inside"), '"').otherwise(""), _chunk_text())
    cut = chunks.select(
        "source_file", "_chunk", "_inside", "_leaves_open", "_carried", "_unclosed",
        F.col("_lines")[0]["line_no"].alias("_first"), F.size("_lines").alias("_size"),
        F.posexplode(F.regexp_extract_all(text, F.lit(NEXT_RECORD), F.lit(0))).alias("_pos", "_piece"),
    ).withColumn("lines", _line_count(F.col("_piece")))
    upto = Window.partitionBy("source_file", "_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    cut = cut.withColumn("_upto", F.sum("lines").over(upto))
    continued = F.col("_inside") & (F.col("_pos") == 0)
    start = F.when(continued, F.col("_carried")).otherwise(F.col("_first") + F.col("_upto") - F.col("lines"))
    # Without the quote put before the chunk and the last line feed.
    plain = F.substring(F.col("_piece"), F.when(continued, 2).otherwise(1),
                        F.length("_piece") - F.when(continued, 2).otherwise(1))
    pieces = cut.select(
        "source_file", start.alias("line_no"), "_chunk", "lines", "_unclosed", plain.alias("_text"),
        (continued | (F.col("_leaves_open") & (F.col("_upto") == F.col("_size")))).alias("_crosses"),
    )
    is_header = F.lit(False) if header is None else (F.col("line_no") == 1) & (F.col("_text") == header)
    skipped = ~F.col("_crosses") & ((F.col("_text") == "") | is_header)
    # A record that never closes is only counted, so its text is not carried on.
    closes = F.col("_unclosed").isNull() | (F.col("line_no") < F.col("_unclosed"))
    return pieces.where(~skipped).select(
        "source_file", "line_no", "_chunk", "lines", F.when(closes, F.col("_text")).alias("_text"), "_crosses"
    )


def parse_post_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES, header: str | None = HEADER) -> DataFrame:
    """Every record of the line table, accepted or not.

    Columns: ``source_file``, ``line_no`` (its first line), ``lines`` (how
    many physical lines it took), ``location``, ``post`` and ``reason``
    (null for an accepted record, else ``bad_quote``, ``open_quote`` or
    ``too_few_fields``). Skipped empty lines, and a first line that
    equals ``header``, give no row. The lines of a file are numbered without gaps.
    """
    chunks = _chunks(lines, chunk_lines)
    placed = chunks.join(_chunk_edges(chunks), ["source_file", "_chunk"])
    within = _pieces(placed, header).where(~F.col("_crosses")).select("source_file", "line_no", "lines", "_text")
    parts = F.array_sort(F.collect_list(F.when(F.col("_text").isNotNull(), F.struct("_chunk", "_text"))))
    crossing = (
        _pieces(placed.where(F.col("_inside") | F.col("_leaves_open")), header).where("_crosses")
        .groupBy("source_file", "line_no").agg(F.sum("lines").alias("lines"), parts.alias("_parts"))
        .select("source_file", "line_no", "lines", F.when(
            F.size("_parts") > 0, F.array_join(F.transform("_parts", lambda x: x["_text"]), "\n")).alias("_text"))
    )
    text = F.col("_text")
    complete = text.rlike(COMPLETE)
    reason = (
        F.when(text.isNull(), F.lit("open_quote"))
        .when(~complete, F.lit("bad_quote"))
        .when(~text.rlike(TWO_FIELDS), F.lit("too_few_fields"))
    )
    return within.unionByName(crossing).withColumn("reason", reason).select(
        "source_file", "line_no", F.col("lines").cast("bigint").alias("lines"),
        F.when(F.col("reason").isNull(), _unquote(F.regexp_extract(text, TWO_FIELDS, 1))).alias("location"),
        F.when(F.col("reason").isNull(), _unquote(F.regexp_extract(text, TWO_FIELDS, 2))).alias("post"),
        "reason",
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Accepted records: ``source_file``, ``line_no``, ``location``, ``post``."""
    return parsed.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Quarantined records: ``source_file``, ``line_no``, ``lines``, ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def csv_field(value: Column) -> Column:
    """A value written as one CSV field: quoted (inner quotes doubled) when it holds
    a comma, quote, line break or starts or ends with white space; null as empty."""
    needs_quotes = value.rlike(r'(?s)[,"\n\r]|\A' + WHITESPACE_CLASS + "|" + WHITESPACE_CLASS + r"\z")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(value)


def write_post_csv(records: DataFrame, folder: str) -> None:
    """Write ``location``, ``post`` records as headerless two-field CSV files in ``folder``."""
    lines = records.select(F.concat(csv_field(F.col("location")), F.lit(","), csv_field(F.col("post"))).alias("value"))
    lines.write.mode("errorifexists").option("lineSep", "\n").text(folder)


def text_lines(reader) -> DataFrame:
    """Lines of text files read with ``reader`` (a batch or stream text reader over a
    folder), split at line feeds only, with their file path and the start of the
    file split each came from: ``line``, ``_path``, ``_split``."""
    return reader.format("text").option("lineSep", "\n").load().select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``source_file``, ``line_no`` and ``line`` for the output of :func:`text_lines`.

    A large file is read as many splits. Within a split, rows keep file order,
    so a row's position is its offset from the split's first row; the line
    counts of earlier splits of the same file (one row per split) are added
    to it. Nothing ever holds a whole file.
    """
    tagged = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = tagged.groupBy("_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return tagged.join(offsets, ["_path", "_split"]).select(
        F.col("_path").alias("source_file"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_csv_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The physical lines of every CSV file in ``folder`` as a line table."""
    lines = number_lines(text_lines(spark.read.option("path", folder)))
    return lines.select(F.xxhash64("source_file", "line_no").alias("line_id"), "source_file", "line_no", "line")


def read_post_csv_folder(spark: SparkSession, folder: str, header: str | None = HEADER) -> DataFrame:
    """Parse every CSV file in ``folder`` by the rules above; all records with reasons."""
    return parse_post_lines(read_csv_folder_lines(spark, folder), header=header)
