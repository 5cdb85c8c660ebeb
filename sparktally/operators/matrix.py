"""Sparse matrix operators: label decoding, validation, products and dense-to-sparse.

A labelled entry table holds both operands of one or more products:
``label`` is ``side:r1,c1:r2,c2`` (side ``A`` or ``B``, A is r1 x c1, B is
r2 x c2). A product is every valid entry sharing (r1, c1, r2, c2).

Products are an equi-join on the inner index plus a sum. Entries of an inner
index that lie in the same block of rows or columns travel together to the
blocks of cells they meet in, and each block is multiplied and added up in one
task. Cells are never shuffled, and larger products have more tasks, not larger
ones. The "touched" form adds the cells whose row of A or column of B is stored,
with 0 where nothing matched: touched rows and columns go to their blocks too.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.storage import run_folder, save_freed

PRODUCT_KEY = ["rows_a", "cols_a", "rows_b", "cols_b"]
# A block of cells, and lists of (line, v) for some of its rows and columns.
BLOCK = ["_i", "_k", "_i_lines", "_k_lines"]
_LABEL = r"\A([AB]):([0-9]+),([0-9]+):([0-9]+),([0-9]+)\z"
_MAX_LONG = "9223372036854775807"
# Cells of a row or column that are listed at a time.
INDEX_BLOCK = 65_536
# Rows and columns of a block of cells.
SIDE = 256
# Products and zeros that a task adds up, about, and the most tasks.
TASK_CELLS, MOST_TASKS = 1_000_000, 20_000


def _size(group: int) -> Column:
    """Size ``group`` of the label as a long, or null when it does not fit in 64 bits."""
    digits = F.regexp_extract(F.col("label"), _LABEL, group)
    trimmed = F.regexp_replace(digits, r"\A0+(?=.)", "")
    fits = (F.length(trimmed) > 0) & (
        (F.length(trimmed) < 19) | ((F.length(trimmed) == 19) & (trimmed <= F.lit(_MAX_LONG)))
    )
    return F.when(fits, trimmed.try_cast("bigint"))


def classify_entries(entries: DataFrame) -> DataFrame:
    """Every entry with its decoded label and ``reason`` (null when valid).

    Checks, first failing wins: ``bad_label``, ``shape_mismatch`` (c1 != r2),
    ``null_value``, ``out_of_bounds``.
    """
    parsed = entries.select(
        "*",
        F.when(F.col("label").rlike(_LABEL), F.regexp_extract("label", _LABEL, 1)).alias("side"),
        _size(2).alias("rows_a"),
        _size(3).alias("cols_a"),
        _size(4).alias("rows_b"),
        _size(5).alias("cols_b"),
    )
    decoded = (
        F.col("side").isNotNull() & F.col("rows_a").isNotNull() & F.col("cols_a").isNotNull()
        & F.col("rows_b").isNotNull() & F.col("cols_b").isNotNull()
    )
    rows = F.when(F.col("side") == "A", F.col("rows_a")).otherwise(F.col("rows_b"))
    cols = F.when(F.col("side") == "A", F.col("cols_a")).otherwise(F.col("cols_b"))
    in_bounds = (F.col("i") >= 0) & (F.col("j") >= 0) & (F.col("i") < rows) & (F.col("j") < cols)
    reason = (
        F.when(~decoded, F.lit("bad_label"))
        .when(F.col("cols_a") != F.col("rows_b"), F.lit("shape_mismatch"))
        .when(F.col("v").isNull(), F.lit("null_value"))
        .when(~in_bounds, F.lit("out_of_bounds"))
    )
    return parsed.withColumn("reason", reason)


def decode_entries(entries: DataFrame) -> DataFrame:
    """Valid entries: ``entry_id``, ``side``, the four sizes, ``i``, ``j``, ``v``."""
    return classify_entries(entries).where(F.col("reason").isNull()).select(
        "entry_id", "side", *PRODUCT_KEY, "i", "j", "v"
    )


def entry_rejects(entries: DataFrame) -> DataFrame:
    """Invalid entries with the first failing check: ``entry_id``, ``reason``."""
    return classify_entries(entries).where(F.col("reason").isNotNull()).select("entry_id", "reason")


def _operands(valid: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """A and B with repeated coordinates summed: (by, i, j, a) and (by, j, k, b)."""
    a = (
        valid.where(F.col("side") == "A")
        .groupBy(*by, "i", "j")
        .agg(F.sum("v").alias("a"))
    )
    b = (
        valid.where(F.col("side") == "B")
        .groupBy(*by, F.col("i").alias("j"), F.col("j").alias("k"))
        .agg(F.sum("v").alias("b"))
    )
    return a, b


def _in_blocks(entries: DataFrame, by: list[str], line: str, value: Column, block: str, out: str) -> DataFrame:
    """Lists ``out`` of (``line``, value) per ``by`` and ``block`` of lines."""
    entry = F.struct(F.col(line).alias("line"), value.alias("v"))
    return entries.groupBy(*by, F.expr(f"{line} div {SIDE}").alias(block)).agg(F.collect_list(entry).alias(out))


def _zeros(lines: DataFrame, line: str) -> DataFrame:
    """Zeros for all cells of the rows (``line`` i) or columns (k) in ``lines``, block by block."""
    size, own, other = ("cols_b", "_i", "_k") if line == "i" else ("rows_a", "_k", "_i")
    lists = _in_blocks(lines, PRODUCT_KEY, line, F.lit(0.0), own, own + "_lines")
    lists = lists.withColumn("_blocks", F.expr(f"if({size} > 0, ({size} - 1) div {SIDE} + 1, 0)"))
    start = F.col(other) * SIDE
    across = F.sequence(start, start + F.least(F.lit(SIDE - 1), F.col(size) - 1 - start))
    zeros = F.transform(across, lambda at: F.struct(at.alias("line"), F.lit(0.0).alias("v")))
    return along(lists, "_blocks", other).withColumn(other + "_lines", zeros).select(*PRODUCT_KEY, *BLOCK)


def cell_sums(factors: list[tuple[DataFrame, DataFrame]], rows: DataFrame | None = None, cols: DataFrame | None = None) -> DataFrame:
    """Sum of the sparse products of all ``factors``: cells (PRODUCT_KEY, i, k) with a matching ``j``, and their ``value``.

    Factors are (PRODUCT_KEY, i, j, a) and (PRODUCT_KEY, j, k, b). Every cell of ``rows`` (PRODUCT_KEY, i) and ``cols``
    (PRODUCT_KEY, k) is there too, with 0 if nothing matches. What meets in each block is saved first, to know how many
    products there will be.
    """
    inner = [*PRODUCT_KEY, "j"]
    parts = [
        _in_blocks(a, inner, "i", F.col("a"), "_i", "_i_lines")
        .join(_in_blocks(b, inner, "k", F.col("b"), "_k", "_k_lines"), inner).select(*PRODUCT_KEY, *BLOCK)
        for a, b in factors
    ]
    parts += [_zeros(lines, line) for lines, line in ((rows, "i"), (cols, "k")) if lines is not None]
    spark = parts[0].sparkSession
    met = save_freed(reduce(DataFrame.unionByName, parts), run_folder(spark, "matrix_blocks"))
    products = met.agg(F.sum(F.size("_i_lines").cast("double") * F.size("_k_lines"))).first()[0] or 0
    tasks = min(MOST_TASKS, math.ceil(products / TASK_CELLS) or 1)
    block = [*PRODUCT_KEY, "_i", "_k"]
    dealt = met.repartition(tasks, *block).select(*block, "_k_lines", F.explode("_i_lines").alias("_a"))
    pairs = dealt.select(*block, "_a", F.explode("_k_lines").alias("_b"))
    sums = pairs.groupBy(*block, F.col("_a.line").alias("i"), F.col("_b.line").alias("k"))
    return sums.agg(F.sum(F.col("_a.v") * F.col("_b.v")).alias("value")).select(*PRODUCT_KEY, "i", "k", "value")


def _label(df: DataFrame) -> DataFrame:
    return df.select(
        F.format_string("AxB:%d,%d", F.col("rows_a"), F.col("cols_b")).alias("label"),
        *PRODUCT_KEY, "i", "k", "value",
    )


def sparse_product(valid: DataFrame) -> DataFrame:
    """Per product, cells where some inner index matches (zero sums kept)."""
    a, b = _operands(valid, PRODUCT_KEY)
    return _label(cell_sums([(a, b)]))


def along(lines: DataFrame, size: str, out: str) -> DataFrame:
    """``lines`` with one row per index ``out`` below the column ``size``; none for a size of 0.

    Indices are made block by block, so a line of billions of cells never stands in memory as one array.
    """
    zero, last = F.lit(0).cast("bigint"), F.col(size) - 1
    blocks = lines.select("*", F.explode(F.when(last >= 0, F.sequence(zero, F.floor(last / INDEX_BLOCK)))).alias("_block"))
    start = F.col("_block") * INDEX_BLOCK
    return blocks.select(*lines.columns, F.explode(F.sequence(start, F.least(start + (INDEX_BLOCK - 1), last))).alias(out))


def _touched_lines(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per product, the rows of A and the columns of B that hold an entry."""
    a_rows = valid.where(F.col("side") == "A").select(*PRODUCT_KEY, "i").distinct()
    b_cols = valid.where(F.col("side") == "B").select(*PRODUCT_KEY, F.col("j").alias("k")).distinct()
    return a_rows, b_cols


def labelled_product(valid: DataFrame) -> DataFrame:
    """Per product, every cell (i, k) whose row of A or column of B holds an entry, with its
    sum of products, 0 where no ``j`` matches.

    The touched cells join the products as zeros, and all are added up block by block.
    """
    return _label(cell_sums([_operands(valid, PRODUCT_KEY)], *_touched_lines(valid)))


def product_changes(old: DataFrame, corrections: DataFrame) -> DataFrame:
    """What adding ``corrections`` to the entries ``old`` adds to the cells of their labelled products.

    Both hold valid entries; a correction adds to the value at its coordinate, or is a new entry there. With changes dA
    and dB, (A + dA)(B + dB) differs from AB by dA(B + dB) + A dB, so only cells in a changed row of A or a
    changed column of B are computed. Cells of rows and columns that held nothing before are there too, with 0 if
    nothing matches. Columns: the product's sizes, ``i``, ``k`` and ``value``.
    """
    a, _ = _operands(old, PRODUCT_KEY)
    _, b = _operands(old.unionByName(corrections), PRODUCT_KEY)
    changed_a, changed_b = _operands(corrections, PRODUCT_KEY)
    had_rows, had_cols = _touched_lines(old)
    new_rows, new_cols = _touched_lines(corrections)
    return cell_sums(
        [(changed_a, b), (a, changed_b)],
        new_rows.join(had_rows, [*PRODUCT_KEY, "i"], "left_anti"),
        new_cols.join(had_cols, [*PRODUCT_KEY, "k"], "left_anti"),
    )


def updated_cells(product: DataFrame, changes: DataFrame) -> DataFrame:
    """Cells of a saved ``product`` that ``changes`` alter, with ``old_value`` and ``new_value``.

    A cell that the product didn't have yet has no old value.
    """
    cell = [*PRODUCT_KEY, "i", "k"]
    before = product.select(*cell, F.col("value").alias("old_value"), F.lit(True).alias("_held"))
    # As many tasks as the product's size asks for, so none sorts more than about TASK_CELLS cells.
    tasks = min(MOST_TASKS, math.ceil(product.count() / TASK_CELLS) or 1)
    both = changes.repartition(tasks, *cell).join(before.repartition(tasks, *cell), cell, "left").where((F.col("value") != 0) | F.col("_held").isNull())
    return _label(both.withColumn("value", F.struct(
        "old_value", (F.coalesce("old_value", F.lit(0.0)) + F.col("value")).alias("new_value")
    ))).select("label", *cell, "value.*")


def product_inventory(valid: DataFrame) -> DataFrame:
    """Per product: valid A and B entries, touched cells and matched cells.

    R touched rows and C touched columns cover ``R * cols_b + C * rows_a - R * C`` cells.
    """
    entries = valid.groupBy(*PRODUCT_KEY).agg(
        F.count(F.when(F.col("side") == "A", 1)).alias("entries_a"),
        F.count(F.when(F.col("side") == "B", 1)).alias("entries_b"),
        F.count_distinct(F.when(F.col("side") == "A", F.col("i"))).alias("_r"),
        F.count_distinct(F.when(F.col("side") == "B", F.col("j"))).alias("_c"),
    )
    a, b = _operands(valid, PRODUCT_KEY)
    matched = cell_sums([(a, b)]).groupBy(*PRODUCT_KEY).agg(F.count(F.lit(1)).alias("cells_matched"))
    touched = F.col("_r") * F.col("cols_b") + F.col("_c") * F.col("rows_a") - F.col("_r") * F.col("_c")
    return entries.join(matched, PRODUCT_KEY, "left").select(
        *PRODUCT_KEY, "entries_a", "entries_b", touched.alias("cells_touched"),
        F.coalesce("cells_matched", F.lit(0)).alias("cells_matched"),
    )


def dense_to_sparse(rows: DataFrame, grid: str = "grid", row: str = "i", values: str = "vals",
                    order: str = "row_id") -> DataFrame:
    """One entry (grid, i, j, v) per non-null, non-zero cell; for repeated (grid, i)
    only the row with the smallest ``order`` is used."""
    first = rows.groupBy(grid, row).agg(F.min_by(F.col(values), F.col(order)).alias("_vals"))
    cells = first.select(grid, row, F.posexplode("_vals").alias("j", "v"))
    return cells.where(F.col("v").isNotNull() & (F.col("v") != 0.0)).select(
        grid, F.col(row).alias("i"), F.col("j").cast("bigint").alias("j"), "v"
    )


def gram_product(sparse: DataFrame, by: str = "grid") -> DataFrame:
    """Per group, the sparse product G * G^T: cell (i, k) where a column holds both rows."""
    left = sparse.select(by, "i", "j", F.col("v").alias("a"))
    right = sparse.select(by, F.col("i").alias("k"), "j", F.col("v").alias("b"))
    return (
        left.join(right, [by, "j"])
        .groupBy(by, "i", "k")
        .agg(F.sum(F.col("a") * F.col("b")).alias("value"))
    )
