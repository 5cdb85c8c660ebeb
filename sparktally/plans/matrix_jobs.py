"""Jobs over the labelled matrix entry table and the dense grid rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.operators import matrix as mx
from sparktally.operators.mapreduce import MapReduceJob
from sparktally.storage import append_batch, run_folder, table_path

MATRIX_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("i", T.LongType(), False),
        T.StructField("j", T.LongType(), False),
        T.StructField("v", T.DoubleType(), True),
    ]
)
DENSE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("grid", T.StringType(), False),
        T.StructField("i", T.LongType(), False),
        T.StructField("vals", T.ArrayType(T.DoubleType(), True), True),
    ]
)


def read_matrix_entries(spark: SparkSession, base: str) -> DataFrame:
    """The labelled entry table in ``base``."""
    return spark.read.schema(MATRIX_ENTRIES_SCHEMA).parquet(table_path(base, "matrix_entries"))


def read_dense_rows(spark: SparkSession, base: str) -> DataFrame:
    """The dense grid rows in ``base``."""
    return spark.read.schema(DENSE_ROWS_SCHEMA).parquet(table_path(base, "dense_rows"))


def decode_matrix_entries(spark: SparkSession, base: str) -> DataFrame:
    """Valid entries with their operand side and the four sizes of their product."""
    return mx.decode_entries(read_matrix_entries(spark, base))


def matrix_entry_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid entries with the first check they fail."""
    return mx.entry_rejects(read_matrix_entries(spark, base))


def sparse_matrix_product(spark: SparkSession, base: str) -> DataFrame:
    """Each labelled product's cells where some inner index matches."""
    return mx.sparse_product(decode_matrix_entries(spark, base))


def labelled_matrix_product(spark: SparkSession, base: str) -> DataFrame:
    """Each labelled product's touched cells, zeros included.

    Entries are classified once and saved (valid and quarantined side by
    side in the shared folder); the product is computed from the saved
    valid entries, written as a table and returned from it.
    """
    folder = run_folder(spark, "labelled_matrix_product")
    classified = mx.classify_entries(read_matrix_entries(spark, base)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    )
    classified.write.partitionBy("outcome").parquet(f"{folder}/entries")
    valid = spark.read.parquet(f"{folder}/entries").where(F.col("outcome") == "valid")
    mx.labelled_product(valid).write.parquet(f"{folder}/product")
    return spark.read.parquet(f"{folder}/product")


def save_product(valid: DataFrame, table: str) -> None:
    """Save the labelled products of ``valid`` entries as the first version of ``table``."""
    append_batch(mx.labelled_product(valid), table, "0")


def current_product(spark: SparkSession, table: str) -> DataFrame:
    """The saved products with all updates applied: the last version of each cell."""
    versions = spark.read.parquet(table)
    cell = ["label", *mx.PRODUCT_KEY, "i", "k"]
    return versions.groupBy(*cell).agg(F.max_by("value", "batch").alias("value"))


def update_product(old: DataFrame, corrections: DataFrame, table: str, version: int) -> DataFrame:
    """Bring the saved products of the entries ``old`` up to date with ``corrections``.

    Writes the changed cells only, as ``version`` of the table (counting from 1), and returns them
    with their old and new values.
    """
    spark = old.sparkSession
    before = current_product(spark, table) if version > 1 else spark.read.parquet(table).where("batch = 0")
    changed = run_folder(spark, "changed_cells")
    mx.updated_cells(before, mx.product_changes(old, corrections)).write.parquet(changed)
    changed = spark.read.parquet(changed)
    append_batch(changed.drop("old_value").withColumnRenamed("new_value", "value"), table, str(version))
    return changed


def matrix_product_update(spark: SparkSession, base: str) -> DataFrame:
    """Cells that change when the repeated entries of the matrix table arrive after the first ones.

    The first entry at a coordinate belongs to the first load, whose products are saved; all further ones are corrections.
    """
    folder = run_folder(spark, "matrix_product_update")
    place = Window.partitionBy("side", *mx.PRODUCT_KEY, "i", "j").orderBy("entry_id")
    decode_matrix_entries(spark, base).withColumn("late", F.row_number().over(place) > 1).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    first = entries.where("not late")
    save_product(first, f"{folder}/product")
    return update_product(first, entries.where("late"), f"{folder}/product", 1)


def matrix_product_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per product: valid entry counts and the sizes of its touched and matched outputs."""
    return mx.product_inventory(decode_matrix_entries(spark, base))


def dense_to_sparse(spark: SparkSession, base: str) -> DataFrame:
    """One sparse entry per non-zero cell of each grid (first copy of a repeated row)."""
    return mx.dense_to_sparse(read_dense_rows(spark, base))


def grid_gram_product(spark: SparkSession, base: str) -> DataFrame:
    """Each grid times its own transpose, as a sparse product."""
    return mx.gram_product(dense_to_sparse(spark, base))


class MatrixProductJob(MapReduceJob):
    """Products of labelled matrices with a Python mapper and reducer.

    Keys and values are tuples. The mapper sends each A entry to every cell of its row and each B entry to every cell of
    its column, ``SIDE`` by ``SIDE`` cells at a time: a record for each block of cells, not for each cell. The reducer
    multiplies what meets in a block. ``INNER`` inner indices meet at a time, so that a block's entries fit in memory
    however long the rows of A are; what a cell gets from each of them is still to be added up.
    """

    SIDE, INNER = 256, 2048
    key_type = T.StructType([T.StructField(name, T.LongType()) for name in (*mx.PRODUCT_KEY, "i", "k", "inner")])
    value_type = T.StructType().add("side", T.StringType()).add("line", T.LongType()).add("inner", T.LongType()).add("v", T.DoubleType())
    schema = T.StructType(key_type.fields[:4]).add("i", T.ArrayType(T.LongType())).add("k", T.ArrayType(T.LongType()))
    schema.add("value", T.ArrayType(T.DoubleType()))

    def map(self, key, v):
        side, rows_a, cols_a, rows_b, cols_b, i, j = key
        shape = rows_a, cols_a, rows_b, cols_b
        if side == "A":
            return (((*shape, i // self.SIDE, k, j // self.INNER), (side, i, j, v)) for k in range(-(-cols_b // self.SIDE)))
        return (((*shape, row, j // self.SIDE, i // self.INNER), (side, j, i, v)) for row in range(-(-rows_a // self.SIDE)))

    def reduce(self, block, values):
        *shape, i, k, _ = block
        i, k = i * self.SIDE, k * self.SIDE
        # Entries that repeat a coordinate add up before they are multiplied.
        operands = {"A": {}, "B": {}}
        for side, line, inner, v in values:
            lines = operands[side].setdefault(inner, {})
            lines[line] = lines.get(line, 0.0) + v
        a, b = operands["A"], operands["B"]
        cells = np.zeros((min(self.SIDE, shape[0] - i), min(self.SIDE, shape[3] - k)))
        touched = np.zeros(cells.shape, bool)
        touched[[row - i for row in set().union(*a.values())]] = True
        touched[:, [column - k for column in set().union(*b.values())]] = True
        for inner in sorted(a.keys() & b.keys()):
            rows, columns = np.fromiter(a[inner], np.int64) - i, np.fromiter(b[inner], np.int64) - k
            cells[np.ix_(rows, columns)] += np.outer(np.fromiter(a[inner].values(), float), np.fromiter(b[inner].values(), float))
        rows, columns = np.nonzero(touched)
        return *shape, rows + i, columns + k, cells[touched]


def map_reduce_matrix_product(spark: SparkSession, base: str, map_tasks: int | None = None,
                              reduce_tasks: int | None = None) -> DataFrame:
    """The labelled product as a user map/reduce job over the valid entries.

    It shuffles one row per entry and affected block of cells; :func:`labelled_matrix_product` shuffles each entry once.
    """
    entries = decode_matrix_entries(spark, base).select(F.struct("side", *mx.PRODUCT_KEY, "i", "j").alias("key"), "v")
    blocks = MatrixProductJob(map_tasks, reduce_tasks).run(entries, "key", "v")
    cells = blocks.select(*mx.PRODUCT_KEY, F.inline(F.arrays_zip("i", "k", "value")))
    return cells.groupBy(*mx.PRODUCT_KEY, "i", "k").agg(F.sum("value").alias("value")).select(
        F.format_string("AxB:%d,%d", F.col("rows_a"), F.col("cols_b")).alias("label"),
        *mx.PRODUCT_KEY, "i", "k", "value",
    )


# DuckDB reference SQL over the raw tables (registered as views under their names).
_LABEL_RE = r"^([AB]):([0-9]+),([0-9]+):([0-9]+),([0-9]+)$"
CLASSIFIED_ENTRIES_SQL = f"""(
select *, case
    when side is null or rows_a is null or cols_a is null or rows_b is null or cols_b is null then 'bad_label'
    when cols_a <> rows_b then 'shape_mismatch'
    when v is null then 'null_value'
    when i < 0 or j < 0 or i >= (case when side = 'A' then rows_a else rows_b end)
         or j >= (case when side = 'A' then cols_a else cols_b end) then 'out_of_bounds'
  end as reason
from (
  select entry_id, label, i, j, v,
         nullif(regexp_extract(label, '{_LABEL_RE}', 1), '') as side,
         try_cast(nullif(regexp_extract(label, '{_LABEL_RE}', 2), '') as bigint) as rows_a,
         try_cast(nullif(regexp_extract(label, '{_LABEL_RE}', 3), '') as bigint) as cols_a,
         try_cast(nullif(regexp_extract(label, '{_LABEL_RE}', 4), '') as bigint) as rows_b,
         try_cast(nullif(regexp_extract(label, '{_LABEL_RE}', 5), '') as bigint) as cols_b
  from matrix_entries))"""
DECODE_MATRIX_ENTRIES_SQL = f"""
select entry_id, side, rows_a, cols_a, rows_b, cols_b, i, j, v
from {CLASSIFIED_ENTRIES_SQL} where reason is null"""
MATRIX_ENTRY_REJECTS_SQL = f"select entry_id, reason from {CLASSIFIED_ENTRIES_SQL} where reason is not null"
_OPERANDS = f"""
valid as ({DECODE_MATRIX_ENTRIES_SQL}),
a as (select rows_a, cols_a, rows_b, cols_b, i, j, sum(v) as a from valid where side = 'A' group by all),
b as (select rows_a, cols_a, rows_b, cols_b, i as j, j as k, sum(v) as b from valid where side = 'B' group by all),
matched as (
  select rows_a, cols_a, rows_b, cols_b, i, k, sum(a * b) as value
  from a join b using (rows_a, cols_a, rows_b, cols_b, j) group by all),
touched as (
  select distinct rows_a, cols_a, rows_b, cols_b, i, k from (
    select rows_a, cols_a, rows_b, cols_b, i, unnest(generate_series(0, cols_b - 1)) as k
    from (select distinct rows_a, cols_a, rows_b, cols_b, i from valid where side = 'A')
    union all
    select rows_a, cols_a, rows_b, cols_b, unnest(generate_series(0, rows_a - 1)) as i, k
    from (select distinct rows_a, cols_a, rows_b, cols_b, j as k from valid where side = 'B')))"""
SPARSE_MATRIX_PRODUCT_SQL = f"""
with {_OPERANDS}
select 'AxB:' || rows_a || ',' || cols_b as label, rows_a, cols_a, rows_b, cols_b, i, k, value from matched"""
LABELLED_MATRIX_PRODUCT_SQL = f"""
with {_OPERANDS}
select 'AxB:' || rows_a || ',' || cols_b as label, rows_a, cols_a, rows_b, cols_b, i, k,
       coalesce(value, 0.0) as value
from touched left join matched using (rows_a, cols_a, rows_b, cols_b, i, k)"""
_FIRST_LOAD = """
  select * from valid
  qualify row_number() over (partition by side, rows_a, cols_a, rows_b, cols_b, i, j order by entry_id) = 1"""
_PRODUCT_OF_VALID = LABELLED_MATRIX_PRODUCT_SQL.split(f"valid as ({DECODE_MATRIX_ENTRIES_SQL}),")[1]
MATRIX_PRODUCT_UPDATE_SQL = f"""
with old as (with valid as (with valid as ({DECODE_MATRIX_ENTRIES_SQL}) {_FIRST_LOAD}), {_PRODUCT_OF_VALID}),
new as ({LABELLED_MATRIX_PRODUCT_SQL})
select label, rows_a, cols_a, rows_b, cols_b, i, k, old.value as old_value, new.value as new_value
from old join new using (label, rows_a, cols_a, rows_b, cols_b, i, k) where old.value <> new.value"""
MATRIX_PRODUCT_INVENTORY_SQL = f"""
with {_OPERANDS},
entries as (select rows_a, cols_a, rows_b, cols_b, count(*) filter (where side = 'A') as entries_a,
                   count(*) filter (where side = 'B') as entries_b from valid group by all),
t as (select rows_a, cols_a, rows_b, cols_b, count(*) as cells_touched from touched group by all),
m as (select rows_a, cols_a, rows_b, cols_b, count(*) as cells_matched from matched group by all)
select rows_a, cols_a, rows_b, cols_b, entries_a, entries_b,
       coalesce(cells_touched, 0) as cells_touched, coalesce(cells_matched, 0) as cells_matched
from entries left join t using (rows_a, cols_a, rows_b, cols_b) left join m using (rows_a, cols_a, rows_b, cols_b)"""
DENSE_TO_SPARSE_SQL = """
with first_rows as (
  select grid, i, vals from dense_rows qualify row_number() over (partition by grid, i order by row_id) = 1)
select grid, i, j, v from (
  select grid, i, unnest(generate_series(0, len(vals) - 1)) as j, unnest(vals) as v from first_rows)
where v is not null and v <> 0"""
GRID_GRAM_PRODUCT_SQL = f"""
with s as ({DENSE_TO_SPARSE_SQL})
select a.grid, a.i, b.i as k, sum(a.v * b.v) as value
from s a join s b on a.grid = b.grid and a.j = b.j group by a.grid, a.i, b.i"""
