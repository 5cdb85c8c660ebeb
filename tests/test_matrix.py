"""Matrix operators on hand-made labelled entries and against NumPy products."""

from __future__ import annotations

import collections

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparktally.operators import matrix as mx
from sparktally.plans import matrix_jobs
from sparktally.plans.matrix_jobs import MatrixProductJob

SCHEMA = "entry_id bigint, label string, i bigint, j bigint, v double"


def _entries(spark, rows):
    return spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], SCHEMA)


def _cells(df):
    return {(r.i, r.k): r.value for r in df.collect()}


def test_rejects_in_order(spark):
    rows = [
        ("C:1,1:1,1", 0, 0, 1.0), ("a:1,1:1,1", 0, 0, 1.0), (" A:1,1:1,1", 0, 0, 1.0),
        ("A;1,1:1,1", 0, 0, 1.0), ("A:1,1:1,1,", 0, 0, 1.0), ("A:-1,1:1,1", 0, 0, 1.0),
        ("A:1,1:1,1:x", 0, 0, 1.0), ("A:99999999999999999999,1:1,1", 0, 0, 1.0),
        ("A:1,2:3,1", 0, 0, 1.0), ("A:1,1:1,1", 0, 0, None), ("B:1,1:1,1", 0, 1, 2.0),
        ("A:1,1:1,1", -1, 0, 2.0), ("A:1,1:1,1", 0, 0, 2.0),
    ]
    got = {r.entry_id: r.reason for r in mx.entry_rejects(_entries(spark, rows)).collect()}
    assert got == {0: "bad_label", 1: "bad_label", 2: "bad_label", 3: "bad_label", 4: "bad_label",
                   5: "bad_label", 6: "bad_label", 7: "bad_label", 8: "shape_mismatch",
                   9: "null_value", 10: "out_of_bounds", 11: "out_of_bounds"}


def test_touched_cells_duplicates_and_cancellation(spark):
    label = "{}:2,2:2,2"
    rows = [(label.format("A"), 0, 0, 2.0), (label.format("B"), 0, 0, 3.0)]
    valid = mx.decode_entries(_entries(spark, rows))
    assert _cells(mx.labelled_product(valid)) == {(0, 0): 6.0, (0, 1): 0.0, (1, 0): 0.0}
    assert _cells(mx.sparse_product(valid)) == {(0, 0): 6.0}
    rows = [("A:1,2:2,1", 0, 0, 1.0), ("A:1,2:2,1", 0, 1, -1.0), ("B:1,2:2,1", 0, 0, 1.0),
            ("B:1,2:2,1", 1, 0, 1.0), ("A:1,2:2,1", 0, 0, 0.0)]
    assert _cells(mx.sparse_product(mx.decode_entries(_entries(spark, rows)))) == {(0, 0): 0.0}
    rows = [("A:1,1:1,1", 0, 0, 2.0), ("A:1,1:1,1", 0, 0, 3.0), ("B:1,1:1,1", 0, 0, 5.0)]
    assert _cells(mx.sparse_product(mx.decode_entries(_entries(spark, rows)))) == {(0, 0): 25.0}


def test_products_with_equal_output_shape_stay_apart(spark):
    rows = [("A:1,1:1,1", 0, 0, 2.0), ("B:1,1:1,1", 0, 0, 3.0),
            ("A:1,2:2,1", 0, 1, 5.0), ("B:1,2:2,1", 1, 0, 7.0)]
    out = mx.sparse_product(mx.decode_entries(_entries(spark, rows))).collect()
    assert sorted((r.cols_a, r.value) for r in out) == [(1, 6.0), (2, 35.0)]


@settings(max_examples=5, deadline=None)
@given(st.integers(1, 6), st.integers(1, 6), st.integers(1, 6), st.integers(0, 10_000))
def test_sparse_product_equals_numpy(spark, n, m, p, seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(-3, 3, size=(n, m)) * (rng.random((n, m)) < 0.6)
    b = rng.integers(-3, 3, size=(m, p)) * (rng.random((m, p)) < 0.6)
    label = f"{{}}:{n},{m}:{m},{p}"
    rows = [(label.format("A"), i, j, float(a[i, j])) for i in range(n) for j in range(m) if a[i, j]]
    rows += [(label.format("B"), j, k, float(b[j, k])) for j in range(m) for k in range(p) if b[j, k]]
    if not rows:
        return
    product = _cells(mx.labelled_product(mx.decode_entries(_entries(spark, rows))))
    dense = a @ b
    for (i, k), value in product.items():
        assert value == dense[i, k]
    touched = {(i, k) for i in range(n) for k in range(p) if a[i].any() or b[:, k].any()}
    assert set(product) == touched


def test_dense_to_sparse_first_copy_and_gram(spark):
    rows = [(1, "g", 0, [1.0, 0.0, -0.0, None, 2.0]), (2, "g", 0, [9.0]), (3, "g", 1, [0.0, 3.0]),
            (4, "h", 0, None)]
    dense = spark.createDataFrame(rows, "row_id bigint, grid string, i bigint, vals array<double>")
    sparse = mx.dense_to_sparse(dense)
    assert sorted(tuple(r) for r in sparse.collect()) == [("g", 0, 0, 1.0), ("g", 0, 4, 2.0), ("g", 1, 1, 3.0)]
    gram = {(r.i, r.k): r.value for r in mx.gram_product(sparse).collect()}
    assert gram == {(0, 0): 5.0, (1, 1): 9.0}


def test_sizes_of_zero_touch_no_cells(spark):
    rows = [(1, "A:2,3:3,0", 0, 0, 1.0), (2, "B:0,3:3,2", 0, 0, 1.0)]
    valid = mx.decode_entries(spark.createDataFrame(rows, SCHEMA))
    assert valid.count() == 2
    assert mx.labelled_product(valid).count() == 0
    assert [r.cells_touched for r in mx.product_inventory(valid).collect()] == [0, 0]


def test_wide_lines_are_listed_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(mx, "INDEX_BLOCK", 4)
    lines = spark.createDataFrame([("a", 0), ("b", 1), ("c", 4), ("d", 9)], "name string, size bigint")
    got = sorted((r.name, r.k) for r in mx.along(lines, "size", "k").collect())
    assert got == [("b", 0)] + [("c", k) for k in range(4)] + [("d", k) for k in range(9)]


def test_updated_products_equal_full_ones(spark, tmp_path):
    draw = np.random.default_rng(5)
    shapes = [(6, 4, 5), (3, 4, 2)]
    rows = []
    for r, inner, c in shapes:
        for side, height, width in (("A", r, inner), ("B", inner, c)):
            cells = zip(draw.integers(height, size=12), draw.integers(width, size=12), draw.integers(-4, 5, 12))
            rows += [(f"{side}:{r},{inner}:{inner},{c}", int(i), int(j), float(v)) for i, j, v in cells]
    draw.shuffle(order := np.arange(len(rows)))
    batches = [mx.decode_entries(_entries(spark, [rows[k] for k in order[part::3]])) for part in range(3)]
    table = str(tmp_path / "product")
    matrix_jobs.save_product(batches[0], table)
    known = batches[0]
    for version, batch in enumerate(batches[1:], 1):
        before = {tuple(row)[:-1]: row.value for row in matrix_jobs.current_product(spark, table).collect()}
        changed = matrix_jobs.update_product(known, batch, table, version).collect()
        known = known.unionByName(batch)
        full = {tuple(row)[:-1]: row.value for row in mx.labelled_product(known).collect()}
        assert {tuple(row)[:-1]: row.value for row in matrix_jobs.current_product(spark, table).collect()} == full
        assert {tuple(row)[:-2]: (row.old_value, row.new_value) for row in changed} == {
            cell: (before.get(cell), value) for cell, value in full.items() if before.get(cell) != value
        }


def test_product_job_sends_entries_to_blocks_of_cells(spark):
    class SmallBlocks(MatrixProductJob):
        SIDE, INNER = 2, 3

    assert len(list(MatrixProductJob().map(("A", 300, 9, 9, 1000, 0, 0), 1.0))) == 4
    places = [("A", 5, 7, 7, 3, i, j) for i, j in ((0, 0), (0, 6), (3, 2), (3, 2), (4, 5))]
    places += [("B", 5, 7, 7, 3, i, j) for i, j in ((0, 0), (2, 0), (6, 0), (5, 2))]
    entries = [(n, *place, n + 0.25) for n, place in enumerate(places)]
    names = "rows_a bigint, cols_a bigint, rows_b bigint, cols_b bigint, i bigint, j bigint"
    valid = spark.createDataFrame(entries, f"entry_id bigint, side string, {names}, v double")
    blocks = SmallBlocks().run(valid.select(F.struct("side", *mx.PRODUCT_KEY, "i", "j").alias("key"), "v"), "key", "v")
    got = collections.Counter()
    for row in blocks.collect():
        for i, k, value in zip(row.i, row.k, row.value, strict=True):
            got[i, k] += value
    assert dict(got) == {(row.i, row.k): row.value for row in mx.labelled_product(valid).collect()}


def test_blocks_of_cells_are_added_up_where_they_are_multiplied(spark, monkeypatch):
    monkeypatch.setattr(mx, "SIDE", 2)
    monkeypatch.setattr(mx, "TASK_CELLS", 8)
    draw = np.random.default_rng(3)
    a, b = draw.integers(-2, 3, (5, 4)), draw.integers(-2, 3, (4, 7))
    a[2], b[:, 3] = 0, 0
    rows = [(f"{side}:5,4:4,7", i, j, float(m[i, j])) for side, m in (("A", a), ("B", b)) for i, j in zip(*map(list, np.nonzero(m)))]
    rows = [(label, int(i), int(j), v) for label, i, j, v in rows]
    product = mx.labelled_product(mx.decode_entries(_entries(spark, rows)))
    plan = product._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Generate")[0]
    assert _cells(product) == {(i, k): (a @ b)[i, k] for i in range(5) for k in range(7) if a[i].any() or b[:, k].any()}


def test_larger_products_are_compared_in_more_tasks(spark, monkeypatch):
    rows = [(f"{side}:4,4:4,4", k, k, 1.0) for side in "AB" for k in range(4)]
    valid = mx.decode_entries(_entries(spark, rows))
    product = mx.labelled_product(valid)
    changes = mx.product_changes(valid, mx.decode_entries(_entries(spark, rows[:1])))
    monkeypatch.setattr(mx, "TASK_CELLS", 1)
    changed = mx.updated_cells(product, changes)
    assert ", 16), REPARTITION_BY_NUM" in changed._jdf.queryExecution().executedPlan().toString()
    assert [(r.i, r.k, r.old_value, r.new_value) for r in changed.collect()] == [(0, 0, 1.0, 2.0)]
