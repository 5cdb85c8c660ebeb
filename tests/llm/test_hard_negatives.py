"""Hard negatives against plain sorting, and Strassen's products against the direct ones."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktally.llm.hard_negatives import hard_negatives, product


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 5, 7), (17, 64, 33), (40, 1, 40), (0, 4, 9), (50, 30, 0)])
def test_products_are_exact(shape):
    draw = np.random.default_rng(7)
    for most in (300, 1 << 29):
        a, b = draw.integers(-most, most, shape[:2]), draw.integers(-most, most, shape[1:])
        assert (product(a, b, small=2) == (a.astype(object) @ b.astype(object) if a.size and b.size else a @ b)).all()


def plainly(rows, is_anchor):
    """The same rows by scoring and sorting everything."""
    rows = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows}
    found = []
    for anchor in filter(is_anchor, rows):
        label, vector = rows[anchor]
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, own == label) for i, (own, v) in rows.items() if i != anchor]
        scored = sorted((score, i, same) for score, i, same in scored)
        for score, positive, _ in [row for row in scored if row[2]][:5]:
            fits = [(-s, i) for s, i, same in scored if not same and 30 * -score <= 100 * -s <= 90 * -score][:10]
            found += [(anchor, positive, rank, i, -score, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("tile_rows", [10_000, 30])
def test_equals_plain_sorting(spark, tile_rows):
    draw = random.Random(4)
    rows = [(i, [round(draw.gauss(0.1, 0.3), 1) for _ in range(6)], draw.choice([0, 0, 1, 2])) for i in range(200)]
    rows += [(i, [0.5] * 6, i % 3) for i in range(200, 230)] + [(230, [0.0] * 6, 9)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, tile_rows=tile_rows)
    assert sorted(map(tuple, got.collect())) == plainly(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    sound = [(0, [1.0, 1.0], "a"), (1, [1.0, 0.9], "a"), (2, [0.5, 0.5], "b"), (3, [1.0], "b")]
    odd = [
        (4, None, "b"), (5, [1.0, None], "b"), (6, [float("nan"), 0.0], "b"), (7, [float("inf"), 0.0], "b"), (8, [0.5, 0.5], None),
        (None, [0.5, 0.5], "b"), (2, [0.5, 0.5], "b"), (9, [1e30, 0.0], "b"), (10, [], "c"),
    ]
    table = spark.createDataFrame([(*row, 1) for row in sound + odd], "vec_id bigint, embedding array<float>, label string, slot int")
    got = hard_negatives(table, F.col("vec_id") == 0)
    assert sorted(got.select("positive_id", "rank", "negative_id").collect()) == [(1, 1, 2), (1, 2, 3)]
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
