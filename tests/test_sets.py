"""Set operators on hand-made collections, odd cases included."""

from __future__ import annotations

from sparktally.operators import sets

ROWS = [(1, "R", [1, 3, 5, 7, 7, 0]), (2, "S", [2, 3]), (3, "r", [5]), (4, None, [9]), (5, "R", None),
        (6, "R ", [11]), (7, "R", [None, 8]), (8, "S", [8, 8])]
SCHEMA = "set_id bigint, tag string, elements array<bigint>"


def test_difference_rules(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(r.element for r in sets.set_difference(df).collect()) == [0, 1, 7]
    assert sorted(r.element for r in sets.tagged_difference(df).collect()) == [0, 1]


def test_issues_in_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.set_id: r.issue for r in sets.tagged_set_issues(df).collect()}
    assert got == {1: "repeated_member", 3: "bad_tag", 4: "bad_tag", 5: "null_elements", 6: "bad_tag",
                   7: "null_member", 8: "repeated_member"}


def test_subtract_two_tables(spark):
    r = spark.createDataFrame([(1,), (1,), (2,), (None,), (0,)], "element bigint")
    s = spark.createDataFrame([(2,), (3,), (None,)], "element bigint")
    assert sorted(x.element for x in sets.subtract(r, s).collect()) == [0, 1]
