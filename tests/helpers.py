"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime
import os
import uuid

from pyspark.sql import functions as F


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> collections.Counter:
    """Rows as a multiset of tuples, floats rounded and timestamps made naive."""
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, con, sql: str, scratch: str) -> None:
    """The DataFrame and the DuckDB query return the same columns and the same multiset of rows.

    DuckDB's result is written to parquet and compared inside Spark with
    ``exceptAll`` both ways, so large results never pass through Python.
    """
    names = [d[0] for d in con.execute(f"select * from ({sql}) limit 0").description]
    assert df.columns == names
    path = os.path.join(scratch, f"expected-{uuid.uuid4().hex}.parquet")
    con.execute(f"copy ({sql}) to '{path}' (format parquet)")
    spark = df.sparkSession
    expected = spark.read.parquet(path)
    expected = expected.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    got = df
    for field in df.schema.fields:
        if field.dataType.typeName() == "double":
            got = got.withColumn(field.name, F.round(field.name, 6))
            expected = expected.withColumn(field.name, F.round(field.name, 6))
    got = got.cache()
    missing = expected.exceptAll(got).limit(3).collect()
    extra = got.exceptAll(expected).limit(3).collect()
    got.unpersist()
    assert not missing and not extra, (missing, extra)
