"""User-defined map / combine / reduce jobs on Spark.

A job is a mapper turning each input record ``(k, v)`` into zero or more
``(key, value)`` pairs, an optional combiner that pre-merges values of a key
inside a map task, and a reducer that sees every value of a key and returns
one result or ``None`` (no row). Spark does the splitting, shuffling and
scheduling:

* map: ``mapInArrow`` over Arrow batches of the input; the combiner runs on
  each batch's output before anything is shuffled;
* shuffle: a hash exchange on the key (``reduce_tasks`` partitions when
  given), then a sort within each partition;
* reduce: ``mapInArrow`` walks the sorted partition and hands the reducer
  each key with an iterator over its values. The iterator streams across
  Arrow batches, so a key's values are never gathered into one list by the
  framework; a reducer that needs a list builds it itself.

Keys and values are declared with Spark SQL types. When map and reduce can
be written as Column expressions, prefer plain DataFrame operators: they
stay in the JVM.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows put into one Arrow batch; of a reducer's rows, the values of their lists count too.
ROWS_OUT = 10_000

Mapper = Callable[[Any, Any], Iterable[tuple[Any, Any]]]
Reducer = Callable[[Any, Iterator[Any]], Any]
Combiner = Callable[[Any, Iterator[Any]], Iterable[Any]]


def _pair_schema(key_type: T.DataType, value_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("key", key_type, True), T.StructField("value", value_type, True)])


def _plain(value: Any) -> Any:
    """Structs as tuples, so that composite keys can be hashed and compared."""
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return list(map(_plain, value)) if isinstance(value, list) else value


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Any, Any]]:
    """Pairs of the first two columns; nulls are None and integers stay exact."""
    for batch in batches:
        yield from zip(map(_plain, batch.column(0).to_pylist()), map(_plain, batch.column(1).to_pylist()))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _held_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """``rows`` in lists for one batch each, so that rows with long lists don't pile up in memory."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += 1 + sum(len(value) for value in row if isinstance(value, list | np.ndarray))
        if held >= ROWS_OUT:
            yield some
            some, held = [], 0
    if some:
        yield some


def flat_map(df: DataFrame, mapper: Mapper, key_type: T.DataType, value_type: T.DataType,
             key: str = "key", value: str = "value", combiner: Combiner | None = None) -> DataFrame:
    """Apply ``mapper`` to every ``(df[key], df[value])`` record: rows ``key``, ``value``.

    Nulls reach the mapper as ``None`` and structs as tuples. With a ``combiner``, each Arrow
    batch's output is grouped by key and the combiner's values replace the raw ones before they
    leave the task.
    """
    schema = _pair_schema(key_type, value_type)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mapped = (pair for k, v in _records([batch]) for pair in mapper(k, v))
            if combiner is not None:
                grouped: dict[Any, list[Any]] = {}
                for mk, mv in mapped:
                    grouped.setdefault(mk, []).append(mv)
                mapped = ((mk, cv) for mk, vs in grouped.items() for cv in combiner(mk, iter(vs)))
            while rows := list(itertools.islice(mapped, ROWS_OUT)):
                yield _batch(rows, arrow)

    return df.select(key, value).mapInArrow(run, schema)


def reduce_groups(pairs: DataFrame, reducer: Reducer, schema: T.StructType | str,
                  partitions: int | None = None, combiner: Combiner | None = None) -> DataFrame:
    """Call ``reducer(key, values)`` once per key of a ``key``, ``value`` table.

    A returned tuple (or scalar, for a one-column ``schema``) becomes a row;
    ``None`` gives no row. Keys are hash-partitioned (into ``partitions``
    when given) and sorted within each partition, and each key's values are
    streamed to the reducer across Arrow batches. A null key is a key like any
    other. A ``combiner`` first pre-merges each batch's values per key before the shuffle.
    """
    if combiner is not None:
        pairs = flat_map(pairs, lambda k, v: [(k, v)], pairs.schema["key"].dataType,
                         pairs.schema["value"].dataType, combiner=combiner)
    shuffled = pairs.repartition(partitions, "key") if partitions else pairs.repartition("key")
    ordered = shuffled.select("key", "value").sortWithinPartitions("key")
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(_records(batches), key=lambda kv: kv[0])
        results = (reducer(k, (v for _, v in group)) for k, group in groups)
        rows = (r if isinstance(r, tuple) else (r,) for r in results if r is not None)
        for some in _held_rows(rows):
            yield _batch(some, arrow)

    return ordered.mapInArrow(run, out_schema)


def map_reduce(df: DataFrame, mapper: Mapper, reducer: Reducer, key_type: T.DataType,
               value_type: T.DataType, schema: T.StructType | str, *, key: str = "key",
               value: str = "value", combiner: Combiner | None = None,
               map_tasks: int | None = None, reduce_tasks: int | None = None) -> DataFrame:
    """Run a map, optional combine, and reduce job over ``df``'s ``(key, value)`` records.

    ``map_tasks`` re-splits the input into that many map tasks (round robin);
    ``reduce_tasks`` sets the number of reduce partitions. Neither changes
    the result.
    """
    source = df.select(key, value)
    if map_tasks:
        source = source.repartition(map_tasks)
    pairs = flat_map(source, mapper, key_type, value_type, key, value, combiner)
    return reduce_groups(pairs, reducer, schema, reduce_tasks)


def sum_reducer(key: Any, values: Iterator[Any]) -> tuple[Any, int]:
    """Reducer adding up a key's values (word counts, combiners)."""
    return key, sum(values)


def sum_combiner(key: Any, values: Iterator[Any]) -> list[int]:
    """Combiner replacing a key's values by their sum."""
    return [sum(values)]


def keep_if_only(tag: str) -> Reducer:
    """Reducer keeping a key when exactly one value reached it and it equals ``tag``.

    Values are streamed; at most two are looked at.
    """

    def reduce(key: Any, values: Iterator[Any]) -> Any:
        first = list(itertools.islice(values, 2))
        for _ in values:
            pass
        return key if len(first) == 1 and first[0] == tag else None

    return reduce


def count_preserving_combiner(key: Any, values: Iterator[Any]) -> list[Any]:
    """Combiner for ``keep_if_only``: one value passes through; two or more become two
    copies of an empty value, keeping the fact that the key was seen more than once."""
    first = list(itertools.islice(values, 2))
    return first if len(first) == 1 else ["", ""]


def grouped_aggregate(df: DataFrame, key: str, aggregates: list, having=None) -> DataFrame:
    """A reduce written with built-in aggregates: one row per key, optionally filtered."""
    out = df.groupBy(key).agg(*aggregates)
    return out.where(having) if having is not None else out


class MapReduceJob:
    """Base class for a map / combine / reduce job: override :meth:`map` and
    :meth:`reduce` (and :meth:`combine` to pre-merge values inside map tasks).

    Subclasses declare the pair types and the output schema as class
    attributes; :meth:`run` executes the job on a DataFrame's key and value
    columns with the chosen task counts.
    """

    key_type: T.DataType = T.StringType()
    value_type: T.DataType = T.LongType()
    schema: T.StructType | str = "key string, value bigint"

    def __init__(self, num_map_tasks: int | None = None, num_reduce_tasks: int | None = None,
                 use_combiner: bool = False):
        self.num_map_tasks = num_map_tasks
        self.num_reduce_tasks = num_reduce_tasks
        self.use_combiner = use_combiner

    def map(self, key: Any, value: Any) -> Iterable[tuple[Any, Any]]:
        raise NotImplementedError("override map(key, value)")

    def reduce(self, key: Any, values: Iterator[Any]) -> Any:
        raise NotImplementedError("override reduce(key, values)")

    def combine(self, key: Any, values: Iterator[Any]) -> Iterable[Any]:
        """Values that replace a key's mapped values inside a map task (default: unchanged)."""
        return list(values)

    def run(self, df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
        return map_reduce(
            df, self.map, self.reduce, self.key_type, self.value_type, self.schema, key=key, value=value,
            combiner=self.combine if self.use_combiner else None,
            map_tasks=self.num_map_tasks, reduce_tasks=self.num_reduce_tasks,
        )


__all__ = [
    "MapReduceJob",
    "flat_map", "reduce_groups", "map_reduce", "grouped_aggregate",
    "sum_reducer", "sum_combiner", "keep_if_only", "count_preserving_combiner",
]


def register_mapper(spark: SparkSession, name: str, mapper: Callable[[], Callable[[Row], Iterable[tuple] | None]],
                    schema: str) -> None:
    """Make a user's mapper callable from SQL as the table function ``name``.

    A statement hands it a table, grouped and ordered as it likes::

        select * from name(table(select ...) partition by (...) order by (...))

    ``mapper()`` is called once per group and returns a function that gets the group's rows one by one, in order, and
    gives zero or more tuples of ``schema`` for each. What it must remember between rows it keeps in its own
    variables, so a group of any size streams through.
    """
    class Mapper:
        def __init__(self) -> None:
            self.each = mapper()

        def eval(self, row: Row):
            yield from self.each(row) or ()

    spark.udtf.register(name, udtf(Mapper, returnType=schema))
