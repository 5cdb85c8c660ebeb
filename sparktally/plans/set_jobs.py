"""Jobs over tagged collections: set differences and format checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparktally.operators import sets
from sparktally.operators.mapreduce import count_preserving_combiner, keep_if_only, map_reduce
from sparktally.storage import table_path

TAGGED_SETS_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.LongType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("elements", T.ArrayType(T.LongType(), True), True),
    ]
)


def read_tagged_sets(spark: SparkSession, base: str) -> DataFrame:
    """The tagged collection table in ``base``."""
    return spark.read.schema(TAGGED_SETS_SCHEMA).parquet(table_path(base, "tagged_sets"))


def set_difference(spark: SparkSession, base: str) -> DataFrame:
    """Distinct members of R-tagged collections found in no other collection."""
    return sets.set_difference(read_tagged_sets(spark, base))


def tagged_difference(spark: SparkSession, base: str) -> DataFrame:
    """Elements seen exactly once in the whole table, in an R-tagged collection."""
    return sets.tagged_difference(read_tagged_sets(spark, base))


def tagged_set_validation(spark: SparkSession, base: str) -> DataFrame:
    """Collections whose tag or elements break the R/S format, with the first issue."""
    return sets.tagged_set_issues(read_tagged_sets(spark, base))


def _emit_element_tag(tag, elements):
    if elements is None:
        return []
    return [(e, tag) for e in elements if e is not None]


def map_reduce_set_difference(spark: SparkSession, base: str, map_tasks: int | None = None,
                              reduce_tasks: int | None = None) -> DataFrame:
    """The tagged difference as a user map/combine/reduce job.

    The mapper emits ``(element, tag)``; the combiner keeps a lone value and
    turns two or more into two placeholders; the reducer keeps an element
    reached by exactly one value equal to ``R``.
    """
    tagged = read_tagged_sets(spark, base).select("tag", "elements")
    return map_reduce(
        tagged, _emit_element_tag, keep_if_only("R"), T.LongType(), T.StringType(),
        "element bigint", key="tag", value="elements", combiner=count_preserving_combiner,
        map_tasks=map_tasks, reduce_tasks=reduce_tasks,
    )


# DuckDB reference SQL over the raw tables (registered as views under their names).
_OCCURRENCES = """(select coalesce(tag = 'R', false) as is_r, unnest(elements) as element from tagged_sets)"""
SET_DIFFERENCE_SQL = f"""
select element from {_OCCURRENCES} where element is not null
group by element having bool_and(is_r)"""
TAGGED_DIFFERENCE_SQL = f"""
select element from {_OCCURRENCES} where element is not null
group by element having count(*) = 1 and bool_and(is_r)"""
TAGGED_SET_VALIDATION_SQL = """
select set_id, issue from (
  select set_id, case
    when tag is null or tag not in ('R', 'S') then 'bad_tag'
    when elements is null then 'null_elements'
    when list_contains(list_transform(elements, lambda x: x is null), true) then 'null_member'
    when len(list_distinct(elements)) < len(elements) then 'repeated_member'
  end as issue from tagged_sets)
where issue is not null"""
