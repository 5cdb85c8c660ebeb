"""Set operators over tagged collections (rows of ``tag``, ``elements`` arrays).

Both differences are one aggregation keyed by element: every occurrence is
exploded with its row's tag, and a single grouped pass decides membership.
Partial aggregation collapses hot elements inside each task before the
shuffle, and there is no join to skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def element_occurrences(tagged: DataFrame, tag: str = "tag", items: str = "elements", keep: str = "R") -> DataFrame:
    """One row per non-null element occurrence with ``is_kept``: whether its row's tag is exactly ``keep``."""
    return tagged.select(
        F.coalesce(F.col(tag) == F.lit(keep), F.lit(False)).alias("is_kept"),
        F.explode(F.col(items)).alias("element"),
    ).where(F.col("element").isNotNull())


def set_difference(tagged: DataFrame, tag: str = "tag", items: str = "elements", keep: str = "R") -> DataFrame:
    """Distinct elements of ``keep``-tagged rows that occur in no row with another (or null) tag."""
    return (
        element_occurrences(tagged, tag, items, keep)
        .groupBy("element")
        .agg(F.bool_and("is_kept").alias("_only_kept"))
        .where("_only_kept")
        .select("element")
    )


def tagged_difference(tagged: DataFrame, tag: str = "tag", items: str = "elements", keep: str = "R") -> DataFrame:
    """Elements that occur exactly once in the whole table, in a ``keep``-tagged row."""
    return (
        element_occurrences(tagged, tag, items, keep)
        .groupBy("element")
        .agg(F.count(F.lit(1)).alias("_n"), F.bool_and("is_kept").alias("_kept"))
        .where((F.col("_n") == 1) & F.col("_kept"))
        .select("element")
    )


def tagged_set_issues(tagged: DataFrame, key: str = "set_id", tag: str = "tag", items: str = "elements",
                      tags: tuple[str, ...] = ("R", "S")) -> DataFrame:
    """Per collection breaking the format, its first issue: ``bad_tag``, ``null_elements``,
    ``null_member`` or ``repeated_member``. Row-wise; no shuffle."""
    arr = F.col(items)
    issue = (
        F.when(F.col(tag).isNull() | ~F.col(tag).isin(*tags), F.lit("bad_tag"))
        .when(arr.isNull(), F.lit("null_elements"))
        .when(F.exists(arr, lambda x: x.isNull()), F.lit("null_member"))
        .when(F.size(F.array_distinct(arr)) < F.size(arr), F.lit("repeated_member"))
    )
    return tagged.select(key, issue.alias("issue")).where(F.col("issue").isNotNull())


def subtract(r: DataFrame, s: DataFrame, column: str = "element") -> DataFrame:
    """Distinct non-null values of ``r[column]`` that do not occur in ``s[column]``.

    Both sides are unioned with a flag and grouped once by value (a hot value
    is combined map-side), instead of an anti-join whose hot keys would skew.
    """
    flagged = r.select(F.col(column).alias("element"), F.lit(True).alias("is_kept")).unionByName(
        s.select(F.col(column).alias("element"), F.lit(False).alias("is_kept"))
    )
    return (
        flagged.where(F.col("element").isNotNull())
        .groupBy("element")
        .agg(F.bool_and("is_kept").alias("_only_kept"))
        .where("_only_kept")
        .select(F.col("element").alias(column))
    )


def tag_summaries(tagged: DataFrame, tag: str = "tag", items: str = "elements", lg_entries: int = 14) -> DataFrame:
    """One theta sketch per tag (null is a tag) over its distinct non-null elements: ``tag``, ``summary``.

    A sketch holds up to ``2 ** lg_entries`` hashes, whatever the number of elements.
    """
    elements = tagged.select(F.col(tag).alias("tag"), F.explode_outer(items).alias("element"))
    return elements.groupBy("tag").agg(F.theta_sketch_agg("element", lg_entries).alias("summary"))


def merge_tag_summaries(summaries: DataFrame, lg_entries: int = 14) -> DataFrame:
    """One sketch per tag over the elements of all its ``summaries``."""
    return summaries.groupBy("tag").agg(F.theta_union_agg("summary", lg_entries).alias("summary"))


def tag_overlaps(summaries: DataFrame) -> DataFrame:
    """For every ordered pair of different tags, estimates of the elements in both and in the first only.

    All pairs are the result itself; each side is one small row per tag.
    """
    a = summaries.select(F.col("tag").alias("tag_a"), F.col("summary").alias("_a"))
    b = summaries.select(F.col("tag").alias("tag_b"), F.col("summary").alias("_b"))
    return a.join(b, ~F.col("tag_a").eqNullSafe(F.col("tag_b"))).select(
        "tag_a", "tag_b",
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double").alias("in_both"),
        F.theta_sketch_estimate(F.theta_difference("_a", "_b")).cast("double").alias("only_a"),
    )
