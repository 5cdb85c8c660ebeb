"""Frequent items per group from small summaries that can be merged (Misra and Gries).

A summary keeps at most ``counters`` items of a group. Where there are more, the count of the first one
left out is taken off all of them, which loses at most ``total / (counters + 1)`` of any count, however the
rows were split and merged. Groups may be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summarize(rows: DataFrame, group: str, item: str, counters: int) -> DataFrame:
    """One row per value of ``group``: ``total`` rows, the ``error`` of the counts, and the ``counters`` (item, count)."""
    counts = rows.groupBy(group, item).agg(F.count(F.lit(1)).alias("count"))
    sums = counts.groupBy(group).agg(F.sum("count").alias("total"), F.lit(0).cast("bigint").alias("error"))
    return _shortened(counts, sums, group, item, counters)


def merge_summaries(summaries: DataFrame, group: str, item: str, counters: int) -> DataFrame:
    """The summary of all rows behind ``summaries``, which were made with the same number of ``counters``."""
    counts = summaries.select(group, F.inline("counters")).groupBy(group, item).agg(F.sum("count").alias("count"))
    sums = summaries.groupBy(group).agg(F.sum("total").alias("total"), F.sum("error").alias("error"))
    return _shortened(counts, sums, group, item, counters)


def _shortened(counts: DataFrame, sums: DataFrame, group: str, item: str, counters: int) -> DataFrame:
    # How many items share each count is a short list even for a group that holds most rows.
    by_count = Window.partitionBy(group).orderBy(F.desc("count"))
    levels = counts.groupBy(group, "count").agg(F.count(F.lit(1)).alias("items"))
    first_out = levels.withColumn("upto", F.sum("items").over(by_count)).where(F.col("upto") > counters)
    cuts = first_out.groupBy(F.col(group).alias("_group")).agg(F.max("count").alias("cut"))
    cut = F.coalesce("cut", F.lit(0))
    kept = counts.join(cuts, F.col(group).eqNullSafe(F.col("_group")), "left").where(F.col("count") > cut)
    listed = kept.groupBy(F.col(group).alias("_listed")).agg(
        F.collect_list(F.struct(item, (F.col("count") - cut).alias("count"))).alias("counters")
    )
    whole = sums.join(cuts, F.col(group).eqNullSafe(F.col("_group")), "left")
    none = F.array().cast(listed.schema["counters"].dataType)
    return whole.join(listed, F.col(group).eqNullSafe(F.col("_listed")), "left").select(
        group, "total", (F.col("error") + cut).alias("error"), F.coalesce("counters", none).alias("counters")
    )


def frequent_items(summaries: DataFrame, group: str, item: str, share: float) -> DataFrame:
    """``group, item, at_least, at_most`` of every item that may make up more than ``share`` of its group.

    The true count lies between the two bounds. An item seen once is never reported.
    """
    bounds = summaries.select(group, "total", "error", F.inline("counters")).select(
        group, item, F.col("count").alias("at_least"), (F.col("count") + F.col("error")).alias("at_most"), "total"
    )
    return bounds.where((F.col("at_most") > F.col("total") * share) & (F.col("at_least") > 1)).drop("total")
