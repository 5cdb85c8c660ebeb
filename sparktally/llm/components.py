"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.rows import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, both bigint); root is the smallest node.

    Alternates two rewritings of the links until they stop changing: every node first hands its
    larger neighbours to its smallest neighbour, then its smaller ones. Both keep the components
    and end with one star per component, after a number of rounds logarithmic in the size of the
    largest. Links never leave the cluster: each round is an aggregate and a join, so a node with
    very many links is split like any skewed join key, and its result is a written table.
    """
    edges = saved(_distinct(links.select("a", "b")), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _distinct(larger)
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(low, "a")
        edges = _distinct(
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                low.select("a", F.col("m").alias("b"))
            )
        )
        edges = saved(edges, "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, written from its larger node to its smaller one; loops are left out."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def join_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair ``a[i], b[i]``; ``label`` maps every member to its smallest one."""
    while a.size:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(up := label[label], label):
            label[:] = up
