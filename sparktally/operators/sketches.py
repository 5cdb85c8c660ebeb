"""Membership and distinct-count sketches: a Bloom filter and Flajolet-Martin.

Both are defined on seeded MurmurHash3 x86 32-bit hashes of UTF-8 text.
Hashing runs in ``mapInPandas`` over Arrow batches (NumPy, all seeds at
once); everything else (set bits, register maxima, means and medians) is
built-in Spark aggregation, combined map-side before each shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.functions.murmur import floor_mod, murmur3_32, trailing_zeros

BLOOM_BITS = 500_000
BLOOM_HASHES = 12
FM_GROUPS = 9
FM_GROUP_SIZE = 25


def _positions_fn(column: str, num_bits: int, num_hashes: int, keep_key: bool):
    seeds = np.arange(num_hashes, dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch[column].dropna().drop_duplicates()
            if keys.empty:
                continue
            pos = floor_mod(murmur3_32(keys.tolist(), seeds), num_bits)
            if keep_key:
                out = pd.DataFrame(
                    {column: np.repeat(keys.to_numpy(), num_hashes), "position": pos.ravel()}
                ).drop_duplicates()
            else:
                out = pd.DataFrame({"position": np.unique(pos)})
            yield out

    return run


def bloom_positions(df: DataFrame, key: str, num_bits: int = BLOOM_BITS, num_hashes: int = BLOOM_HASHES) -> DataFrame:
    """Each distinct non-null ``key`` with its distinct filter positions (``key``, ``position``)."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    schema = T.StructType([df.schema[key], T.StructField("position", T.LongType(), False)])
    return keys.mapInPandas(_positions_fn(key, num_bits, num_hashes, keep_key=True), schema)


def bloom_build(keys: DataFrame, key: str, num_bits: int = BLOOM_BITS, num_hashes: int = BLOOM_HASHES) -> DataFrame:
    """The set bit positions of a Bloom filter over ``key``: one row per ``position``.

    Position ``t`` of a key is its MurmurHash3 with seed ``t``, floor-modulo
    ``num_bits``. Each batch emits only its distinct positions, and the final
    distinct is bounded by ``num_bits`` rows.
    """
    schema = T.StructType([T.StructField("position", T.LongType(), False)])
    fn = _positions_fn(key, num_bits, num_hashes, keep_key=False)
    return keys.select(key).mapInPandas(fn, schema).distinct()


def bloom_passing_keys(df: DataFrame, key: str, bloom: DataFrame,
                       num_bits: int = BLOOM_BITS, num_hashes: int = BLOOM_HASHES) -> DataFrame:
    """Distinct values of ``key`` in ``df`` whose positions are all set in ``bloom``.

    Only distinct keys are hashed. The filter holds at most ``num_bits`` rows
    by construction, so broadcasting it is safe at any data size.
    """
    probes = bloom_positions(df, key, num_bits, num_hashes)
    bits = F.broadcast(bloom.select("position").withColumn("_set", F.lit(True)))
    return (
        probes.join(bits, "position", "left")
        .groupBy(key)
        .agg(F.bool_and(F.col("_set").isNotNull()).alias("_pass"))
        .where("_pass")
        .select(key)
    )


def bloom_semi_join(df: DataFrame, key: str, bloom: DataFrame,
                    num_bits: int = BLOOM_BITS, num_hashes: int = BLOOM_HASHES) -> DataFrame:
    """Rows of ``df`` whose ``key`` passes the filter (false positives included).

    The passing keys are at most the distinct keys of ``df``; adaptive
    execution broadcasts them when their measured size is small and
    otherwise plans a shuffle join, with skewed partitions split.
    """
    passing = bloom_passing_keys(df, key, bloom, num_bits, num_hashes)
    return df.join(passing, key, "left_semi")


def _fm_registers_fn(keys: list[str], value: str, seeds: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.dropna(subset=[value]).drop_duplicates()
            if batch.empty:
                continue
            codes = batch.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            z = trailing_zeros(murmur3_32(batch[value].tolist(), seeds))
            order = np.argsort(codes, kind="stable")
            codes_sorted = codes[order]
            starts = np.flatnonzero(np.r_[True, codes_sorted[1:] != codes_sorted[:-1]])
            out = batch.iloc[order[starts]][keys].reset_index(drop=True)
            out["registers"] = list(np.maximum.reduceat(z[order], starts, axis=0).astype(np.int8))
            yield out

    return run


def fm_registers(df: DataFrame, by: list[str], value: str,
                 groups: int = FM_GROUPS, group_size: int = FM_GROUP_SIZE) -> DataFrame:
    """Flajolet-Martin registers: per group of ``by``, an array with the maximum trailing
    zeros for every seed.

    Each Arrow batch drops repeated (group, value) pairs, hashes the rest once
    for all seeds and gives one row per group. Spark merges those rows with
    built-in maxima before and after the shuffle, so at most one row per
    group and task is shuffled, and a streaming job keeps one row per group in state.
    """
    schema = T.StructType([df.schema[c] for c in by] + [T.StructField("registers", T.ArrayType(T.ByteType()), False)])
    fn = _fm_registers_fn(list(by), value, np.arange(groups * group_size, dtype=np.int64))
    return merge_registers(df.select(*by, value).mapInPandas(fn, schema), by, groups, group_size)


def merge_registers(registers: DataFrame, by: list[str], groups: int = FM_GROUPS,
                    group_size: int = FM_GROUP_SIZE) -> DataFrame:
    """Registers of the union of all values whose registers share a group of ``by``."""
    maxima = ", ".join(f"max(registers[{seed}])" for seed in range(groups * group_size))
    return registers.groupBy(*by).agg(F.expr(f"array({maxima})").alias("registers"))


def fm_estimate(registers: DataFrame, by: list[str], out: str = "distinct_phrases",
                groups: int = FM_GROUPS, group_size: int = FM_GROUP_SIZE) -> DataFrame:
    """Combine registers: mean of each block of ``group_size`` seeds, median of the
    ``groups`` means, and ``floor(2 ** median)``.
    """
    def block_mean(start):
        block = F.slice("registers", start, group_size)
        return F.aggregate(block, F.lit(0), lambda total, z: total + z) / F.lit(float(group_size))

    means = registers.select(*by, F.array_sort(F.transform(
        F.sequence(F.lit(1), F.lit(groups * group_size), F.lit(group_size)), block_mean)).alias("_means"))
    # For an even number of means, the two in the middle are averaged.
    median = (F.element_at("_means", (groups + 1) // 2) + F.element_at("_means", groups // 2 + 1)) / 2
    return means.select(*by, F.floor(F.pow(F.lit(2.0), median)).cast("bigint").alias(out))


def fm_distinct(df: DataFrame, by: list[str], value: str, out: str = "distinct_phrases",
                groups: int = FM_GROUPS, group_size: int = FM_GROUP_SIZE,
                distinct_first: bool = False) -> DataFrame:
    """Flajolet-Martin distinct-count estimate of ``value`` per group of ``by``.

    With ``distinct_first``, repeated (group, value) pairs are removed by a
    hash aggregate before hashing: worth its shuffle when values repeat a lot
    (words), since only distinct values then reach Python; mostly-unique
    values (phrases) skip it.
    """
    if distinct_first:
        df = df.select(*by, value).distinct()
    regs = fm_registers(df, by, value, groups, group_size)
    return fm_estimate(regs, by, out, groups, group_size)
