"""A Bloom filter whose keys can be removed again.

The filter is kept as a log of changes: each key that was added or removed, with its filter positions. A
position is in use while more additions than removals fall on it, so taking out one key never
shuts out another that shares a position. Updates hash the changed keys only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.murmur import floor_mod, murmur3_32
from sparktally.operators.sketches import BLOOM_BITS, BLOOM_HASHES
from sparktally.storage import append_batch

LOG_SCHEMA = "key string, change int, positions array<bigint>, batch string"


def _with_positions(keys: DataFrame, change: int, num_bits: int, num_hashes: int) -> DataFrame:
    seeds = np.arange(num_hashes, dtype=np.int64)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            positions = floor_mod(murmur3_32(batch["key"].tolist(), seeds), num_bits)
            yield pd.DataFrame({"key": batch["key"], "change": change, "positions": list(positions)})

    return keys.mapInPandas(hashed, "key string, change int, positions array<bigint>")


def start_filter(keys: DataFrame, table: str, num_bits: int = BLOOM_BITS, num_hashes: int = BLOOM_HASHES) -> None:
    """Save a filter over the distinct, non-null values of the first column of ``keys``."""
    append_batch(_with_positions(_keys(keys), 1, num_bits, num_hashes), table, "start")


def change_filter(keys: DataFrame, table: str, batch: str, remove: bool = False, num_bits: int = BLOOM_BITS,
                  num_hashes: int = BLOOM_HASHES) -> None:
    """Add the values of the first column of ``keys`` to the saved filter, or remove them.

    Adding a key that is present, or removing one that is not, changes nothing. ``batch`` names the change; the
    same change made again has no effect. ``num_bits`` and ``num_hashes`` are those the filter was started with.
    """
    log = keys.sparkSession.read.schema(LOG_SCHEMA).parquet(table).where(F.col("batch") != batch)
    wanted = _keys(keys)
    # Only the history of the keys at hand is added up.
    history = log.join(wanted, "key", "left_semi").groupBy("key").agg(F.sum("change").alias("held"))
    changed = wanted.join(history.where("held > 0"), "key", "left_semi" if remove else "left_anti")
    append_batch(_with_positions(changed, -1 if remove else 1, num_bits, num_hashes), table, batch)


def filter_uses(spark: SparkSession, table: str) -> DataFrame:
    """``position, uses`` of the saved filter: how many hashes of its keys fall on each position in use."""
    log = spark.read.schema(LOG_SCHEMA).parquet(table)
    uses = log.select("change", F.explode("positions").alias("position")).groupBy("position").agg(F.sum("change").alias("uses"))
    return uses.where("uses > 0")


def _keys(keys: DataFrame) -> DataFrame:
    return keys.select(F.col(keys.columns[0]).alias("key")).where("key is not null").distinct()
