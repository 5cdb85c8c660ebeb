"""The corpus pipeline: raw documents in, encoded training documents out.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps; :func:`run` writes every stage's
result to the shared folder, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.llm import decontaminate, exact_dedup, quality, sentencepiece_codec, simhash_dedup
from sparktally.llm.rows import documents, saved
from sparktally.storage import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled ones, does not reject."""
    return quality.drop_low_quality(docs, quality.learned_net(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most three bits apart."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids, and the text they decode to."""
    return sentencepiece_codec.encoded_documents(docs, sentencepiece_codec.model_bytes())


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontaminate", drop_leaked_benchmarks),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
