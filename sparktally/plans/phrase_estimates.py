"""The main post-analysis job as one configurable function.

Posts from allowed locations, the phrase after each post's first
interjection, and a distinct-phrase count per class, always reporting the
four classes. Membership is the Bloom filter (``bloom``, false positives
included) or an exact key match (``exact``); the count is Flajolet-Martin
(``fm``), HyperLogLog++ (``hll``) or exact (``exact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.text import MARKER_TOKEN_PATTERNS
from sparktally.operators import markers as mk
from sparktally.operators.sketches import BLOOM_BITS, BLOOM_HASHES, bloom_build, bloom_semi_join, fm_distinct

MEMBERSHIP = ("bloom", "exact")
METHODS = ("fm", "hll", "exact")


def distinct_phrases(posts: DataFrame, keys: DataFrame, membership: str = "bloom", method: str = "fm",
                     location: str = "location", text: str = "post", num_bits: int = BLOOM_BITS,
                     num_hashes: int = BLOOM_HASHES, rsd: float = 0.01,
                     patterns: mk.Patterns = MARKER_TOKEN_PATTERNS) -> DataFrame:
    """Distinct phrases per marker class over ``posts`` whose ``location`` is allowed by
    ``keys`` (a one-column ``location`` table): ``marker``, ``distinct_phrases``.

    ``fm`` and ``exact`` give whole numbers; ``hll`` gives HyperLogLog++
    estimates with relative standard deviation ``rsd``, as doubles. ``patterns``
    defines the classes; each gets a row, 0 where it has no phrase.
    """
    if membership not in MEMBERSHIP or method not in METHODS:
        raise ValueError(f"membership must be one of {MEMBERSHIP} and method one of {METHODS}")
    keys = keys.select(F.col(keys.columns[0]).alias(location))
    if membership == "bloom":
        admitted = bloom_semi_join(posts, location, bloom_build(keys, location, num_bits, num_hashes),
                                   num_bits, num_hashes)
    else:
        admitted = posts.join(keys, location, "left_semi")
    phrases = mk.following_phrase(admitted, text, (), patterns)
    if method == "fm":
        counts = fm_distinct(phrases, ["marker"], "phrase", "distinct_phrases")
    elif method == "hll":
        counts = phrases.groupBy("marker").agg(
            F.approx_count_distinct("phrase", rsd=rsd).cast("double").alias("distinct_phrases")
        )
    else:
        counts = phrases.groupBy("marker").agg(F.count_distinct("phrase").alias("distinct_phrases"))
    filled = mk.marker_classes(posts.sparkSession, patterns).join(counts, "marker", "left")
    zero = F.lit(0.0) if method == "hll" else F.lit(0).cast("bigint")
    return filled.select("marker", F.coalesce("distinct_phrases", zero).alias("distinct_phrases"))
