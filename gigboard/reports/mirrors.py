"""Detect sources that publish near-duplicate programmes, such as a club and its ticket seller.

Candidate pairs come from LSH over banded MinHash signatures (Broder, 1997) and are then compared exactly. Clubs that
merely book the same touring acts share many sets but rarely match on a whole LSH band, so they are not paired.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    least,
    pmod,
    xxhash64,
)

from gigboard.functions.minhash import compute_band_keys
from gigboard.operators.runs import distinct_sets
from gigboard.workspace import prepare_for_skew_join, stage

HASHES_PER_BAND = 6
MISS_RATE = 1e-5
SETS_PER_CHUNK = 20_000

_SET_KEY = ["date", "start_minute", "act"]
_PAIR_COLUMNS = ["small", "small_size", "large", "large_size"]


def mirror_sources(listings: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return the pairs of sources whose programmes have a Jaccard similarity of at least `min_similarity`.

    There are no false positives. The false negative rate is about `MISS_RATE` at the threshold and lower above it.
    """
    sets = stage(
        _filter_mirror_candidates(
            stage(distinct_sets(listings), "programmes"), min_similarity
        ),
        "possible-mirrors",
    )
    similarity = col("n_shared") / (
        col("small_size") + col("large_size") - col("n_shared")
    )
    return (
        candidate_pairs(sets, min_similarity)
        .join(sets.select(col("source").alias("small"), *_SET_KEY), "small")
        .join(
            sets.select(col("source").alias("large"), *_SET_KEY),
            ["large", *_SET_KEY],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("n_shared"))
        .filter(similarity >= min_similarity)
        .select(
            least("small", "large"), greatest("small", "large"), "n_shared", similarity
        )
        .toDF("source_a", "source_b", "n_shared", "similarity")
    )


def candidate_pairs(
    sets: DataFrame, min_similarity: float, sets_per_chunk: int = SETS_PER_CHUNK
) -> DataFrame:
    """Return pairs of sources of similar `size` whose MinHash signatures match on at least one band.

    Large programmes are hashed in chunks of about `sets_per_chunk` sets; the chunk size does not affect the result.
    """
    n_bands = math.ceil(-math.log(MISS_RATE) / min_similarity**HASHES_PER_BAND)
    chunk_id = pmod(xxhash64(*_SET_KEY), ceil(col("size") / sets_per_chunk))
    chunks = sets.groupBy("source", "size", chunk_id.alias("part")).agg(
        collect_list(xxhash64(*_SET_KEY)).alias("hashes")
    )
    signatures = stage(
        compute_band_keys(chunks.drop("part"), n_bands, HASHES_PER_BAND), "signatures"
    )
    return (
        signatures.toDF("small", "small_size", "signature")
        .join(signatures.toDF("large", "large_size", "signature"), "signature")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(col("small_size") / col("large_size") >= min_similarity)
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _filter_mirror_candidates(
    programmes: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep programmes that share enough sets with other sources to reach `min_similarity`, and add their `size`."""
    shared_sets = (
        programmes.groupBy(*_SET_KEY)
        .agg(count("*").alias("n_sources"))
        .filter("n_sources > 1")
    )
    candidate_sources = (
        programmes.join(prepare_for_skew_join(shared_sets), _SET_KEY, "left")
        .groupBy("source")
        .agg(count("*").alias("size"), count("n_sources").alias("n_shared"))
        .filter(col("n_shared") / col("size") >= min_similarity)
    )
    return programmes.join(
        prepare_for_skew_join(candidate_sources.drop("n_shared")), "source"
    )
