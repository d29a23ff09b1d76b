"""MinHash signatures that avoid the O(set size * signature length) cost (Dahlgaard, Knudsen and Thorup, 2017).

Each pass hashes every element into one bin of the signature, and a bin keeps the minimum value from the first pass that
fills it. Passes stop when no bin is empty, so a large set is hashed once and a small one just often enough to fill the
bins. The probability that two sets match in a bin equals their Jaccard similarity, and the signature of a union is the
element-wise minimum of the signatures of its subsets.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPTY_BIN = np.iinfo(np.int64).max

_BINS_PER_BATCH = 1 << 20


def compute_band_keys(
    subsets_df: DataFrame, n_bands: int, band_width: int
) -> DataFrame:
    """Compute an LSH `key` for each band of each set.

    Each input row holds a subset of one set in `hashes`, and the remaining columns identify that set.
    """
    id_columns = subsets_df.drop("hashes").columns
    n_bins = n_bands * band_width

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _BINS_PER_BATCH // n_bins + 1
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            bins = np.concatenate(
                [
                    signature(subset.values.to_numpy(), n_bins)
                    for subset in chunk["hashes"]
                ]
            )
            row_idx, band_idx = np.divmod(np.arange(len(chunk) * n_bands), n_bands)
            bands = pa.ListArray.from_arrays(
                np.arange(0, len(bins) + 1, band_width, dtype=np.int32), bins
            )
            yield chunk.select(id_columns).take(row_idx).append_column(
                "band", pa.array(band_idx)
            ).append_column("bins", bands)

    schema = (
        f"{subsets_df.select(*id_columns).schema.toDDL()}, band long, bins array<long>"
    )
    bin_minimums = (F.min(col("bins")[i]) for i in range(band_width))
    keys_df = (
        subsets_df.mapInArrow(compute_bands, schema)
        .groupBy(*id_columns, "band")
        .agg(xxhash64("band", *bin_minimums).alias("key"))
    )
    return keys_df.drop("band")


def signature(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the MinHash signature of a set of 64-bit hashes. For an empty set, every bin is `EMPTY_BIN`."""
    bins, n_passes = np.full(n_bins, EMPTY_BIN), 0
    while len(hashes) and bins.max() == EMPTY_BIN:
        pass_ids = np.arange(
            n_passes, n_passes + math.ceil(4 * n_bins / len(hashes)), dtype=np.uint64
        )[:, None]
        random_bits = _splitmix64(hashes.view(np.uint64), pass_ids)
        bin_indices = (random_bits & 0xFFFFFFFF) * n_bins >> 32
        values = pass_ids << 32 | random_bits >> 32
        np.minimum.at(
            bins, bin_indices.ravel().view(np.int64), values.ravel().view(np.int64)
        )
        n_passes += len(pass_ids)
    return bins


def _splitmix64(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output for each seed and step, using the generator's standard constants."""
    state = seeds + steps * 0x9E3779B97F4A7C15
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return state ^ state >> 31
