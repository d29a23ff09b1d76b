import numpy as np
import pytest

from gigboard.functions.minhash import EMPTY_BIN, signature
from gigboard.reports.mirrors import candidate_pairs
from tests.helpers import assert_same_rows


def hashes(n: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, n)


@pytest.mark.parametrize("n_union", [4, 40, 40_000])
def test_bin_and_band_collision_rates_follow_jaccard_similarity(n_union):
    unions = (hashes(n_union, seed) for seed in range(20))
    n_exclusive = n_union // 4
    matches = np.array(
        [
            signature(union[:-n_exclusive], 6000)
            == signature(union[n_exclusive:], 6000)
            for union in unions
        ]
    )
    assert matches.mean() == pytest.approx(0.5, abs=0.01)
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(0.5**6, rel=0.2)


def test_union_signature_is_elementwise_min_of_partial_signatures():
    members = hashes(5000)
    partial_signatures = [
        signature(subset, 300) for subset in np.split(members, [0, 1, 40])
    ]
    assert np.array_equal(
        np.min(partial_signatures, axis=0), signature(np.tile(members[::-1], 2), 300)
    )
    assert (partial_signatures[0] == EMPTY_BIN).all() and (
        partial_signatures[1] != EMPTY_BIN
    ).all()


@pytest.mark.parametrize("sets_per_part", [70, 20_000])
def test_candidate_pairs_are_independent_of_signature_chunk_size(spark, sets_per_part):
    offsets_df = spark.createDataFrame(
        [("club", 0), ("tickets", 200), ("other", 950)], "source string, first int"
    )
    sets_df = offsets_df.selectExpr(
        "source",
        "1000 AS size",
        "0 AS date",
        "0 AS start_minute",
        "explode(sequence(first, first + 999)) AS act",
    )
    assert_same_rows(
        candidate_pairs(sets_df, 0.5, sets_per_part), [("club", 1000, "tickets", 1000)]
    )
