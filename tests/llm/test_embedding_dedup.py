import numpy as np
import pyarrow as pa
import pytest

from gigboard.llm import embedding_dedup as module
from gigboard.llm.embedding_dedup import SketchConfig, find_embedding_duplicates
from gigboard.llm.queries import embedding_components
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_matches_sql,
    reference_components,
    track_pair_count,
    table,
    write_corpus,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(seed: int, dimension: int) -> list[tuple]:
    """Generate one large cluster (a third of all rows) and small clusters whose cosine similarities straddle the threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.append(np.zeros(300, int), rng.integers(1, 150, 600))
    noise = rng.choice([0, 0.05, 0.14, 0.15, 0.2], (900, 1)) * rng.standard_normal(
        (900, dimension)
    )
    vectors = (rng.standard_normal((150, dimension))[cluster_ids] + noise) * rng.choice(
        [1, 2, 3], (900, 1)
    )
    return list(
        zip(
            rng.permutation(900).tolist(),
            vectors.tolist(),
            rng.choice(2, 900, p=[0.8, 0.2]).tolist(),
        )
    )


@pytest.mark.parametrize(
    ("dimension", "threshold", "block_size", "banded"),
    [(100, 0.98, 60, True), (5, 0.9, 1000, True), (64, 0.98, 60, False)],
)
def test_matches_brute_force(spark, dimension, threshold, block_size, banded):
    rows = make_clustered_vectors(dimension, dimension)
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = ids[
        np.argwhere(
            np.triu(
                (unit_vectors @ unit_vectors.T >= threshold)
                & (labels[:, None] == labels),
                1,
            )
        )
    ].tolist()
    expected = [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, (degree, component_id) in reference_components(
            ids.tolist(), edges
        ).items()
    ]
    result_df = find_embedding_duplicates(
        table(spark, VECTORS_SCHEMA, rows),
        threshold,
        block_size=block_size,
        banded=banded,
    )
    assert_same_rows(result_df, expected)


def test_comparisons_scale_linearly_for_large_near_duplicate_clusters(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((2, 64))
    outliers = rng.standard_normal((100, 64))
    n_screened = track_pair_count(spark, monkeypatch, module, "_screen")
    pair_counts = []
    for size in (500, 2000):
        clusters = np.repeat(centroids, size, axis=0) + 0.03 * rng.standard_normal(
            (2 * size, 64)
        )
        rows = [
            (vec_id, vector, 1)
            for vec_id, vector in enumerate(np.vstack([clusters, outliers]).tolist())
        ]
        result_df = find_embedding_duplicates(
            table(spark, VECTORS_SCHEMA, rows), block_size=200
        ).select("n_links", "component_id")
        singletons = [(0, vec_id) for vec_id in range(2 * size, len(rows))]
        assert_same_rows(
            result_df, [(size - 1, 0), (size - 1, size)] * size + singletons
        )
        pair_counts.append(n_screened.value - sum(pair_counts))
    assert 0 < pair_counts[1] < 6 * pair_counts[0] and pair_counts[1] < 2000**2 / 10


def test_each_pair_is_fetched_in_only_one_band(spark, monkeypatch):
    rng = np.random.default_rng(0)
    n_fetched = spark.sparkContext.accumulator(0)
    verify = module._verify

    def verify_spy(tile, threshold):
        n_fetched.add(len(tile))
        return verify(tile, threshold)

    monkeypatch.setattr(module, "_verify", verify_spy)
    near_duplicates = np.repeat(
        rng.standard_normal((150, 64)), 2, axis=0
    ) + 0.03 * rng.standard_normal((300, 64))
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(near_duplicates.tolist())
    ]
    result_df = find_embedding_duplicates(
        table(spark, VECTORS_SCHEMA, rows), block_size=100
    )
    assert_same_rows(
        result_df,
        [(vec_id, 1, vec_id // 2 * 2, vec_id % 2 == 0) for vec_id in range(300)],
    )
    assert n_fetched.value == 300


def test_estimates_are_unbiased_and_upper_bound_prunes_only_dissimilar_pairs():
    vectors = np.array(
        [[1, 0, 0], [0.98, (1 - 0.98**2) ** 0.5, 0], [0.3, 0, (1 - 0.3**2) ** 0.5]]
    )
    trials = []
    for seed in range(2000):
        sketch = SketchConfig(0.98, 1e-5, 0, seed)
        codes = pa.table(sketch.encode(vectors, sketch.randomness(3)))
        trials.append(sketch.estimate(codes, np.array([0]), np.array([1, 2])))
    estimates, margins = np.array(trials)[:, :, 0].swapaxes(0, 1)
    assert np.all(
        np.abs(estimates.mean(axis=0) - [0.98, 0.3])
        < 4 * estimates.std(axis=0) / len(trials) ** 0.5
    )
    assert np.mean(estimates + margins >= 0.98, axis=0).tolist() == [1, 0]


def test_edge_cases(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1.1e-300], 1),
        (4, [1.0, 1.0], 1),
    ]
    rows += [(1, [1.0, 1.0], 1), (4, [-1.0, 1.0], 1), (None, [1.0, 1.0], 1)]
    result_df = find_embedding_duplicates(
        table(spark, f"{VECTORS_SCHEMA}, point int, id string, kept string", rows)
    )
    assert_same_rows(
        result_df,
        [*singletons, *((vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 4))],
    )


def test_empty_table(spark):
    assert find_embedding_duplicates(table(spark, VECTORS_SCHEMA, [])).isEmpty()


def test_query_matches_sql(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, embeddings=make_clustered_vectors(1, 64))
    assert_matches_sql(
        embedding_components(spark, corpus_dir), corpus_dir, "embedding_components"
    )
