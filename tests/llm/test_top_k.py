from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from gigboard.llm import top_k as search
from gigboard.llm.queries import nearest_embeddings
from gigboard.llm.top_k import _PageCells, build_approximation_file, top_k
from tests.helpers import assert_same_rows
from tests.llm.helpers import assert_matches_sql, table, write_corpus

VECTORS = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, rows, k: int, skip_own_id: bool = True) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector) for vec_id, vector in rows if len(vector) == len(query)
        ]
        scores = [
            (-np.dot(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not skip_own_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("number", "bits", "k", "skip_own_id"),
    [("long", 6, 5, True), ("double", 1, 70, False)],
)
def test_matches_brute_force_across_pages_with_ties_and_duplicates(
    spark, number, bits, k, skip_own_id
):
    rng = np.random.default_rng(bits)
    vectors = rng.integers(-4, 5, (600, 8))
    vectors[rng.random(600) < 1 / 3] = 3
    rows = list(
        zip(
            rng.permutation(600).tolist(),
            (vectors if number == "long" else vectors / 8).tolist(),
        )
    )
    schema = f"vec_id long, embedding array<{number}>"
    pages_df = build_approximation_file(
        table(spark, schema, rows), bits, page_values=400
    )
    result_df = top_k(
        table(spark, schema, rows[:90]), pages_df, k, skip_own_id, block_size=20
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:90], rows, k, skip_own_id))


def test_score_bounds_hold_and_prune_most_vectors(spark):
    vectors = np.random.default_rng(0).integers(-100, 100, (3000, 64))
    cells = _PageCells(
        build_approximation_file(
            table(spark, VECTORS, enumerate(vectors.tolist())).coalesce(1)
        ).toArrow()
    )
    ((lower_bounds, upper_bounds),) = cells.bounds(
        np.arange(20), -vectors[:20], skip_own_id=False
    )
    scores = -vectors[:20] @ vectors[cells.ids].T
    assert np.all((lower_bounds <= scores) & (scores <= upper_bounds))
    assert np.mean(upper_bounds >= np.sort(lower_bounds)[:, [-5]]) < 0.02


def test_handles_edge_case_inputs(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [0, 0]),
        (3, [2**31, 1]),
        (4, [2**31, 3]),
        (5, [1, 1, 1]),
        (6, [7]),
        (7, [-2]),
    ]
    dirty_rows = [
        (10, None),
        (11, []),
        (12, [1, None]),
        (None, [9, 9]),
        (1, [1, 2]),
        (1, [0, 5]),
    ]
    df = table(
        spark, f"{VECTORS}, page string, id int, score int", valid_rows + dirty_rows
    )
    assert_same_rows(
        top_k(df, build_approximation_file(df), 5),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )


@pytest.mark.parametrize(("number", "huge"), [("long", 2**61), ("double", 2.0**1020)])
def test_supports_huge_values_and_raises_only_on_score_overflow(spark, number, huge):
    schema = f"vec_id long, embedding array<{number}>"
    pages_df = build_approximation_file(
        table(
            spark,
            schema,
            [(1, [1, 0]), (2, [huge, 0]), (3, [huge, -huge]), (4, [-1, 0])],
        )
    )
    result_df = top_k(table(spark, schema, [(0, [3, 3])]), pages_df, 3)
    assert_same_rows(result_df, [(0, 1, 2, 3 * huge), (0, 2, 1, 3), (0, 3, 3, 0)])
    with pytest.raises(PythonException, match="does not fit"):
        top_k(table(spark, schema, [(0, [64, 0])]), pages_df, 3).collect()


def test_candidate_pages_grow_sublinearly_with_vector_count(spark, monkeypatch):
    candidate_counts = Counter()
    original_stage = search.stage

    def counting_stage(df, label):
        staged_df = original_stage(df, label)
        candidate_counts[size] += staged_df.count() if label == "sightings" else 0
        return staged_df

    monkeypatch.setattr(search, "stage", counting_stage)
    monkeypatch.setattr(search, "PAGES_PER_SCAN", 1)
    rows = list(
        enumerate(np.random.default_rng(0).integers(-99, 100, (5120, 8)).tolist())
    )
    # Both sizes need more than the first scan round, which is never pruned.
    for size in (640, 5120):
        pages_df = build_approximation_file(
            table(spark, VECTORS, rows[:size]), page_values=160
        )
        assert_same_rows(
            top_k(table(spark, VECTORS, rows[:40]), pages_df, 2),
            brute_force_top_k(rows[:40], rows[:size], 2),
        )
    assert candidate_counts[5120] < 2.5 * candidate_counts[640]


def test_handles_empty_tables(spark):
    empty_df = table(spark, VECTORS, [])
    single_row_df = table(spark, VECTORS, [(1, [1])])
    assert top_k(single_row_df, build_approximation_file(empty_df), 5).isEmpty()
    assert top_k(empty_df, build_approximation_file(single_row_df), 5).isEmpty()


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(nearest_embeddings(spark, corpus), corpus, "nearest_embeddings")


def test_query_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [float("nan"), 9.0]),
        (50, [float("inf"), 1.0]),
        (3, [None, 1.0]),
    ]
    assert_same_rows(
        nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows)),
        [(0, 1, 1, 127 * 256)],
    )
