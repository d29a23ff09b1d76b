import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gigboard.llm import tables
from gigboard.llm.periodic_runs import SquareDetector, find_runs
from tests.helpers import assert_same_rows, read_rows
from tests.llm.helpers import table, split_words


def reference_runs(words, min_length=6, min_exponent=4) -> list[tuple[int, int, int]]:
    """Return the `(start, length, period)` of each run by comparing the words with themselves at every shift."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        match_mask = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        for start, stop in (
            np.flatnonzero(match_mask[1:] != match_mask[:-1]).reshape(-1, 2).tolist()
        ):
            if stop - start + period >= max(min_length, min_exponent * period):
                periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_findings(text: str | None, **thresholds) -> tuple[list, str]:
    words = split_words(text)
    runs = reference_runs(words, **thresholds)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )


def collect_detected_runs(detector: SquareDetector) -> list[tuple[int, int, int]]:
    return [
        (start, end - start, period)
        for (start, period), end in sorted(detector.runs.items())
    ]


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("aAbé", k=rng.randint(1, 4))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 4)
        ),
        max_size=4,
    )
)
def test_detects_each_square_as_soon_as_it_is_complete(repeats):
    words = [word for unit, count in repeats for word in unit * count]
    detector = SquareDetector(len(words), len(words) // 2)
    for n, word in enumerate(words, 1):
        detector.append(np.array([word]))
        assert collect_detected_runs(detector) == reference_runs(words[:n], 2, 2)


@pytest.mark.parametrize("step", [7, 100, 10_000])
def test_runs_are_independent_of_batch_size(step):
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 1_500:
        fibonacci, previous = fibonacci + previous, fibonacci
    detector = SquareDetector(len(fibonacci), len(fibonacci) // 2)
    for start in range(0, len(fibonacci), step):
        detector.append(np.array(fibonacci[start : start + step]))
    assert collect_detected_runs(detector) == reference_runs(fibonacci, 2, 2)


def test_hash_collisions_do_not_produce_false_runs():
    # Long blocks of the Thue-Morse sequence and their complements have the same polynomial hash modulo 2^64.
    words = [i.bit_count() % 2 for i in range(1 << 14)]
    detector = SquareDetector(len(words), len(words) // 3, min_exponent=3)
    detector.append(np.array(words))
    assert detector.runs == {}


@pytest.mark.parametrize("limits", [{}, {"min_length": 2, "min_exponent": 2}])
def test_nested_runs_match_brute_force(spark, limits):
    rng = random.Random(5)
    docs = [
        (n, rng.choice([" ", "\t\n", "\x0b"]).join(make_nested_repeats(rng, n % 4)))
        for n in range(300)
    ]
    result_df = find_runs(
        table(spark, "doc_id long, text string", docs).repartition(3), **limits
    )
    assert_same_rows(
        result_df.drop("text"),
        [(doc_id, *reference_findings(text, **limits)) for doc_id, text in docs],
    )


def test_sample_documents_match_brute_force(spark, data_root):
    result_df = find_runs(
        tables.read(spark, f"{data_root}/sf0.001", "documents"),
        min_length=2,
        min_exponent=2,
    )
    docs = read_rows(f"{data_root}/sf0.001", "documents")
    expected = [
        (doc.doc_id, *reference_findings(doc.text, min_length=2, min_exponent=2))
        for doc in docs
    ]
    assert_same_rows(result_df.select("doc_id", "runs", "collapsed"), expected)


def test_handles_edge_case_inputs(spark):
    texts = [
        None,
        "",
        " \n ",
        "a a a",
        "a a a",
        "x\xa0" * 9,
        " go" * 6 + " ",
        " go" * 6 + " ",
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, runs int, found int",
        [(None, text, 1, 2) for text in texts],
    )
    result_df = find_runs(docs_df.coalesce(1))
    assert result_df.columns == ["doc_id", "text", "found", "runs", "collapsed"]
    assert_same_rows(
        result_df, [(None, text, 2, *reference_findings(text)) for text in texts]
    )
    assert find_runs(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_runs(docs_df, min_exponent=1)


def test_handles_very_long_texts(spark):
    unit = " ".join(map(str, range(70_001)))
    docs_df = table(
        spark,
        "text string",
        [("so " + "la " * 500_000,), (" ".join([unit] * 4) + " 0 end",)],
    )
    expected = [([(1, 500_000, 1)], "so la"), ([(0, 280_005, 70_001)], f"{unit} end")]
    assert_same_rows(find_runs(docs_df).drop("text"), expected)
