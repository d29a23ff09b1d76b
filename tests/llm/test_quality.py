import math
import unicodedata
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from gigboard.llm import tables
from gigboard.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from gigboard.llm.queries import quality_scores
from tests.helpers import read_rows
from tests.llm.helpers import make_shingles, table, split_words, write_corpus

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, corpus):
    return {row.doc_id: row for row in quality_scores(spark, corpus).collect()}


def test_held_out_recall_meets_threshold_for_both_classes(corpus, scores):
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    for quality, min_recall in ((0, 0.9), (1, 0.98)):
        rows = [
            scores[label.doc_id]
            for label in read_rows(corpus, "labels")
            if label.quality == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out])
            >= min_recall
        )


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, corpus, scores, tmp_path
):
    labels = [
        (row.doc_id, row.quality ^ scores[row.doc_id].held_out)
        for row in read_rows(corpus, "labels")
    ]
    docs = [(row.doc_id, row.text) for row in read_rows(corpus, "documents")]
    rescored = quality_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    ).collect()
    assert [row.score for row in rescored] == pytest.approx(
        [scores[row.doc_id].score for row in rescored]
    )


def reference_statistics(text: str) -> list[float]:
    words = [word.encode().lower() for word in split_words(text)]
    categories = [
        unicodedata.category(c)
        for c in text
        if not c.isspace() and c not in ".,'’。，、"
    ]
    n_shingles = max(len(words) - 2, min(len(words), 1))
    ratios = [
        (sum(len(word) <= 3 for word in words), len(words)),
        (len(set(words)), len(words)),
        (sum(a == b for a, b in pairwise(words)), len(words)),
        (n_shingles - len(make_shingles(text, 3)), n_shingles),
        (categories.count("Lu"), len(text)),
        (sum(category[0] == "N" for category in categories), len(text)),
        (sum(category[0] not in "LMN" for category in categories), len(text)),
    ]
    length_features = [
        math.log1p(len(words)),
        math.log1p(len(text) / max(len(words), 1)),
    ]
    return length_features + [
        math.asin(math.sqrt(count / max(total, 1))) for count, total in ratios
    ]


def test_scores_match_regularized_gaussian_posteriors(spark, corpus):
    texts = [row.text for row in read_rows(corpus, "documents")[:200]]
    x = np.array([reference_statistics(text) for text in texts])
    classes = np.arange(200) % 2
    covariances = [np.cov(x[classes == label].T, bias=True) for label in (0, 1)]
    scale = np.diag(np.maximum(np.mean(covariances, axis=0).diagonal(), 1e-4))
    densities = []
    for label in (0, 1):
        blended_cov = 0.7 * covariances[label] + 0.3 * np.mean(covariances, axis=0)
        shrunk_cov = (
            0.8 * blended_cov
            + 0.2 * np.trace(np.linalg.solve(scale, blended_cov)) / len(scale) * scale
        )
        centered = x - x[classes == label].mean(axis=0)
        densities.append(
            np.exp(-np.sum(centered @ np.linalg.inv(shrunk_cov) * centered, axis=1) / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
    docs_df = table(spark, DOCS, enumerate(texts))
    model = fit_quality_model(
        docs_df,
        table(spark, LABELS, enumerate(classes.tolist())),
        pooling=0.3,
        shrinkage=0.2,
    )
    actual = [
        row.score for row in score_quality(docs_df, model).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_features_match_hand_computed_values():
    (features,) = extract_text_features(
        pa.array(["skipped", "Éa éa ab AB 12#"]).cast(pa.binary())[1:]
    )
    ratios = dict(zip(FEATURE_NAMES[2:], np.sin(features[2:]) ** 2))
    assert np.expm1(features[:2]) == pytest.approx([5, 3])
    assert list(ratios.values()) == pytest.approx(
        [1, 4 / 5, 1 / 5, 0, 3 / 15, 2 / 15, 1 / 15]
    )


def test_handles_edge_case_inputs(spark, corpus):
    model = fit_quality_model(
        *(tables.read(spark, corpus, name) for name in ("documents", "labels"))
    )
    high_quality_ids = {
        label.doc_id for label in read_rows(corpus, "labels") if label.quality
    }
    prose = max(
        (
            row.text
            for row in read_rows(corpus, "documents")
            if row.doc_id in high_quality_ids
        ),
        key=len,
    )
    # Append synthetic spam to verify that the full text is scored, not just a prefix.
    texts = [None, "", prose, prose, prose + " BUY!!" * 500_000, "\0 🎷\U0010ffff"]
    docs_df = table(
        spark,
        f"{DOCS}, SCORE string, predicted string",
        [(None, text) for text in texts],
    )
    scored = score_quality(docs_df, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert scored[0].score == scored[1].score and [
        row.predicted for row in scored[2:5]
    ] == [1, 1, 0]
    assert score_quality(table(spark, DOCS, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], [1 / 2] * 3),
        (
            [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 7), (None, 0), (9, 0)],
            [2 / 3] * 3,
        ),
        ([(1, 1), (2, 0), (3, 0)], [1, 0, 0]),
    ],
)
def test_handles_sparse_and_invalid_labels(spark, labels, expected):
    docs_df = table(
        spark, f"{DOCS}, quality int", [(1, "Some plain words."), (2, None), (3, "")]
    )
    scored = score_quality(
        docs_df, fit_quality_model(docs_df, table(spark, LABELS, labels))
    ).collect()
    assert [row.score for row in scored] == pytest.approx(expected)
