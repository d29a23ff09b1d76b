import zlib

import numpy as np
import pytest

from gigboard.llm import gru, tables
from gigboard.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    _sample_windows,
    fit_language_model,
    identify_languages,
)
from gigboard.llm.queries import language_predictions
from tests.helpers import read_rows, rows_of
from tests.llm.helpers import table, write_corpus

DOCS_SCHEMA = "text string, lang string"


def test_held_out_accuracy_without_label_leakage(spark, corpus, tmp_path):
    docs = read_rows(corpus, "documents")
    held_out = {
        doc.doc_id: doc.lang
        for doc in docs
        if zlib.crc32(str(doc.doc_id).encode()) % 5 == 0
    }
    masked = [
        (doc.doc_id, doc.text, "hidden" if doc.doc_id in held_out else doc.lang)
        for doc in docs
    ]
    predictions = language_predictions(
        spark, write_corpus(tmp_path, documents=masked)
    ).collect()
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 and row.lang_pred != "hidden" for row in predictions
    )
    assert {row.doc_id for row in predictions if row.held_out} == set(held_out)
    assert (
        np.mean(
            [
                row.lang_pred == held_out[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )


def reference_forward_pass(network: gru.Network, text: bytes) -> np.ndarray:
    """Run the bidirectional GRU one byte and direction at a time, and average the softmax outputs over all bytes."""

    def iter_logits(window: bytes, direction: int):
        state = np.zeros(network.inputs.shape[-1])
        for byte in window:
            input_proj = network.inputs[:, byte + 257 * direction]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.output[direction] @ state

    probabilities = []
    for window in (
        text[start : start + WINDOW_BYTES]
        for start in range(0, len(text), WINDOW_BYTES)
    ):
        for forward, backward in zip(
            iter_logits(window, 0), reversed(list(iter_logits(window[::-1], 1)))
        ):
            exp_logits = np.exp(forward + backward + network.bias)
            probabilities.append(exp_logits / exp_logits.sum())
    return np.mean(probabilities, axis=0)


def test_predictions_match_reference_forward_pass(spark):
    model = LanguageModel(
        ("a", "b", "c"), gru.init_network(3, 5, np.random.default_rng(3))
    )
    texts = [
        "x",
        "y" * WINDOW_BYTES,
        "z" * (WINDOW_BYTES + 1),
        "η γάτα, the cat 🎷 " * 40,
    ]
    for row in identify_languages(
        table(spark, DOCS_SCHEMA, [(text,) for text in texts]), model
    ).collect():
        expected = reference_forward_pass(model.network, row.text.encode())
        assert (row.lang_pred, row.score) == (
            "abc"[expected.argmax()],
            pytest.approx(expected.max(), abs=1e-5),
        )


def test_ties_resolve_to_first_language(spark):
    network = gru.init_network(2, 4, np.random.default_rng(0))
    model = LanguageModel(("a", "b"), network._replace(output=0 * network.output))
    (prediction,) = identify_languages(
        table(spark, DOCS_SCHEMA, [("word",)]), model
    ).collect()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(np.float64) for weights in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(0, 5, (4, 9))
    classes = np.array([0, 2, 1, 2])
    windows[1, 5:] = gru.PADDING

    def loss(perturbed: gru.Network) -> float:
        return -np.log(
            gru.predict_positions(perturbed, windows)[classes, :, range(4)][
                windows != gru.PADDING
            ]
        ).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, classes)._asdict().items()
    ):
        step = 1e-6 * rng.standard_normal(gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        assert (loss(network_plus) - loss(network_minus)) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4, abs=0
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(2, 4, np.random.default_rng(0))
    unpadded = gru.predict_positions(
        network, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]])
    )
    padded = gru.predict_positions(
        network, np.array([[1, 2, 3, gru.PADDING, gru.PADDING]])
    )
    assert len(set(unpadded[0, 1])) == 3
    assert (
        padded[:, :3, 0] == pytest.approx(unpadded[:, :, 0]) and not padded[:, 3:].any()
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark, corpus):
    docs_df = tables.read(spark, corpus, "documents")
    sample = rows_of(_sample_windows(docs_df, 1000, 0))
    assert sample == rows_of(_sample_windows(docs_df.repartition(5), 1000, 0))
    assert (
        len(sample) <= 1000
        and min(np.unique([lang for _, lang, _ in sample], return_counts=True)[1]) > 180
    )


def test_edge_cases(spark):
    latin = "the cat sat on the mat "
    greek = "η γάτα κάθισε στο χαλί "
    examples = [
        (latin * 20, "la"),
        (greek * 20, "el"),
        (greek, None),
        (None, "xx"),
        ("123", "yy"),
        ("", "zz"),
    ]
    model = fit_language_model(
        table(spark, f"{DOCS_SCHEMA}, key int, number int", examples), steps=30
    )
    expected = {
        None: "und",
        "": "und",
        "12 !? 🎷": "und",
        "cat": "la",
        latin * 500 + greek * 60_000: "el",
    }
    docs_df = table(
        spark,
        "text string, Score int, lang_pred int",
        [(text,) for text in [*expected, "cat"]],
    )
    predictions = identify_languages(docs_df, model).collect()
    assert model.languages == ("el", "la") and len(predictions) == len(expected) + 1
    assert all(
        row.lang_pred == expected[row.text]
        and (row.score > 0.5) == (row.lang_pred != "und")
        for row in predictions
    )
    assert identify_languages(table(spark, DOCS_SCHEMA, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    result_df = identify_languages(
        table(spark, DOCS_SCHEMA, [("word", None)]),
        fit_language_model(table(spark, DOCS_SCHEMA, [])),
    )
    assert rows_of(result_df) == [("word", None, "und", 0.0)]
