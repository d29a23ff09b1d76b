"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few document-level features. Fitting needs only counts, sums and sums of
products, which Spark aggregates over all labelled documents. The covariances are regularised and factorised once, so
scoring takes just two small matrix products.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count

from gigboard.llm.memory import releasing_memory
from gigboard.llm.rows import to_list_array, iter_slices
from gigboard.llm.words import hash_words, build_shingle_sets

FEATURE_NAMES = (
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "doubled_words",
    "repeated_phrases",
    "capitals",
    "digits",
    "symbols",
)

_LETTER, _CAPITAL, _DIGIT, _PROSE, _SYMBOL = range(5)
_PROSE_PUNCTUATION = ".,'’。，、"
# Higher code points are clipped to this ideograph: nearly all characters above the first two planes are ideographs.
_MAX_CLASSIFIED_CODE_POINT = 0x20000


@dataclass(frozen=True)
class Gaussian:
    """Gaussian distribution of one class. `whitener` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the model on all `(doc_id, text)` rows that have a `(doc_id, quality)` label of 0 or 1.

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk by `shrinkage` towards a
    spherical covariance in standardised feature units. Other label values, null ids and ids with conflicting labels
    are ignored, and duplicate labels count once. If either class has no examples, every text gets the same score: the
    smoothed fraction of good examples.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1].")
    counts, sums, products = _compute_class_moments(docs, labels)
    priors = (counts + 1) / (counts.sum() + 2)
    identity = np.eye(len(FEATURE_NAMES))
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.of(np.zeros(len(FEATURE_NAMES)), identity, prior)
                for prior in priors
            )
        )

    means = sums / counts[:, None]
    covariances = (
        products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    # Floor the variances so that a feature that is constant in the training data cannot dominate other texts' scores.
    variances = np.maximum(pooled.diagonal(), 1e-4)

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        shrinkage_target = max(np.mean(blended.diagonal() / variances), 1e-2) * np.diag(
            variances
        )
        return (1 - shrinkage) * blended + shrinkage * shrinkage_target

    return QualityModel(*map(Gaussian.of, means, map(regularise, covariances), priors))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, the probability that `text` is good, and `predicted`, which is 1 if `score >= 0.5`.

    Each row is scored independently on its full text, without a shuffle. A null text is treated as empty.
    """

    @arrow_udf("double")
    @releasing_memory
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _iter_feature_batches(batches):
            yield pa.array(model.probability(features))

    scored = docs.withColumn("score", predict_probability(col("text").cast("binary")))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def extract_text_features(
    texts: pa.Array, character_classes: np.ndarray | None = None
) -> np.ndarray:
    """Return the feature matrix of UTF-8 texts, with columns in `FEATURE_NAMES` order.

    Sizes are log-transformed and proportions are arcsine-square-root-transformed to make them closer to normal.
    """
    class_table = (
        _build_character_class_table()
        if character_classes is None
        else character_classes
    )
    class_counts = np.zeros((len(texts), _SYMBOL + 1))
    for row_index, text in enumerate(texts.fill_null(b"").to_pylist()):
        code_points = np.frombuffer(
            text.decode("utf-8", "replace").encode("utf-32-le"), "<u4"
        )
        class_counts[row_index] = np.bincount(
            class_table.take(code_points, mode="clip"), minlength=_SYMBOL + 1
        )

    words = hash_words(texts)
    n_words = words.per_text
    n_characters = class_counts.sum(axis=1)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    repeats_previous = (np.diff(words.hashes, prepend=np.uint64(0)) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    n_trigrams = np.maximum(n_words - 2, np.minimum(n_words, 1))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, minlength=len(texts))

    def count_distinct_shingles(size: int) -> np.ndarray:
        return build_shingle_sets(words, size).value_lengths().to_numpy()

    def arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_characters / np.maximum(n_words, 1)),
            arcsine_ratio(sum_per_text(words.lengths <= 3), n_words),
            arcsine_ratio(count_distinct_shingles(1), n_words),
            arcsine_ratio(sum_per_text(repeats_previous), n_words),
            arcsine_ratio(n_trigrams - count_distinct_shingles(3), n_trigrams),
            *(
                arcsine_ratio(class_counts[:, class_id], n_characters)
                for class_id in (_CAPITAL, _DIGIT, _SYMBOL)
            ),
        ]
    )


def _iter_feature_batches(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    class_table = _build_character_class_table()
    return (
        extract_text_features(texts[row_slice], class_table)
        for texts in batches
        for row_slice in iter_slices(texts)
    )


def _build_character_class_table() -> np.ndarray:
    def classify(character: str) -> int:
        if character.isspace() or character in _PROSE_PUNCTUATION:
            return _PROSE
        category = unicodedata.category(character)
        return (
            _CAPITAL
            if category == "Lu"
            else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
        )

    return np.fromiter(
        map(classify, map(chr, range(_MAX_CLASSIFIED_CODE_POINT + 1))), np.uint8
    )


def _compute_class_moments(
    docs: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the example count, feature sums and sums of pairwise feature products for each class."""
    n_features = len(FEATURE_NAMES)

    @arrow_udf("array<double>")
    @releasing_memory
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _iter_feature_batches(batches):
            yield to_list_array(features.ravel(), np.full(len(features), n_features))

    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter("quality = highest")
    )
    # Extract features before the join so that it shuffles a few numbers per document instead of the text.
    examples = docs.select(
        "doc_id", extract_features(col("text").cast("binary")).alias("x")
    ).join(valid_labels, "doc_id")
    x = col("x")
    upper_indices = np.triu_indices(n_features)
    moments = examples.groupBy("quality").agg(
        count("*").alias("n"),
        array(*(F.sum(x[i]) for i in range(n_features))).alias("sums"),
        array(*(F.sum(x[int(i)] * x[int(j)]) for i, j in zip(*upper_indices))).alias(
            "products"
        ),
    )
    counts = np.zeros(2)
    sums = np.zeros((2, n_features))
    products = np.zeros((2, n_features, n_features))
    for row in moments.collect():
        counts[row.quality], sums[row.quality] = row.n, row.sums
        products[row.quality][upper_indices] = products[row.quality].T[
            upper_indices
        ] = row.products
    return counts, sums, products
