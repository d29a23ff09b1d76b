"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

Each text is split into windows that cover it completely, so one very long text parallelises as well as many short
ones. The network predicts language probabilities for every byte, which are then averaged over the document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from gigboard.llm import gru
from gigboard.llm.familiarity import Spellings
from gigboard.llm.memory import releasing_memory
from gigboard.llm.rows import iter_slices
from gigboard.workspace import stage

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 96

# Sized so that the arrays for one time step fit in a CPU core's cache.
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.Network | None
    spellings: Spellings | None = None

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. An empty text gets all zeros."""
        windows, text_indices = _split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            np.add.at(
                totals,
                text_indices[batch],
                gru.predict_positions(self.network, windows[batch]).sum(axis=1).T,
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)


def fit_language_model(
    docs: DataFrame,
    max_windows: int = 20_000,
    units: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `(text, lang)` rows that have a non-null language and contain a letter.

    Training uses at most `max_windows` windows of `WINDOW_BYTES` bytes, sampled from all parts of all texts and
    balanced across languages as far as the data allows. Sampling is hash-based, so the same rows always produce the
    same model. If no rows qualify, the model has no languages. The default `units` per direction is suitable for a
    small number of languages.
    """
    examples = _sample_windows(docs, max_windows, seed).collect()
    if not examples:
        return LanguageModel((), None)
    languages = tuple(sorted({example.lang for example in examples}))
    sample = [bytes(example.window) for example in examples]
    windows, _ = _split_into_windows(sample)
    labels = np.array([languages.index(example.lang) for example in examples])
    return LanguageModel(
        languages, gru.train(windows, labels, units, steps, seed), Spellings.of(sample)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_familiarity: float = 0.0
) -> DataFrame:
    """Add or replace `lang_pred`, the most likely language of `text`, and `score`, its probability.

    Each row is classified independently from its full text, without a shuffle. Ties go to the language that sorts
    first. The result is `und` with a score of 0 if the text is null or has no letters, or if the model has no
    languages. The same applies to text in an unknown language, meaning that its spelling scores below
    `min_familiarity` (see `familiarity`).
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED_LANGUAGE), "score": lit(0.0)}
        )

    @arrow_udf("lang string, score double")
    @releasing_memory
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
        for batch in batches:
            for batch_slice in iter_slices(batch):
                texts = batch[batch_slice].fill_null(b"").to_pylist()
                probs = model.probabilities(texts)
                if min_familiarity and model.spellings:
                    probs[model.spellings.familiarity(texts) < min_familiarity] = 0
                best = np.where(
                    probs.any(axis=1), probs.argmax(axis=1), len(model.languages)
                )
                yield pa.StructArray.from_arrays(
                    [labels.take(best), pa.array(probs.max(axis=1))], ["lang", "score"]
                )

    scored = docs.withColumn(
        "score", predict_language(when(_has_letter(), col("text").cast("binary")))
    )
    return scored.withColumns(
        {"lang_pred": col("score.lang"), "score": col("score.score")}
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-length windows and the source text index of each. The last window of each text is padded."""
    n_windows = np.array([-(-len(text) // WINDOW_BYTES) for text in texts], np.int64)
    symbols = np.full(n_windows.sum() * WINDOW_BYTES, gru.PADDING, np.uint16)
    for text, start in zip(texts, (np.cumsum(n_windows) - n_windows) * WINDOW_BYTES):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols.reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(texts)), n_windows
    )


def _sample_windows(docs: DataFrame, max_windows: int, seed: int) -> DataFrame:
    texts = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang",
        col("text").cast("binary"),
        xxhash64(lit(seed), "text").alias("key"),
        ceil(octet_length("text") / WINDOW_BYTES).alias("n_windows"),
    )
    window_counts = stage(
        texts.groupBy("lang").agg(F.sum("n_windows").alias("supply")).coalesce(1),
        "languages",
    )
    quota = max_windows / max(window_counts.count(), 1)
    uniform_hash = pmod(xxhash64("key", "number"), lit(1 << 53)) / (1 << 53)
    window = substring(
        "text", (col("number") * WINDOW_BYTES + 1).cast("int"), WINDOW_BYTES
    )
    return (
        texts.join(window_counts, "lang")
        .withColumn("number", explode(sequence(lit(0), col("n_windows") - 1)))
        .withColumn("draw", uniform_hash * col("supply"))
        .filter(col("draw") < quota)
        .select("draw", "lang", window.alias("window"))
        .orderBy("draw", "lang", "window")
        .limit(max_windows)
    )
