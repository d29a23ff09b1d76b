"""Pipeline that turns raw documents into a filtered, deduplicated, mixed and tokenised corpus.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All but the
last return the columns of `documents`. Each stage's output is materialized before the next stage reads it, so losing
an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from gigboard.llm import tables
from gigboard.llm.jaccard_join import drop_near_duplicates
from gigboard.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    fit_language_model,
    identify_languages,
)
from gigboard.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from gigboard.llm.quality import fit_quality_model, score_quality
from gigboard.llm.queries import SOURCE_WEIGHTS, round_trip_digests
from gigboard.workspace import repartition_to_cores, stage

COLUMNS = tables.columns("documents")
# Set below 0.5 so that clean bilingual documents are kept.
MIN_LANGUAGE_SCORE = 0.4
# Text in a known language has coverage near 1; names, addresses or quotations reduce it only partly.
MIN_NGRAM_COVERAGE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the `labels` table in `sf_dir`.

    Null, empty and very long texts are scored like any other, and duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(
        repartition_to_cores(docs), tables.read(spark, sf_dir, "labels")
    )
    return (
        score_quality(repartition_to_cores(docs), model)
        .filter("predicted = 1")
        .select(*COLUMNS)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that have no letters or no dominant language among those learned from `lang`.

    Other languages and gibberish are also dropped, since most of their n-grams are unknown to the model. If no row has
    a `lang`, all rows are kept. Texts are scored in full, and duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.select(*COLUMNS)
    is_known = (col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(repartition_to_cores(docs), model, MIN_NGRAM_COVERAGE)
        .filter(is_known)
        .select(*COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate documents, keeping the row with the smallest id in each group.

    Texts without words are kept, and rows without an id are dropped.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and truncate documents until each source has its target share of the words.

    Texts without words are dropped, and each duplicate row counts as a separate document.
    """
    docs = docs.select(*COLUMNS)
    mixed_df = apply_mix(
        plan_mix(
            docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), volume=1.0, max_epochs=3
        )
    )
    return mixed_df.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, including duplicates, and report its tokens and digests. Null text is read as empty."""
    return round_trip_digests(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("mix", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage_func in STAGES:
        docs = stage(stage_func(spark, docs, sf_dir), name)
    return docs
