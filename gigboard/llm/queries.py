"""Queries that apply the operators to the full tables of a corpus folder, as functions of `(spark, folder)`.

For queries expressible in SQL, `sql/` contains an independent reference implementation in DuckDB's dialect.
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, floor, sha2, transform, when

from gigboard.llm import bpe, tables
from gigboard.llm.collocations import top_collocations, collocations
from gigboard.llm.embedding_dedup import find_embedding_duplicates
from gigboard.llm.jaccard_join import jaccard_join
from gigboard.llm.language_id import fit_language_model, identify_languages
from gigboard.llm.mixing import PLAN_COLUMNS, assign_cyclic_weights, plan_mix
from gigboard.llm.quality import fit_quality_model, score_quality
from gigboard.llm.top_k import build_approximation_file, top_k
from gigboard.workspace import repartition_to_cores

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.json"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, holding out a third of them from training for evaluation."""
    docs = repartition_to_cores(tables.read(spark, folder, "documents"))
    labels = tables.read(spark, folder, "labels")
    held_out = _assign_fold(3) == 1
    scored = score_quality(docs, fit_quality_model(docs.filter(~held_out), labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training for evaluation."""
    docs = repartition_to_cores(tables.read(spark, folder, "documents"))
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    components = jaccard_join(
        repartition_to_cores(tables.read(spark, folder, "documents")),
        shingle_words=4,
        threshold=0.85,
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, in fixed point with 8 fractional bits."""
    fixed_point = transform(
        "embedding",
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * 256)),
    )
    vectors = tables.read(spark, folder, "embeddings").select(
        "vec_id", fixed_point.alias("embedding")
    )
    return top_k(
        vectors.filter(col("vec_id") % 50 == 0), build_approximation_file(vectors), k=5
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of embeddings with the same label at a cosine similarity threshold of 0.98."""
    return find_embedding_duplicates(
        tables.read(spark, folder, "embeddings"), threshold=0.98
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the words to sample from each document for a corpus-sized mix, with at most three epochs per source."""
    docs = tables.read(spark, folder, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), volume=1.0, max_epochs=3
    )
    return plan.select("doc_id", *PLAN_COLUMNS, "source")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip_digests(
        repartition_to_cores(tables.read(spark, folder, "documents"))
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to five-word phrases occurring at least 100 times."""
    docs = repartition_to_cores(tables.read(spark, folder, "documents"))
    return top_collocations(
        collocations(docs, min_count=100, max_words=5), per_language=2_000
    )


def round_trip_digests(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning `(doc_id, n_tokens, ids_sha256, decoded_sha256)`.

    `VOCABULARY_FILE` is loaded from `tokenizer_folder`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    vocabulary = bpe.Vocabulary.load(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return bpe.encode(docs.select("doc_id", "text"), vocabulary, read_back=True).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def get_query_sql(name: str) -> str:
    """Return the reference SQL for a query. It expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
