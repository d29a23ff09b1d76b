"""Schemas and readers for the corpus tables, each stored as `<name>.parquet` in the corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from gigboard.session import apply_defaults

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def columns(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the columns declared in a table's schema, preserving their stored precision."""
    return (
        apply_defaults(spark)
        .read.parquet(f"{folder}/{table}.parquet")
        .select(*columns(table))
    )
