"""Page layout classification, used to suggest an extractor for feeds that have none."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from gigboard.models.training import split_by_feed
from gigboard.sources.snapshots import PAGE_KEY, current_listing_pages
from gigboard.workspace import prepare_for_skew_join, materialize

# Matches a page's structural tokens: start tags, JSON keys, and days and times at the start of a line.
_STRUCTURE_TOKEN_PATTERN = r'(?m)<[a-z][^<>]*+>|"\w++":|^\d[\d:]*+(?:[ap]\b|$)'


def layout_classifier(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every current listing page with its registered `layout`, its `split` and the `predicted` layout.

    Uses Naive Bayes because it trains in a single pass and structural tokens are highly predictive of the layout.
    """
    unambiguous_layout = when(F.min("layout") == F.max("layout"), F.min("layout"))
    tokens = when(col("role") == "listing", _extract_structure_tokens(col("body")))
    pages = (
        current_listing_pages(
            snapshots.select("snapshot_id", *PAGE_KEY, "role", tokens.alias("words"))
        )
        .filter("words IS NOT NULL")
        .select("snapshot_id", "feed", "words")
        .join(
            prepare_for_skew_join(
                sources.groupBy("feed").agg(unambiguous_layout.alias("layout"))
            ),
            "feed",
            "left",
        )
    )
    pages = materialize(split_by_feed(pages, snapshots, col("layout"), test_every=5))
    train_df = pages.filter("split = 'train'")
    output_columns = ["snapshot_id", "feed", "split", "layout"]
    if train_df.isEmpty():
        return pages.select(
            *output_columns, lit(None).cast("string").alias("predicted")
        )

    label_indexer = StringIndexer(
        inputCol="layout", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=2**14, binary=True
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.01)]).fit(
        label_indexer.transform(train_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted",
        labels=label_indexer.labelsArray[0],
    )
    return label_decoder.transform(model.transform(pages)).select(
        *output_columns, "predicted"
    )


def _extract_structure_tokens(body: Column) -> Column:
    """Return a page's distinct structural tokens, masking URLs and numbers, which vary by site and date, not layout."""
    structure = array_join(
        array_distinct(regexp_extract_all(body, lit(_STRUCTURE_TOKEN_PATTERN), 0)), " "
    )
    normalized = regexp_replace(
        regexp_replace(structure, '(?:href|src)="[^"]*"', ""), r"\d+", "0"
    )
    return array_distinct(regexp_extract_all(normalized, lit("[A-Za-z0]+"), 0))
