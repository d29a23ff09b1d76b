"""Shared training utilities for the supervised models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, when

from gigboard.workspace import prepare_for_skew_join, stage


def split_by_feed(
    df: DataFrame, snapshots: DataFrame, label: Column, test_every: int
) -> DataFrame:
    """Add `split`: `unlabeled` for null labels, else `test` for about one in `test_every` feeds and `train` for the rest.

    A feed's content repeats across nightly crawls, so each feed is assigned to a single split to prevent data leakage.
    """
    first_fetches = snapshots.groupBy("feed").agg(
        F.min("snapshot_id").alias("first_fetch")
    )
    split = (
        when(label.isNull(), "unlabeled")
        .when(col("first_fetch") % test_every == 0, "test")
        .otherwise("train")
    )
    return (
        df.join(prepare_for_skew_join(first_fetches), "feed")
        .withColumn("split", split)
        .drop("first_fetch")
    )


def fit_predict_probability(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Fit a logistic regression on the `train` rows and add each row's probability of `label_col` as `output_col`.

    Features must not be null; non-numeric ones are treated as categorical. Rows with identical features are aggregated
    into weighted examples, so with coarse features, fitting and scoring run on a small table regardless of input size.
    """
    is_train = col("split") == "train"
    label_counts = stage(
        df.groupBy(*feature_cols).agg(
            count_if(is_train & ~col(label_col)).alias("n_no"),
            count_if(is_train & col(label_col)).alias("n_yes"),
        ),
        "cases",
    )
    n_negative, n_positive = (
        total or 0 for total in label_counts.agg(F.sum("n_no"), F.sum("n_yes")).first()
    )
    if not (n_negative and n_positive):
        return df.withColumn(
            output_col, lit((n_positive + 1) / (n_negative + n_positive + 2))
        )

    label_counts = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=2**12
    ).transform(label_counts)
    weighted_df = label_counts.select(
        "features", posexplode(array("n_no", "n_yes")).alias("label", "weight")
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    model = regression.fit(weighted_df.filter("weight > 0"))
    scores = model.transform(label_counts).select(
        *feature_cols, vector_to_array(col("probability"))[1].alias(output_col)
    )
    return df.join(scores, list(feature_cols))
