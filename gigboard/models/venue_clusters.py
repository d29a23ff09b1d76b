"""Clustering of venues by set start time, for example into brunch, dinner and late-night venues."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    floor,
    lit,
)

from gigboard.operators.runs import filter_valid_listings
from gigboard.workspace import materialize


def venue_time_clusters(
    listings: DataFrame, n_clusters: int = 6, n_restarts: int = 3
) -> DataFrame:
    """Assign each source a k-means `cluster`, based on the fraction of its distinct sets starting in each hour.

    Most venues follow one of a few schedules, which makes k-means prone to poor local optima, so the lowest-cost
    model of `n_restarts` fits is used.
    """
    hour = floor(col("start_minute") / 60)
    hourly_shares = array(*(count_if(hour == h) / count("*") for h in range(24)))
    profiles = materialize(
        filter_valid_listings(listings)
        .select("source", "date", "start_minute")
        .distinct()
        .groupBy("source")
        .agg(count("*").alias("n_sets"), hourly_shares.alias("shares"))
    )
    distinct_profiles = [
        row.shares
        for row in profiles.select("shares").distinct().limit(n_clusters + 1).collect()
    ]
    if len(distinct_profiles) <= n_clusters:
        profile_index = (
            array_position(
                lit(sorted(distinct_profiles)).cast("array<array<double>>"),
                col("shares"),
            )
            - 1
        )
        return profiles.select(
            "source", "n_sets", profile_index.cast("int").alias("cluster")
        )

    features_df = profiles.withColumn("features", array_to_vector(col("shares")))
    models = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster").fit(features_df)
        for seed in range(n_restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select("source", "n_sets", "cluster")
