"""Summary statistics over the full listings archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    when,
)
from pyspark.sql.types import BinaryType

from gigboard.functions.text import normalize_title
from gigboard.operators.runs import (
    filter_valid_listings,
    normalize_titles_to_acts,
    join_registry,
)
from gigboard.schemas import DATE, TEXT, WALL_CLOCK, schema
from gigboard.sources.store import StoredTable
from gigboard.sources.tables import list_run_keys

ACT_SKETCHES = schema(as_of=WALL_CLOCK, city=TEXT, month=DATE, sketch=BinaryType())

# A sketch has at most 2^13 registers: about 4 KB, for a standard error of about 1.1%.
_SKETCH_BITS = 13


def store_act_sketches(
    listings: DataFrame, sources: DataFrame, output_path: str
) -> None:
    """Write a HyperLogLog sketch of acts per run, city and month, overwriting existing sketches for the same runs."""
    acts = normalize_titles_to_acts(
        filter_valid_listings(listings).select(
            "source", "as_of", trunc("date", "month").alias("month"), "title"
        )
    )
    sketches = (
        join_registry(acts, sources, "city")
        .groupBy("as_of", "city", "month")
        .agg(hll_sketch_agg("act", _SKETCH_BITS).alias("sketch"))
    )
    _sketch_table(listings.sparkSession, output_path).overwrite(
        sketches, list_run_keys(listings)
    )


def approx_distinct_acts(spark: SparkSession, output_path: str) -> DataFrame:
    """Estimate distinct acts per city and month, per city and overall, using only the stored sketches."""
    n_acts = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        _sketch_table(spark, output_path)
        .read()
        .rollup("city", "month")
        .agg(n_acts.alias("n_acts"))
    )


def lead_quantiles(
    listings: DataFrame,
    sources: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute quantiles of the lead time in days from a run to its shows, per layout and overall (null layout).

    Lead times are whole days, so their histogram is as compact and mergeable as a sketch while remaining exact.
    """
    lead_days = datediff("date", col("as_of").cast("date")).alias("lead")
    histogram = (
        filter_valid_listings(listings)
        .groupBy("source", lead_days)
        .count()
        .join(sources.select("source", "layout"), "source")
        .groupingSets([["layout", "lead"], ["lead"]], "layout", "lead")
        .agg(F.sum("count").alias("n"))
    )
    layout_window = Window.partitionBy("layout")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("n").over(layout_window.orderBy("lead")),
            "total": F.sum("n").over(layout_window),
        }
    )
    quantiles = [
        F.min(when(col("up_to") * 100 >= col("total") * percentile, col("lead"))).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    return cumulative_counts.groupBy("layout").agg(
        F.sum("n").alias("n_rows"), *quantiles
    )


def frequent_titles(listings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the normalized titles that account for at least `min_share` of all valid listings.

    Counts are partially aggregated before the shuffle, so the most frequent titles do not cause skew.
    """
    valid_listings = filter_valid_listings(listings)
    raw_title_counts = valid_listings.groupBy("title").count()
    title_counts = raw_title_counts.groupBy(
        normalize_title(col("title")).alias("title")
    ).agg(F.sum("count").alias("n_listings"))
    total = raw_title_counts.agg(F.sum("count")).scalar()
    return title_counts.filter(col("n_listings") / total >= min_share)


def _sketch_table(spark: SparkSession, output_path: str) -> StoredTable:
    return StoredTable.by_run(spark, f"{output_path}/act_sketches", ACT_SKETCHES)
