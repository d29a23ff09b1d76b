"""Models that predict whether a show is withdrawn and whether it sells out."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    bool_and,
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    dayname,
    get,
    greatest,
    hour,
    inline,
    lead,
    lit,
    log,
    rint,
    sort_array,
    struct,
    transform,
    when,
)

from gigboard.functions.arrays import let
from gigboard.functions.text import normalize_title, is_act, title_after_hyphen
from gigboard.models.training import split_by_feed, fit_predict_probability
from gigboard.operators.runs import SHOW_KEY, SOURCE_RUN_KEY, is_valid_listing
from gigboard.sources.json_feed import json_feed_scan
from gigboard.sources.tables import list_runs, wall_clock
from gigboard.workspace import prepare_for_skew_join, materialize, stage

# Smoothing prior for a source's withdrawal rate: 2 of 200 shows. Observed history soon outweighs it.
_PRIOR_WITHDRAWN, _PRIOR_SHOWS = 2, 200

# A run covers dates from its run date up to but excluding its last listed date, which may be incomplete.
_IS_COVERED = "date >= CAST(next.as_of AS DATE) AND date < next.last_date"


def withdrawal_risk(listings: DataFrame, test_runs: int = 5) -> DataFrame:
    """Return each show covered by its source's next successful run, with its `withdrawn` label and predicted `risk`.

    The last `test_runs` runs are held out. The features are weekday, billing category, lead time, whether the show
    is newly listed, and the source's withdrawal rate over earlier runs.
    """
    return _score_withdrawals(
        listings, _build_show_observations(listings).filter(_IS_COVERED), test_runs
    )


def predict_withdrawal_risk(listings: DataFrame) -> DataFrame:
    """Predict the `risk` that each upcoming show in a source's latest successful run is withdrawn by the next run.

    Fits the same model as `withdrawal_risk` on all past runs and scores the shows whose outcome is not yet known.
    """
    observations = _build_show_observations(listings).filter(
        f"({_IS_COVERED}) OR (next IS NULL AND date >= CAST(as_of AS DATE))"
    )
    return (
        _score_withdrawals(listings, observations, test_runs=0)
        .filter("withdrawn IS NULL")
        .drop("split", "withdrawn")
    )


def sold_out_model(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Predict the probability (`chance`) that each ticket feed event is sold out, including unlabeled events."""
    start = col("wall_clock")
    features = {
        "weekday": dayname(start.cast("date")),
        "hour": hour(start).cast("string"),
        "billing": _billing_category(
            coalesce(title_after_hyphen(col("name")), "name", lit(""))
        ),
        "lead": _lead_time_bucket(start.cast("date")),
    }
    events = (
        json_feed_scan(snapshots, sources)
        .filter(start.isNotNull())
        .withColumns(features)
    )
    events = split_by_feed(events, snapshots, col("sold_out"), test_every=3)
    output_columns = ["snapshot_id", "pos", "split", "sold_out"]
    features_df = materialize(events.select(*output_columns, *features))
    return fit_predict_probability(
        features_df, "sold_out", list(features), "chance"
    ).select(*output_columns, "chance")


def _score_withdrawals(
    listings: DataFrame, observations: DataFrame, test_runs: int
) -> DataFrame:
    features = {
        "weekday": dayname("date"),
        "billing": _billing_category(col("title")),
        "lead": _lead_time_bucket(col("date")),
    }
    outcomes = stage(observations.drop("next").withColumns(features), "withdrawals")
    history_window = (
        Window.partitionBy("source")
        .orderBy("as_of")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def cumulative_sum(count: Column, prior: int) -> Column:
        return coalesce(F.sum(count).over(history_window), lit(0)) + prior

    smoothed_rate = cumulative_sum(
        col("n_withdrawn"), _PRIOR_WITHDRAWN
    ) / cumulative_sum(col("n_shows"), _PRIOR_SHOWS)
    source_rates = (
        outcomes.groupBy(*SOURCE_RUN_KEY)
        .agg(count_if("withdrawn").alias("n_withdrawn"), F.count("*").alias("n_shows"))
        .select(
            *SOURCE_RUN_KEY, (rint(log(smoothed_rate) * 5) / 5).alias("source_record")
        )
    )
    is_held_out = col("as_of").isin(
        *map(wall_clock, list_runs(listings)[::-1][:test_runs])
    )
    split = when(is_held_out, "test").otherwise("train")
    features_df = stage(
        outcomes.join(prepare_for_skew_join(source_rates), SOURCE_RUN_KEY),
        "withdrawal-features",
    ).withColumn("split", split)
    return fit_predict_probability(
        features_df, "withdrawn", [*features, "is_new", "source_record"], "risk"
    ).select(
        *SOURCE_RUN_KEY, "date", "start_minute", "title", "split", "withdrawn", "risk"
    )


def _build_show_observations(listings: DataFrame) -> DataFrame:
    """Return one row per show and successful run, with the source's `next` successful run.

    `withdrawn` is true if the show is missing from the next run, and null if there is no next run.
    """
    run_window = Window.partitionBy("source").orderBy("as_of")
    runs = (
        listings.groupBy(*SOURCE_RUN_KEY)
        .agg(bool_and(is_valid_listing()).alias("ok"), F.max("date").alias("last_date"))
        .filter("ok")
        .select(
            *SOURCE_RUN_KEY,
            lead(struct("as_of", "last_date")).over(run_window).alias("next"),
        )
    )
    # Join first so listings are shuffled in page order, which compresses well. collect_set then removes duplicates.
    shows = (
        listings.select("as_of", *SHOW_KEY)
        .join(prepare_for_skew_join(runs), SOURCE_RUN_KEY)
        .groupBy(*SHOW_KEY)
        .agg(sort_array(collect_set(struct("as_of", "next"))).alias("runs"))
    )

    def build_observation(run: Column, i: Column) -> Column:
        is_in_next_run = get("runs", i + 1)["as_of"].eqNullSafe(run["next"]["as_of"])
        return run.withField(
            "withdrawn", when(run["next"].isNotNull(), ~is_in_next_run)
        ).withField("is_new", i == 0)

    return shows.select(*SHOW_KEY, inline(transform("runs", build_observation)))


def _billing_category(title: Column) -> Column:
    """Return the normalized title for a placeholder, `guest` for an act with a featured guest, or else `act`."""
    return let(
        normalize_title(title),
        lambda normalized: when(~is_act(normalized), normalized)
        .when(normalized.contains(" feat. "), "guest")
        .otherwise("act"),
    )


def _lead_time_bucket(date: Column) -> Column:
    """Return the weeks from the run to `date`, in buckets that start two days wide and widen with lead time."""
    days = greatest(datediff(date, col("as_of").cast("date")), lit(0))
    return rint(30 * asinh(days / 60)) * 2 / 7
