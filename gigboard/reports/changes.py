"""Calendar changes between runs. Only successful runs are compared, so a failure never looks like a cancellation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, when

from gigboard.functions.arrays import non_empty, collect_sorted_list
from gigboard.operators.runs import (
    SHOW_KEY,
    SOURCE_RUN_KEY,
    explode_run_comparisons,
    ok_runs,
    with_neighbour_runs,
)
from gigboard.workspace import task_count


def schedule_changes(listings: DataFrame) -> DataFrame:
    """Return the upcoming slots `added`, `removed` or `retitled` between a source's consecutive successful runs.

    A single shuffle, with a partition count that scales with the table, co-locates all runs of a slot. Runs are
    compared per title, so a slot with many titles is collected into one row only if it has changed.
    """
    shows = _shows_in_ok_runs(listings).repartition(
        task_count(listings), "source", "date", "start_minute"
    )
    comparisons = explode_run_comparisons(shows).filter(
        col("date") >= col("as_of").cast("date")
    )
    slot_key = [*SOURCE_RUN_KEY, "date", "start_minute", "previous_as_of"]
    title_presence = comparisons.groupBy(*slot_key, "title").agg(
        bool_or(~col("is_later")).alias("old"), bool_or("is_later").alias("new")
    )
    changed_slots = (
        title_presence.withColumn(
            "changed",
            bool_or(col("old") != col("new")).over(Window.partitionBy(*slot_key)),
        )
        .filter("changed")
        .groupBy(*slot_key)
        .agg(
            *(
                collect_sorted_list(when(col(side), col("title"))).alias(
                    f"{side}_titles"
                )
                for side in ("old", "new")
            )
        )
    )
    old_titles = col("old_titles")
    new_titles = col("new_titles")
    change_type = (
        when(~non_empty(old_titles), "added")
        .when(~non_empty(new_titles), "removed")
        .otherwise("retitled")
    )
    return changed_slots.select(
        *slot_key, change_type.alias("change"), old_titles, new_titles
    )


def final_programme(listings: DataFrame) -> DataFrame:
    """Return each club's shows per date, as listed in its last successful run on or before that date.

    A run is effective from its own date until the next run's date, which reduces the as-of join to a per-row
    predicate. `notice_days` is the number of days between a show's first listing and its date.
    """
    date = col("date")
    next_run_date = col("next_as_of").cast("date")
    is_effective_run = (col("as_of").cast("date") <= date) & (
        next_run_date.isNull() | (date < next_run_date)
    )
    return (
        _shows_in_ok_runs(listings)
        .groupBy(*SHOW_KEY)
        .agg(
            F.max(when(is_effective_run, col("as_of"))).alias("deciding_run"),
            F.min("as_of").alias("first_seen"),
        )
        .filter("deciding_run IS NOT NULL")
        .withColumnRenamed("deciding_run", "as_of")
        .withColumn("notice_days", datediff(date, col("first_seen").cast("date")))
    )


def _shows_in_ok_runs(listings: DataFrame) -> DataFrame:
    """Return shows from successful runs with their previous and next runs, using a hash join to avoid a sort."""
    runs = with_neighbour_runs(ok_runs(listings)).hint("shuffle_hash")
    return listings.select("as_of", *SHOW_KEY).join(runs, SOURCE_RUN_KEY)
