"""Maintain the history of when each show was listed, as a type 2 slowly changing dimension (SCD2).

Each row is a *validity interval*: consecutive successful runs of a source that all list the show. It spans from
`valid_from` to the next successful run, `valid_to`, which is null while the show is still listed.

Open intervals are partitioned by a hash of their source, and closed ones by the run that closed them. A new nightly run
therefore rewrites no closed intervals, and a late-arriving run rewrites only those that were closed after it.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    struct,
)

from gigboard.functions.arrays import last_element, non_empty, once, collect_sorted_list
from gigboard.operators.runs import (
    SHOW_KEY,
    SOURCE_RUN_KEY,
    ok_runs,
    with_neighbour_runs,
)
from gigboard.schemas import DATE, INT, TEXT, WALL_CLOCK, schema
from gigboard.sources.store import BUCKETS, StoredTable
from gigboard.sources.tables import run_key, list_run_keys
from gigboard.workspace import prepare_for_skew_join, stage

HISTORY = schema(
    source=TEXT,
    date=DATE,
    start_minute=INT,
    title=TEXT,
    valid_from=WALL_CLOCK,
    valid_to=WALL_CLOCK,
    n_runs=INT,
)
MERGED_RUNS = schema(source=TEXT, as_of=WALL_CLOCK)


def merge_listing_history(
    batch: DataFrame, out: str, buckets: int = BUCKETS
) -> DataFrame:
    """Merge complete runs of listings, in any order, into `out/history` and return its rows.

    Earlier listings are not reread: `out/runs` records which runs the history covers, which is enough to split
    an interval around a late-arriving run. It is written last, so an interrupted merge can safely be retried.
    """
    history, merged_runs = _open_history_tables(batch.sparkSession, out, buckets)
    runs = stage(_build_run_timeline(merged_runs.read(), ok_runs(batch)), "runs")
    new_runs = runs.filter("is_new")
    if affected_buckets := merged_runs.partitions_of(new_runs):
        earliest_new_key = list_run_keys(new_runs)[0]
        partitions = [
            *affected_buckets,
            *(key for key in list_run_keys(runs) if key >= earliest_new_key),
        ]
        history.rewrite(
            _extend_history(history.read(partitions), runs, batch), partitions
        )
        merged_runs.append(new_runs, affected_buckets)
    return history.read()


def restate_listing_history(
    listings: DataFrame,
    sources: DataFrame | None,
    out: str,
    buckets: int = BUCKETS,
    successful_runs: DataFrame | None = None,
) -> DataFrame:
    """Recompute the history of `sources` (all if None) from their full listings, and return the table's rows.

    Unlike a merge, this can retract runs: intervals on either side of a run that is no longer successful are merged.
    Pass `successful_runs` to reuse a precomputed `ok_runs(listings)`.
    """
    history, merged_runs = _open_history_tables(listings.sparkSession, out, buckets)
    successful_runs = (
        ok_runs(listings)
        if successful_runs is None
        else successful_runs.select(*SOURCE_RUN_KEY)
    )
    runs = stage(
        _build_run_timeline(
            merged_runs.read([]),
            (
                successful_runs
                if sources is None
                else successful_runs.join(sources, "source", "semi")
            ),
        ),
        "runs",
    )
    history.replace(
        sources, _merge_adjacent_intervals(_single_run_intervals(listings, runs))
    )
    merged_runs.replace(sources, runs)
    return history.read()


def _open_history_tables(
    spark: SparkSession, out: str, buckets: int
) -> tuple[StoredTable, StoredTable]:
    """Return the history table, after recovering any interrupted rewrite, and the table of merged runs."""
    history = StoredTable.by_source(spark, f"{out}/history", HISTORY, buckets)
    history = replace(history, key=coalesce(run_key(col("valid_to")), history.key))
    history.recover()
    return history, StoredTable.by_source(spark, f"{out}/runs", MERGED_RUNS, buckets)


def _build_run_timeline(
    existing_runs: DataFrame, incoming_runs: DataFrame
) -> DataFrame:
    """Return each successful run with its successor. Existing runs with no new run between them share a `segment`."""
    all_runs = existing_runs.withColumn("is_new", lit(False)).unionByName(
        incoming_runs.withColumn("is_new", lit(True))
    )
    runs = with_neighbour_runs(
        all_runs.groupBy(*SOURCE_RUN_KEY).agg(bool_and("is_new").alias("is_new"))
    )
    return runs.withColumn(
        "segment",
        count_if("is_new").over(Window.partitionBy("source").orderBy("as_of")),
    )


def _extend_history(history: DataFrame, runs: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply the new runs to the history. Intervals that ended before all new runs pass through without a shuffle."""
    first_new_runs = (
        runs.filter("is_new").groupBy("source").agg(F.min("as_of").alias("first_new"))
    )
    joined = history.join(prepare_for_skew_join(first_new_runs), "source", "left")
    is_unaffected = col("first_new").isNull() | (
        col("valid_to") < col("first_new")
    ).eqNullSafe(True)

    intervals = _split_at_new_runs(joined.filter(~is_unaffected), runs).unionByName(
        _single_run_intervals(batch, runs)
    )
    return (
        joined.filter(is_unaffected)
        .select(*HISTORY.names)
        .unionByName(_merge_adjacent_intervals(intervals))
    )


def _single_run_intervals(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a single-run interval for each show in each new run."""
    # The join's shuffle co-locates duplicate shows, so deduplication needs no extra shuffle.
    new_runs = (
        runs.filter("is_new").select(*SOURCE_RUN_KEY, "next_as_of").hint("shuffle_hash")
    )
    shows = (
        listings.select("as_of", *SHOW_KEY).join(new_runs, SOURCE_RUN_KEY).distinct()
    )
    return shows.select(*SHOW_KEY, "as_of", "next_as_of", lit(1)).toDF(*HISTORY.names)


def _split_at_new_runs(intervals: DataFrame, runs: DataFrame) -> DataFrame:
    segments = (
        runs.filter("NOT is_new")
        .groupBy("source", "segment")
        .agg(collect_sorted_list(struct("as_of", "next_as_of")).alias("runs"))
    )
    covered_runs = F.filter(
        "runs",
        lambda run: (run["as_of"] >= col("valid_from"))
        & (col("valid_to").isNull() | (run["as_of"] < col("valid_to"))),
    )
    subintervals = intervals.join(segments, "source").select(
        *SHOW_KEY, once(covered_runs).alias("covered")
    )
    covered_runs = col("covered")
    return (
        subintervals.filter(non_empty(covered_runs))
        .select(
            *SHOW_KEY,
            covered_runs[0]["as_of"],
            last_element(covered_runs)["next_as_of"],
            array_size(covered_runs),
        )
        .toDF(*HISTORY.names)
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    show_window = Window.partitionBy(*SHOW_KEY).orderBy("valid_from")
    return (
        intervals.withColumn(
            "after_gap",
            ~lag("valid_to").over(show_window).eqNullSafe(col("valid_from")),
        )
        .withColumn("stretch", count_if("after_gap").over(show_window))
        .groupBy(*SHOW_KEY, "stretch")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_runs").cast("int").alias("n_runs"),
        )
        .drop("stretch")
    )
