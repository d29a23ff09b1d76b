"""Validation of listings and source runs.

A listing is *valid* if it has no error and a non-null date, time and title. A source's run is *ok* if it has
listings and all are valid: one invalid record means the page was misparsed, so the rest are unreliable too.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    bit_or,
    bool_and,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    shiftright,
    split,
    stack,
    struct,
    when,
)

from gigboard.functions.arrays import once
from gigboard.functions.text import normalize_title, is_act
from gigboard.sources.tables import list_runs
from gigboard.workspace import prepare_for_skew_join, task_count

SOURCE_RUN_KEY = ["source", "as_of"]
SHOW_KEY = ["source", "date", "start_minute", "title"]

OnError = Literal["source", "row"]


def is_valid_listing() -> Column:
    return expr(
        "error IS NULL AND date IS NOT NULL AND start_minute IS NOT NULL"
        " AND start_time IS NOT NULL AND title IS NOT NULL"
    )


def enabled(sources: DataFrame) -> DataFrame:
    """Return the enabled sources. A null flag counts as disabled."""
    return sources.filter(col("enabled"))


def join_registry(df: DataFrame, sources: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows of enabled sources and add the given registry columns.

    The registry grows with the data, so there is no broadcast hint: Spark broadcasts it while it is small,
    and otherwise uses a shuffle join and splits the skewed partitions.
    """
    return df.join(enabled(sources).select("source", *columns), "source")


def filter_valid_listings(listings: DataFrame) -> DataFrame:
    return listings.filter(is_valid_listing())


def repartition_by_page(listings: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition listings by page, so that deduplication runs within each partition without another shuffle."""
    return listings.repartition(n_tasks, "snapshot_id")


def deduplicate_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns, deduplicated per record. A show listed twice on a page counts as two records."""
    return (
        listings.select(*dict.fromkeys(["snapshot_id", "pos", *columns]))
        .distinct()
        .select(*columns)
    )


def count_records(listings: DataFrame, *key: str) -> DataFrame:
    """Count the distinct records per `key` as `n_rows`, using 64-bit bitmaps of each page's positions."""
    return (
        _count_records_per_block(listings, *key)
        .groupBy(*key)
        .agg(F.sum("n_records").alias("n_rows"))
    )


def _count_records_per_block(listings: DataFrame, *key: str) -> DataFrame:
    """Return the distinct count `n_records` and the minimum `pos` per `key`, page and block of 64 positions."""
    pos_bit = expr("shiftleft(1L, coalesce(pos, 0) & 63)")
    blocks = listings.groupBy(*key, "snapshot_id", shiftright("pos", 6))
    return blocks.agg(
        bit_count(bit_or(pos_bit)).alias("n_records"), F.min("pos").alias("pos")
    )


def normalize_titles_to_acts(listings: DataFrame) -> DataFrame:
    """Replace `title` with the normalized `act` name, dropping placeholders."""
    return (
        listings.withColumn("act", once(normalize_title(col("title"))))
        .filter(is_act(col("act")))
        .drop("title")
    )


def distinct_sets(listings: DataFrame) -> DataFrame:
    """Return distinct `(source, date, start_minute, act)`. Runs repeat titles, so deduplicate before normalizing."""
    return normalize_titles_to_acts(
        filter_valid_listings(listings).select(*SHOW_KEY).distinct()
    ).distinct()


def run_ok_flags(listings: DataFrame) -> DataFrame:
    """Return `(source, as_of, ok)` for every run in which a source has listings."""
    return listings.groupBy(*SOURCE_RUN_KEY).agg(
        bool_and(is_valid_listing()).alias("ok")
    )


def ok_runs(listings: DataFrame) -> DataFrame:
    return run_ok_flags(listings).filter("ok").drop("ok")


def failed_runs(listings: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        listings.filter(~is_valid_listing()).select(*SOURCE_RUN_KEY).distinct()
    )


def with_neighbour_runs(runs: DataFrame, owner: str = "source") -> DataFrame:
    """Add `previous_as_of` and `next_as_of` to a table with one row per `owner` value and run."""
    window = Window.partitionBy(owner).orderBy("as_of")
    return runs.withColumns(
        {
            "previous_as_of": lag("as_of").over(window),
            "next_as_of": lead("as_of").over(window),
        }
    )


def explode_run_comparisons(df: DataFrame) -> DataFrame:
    """Emit each row once for the comparison with the previous run and once for the comparison with the next.

    `df` has the columns of `with_neighbour_runs`. In the result, `previous_as_of` and `as_of` identify the
    comparison and `is_later` the row's side, so a single aggregation can replace a full outer self-join.
    """
    sides = stack(
        lit(2), "previous_as_of", "as_of", lit(True), "as_of", "next_as_of", lit(False)
    )
    other_cols = [
        name
        for name in df.columns
        if name not in ("previous_as_of", "as_of", "next_as_of")
    ]
    stacked = df.select(*other_cols, sides.alias("previous_as_of", "as_of", "is_later"))
    return stacked.dropna(subset=["previous_as_of", "as_of"])


def filter_to_ok_runs(listings: DataFrame) -> DataFrame:
    """Keep the listings of ok runs. Failed runs are rare, so they are the small side of the anti join."""
    return filter_valid_listings(listings).join(
        failed_runs(listings), SOURCE_RUN_KEY, "left_anti"
    )


def latest_ok_runs(listings: DataFrame) -> DataFrame:
    return ok_runs(listings).groupBy("source").agg(F.max("as_of").alias("as_of"))


def current_calendars(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shows of each enabled source's latest ok run, including duplicates, with `city` and `venue`."""
    runs = join_registry(latest_ok_runs(listings), sources, "city", "venue")
    return listings.select("as_of", *SHOW_KEY).join(runs, SOURCE_RUN_KEY)


def quarantine_sources(listings: DataFrame, on_error: OnError = "source") -> DataFrame:
    """Deduplicate records and add a `verdict`: `bad` (invalid), `discarded` (valid, but in a failed run) or `kept`.

    With `on_error="row"`, valid records are never discarded.
    """
    if on_error not in ("source", "row"):
        raise ValueError(f"on_error must be 'source' or 'row', not {on_error!r}")
    records = listings
    verdict = when(~is_valid_listing(), "bad")
    if on_error == "source":
        # Failed runs are few, so use them as the build side of a hash join and avoid sorting the records.
        failed = (
            failed_runs(listings)
            .withColumn("run_failed", lit(True))
            .hint("shuffle_hash")
        )
        records = records.join(failed, SOURCE_RUN_KEY, "left")
        verdict = verdict.when(col("run_failed"), "discarded")
    classified = records.select(
        *listings.columns, verdict.otherwise("kept").alias("verdict")
    )
    return repartition_by_page(classified, task_count(listings)).distinct()


def expected_runs(
    listings: DataFrame, sources: DataFrame, runs: Sequence[datetime] | None = None
) -> DataFrame:
    """Return `(source, as_of, city)` for every enabled source in each of `runs` (default: all runs with listings)."""
    runs = list_runs(listings) if runs is None else runs
    run_timestamps = array_remove(
        split(lit(",".join(run.isoformat() for run in runs)), ","), ""
    )
    as_of = explode(run_timestamps.cast("array<timestamp_ntz>"))
    return enabled(sources).select("source", as_of.alias("as_of"), "city")


def source_run_report(
    listings: DataFrame, sources: DataFrame, runs: Sequence[datetime] | None = None
) -> DataFrame:
    """Report each enabled source's status per run (`ok`, `empty` or `failed`), with counts and its first error."""
    block_counts = _count_records_per_block(
        listings.withColumn("good", is_valid_listing()),
        *SOURCE_RUN_KEY,
        "good",
        "error",
    )
    counts = block_counts.groupBy(*SOURCE_RUN_KEY).agg(
        *run_count_aggregates(col("good"), col("n_records"))
    )
    return with_run_status(expected_runs(listings, sources, runs), counts)


def run_count_aggregates(is_valid: Column, n_records: Column | int = 1) -> list[Column]:
    """Return count and first-error aggregates for a source's run. Rows must be deduplicated; each counts as `n_records`."""
    earliest_error = F.min(
        when(col("error").isNotNull(), struct("snapshot_id", "pos", "error"))
    )
    return [
        F.sum(when(is_valid, n_records).otherwise(0)).alias("n_rows"),
        F.sum(when(~is_valid, n_records).otherwise(0)).alias("n_errors"),
        earliest_error["error"].alias("first_error"),
    ]


def with_run_status(expected: DataFrame, counts: DataFrame) -> DataFrame:
    """Build `source_run_report` rows from `expected_runs` and the `run_count_aggregates` of each source and run."""
    status = (
        when(col("n_errors") > 0, "failed")
        .when(col("n_rows") > 0, "ok")
        .otherwise("empty")
    )
    return (
        expected.join(counts, SOURCE_RUN_KEY, "left")
        .fillna(0, ["n_rows", "n_errors"])
        .select(
            *SOURCE_RUN_KEY,
            "city",
            status.alias("status"),
            "n_rows",
            "n_errors",
            "first_error",
        )
    )
