"""Maintain the table of listings from each source's latest successful run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigboard.operators.runs import SOURCE_RUN_KEY, latest_ok_runs, ok_runs
from gigboard.schemas import DATE, INT, LONG, TEXT, WALL_CLOCK, schema
from gigboard.sources.store import BUCKETS, StoredTable
from gigboard.workspace import prepare_for_skew_join

CURRENT_LISTINGS = schema(
    snapshot_id=LONG,
    pos=INT,
    source=TEXT,
    as_of=WALL_CLOCK,
    date=DATE,
    start_minute=INT,
    start_time=TEXT,
    title=TEXT,
)


def merge_current_listings(
    batch: DataFrame, table_path: str, buckets: int = BUCKETS
) -> DataFrame:
    """Upsert complete runs of listings into the table at `table_path` and return its rows.

    A newer successful run replaces a source's entire calendar, which removes cancelled shows. Failed, duplicate
    and older runs are ignored.
    """
    table = StoredTable.by_source(
        batch.sparkSession, table_path, CURRENT_LISTINGS, buckets
    )
    table.recover()
    stored_runs = table.read().groupBy("source").agg(F.max("as_of").alias("held_as_of"))
    newer_runs = (
        latest_ok_runs(batch)
        .join(stored_runs, "source", "left")
        .filter("held_as_of IS NULL OR held_as_of < as_of")
    )
    updates = (
        batch.select(*CURRENT_LISTINGS.names)
        .join(newer_runs, SOURCE_RUN_KEY, "left_semi")
        .distinct()
    )
    table.upsert(updates, ["source"])
    return table.read()


def restate_current_listings(
    listings: DataFrame,
    sources: DataFrame | None,
    table_path: str,
    buckets: int = BUCKETS,
    successful_runs: DataFrame | None = None,
) -> DataFrame:
    """Recompute the calendars of `sources` (all if None) from their full listings, and return the table's rows.

    Unlike a merge, this can retract runs: a source reverts to an earlier run, or is removed if none succeeded.
    Pass `successful_runs` to reuse a precomputed `ok_runs(listings)`.
    """
    table = StoredTable.by_source(
        listings.sparkSession, table_path, CURRENT_LISTINGS, buckets
    )
    latest_runs = (
        (ok_runs(listings) if successful_runs is None else successful_runs)
        .groupBy("source")
        .agg(F.max("as_of").alias("as_of"))
    )
    runs = prepare_for_skew_join(
        latest_runs if sources is None else latest_runs.join(sources, "source", "semi")
    )
    table.replace(
        sources,
        listings.select(*CURRENT_LISTINGS.names)
        .join(runs, SOURCE_RUN_KEY, "semi")
        .distinct(),
    )
    return table.read()
