"""Streaming publishing: keep each city's CSV file in sync with its latest usable run as pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gigboard import schemas
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.operators.grid import (
    MAX_ROWS,
    build_schedules,
    latest_schedule_columns,
    nonempty_sources,
    flatten_schedules,
)
from gigboard.operators.runs import enabled
from gigboard.schemas import TEXT, WALL_CLOCK, schema
from gigboard.sources.files import make_folder
from gigboard.sources.grid_files import (
    grid_csv_sink,
    grid_scan_or_empty,
    fill_missing_schedules,
    with_published_text,
)
from gigboard.sources.snapshots import filter_by_feeds
from gigboard.sources.store import BUCKETS, StoredTable
from gigboard.sources.tables import read_table, list_run_keys
from gigboard.streaming.arrivals import Arrivals
from gigboard.streaming.extract import StreamedListings, process_page_batch
from gigboard.workspace import materialize

_SHOWN = schema(city=TEXT, as_of=WALL_CLOCK)


def start_refresh_stream(
    spark: SparkSession,
    arrivals: Arrivals,
    registry: str,
    out: str,
    layouts: Layouts = BUILT_IN,
    limit: int = MAX_ROWS,
) -> StreamingQuery:
    """Start a stream that overwrites the file in `out/csv` for every city affected by a micro-batch.

    Each city publishes its latest run with at least one usable source, based on all pages ingested so far. A
    late-arriving older run therefore has no effect, while a late failed page can roll a city back to an earlier
    run or, if there is none, to a header-only file.
    """
    make_folder(spark, f"{out}/csv")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        sources = read_table(session, registry, schemas.SOURCES)
        listings = StreamedListings(session, out)
        published_runs = _published_runs_table(session, out)
        feeds, runs = process_page_batch(
            batch_df, batch_id, sources, arrivals.progress, listings, layouts
        )

        published_runs.recover()
        cities = filter_by_feeds(enabled(sources), feeds).select("city").distinct()
        previous_runs = materialize(cities.join(published_runs.read(), "city", "left"))
        schedules = _latest_schedules(
            listings,
            sources.join(previous_runs, "city", "semi"),
            previous_runs,
            runs,
            limit,
        )
        to_publish = materialize(fill_missing_schedules(previous_runs, schedules))
        grid_csv_sink(to_publish, f"{out}/csv")
        published_runs.upsert(to_publish, ["city"])

    return arrivals.start(
        arrivals.read(spark, schemas.SNAPSHOTS).writeStream.foreachBatch(publish_batch)
    )


def read_published_grid(spark: SparkSession, out: str) -> DataFrame:
    """Read the rows of the stream's published CSV files, along with each city's published run."""
    return flatten_schedules(
        grid_scan_or_empty(
            with_published_text(_published_runs_table(spark, out).read(), f"{out}/csv")
        )
    )


def _latest_schedules(
    listings: StreamedListings,
    sources: DataFrame,
    published_runs: DataFrame,
    affected_runs: list[str],
    limit: int,
) -> DataFrame:
    """Build the latest schedule per city. Reads only affected and published runs unless a city has to roll back."""
    for runs in ([*affected_runs, *list_run_keys(published_runs.dropna())], None):
        candidates = listings.read(runs, sources)
        columns = materialize(
            latest_schedule_columns(nonempty_sources(candidates, sources))
        )
        joined_df = published_runs.dropna().join(
            columns.select("city", col("as_of").alias("newest")), "city", "left"
        )
        if joined_df.filter("newest IS NULL OR newest < as_of").isEmpty():
            break
    return build_schedules(candidates, columns, limit)


def _published_runs_table(spark: SparkSession, out: str) -> StoredTable:
    """Return the table that maps each city to its published run, or to null if it has none."""
    return StoredTable.hashed(spark, f"{out}/shown", _SHOWN, "city", BUCKETS)
