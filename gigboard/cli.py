"""Command-line interface: run as `python -m gigboard <job> ...` or with `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from gigboard import queries, schemas
from gigboard.layouts import BUILT_IN, Layout
from gigboard.layouts.extra import named_layout
from gigboard.models.layout_rules import LayoutRepair
from gigboard.operators.display import TABLE_CLASSES
from gigboard.operators.grid import MAX_ROWS, SlotOrder
from gigboard.operators.runs import OnError
from gigboard.plans.archive import compact_archive, load_delivery
from gigboard.plans.backfill import run_backfill
from gigboard.plans.cleaning import run_cleaning, run_quarantine, run_source_report
from gigboard.plans.current import merge_current_listings
from gigboard.plans.discovery import discover_calendars
from gigboard.plans.expiry import expire_archive
from gigboard.plans.extract import run_extraction
from gigboard.plans.history import merge_listing_history
from gigboard.plans.nightly import run_nightly
from gigboard.plans.publish import (
    export_day_fragments,
    publish_latest_grids,
    render_schedule_pages,
)
from gigboard.plans.rebuild import rebuild_from_archive
from gigboard.plans.recovery import recover_redesigned_runs
from gigboard.plans.restatement import restate_outputs
from gigboard.plans.rollout import roll_out_layouts
from gigboard.session import build_session
from gigboard.sources.grid_files import read_published
from gigboard.sources.store import BUCKETS, save
from gigboard.sources.tables import validate_columns, read_table
from gigboard.streaming.announcements import (
    start_link_detail_stream,
    start_new_show_stream,
)
from gigboard.streaming.arrivals import Arrivals
from gigboard.streaming.extract import compact_page_stream, start_extract_stream
from gigboard.streaming.monitors import (
    start_fetch_window_stream,
    start_source_health_stream,
)
from gigboard.streaming.refresh import start_refresh_stream

ExtraLayouts = Sequence[tuple[str, Layout]]

# Each job parameter maps to a CLI option; parameters without a default are required.
OPTIONS = {
    "archive": {"help": "table of fetched pages"},
    "registry": {"help": "table of sources"},
    "listings": {"help": "table of listings"},
    "raw_shows": {"help": "table of raw records"},
    "published": {
        "help": "folder of published CSV files, or a .parquet table of such files"
    },
    "delivery": {"help": "Parquet files of newly fetched pages"},
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "data": {"help": "folder that holds the input tables as <name>.parquet"},
    "out": {"help": "output folder"},
    "progress": {"help": "folder in which this stream keeps its progress"},
    "interval": {"help": "keep running and look for files this often, like '1 minute'"},
    "run": {
        "help": "the run's as_of, like 2024-01-02T03:00:02",
        "type": datetime.fromisoformat,
    },
    "limit": {"help": "rows per schedule", "type": int},
    "order": {"help": "order of a day's rows", "choices": ("label", "night")},
    "on_error": {"help": "what a bad record discards", "choices": ("source", "row")},
    "classes": {"help": "style classes of the table", "nargs": "*"},
    "layouts": {
        "help": "further page designs, each NAME=module:ATTRIBUTE or NAME=learnt-rules.json",
        "nargs": "+",
        "type": named_layout,
    },
    "buckets": {
        "help": "partitions of the stored table, fixed when it is made",
        "type": int,
    },
    "retention_hours": {
        "help": "how long before the newest run every crawl is kept",
        "type": float,
    },
    "min_share": {
        "help": "share of superseded pages above which a run is rewritten",
        "type": float,
    },
    "force": {"help": "also redo runs that are up to date", "action": "store_true"},
    "name": {"help": "name of a function in gigboard.queries"},
}

INPUT_TABLES = {
    "archive": schemas.SNAPSHOTS,
    "registry": schemas.SOURCES,
    "listings": schemas.LISTINGS,
    "raw_shows": schemas.RAW_SHOWS,
}


def nightly(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    run: datetime | None = None,
    limit: int = MAX_ROWS,
    order: SlotOrder = "label",
    layouts: ExtraLayouts = (),
) -> None:
    """Publish every city's schedule, as CSV and HTML, from one run's pages."""
    run_nightly(
        spark,
        archive,
        registry,
        out,
        run,
        _with_built_in_layouts(layouts),
        limit,
        order,
    )


def extract(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    run: datetime | None = None,
    layouts: ExtraLayouts = (),
) -> None:
    """Extract a listings table from archived pages for downstream jobs, and quarantine failed pages."""
    run_extraction(spark, archive, registry, out, run, _with_built_in_layouts(layouts))


def rebuild(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    layouts: ExtraLayouts = (),
    buckets: int = BUCKETS,
) -> None:
    """Rebuild the listings, report, schedules, current calendars and history from archived pages."""
    save(
        rebuild_from_archive(
            spark, archive, registry, out, _with_built_in_layouts(layouts), buckets
        ),
        f"{out}/summary",
    )


def restate(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    layouts: ExtraLayouts = (),
) -> None:
    """Correct an earlier rebuild's outputs for late-arriving pages and registry changes, and log each correction."""
    restate_outputs(spark, archive, registry, out, _with_built_in_layouts(layouts))


def roll_out(
    spark: SparkSession, archive: str, registry: str, out: str, layouts: ExtraLayouts
) -> None:
    """Run the nightly job with additional layouts, and report what they change in each city."""
    save(
        roll_out_layouts(spark, archive, registry, out, dict(layouts)), f"{out}/rollout"
    )


def learn_layouts(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    layouts: ExtraLayouts = (),
) -> None:
    """Learn extraction rules for every redesigned site, and write one JSON file per feed for use with --layouts."""
    pages = read_table(spark, archive, schemas.SNAPSHOTS)
    sources = read_table(spark, registry, schemas.SOURCES)
    LayoutRepair(pages, sources, _with_built_in_layouts(layouts)).save_layouts(out)


def recover(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    layouts: ExtraLayouts = (),
) -> None:
    """Recover shows from redesigned HTML, JSON and detail-page sites, and save their new layouts."""
    recover_redesigned_runs(
        spark, archive, registry, out, _with_built_in_layouts(layouts)
    )


def discover(spark: SparkSession, archive: str, registry: str, out: str) -> None:
    """Extract shows from any site's pages without a predefined layout, and save each site's inferred layout."""
    discover_calendars(spark, archive, registry, out)


def backfill(
    spark: SparkSession,
    listings: str,
    registry: str,
    out: str,
    limit: int = MAX_ROWS,
    force: bool = False,
) -> None:
    """Build the schedule of every past run from stored listings."""
    run_backfill(spark, listings, registry, out, limit, force=force)


def publish_csv(
    spark: SparkSession, listings: str, registry: str, out: str, limit: int = MAX_ROWS
) -> None:
    """Publish every city's latest schedule, as CSV, from stored listings."""
    publish_latest_grids(spark, listings, registry, out, limit)


def render_pages(
    spark: SparkSession,
    published: str,
    out: str,
    classes: Sequence[str] = TABLE_CLASSES,
) -> None:
    """Render every city's schedule page from its latest published file."""
    render_schedule_pages(read_published(spark, published), out, classes)


def export_days(
    spark: SparkSession,
    published: str,
    out: str,
    classes: Sequence[str] = TABLE_CLASSES,
) -> None:
    """Export every day of every published file as an HTML table."""
    export_day_fragments(read_published(spark, published), out, classes)


def load_archive(
    spark: SparkSession, delivery: str, out: str, buckets: int | None = None
) -> None:
    """Merge a delivery of fetched pages into the archive in the output folder."""
    load_delivery(
        spark.read.option("mergeSchema", True).parquet(delivery), out, buckets
    )


def compact(spark: SparkSession, archive: str, min_share: float = 0.1) -> None:
    """Drop superseded page versions from a stored archive."""
    compact_archive(spark, archive, min_share)


def expire(
    spark: SparkSession,
    archive: str,
    registry: str,
    retention_hours: float,
    out: str,
    layouts: ExtraLayouts = (),
) -> None:
    """Drop expired crawls from an archive, except those backing a club's last good calendar, and report on all crawls."""
    expiry_report = expire_archive(
        spark,
        archive,
        registry,
        timedelta(hours=retention_hours),
        _with_built_in_layouts(layouts),
    )
    save(expiry_report, f"{out}/expiry")


def merge_current(
    spark: SparkSession, listings: str, out: str, buckets: int = BUCKETS
) -> None:
    """Merge complete runs into the table of every source's latest good calendar."""
    merge_current_listings(read_table(spark, listings, schemas.LISTINGS), out, buckets)


def merge_history(
    spark: SparkSession, listings: str, out: str, buckets: int = BUCKETS
) -> None:
    """Merge complete runs into the history of when each show was listed."""
    merge_listing_history(read_table(spark, listings, schemas.LISTINGS), out, buckets)


def clean(spark: SparkSession, raw_shows: str, out: str) -> None:
    """Clean raw records into typed shows, and quarantine invalid records."""
    run_cleaning(read_table(spark, raw_shows, schemas.RAW_SHOWS), out)


def quarantine(
    spark: SparkSession, listings: str, out: str, on_error: OnError = "source"
) -> None:
    """Split listings into valid and quarantined records."""
    run_quarantine(read_table(spark, listings, schemas.LISTINGS), out, on_error)


def source_report(spark: SparkSession, listings: str, registry: str, out: str) -> None:
    """Report which sources succeeded, returned no shows or failed in each run."""
    run_source_report(
        read_table(spark, listings, schemas.LISTINGS),
        read_table(spark, registry, schemas.SOURCES),
        out,
    )


def stream_refresh(
    spark: SparkSession,
    arrivals: str,
    registry: str,
    out: str,
    progress: str,
    interval: str | None = None,
    layouts: ExtraLayouts = (),
) -> None:
    """Republish each city's CSV file as pages arrive."""
    pages = Arrivals(arrivals, progress, interval=interval)
    start_refresh_stream(
        spark, pages, registry, out, _with_built_in_layouts(layouts)
    ).awaitTermination()


def stream_extract(
    spark: SparkSession,
    arrivals: str,
    registry: str,
    out: str,
    progress: str,
    interval: str | None = None,
    layouts: ExtraLayouts = (),
) -> None:
    """Keep a table of extracted listings up to date as pages arrive."""
    pages = Arrivals(arrivals, progress, interval=interval)
    start_extract_stream(
        spark, pages, registry, out, _with_built_in_layouts(layouts)
    ).awaitTermination()


def compact_stream(spark: SparkSession, out: str, progress: str) -> None:
    """Compact the listings and the page log of a stopped page stream into one folder per run."""
    compact_page_stream(spark, out, progress)


def stream_fetches(
    spark: SparkSession,
    arrivals: str,
    out: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Count incoming fetches in sliding windows."""
    start_fetch_window_stream(
        spark, Arrivals(arrivals, progress, interval=interval), out
    ).awaitTermination()


def stream_links(
    spark: SparkSession,
    arrivals: str,
    out: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Join index links to their detail pages as both arrive."""
    start_link_detail_stream(
        spark, Arrivals(arrivals, progress, interval=interval), out
    ).awaitTermination()


def stream_new_shows(
    spark: SparkSession,
    arrivals: str,
    out: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Emit each new show once as listings arrive."""
    start_new_show_stream(
        spark, Arrivals(arrivals, progress, interval=interval), out
    ).awaitTermination()


def stream_health(
    spark: SparkSession,
    arrivals: str,
    out: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Keep every source's status up to date as listings arrive."""
    start_source_health_stream(
        spark, Arrivals(arrivals, progress, interval=interval), out
    ).awaitTermination()


def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a named query, and show its first rows or write the result as a new table."""
    result = queries.find(name)(spark, data)
    if out:
        result.write.parquet(out)
    else:
        result.show(truncate=60)


def _with_built_in_layouts(layouts: ExtraLayouts) -> dict[str, Layout]:
    return {**BUILT_IN, **dict(layouts)}


JOBS: tuple[Callable[..., None], ...] = (
    nightly,
    extract,
    rebuild,
    restate,
    roll_out,
    learn_layouts,
    recover,
    discover,
    backfill,
    publish_csv,
    render_pages,
    export_days,
    load_archive,
    compact,
    expire,
    merge_current,
    merge_history,
    clean,
    quarantine,
    source_report,
    stream_refresh,
    stream_extract,
    compact_stream,
    stream_fetches,
    stream_links,
    stream_new_shows,
    stream_health,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gigboard", description="Club calendars in, one schedule per city out."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gigboard").setLevel(logging.INFO)
    spark = build_session()
    for name in INPUT_TABLES.keys() & options.keys():
        validate_columns(spark, options[name], INPUT_TABLES[name])
    options.pop("job")(spark, **options)
