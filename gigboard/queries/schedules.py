"""Queries that build, publish and render city schedules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from gigboard.layouts.extra import PLAIN_TABLE
from gigboard.operators import alignment, display, grid
from gigboard.operators.runs import (
    filter_valid_listings,
    join_registry,
    deduplicate_listings,
)
from gigboard.plans.backfill import run_backfill
from gigboard.plans.nightly import run_nightly
from gigboard.plans.publish import (
    export_day_fragments,
    publish_latest_grids,
    render_schedule_pages,
)
from gigboard.plans.rollout import roll_out_layouts
from gigboard.sources import grid_files
from gigboard.sources.tables import DataFolder
from gigboard.workspace import scratch_folder, repartition_to_cores, task_count

_LISTING_COLUMNS = [
    "snapshot_id",
    "pos",
    "source",
    "as_of",
    "date",
    "start_time",
    "title",
]


def nightly_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Process the latest run from archived pages to published files, and return the grid of upcoming shows."""
    data = DataFolder(spark, folder)
    return run_nightly(
        spark,
        data.path("snapshots"),
        data.path("sources"),
        scratch_folder(spark, "nightly"),
    ).grid


def layout_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Report how adding the plain table extractor to the nightly run changes each city's published schedule."""
    data = DataFolder(spark, folder)
    out = scratch_folder(spark, "rollout")
    return roll_out_layouts(
        spark,
        data.path("snapshots"),
        data.path("sources"),
        out,
        {"plain_table": PLAIN_TABLE},
    )


def schedule_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the schedule of every past run and city from stored listings."""
    data = DataFolder(spark, folder)
    return run_backfill(
        spark,
        data.path("listings"),
        data.path("sources"),
        scratch_folder(spark, "backfill"),
    )


def grid_csv_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each city's latest schedule as a CSV file and return its contents."""
    data = DataFolder(spark, folder)
    return publish_latest_grids(
        spark, data.path("listings"), data.path("sources"), scratch_folder(spark, "csv")
    )


def schedule_page(spark: SparkSession, folder: str) -> DataFrame:
    """Render the rows of each city's schedule page from its latest published file."""
    return render_schedule_pages(
        DataFolder(spark, folder).grid_files, scratch_folder(spark, "pages")
    )


def grid_html_report(spark: SparkSession, folder: str) -> DataFrame:
    """Render each day of each published file as an HTML table."""
    return export_day_fragments(
        DataFolder(spark, folder).grid_files, scratch_folder(spark, "html")
    )


def grid_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-empty cells of all published files."""
    return grid_files.grid_csv_scan(_read_grid_files(spark, folder))


def grid_scan_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the parse status and size of each published file."""
    return grid_files.grid_file_summary(_read_grid_files(spark, folder))


def grid_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each city's latest valid file with normalized line endings and padded records, then read it back."""
    valid_files = grid_files.parse_grid_files(
        repartition_to_cores(DataFolder(spark, folder).grid_files)
    ).filter("status = 'ok'")
    out = scratch_folder(spark, "restored")
    grid_files.grid_csv_sink(grid_files.latest_files_per_city(valid_files), out)
    return grid_files.read_grid_folder(spark, out).select("city", "csv_text")


def display_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of all valid published files with their day labels."""
    rows = _read_published_rows(spark, folder, display.add_day_labels(col("rows")))
    return rows.select("file_id", "row_no", "date", "day_label", "start_time", "cells")


def date_rowspan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the HTML rowspan of the date cell for the rows of all valid published files."""
    rows = _read_published_rows(spark, folder, display.date_rowspan(col("rows")))
    return rows.select("file_id", "row_no", "date", "rowspan")


def nonempty_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the venue columns of each city's schedule in each run."""
    data = DataFolder(spark, folder)
    return grid.nonempty_sources(data.listings, data.sources)


def outer_align(spark: SparkSession, folder: str) -> DataFrame:
    """Outer-join each city's venues on slot, with one row per combination of listings in the same slot."""
    data = DataFolder(spark, folder)
    return alignment.outer_align(data.listings, data.sources)


def venue_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot upcoming listings to one row per slot, merging a venue's titles for the same slot into one cell."""
    data = DataFolder(spark, folder)
    return alignment.venue_pivot(data.listings, data.sources)


def fill_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Return `venue_pivot` with a blank cell wherever a venue has no show."""
    return venue_pivot(spark, folder).select(
        *grid.SLOT_KEY, grid.fill_blanks(col("cells")).alias("cells")
    )


def sort_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Number the upcoming slots of each schedule in published order."""
    n_tasks = task_count(DataFolder(spark, folder).listings)
    return grid.sort_schedule(
        venue_pivot(spark, folder).select(*grid.SLOT_KEY), n_tasks=n_tasks
    )


def first_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `venue_pivot` rows that fit in a published schedule, filtering out other slots before the pivot."""
    data = DataFolder(spark, folder)
    shows = join_registry(
        grid.upcoming_filter(filter_valid_listings(data.listings)), data.sources, "city"
    )
    selected_shows = shows.join(
        grid.first_slots(shows.select(*grid.SLOT_KEY).distinct()), grid.SLOT_KEY, "semi"
    )
    n_tasks = task_count(data.listings)
    slots = alignment.venue_pivot(
        selected_shows.drop("city"), data.sources, n_tasks=n_tasks
    )
    return grid.sort_schedule(slots.drop("n_venues"), n_tasks=n_tasks)


def venue_table(
    spark: SparkSession, folder: str, venue: str = "Ferrowick"
) -> DataFrame:
    """Return one venue's listings, using the lowercased venue name as the title column's name."""
    return grid.venue_table(
        DataFolder(spark, folder).listings, venue, column=venue.lower()
    )


def venue_filter(
    spark: SparkSession, folder: str, venue: str = "Ferrowick"
) -> DataFrame:
    """Return the deduplicated records listed under `venue`, including those that failed to parse."""
    return deduplicate_listings(
        grid.venue_filter(DataFolder(spark, folder).listings, venue),
        *_LISTING_COLUMNS,
        "error"
    )


def upcoming_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid listings that were still upcoming as of their run."""
    return grid.upcoming_listings(DataFolder(spark, folder).listings, *_LISTING_COLUMNS)


def _read_grid_files(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_to_cores(
        DataFolder(spark, folder).grid_files.select("file_id", "csv_text")
    )


def _read_published_rows(spark: SparkSession, folder: str, rows: Column) -> DataFrame:
    schedules = grid_files.grid_scan_or_empty(_read_grid_files(spark, folder))
    exploded_rows = schedules.select("file_id", posexplode(rows).alias("at", "row"))
    return exploded_rows.select("file_id", (col("at") + 1).alias("row_no"), "row.*")
