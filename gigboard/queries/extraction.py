"""Queries that extract shows from the page archive, for all layouts or for a single layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from gigboard.layouts import BUILT_IN, Layout
from gigboard.layouts.extra import PLAIN_TABLE
from gigboard.operators import extraction
from gigboard.operators.runs import enabled
from gigboard.plans.extract import run_extraction
from gigboard.sources.tables import DataFolder
from gigboard.workspace import scratch_folder

_SHOW_COLUMNS = [
    "source",
    "as_of",
    "snapshot_id",
    "date",
    "start_minute",
    "start_time",
    "title",
    "failed",
]


def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the full archive into one typed table of shows and failed pages."""
    data = DataFolder(spark, folder)
    listings = run_extraction(
        spark,
        data.path("snapshots"),
        data.path("sources"),
        scratch_folder(spark, "extraction"),
    )
    return listings.drop("pos", "error")


def listings_calendar_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from monthly calendar tables whose cells hold a date and that day's shows."""
    return _extract_for_layout(spark, folder, "calendar_cells")


def listings_paged_list(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from the first three pages of a ticket seller's paginated list."""
    return _extract_for_layout(spark, folder, "paged_list")


def listings_text_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from monthly calendars rendered as plain text."""
    return _extract_for_layout(spark, folder, "text_calendar")


def listings_range_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from cards that list day ranges."""
    return _extract_for_layout(spark, folder, "range_cards")


def listings_day_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from blocks that store their date in an HTML attribute."""
    return _extract_for_layout(spark, folder, "day_groups")


def listings_ticket_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from box-office rows."""
    return _extract_for_layout(spark, folder, "ticket_rows")


def listings_dotted_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from lists with dates formatted as month.day."""
    return _extract_for_layout(spark, folder, "dotted_dates")


def listings_shared_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from multi-venue calendars, assigning each show to its listed venue."""
    return _extract_for_layout(spark, folder, "shared_rooms")


def listings_shared_room(
    spark: SparkSession, folder: str, venue: str | None = None
) -> DataFrame:
    """Extract the shows for `venue` from shared calendars. Defaults to each calendar's main room (lowest ordinal)."""
    data = DataFolder(spark, folder)
    rooms = enabled(data.sources).filter(col("layout") == "shared_rooms")
    if venue is None:
        main_rooms = rooms.groupBy("feed").agg(
            F.min(struct("ordinal", "source"))["source"].alias("source")
        )
        rooms = rooms.join(main_rooms, "source", "left_semi")
    else:
        rooms = rooms.filter(col("venue") == venue)
    layouts = {"shared_rooms": BUILT_IN["shared_rooms"]}
    return extraction.extract_listings(data.snapshots, rooms, layouts).select(
        *_SHOW_COLUMNS
    )


def listings_paragraph_times(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows whose set times appear in their descriptions."""
    return _extract_for_layout(spark, folder, "paragraph_times")


def listings_json_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from a ticket service's JSON feed, in local time."""
    return _extract_for_layout(spark, folder, "json_feed")


def listings_linked_details(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from detail pages linked from an index page."""
    return _extract_for_layout(spark, folder, "linked_details")


def listings_custom_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Extract shows from plain tables, using a custom layout registered the same way as a user-defined one."""
    return _extract_for_layout(spark, folder, "plain_table", PLAIN_TABLE)


def _extract_for_layout(
    spark: SparkSession, folder: str, name: str, layout: Layout | None = None
) -> DataFrame:
    data = DataFolder(spark, folder)
    layouts = {name: layout or BUILT_IN[name]}
    return extraction.extract_listings(data.snapshots, data.sources, layouts).select(
        *_SHOW_COLUMNS
    )
