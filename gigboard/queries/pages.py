"""Queries that scan pages and parse them into lines, elements and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from gigboard.functions import calendar_text, times
from gigboard.layouts.linked import CARD_DATE_LINE, CARD_HEADING, CARD_ANCESTOR_LEVELS
from gigboard.markup import Each, First, Match, is_html
from gigboard.operators import links, pages
from gigboard.operators.lines import calendar_line_table
from gigboard.operators.pages import ElementRule
from gigboard.operators.runs import enabled
from gigboard.sources import json_feed, snapshots
from gigboard.sources.tables import DataFolder
from gigboard.workspace import scratch_folder, repartition_to_cores


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current pages of the latest run for feeds that have an enabled source."""
    data = DataFolder(spark, folder)
    current_pages = snapshots.snapshot_scan(
        spark, data.path("snapshots"), enabled(data.sources)
    )
    return current_pages.drop("fetched_at", "archived_at")


def union_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result pages used for extraction: the first three of each paginated list."""
    data = DataFolder(spark, folder)
    listing_pages = snapshots.listing_pages_for_layout(
        data.snapshots.drop("body"), data.sources, "paged_list"
    )
    return snapshots.union_pages(listing_pages).select(
        "snapshot_id", "feed", "as_of", "url", "page_no"
    )


def json_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events from all JSON feeds, quarantining feeds that cannot be parsed."""
    data = DataFolder(spark, folder)
    return json_feed.json_feed_scan(
        data.snapshots, data.sources, scratch_folder(spark, "feeds")
    ).drop("feed", "as_of")


def iso_wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the local date and start time of each feed event, ignoring the timestamp's UTC offset."""
    data = DataFolder(spark, folder)
    minute = times.minute_of_day(col("wall_clock"))
    return json_feed.json_feed_scan(data.snapshots, data.sources).select(
        "snapshot_id",
        "pos",
        col("wall_clock").cast("date").alias("date"),
        minute.alias("start_minute"),
        times.time_label(minute).alias("start_time"),
    )


def text_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Split all text calendars into numbered lines."""
    return snapshots.text_line_scan(_read_text_calendars(spark, folder))


def classify_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Label each text calendar line with its kind, its forward-filled date and whether it precedes the footer."""
    return calendar_line_table(_read_text_calendars(spark, folder))


def carry_calendar_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event line with its year, month and day, including later months that extraction skips."""
    return (
        classify_lines(spark, folder)
        .filter("kind = 'event'")
        .drop("kind", "in_calendar")
    )


def take_until_footer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines used for extraction: those before each text calendar's footer."""
    lines = calendar_text.take_until_footer(
        calendar_text.parse_calendar_lines(col("body"))
    )
    return _read_text_calendars(spark, folder).select(
        "snapshot_id", posexplode(lines["line"]).alias("pos", "line")
    )


def split_time_title(spark: SparkSession, folder: str) -> DataFrame:
    """Split each event line of the text calendars into a time and a title."""
    events = carry_calendar_context(spark, folder).withColumn(
        "show", times.split_time_title(col("line"))
    )
    return events.select("snapshot_id", "pos", "show.time", "show.title")


def page_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Extract elements from all archived pages using five rules, one per match type."""
    rules = {
        "tags": ElementRule(Match("h2", "h4")),
        "token": ElementRule(
            Match("div", has_class="row"), within=Match("div", has_class="event-list")
        ),
        "whole": ElementRule(Match("li", equals={"class": "media theme-mod"})),
        "value": ElementRule(Match("p", equals={"id": "event-time"})),
        "substring": ElementRule(Match("td", contains={"class": "has-event"})),
    }
    return pages.page_elements(
        _read_archived_html(spark, folder), rules, choose=_select_current_pages
    )


def page_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the heading, first paragraph and that paragraph's bold text from each article in the web pages."""
    fields = {
        "heading": [Match("h1")],
        "intro": [Match("p")],
        "emphasis": [Match("p"), Match("b")],
    }
    return pages.page_fields(_read_web_pages(spark, folder), Match("article"), fields)


def page_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the `href` and text of each link in the web pages."""
    return pages.page_attributes(
        _read_web_pages(spark, folder), Match("a"), "href"
    ).withColumnRenamed("value", "href")


def page_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Pair the first child of each list and article in the web pages with each subsequent child."""
    return pages.page_positional(
        _read_web_pages(spark, folder), Match("ul", "article"), start=1
    ).select("page_id", "block_pos", "pos", "tag", "text", "first_text")


def page_nested_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the events nested in the day blocks of all archived pages, each with its block's header."""
    return pages.page_nested_records(
        _read_archived_html(spark, folder),
        group=Match("div", has_class="cal_entries"),
        group_fields={"header": First(Match("h5"))},
        record=Match("div", has_class="event_entry"),
        record_fields={"title": First(Match("h3")), "paragraphs": Each(Match("p"))},
        choose=_select_current_pages,
    ).select("snapshot_id", "group_pos", "pos", "header", "title", "paragraphs")


def page_ancestor_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each show link with the headings and date lines of its enclosing card."""
    fields = {"headings": CARD_HEADING, "date_lines": CARD_DATE_LINE}
    anchor = Match("a", contains={"href": "/show/"})
    return pages.page_ancestor_fields(
        _read_archived_html(spark, folder),
        anchor,
        CARD_ANCESTOR_LEVELS,
        fields,
        choose=_select_current_pages,
    )


def link_detail_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each index link to its detail page, recording the reason when there is no match."""
    return links.link_detail_join(DataFolder(spark, folder).snapshots)


def _read_text_calendars(spark: SparkSession, folder: str) -> DataFrame:
    data = DataFolder(spark, folder)
    return snapshots.listing_pages_for_layout(
        data.snapshots, data.sources, "text_calendar"
    ).select("snapshot_id", "body")


def _read_archived_html(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.mask_bodies_unless(
        DataFolder(spark, folder).snapshots, is_html(col("body"))
    )


def _select_current_pages(parsed: DataFrame) -> DataFrame:
    return snapshots.current_pages(parsed).drop(*snapshots.PAGE_KEY, "role")


def _read_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_to_cores(
        DataFolder(spark, folder).pages.select("page_id", col("html").alias("body"))
    )
