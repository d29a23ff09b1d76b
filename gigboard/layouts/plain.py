"""Non-HTML layouts, parsed entirely with native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lpad, transform, when

from gigboard.functions.arrays import let
from gigboard.functions.calendar_text import parse_calendar_lines, take_until_footer
from gigboard.functions.dates import iso_wall_clock
from gigboard.functions.feeds import decode_event, parse_feed_elements, has_string_name
from gigboard.functions.text import title_after_hyphen
from gigboard.functions.times import minute_of_day, split_time_title, time_label
from gigboard.layouts.base import Layout, single_show


def _parse_text_calendar(body: Column) -> Column:
    """Parse a plain-text month calendar: a header, then day numbers, each followed by lines like `7p Some Trio`."""

    def parse_line(entry: Column) -> Column:
        year = lpad(entry["year"].cast("string"), 4, "0")
        date_text = concat_ws("-", year, entry["month"], entry["day"])
        return let(
            split_time_title(entry["line"]),
            lambda show: single_show(date_text, show["time"], show["title"]),
        )

    calendar = take_until_footer(parse_calendar_lines(body))
    return transform(
        F.filter(calendar, lambda entry: entry["kind"] == "event"), parse_line
    )


TEXT_CALENDAR = Layout(days=_parse_text_calendar)


def _parse_json_feed(body: Column) -> Column:
    """Parse a ticketing service's JSON events, which have names like `8 PM - Some Trio` and ISO start timestamps."""

    def parse_event(entry: Column) -> Column:
        def build_show(start: Column) -> Column:
            date_text = start.cast("date").cast("string")
            return single_show(
                date_text,
                time_label(minute_of_day(start)),
                title_after_hyphen(entry["name"]),
            )

        return let(iso_wall_clock(entry["start_at"]), build_show)

    events = transform(
        parse_feed_elements(body),
        lambda element: when(has_string_name(element), decode_event(element)),
    )
    return transform(events, parse_event)


JSON_FEED = Layout(days=_parse_json_feed)
