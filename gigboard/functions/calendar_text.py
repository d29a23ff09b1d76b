"""Parse the plain text of a rendered month calendar.

A page's lines stay in one array, so that carrying state from line to line needs no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, right, split, struct, transform, when, zip_with

from gigboard.functions.arrays import let, fill_forward, first_true_index
from gigboard.functions.dates import MONTHS, month_number
from gigboard.functions.text import SPACE, strip_text

_HEADER_PATTERN = rf"(?s)\A{SPACE}*+(?:{'|'.join(MONTHS)}).\d{{4}}{SPACE}*+\z"
_DAY_PATTERN = rf"\A{SPACE}*+\d{{1,2}}{SPACE}*+\z"
_EVENT_PATTERN = r"\d[AaPp]"


def split_lines(body: Column) -> Column:
    """Split text on line feeds only, keeping empty lines."""
    return split(body, "\n")


def classify_lines(lines: Column) -> Column:
    """Classify each line, returning `array<struct<line, kind>>`.

    `kind` is `header` (`May 2024`), `day` (`8`), `event` (`7p Some Trio`) or `other`.
    """

    def classify(line: Column) -> Column:
        kind = (
            when(line.rlike(_HEADER_PATTERN), "header")
            .when(line.rlike(_DAY_PATTERN), "day")
            .when(line.rlike(_EVENT_PATTERN), "event")
        )
        return struct(line.alias("line"), kind.otherwise("other").alias("kind"))

    return transform(lines, classify)


def forward_fill_dates(classified_lines: Column) -> Column:
    """Add `year`, `month` and `day` to each classified line, forward-filled from the latest header and day lines."""

    def parse_header(entry: Column) -> Column:
        text = strip_text(entry["line"])
        header = struct(
            right(text, lit(4)).cast("int").alias("year"),
            month_number(text).alias("month"),
        )
        return when(entry["kind"] == "header", header)

    def parse_day(entry: Column) -> Column:
        return when(entry["kind"] == "day", strip_text(entry["line"]).cast("int"))

    def add_date_fields(entries: Column) -> Column:
        with_month = zip_with(
            entries,
            fill_forward(transform(entries, parse_header)),
            lambda entry, header: entry.withField("year", header["year"]).withField(
                "month", header["month"]
            ),
        )
        days = fill_forward(transform(entries, parse_day))
        return zip_with(
            with_month, days, lambda entry, day: entry.withField("day", day)
        )

    return let(classified_lines, add_date_fields)


def find_footer_index(dated_lines: Column) -> Column:
    """Return the index where the calendar ends: the first line after a day that is neither a day nor an event."""
    return first_true_index(
        transform(
            dated_lines,
            lambda entry: entry["day"].isNotNull()
            & entry["kind"].isin("header", "other"),
        )
    )


def take_until_footer(dated_lines: Column) -> Column:
    """Return the lines before the footer located by `find_footer_index`."""
    return let(
        dated_lines,
        lambda entries: F.slice(entries, 1, find_footer_index(entries).cast("int")),
    )


def parse_calendar_lines(body: Column) -> Column:
    """Parse a page's text into `array<struct<line, kind, year, month, day>>`."""
    return forward_fill_dates(classify_lines(split_lines(body)))
