"""Parse the date formats used by all sites, and infer missing years."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    dayofmonth,
    expr,
    find_in_set,
    get,
    last_day,
    lit,
    lower,
    make_date,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    substr,
    substring,
    when,
)

from gigboard.functions.arrays import let
from gigboard.functions.text import SPACE
from gigboard.functions.times import extract_time_tokens

# English month and weekday names.
MONTHS = "January February March April May June July August September October November December".split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
SHORT_MONTHS = [name[:3] for name in MONTHS]

_SEPARATOR_PATTERN = f"[{SPACE},]"
_MONTH_NAME_PATTERN = "|".join([*MONTHS, "Sept", *SHORT_MONTHS])
_WEEKDAY_PATTERN = "|".join([*WEEKDAYS, *(name[:3] for name in WEEKDAYS)])
_YEAR = r"\d{4}"
_MONTH = "1[0-2]|0?[1-9]"
_DAY = r"\d{1,2}"
_DATE_FORMAT_PATTERNS = (
    f"(?<y1>{_YEAR})-(?<m1>{_MONTH})-(?<d1>{_DAY})",
    f"(?<m2>{_MONTH})/(?<d2>{_DAY})(?:/(?<y2>{_YEAR}))?",
    rf"(?<m3>{_MONTH})\.(?<d3>{_DAY})",
    rf"(?<name>{_MONTH_NAME_PATTERN})\.?{_SEPARATOR_PATTERN}++(?<d4>{_DAY})(?:{_SEPARATOR_PATTERN}++(?<y4>{_YEAR}))?",
)
# A single regex pass rewrites any text as `year;month;month name;day`, leaving missing parts empty.
_DATE_OR_ANY_PATTERN = rf"(?is)\A(?:{_SEPARATOR_PATTERN}*+(?:(?:{_WEEKDAY_PATTERN}){_SEPARATOR_PATTERN}++)?(?:{'|'.join(_DATE_FORMAT_PATTERNS)}){_SEPARATOR_PATTERN}*+|.*)\z"
_DATE_PARTS_REPLACEMENT = "${y1}${y2}${y4};${m1}${m2}${m3};${name};${d1}${d2}${d3}${d4}"

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_MINUTE_PATTERN = rf"\A({_ISO_DATE_PATTERN}T(?:[01]\d|2[0-3]):[0-5]\d):[0-5]\d"


def month_number(name: Column) -> Column:
    """Map a month name to 1-12 by its first three letters, ignoring case. Return 0 for other text."""
    return find_in_set(
        lower(substring(name, 1, 3)), lit(",".join(SHORT_MONTHS).lower())
    )


def date_parts(text: Column) -> Column:
    """Parse text into `struct<year, month, day>`, or null if it matches no supported format.

    Supported formats are `2023-12-8`, `12/8/2023` and `Dec 8 2023`, and with a null year `12/8`, `12.8` and `Dec 8`.
    Case, extra whitespace, commas, a dot after the month name and a leading weekday are ignored.
    The day is not validated against the calendar.
    """

    def to_struct(parts: Column) -> Column:
        year, month, month_name, day = (parts[i] for i in range(4))
        return when(
            day != "",
            struct(
                when(year != "", year.cast("int")).alias("year"),
                when(month != "", month.cast("int"))
                .otherwise(month_number(month_name))
                .alias("month"),
                day.cast("int").alias("day"),
            ),
        )

    return let(
        split(regexp_replace(text, _DATE_OR_ANY_PATTERN, _DATE_PARTS_REPLACEMENT), ";"),
        to_struct,
    )


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or return null if it does not exist. `month` must be between 1 and 12."""
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    return when((year > 0) & day.between(1, days_in_month), make_date(year, month, day))


def make_date_with_default_year(parts: Column, default_year: Column) -> Column:
    """Build a date from a `date_parts` struct, using `default_year` if its year is null."""
    return try_make_date(
        coalesce(parts["year"], default_year), parts["month"], parts["day"]
    )


def parse_listing_date(text: Column, as_of: Column) -> Column:
    """Parse a listing date, defaulting to the run's year. Return null if the text is not a valid date."""
    return let(
        date_parts(text),
        lambda parts: make_date_with_default_year(parts, F.year(as_of)),
    )


def infer_year(as_of: Column, reached_january: Column) -> Column:
    """Infer a missing year: the run's year, or the next once the dates of a February-December run reach January."""
    return F.year(as_of) + when(reached_january & (F.month(as_of) > 1), 1).otherwise(0)


def clean_date_text(text: Column, drop_prefix: int = 0, dots: bool = False) -> Column:
    """Drop a fixed-width prefix, such as a weekday, and optionally rewrite `12.8` as `12/8`."""
    rest = substr(text, lit(drop_prefix + 1))
    return regexp_replace(rest, r"(?<=\d)\.(?=\d)", "/") if dots else rest


def first_date_time(text: Column) -> Column:
    """`struct<month_day, time>`: the first of each in a text like `Fri Dec 31 8:00 PM (Doors 6:00 PM)`."""
    return struct(
        regexp_substr(text, lit(r"[A-Za-z]{3} \d{1,2}")).alias("month_day"),
        get(extract_time_tokens(text, "upper"), 0).alias("time"),
    )


def iso_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date, or return null if it is invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_wall_clock(text: Column) -> Column:
    """Parse an ISO timestamp as local time truncated to the minute, or return null if it is invalid.

    The UTC offset is dropped, not applied, so a 10 PM show keeps its date and time in every session time zone.
    """
    return regexp_extract(text, _ISO_MINUTE_PATTERN, 1).try_cast("timestamp_ntz")


def is_upcoming(date: Column, as_of: Column) -> Column:
    """Return whether a date starts at most 24 hours before the run. Only a run at midnight includes the previous day."""
    return date.cast("timestamp_ntz") >= as_of - expr("INTERVAL 24 HOURS")


def day_label(date: Column) -> Column:
    """The heading of a day, like `Wednesday 06/28/23`."""
    return date_format(date, "EEEE MM/dd/yy")
