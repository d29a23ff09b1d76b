"""Core layout types. A layout pairs a selector for raw strings with an expression that groups them into days."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct

from gigboard.markup import Selector


class Dates(Enum):
    """Strategy for resolving the year of a layout's dates."""

    WITH_YEAR = auto()
    IN_RUN_YEAR = auto()
    ROLLING_OVER_AT_JANUARY = auto()


@dataclass(frozen=True)
class Layout:
    """Extraction rules for one type of page. Date and time parsing and page validation are shared by all layouts.

    Attributes:
        days: Converts the page content to an array of `day` structs. May also reference the page's `url` and `as_of`
            columns. A null at any level indicates a missing required field and fails the page.
        markup: Selector that extracts the content from the HTML. If unset, the raw body is used and no Python runs.
        dates: Whether dates must include a year or must omit it, and how an omitted year is inferred.
        checks_empty_days: Whether to also validate the dates of days that have no shows.
        max_page: The last page to read from a paginated listing.
        links: Selector that extracts link targets from a listing page. Shows are then read from those detail pages.
    """

    days: Callable[[Column], Column]
    markup: Selector | None = None
    dates: Dates = Dates.WITH_YEAR
    checks_empty_days: bool = False
    max_page: int | None = None
    links: Selector | None = None


Layouts = Mapping[str, Layout]


def event(times: Column, title: Column, club: Column | None = None) -> Column:
    """Build an event struct from raw set times and a title. `club` restricts it to the source with that name."""
    club = lit(None).cast("string") if club is None else club
    return struct(times.alias("times"), title.alias("title"), club.alias("club"))


def day(date_text: Column, events: Column) -> Column:
    """Build a day struct from a raw date string and an array of `event` structs."""
    return struct(date_text.alias("date_text"), events.alias("events"))


def single_show(date_text: Column, time_text: Column, title: Column) -> Column:
    """Build a `day` struct containing a single set, for layouts that repeat the date for every show."""
    return day(date_text, array(event(array(time_text), title)))
