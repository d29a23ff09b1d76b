"""Layouts for ticketing sites that list one item per set. Tag and class names match the source sites' HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, transform

from gigboard.functions.dates import first_date_time
from gigboard.functions.times import trailing_time
from gigboard.layouts.base import Dates, Layout, single_show
from gigboard.markup import Each, Fields, First, Match


def _parse_paged_list(items: Column) -> Column:
    """Parse a paginated list in which one line holds each item's date, start time and door time."""

    def parse_item(item: Column) -> Column:
        start = first_date_time(item["when"])
        return single_show(start["month_day"], start["time"], item["title"])

    return transform(items, parse_item)


PAGED_LIST = Layout(
    markup=First(
        Match("div", has_class="section-body"),
        Each(
            Match("li", equals={"class": "media theme-mod"}),
            Fields(
                title=First(
                    Match("p", equals={"class": "event-name theme-title"}),
                    First(Match("a")),
                ),
                when=First(Match("p", equals={"class": "event-date theme-subTitle"})),
            ),
        ),
    ),
    days=_parse_paged_list,
    dates=Dates.ROLLING_OVER_AT_JANUARY,
    max_page=3,
)


def _parse_ticket_rows(rows: Column) -> Column:
    """Parse box-office rows that have separate month and day fields and the time at the end of a sentence."""

    def parse_row(row: Column) -> Column:
        return single_show(
            concat(row["month"], lit(" "), row["day"]),
            trailing_time(row["when"]),
            row["title"],
        )

    return transform(rows, parse_row)


TICKET_ROWS = Layout(
    markup=First(
        Match("div", equals={"id": "view", "class": "sixteen columns"}),
        Each(
            Match("div", equals={"class": "row performance show-divider"}),
            Fields(
                month=First(Match("span", has_class="month")),
                day=First(Match("span", has_class="date")),
                when=First(Match("div", has_class="performance-datetime")),
                title=First(
                    Match("h4", has_class="performance-name"), First(Match("a"))
                ),
            ),
        ),
    ),
    days=_parse_ticket_rows,
    dates=Dates.IN_RUN_YEAR,
)


def _parse_dotted_dates(rows: Column) -> Column:
    """Parse an event list with dot-separated dates, e.g. `12.10` for December 10."""
    return transform(
        rows, lambda row: single_show(row["date"], row["time"], row["title"])
    )


DOTTED_DATES = Layout(
    markup=First(
        Match("div", has_class="event-list"),
        Each(
            Match("div", has_class="row"),
            Fields(
                date=First(Match("p", equals={"id": "event-date"})),
                time=First(Match("p", equals={"id": "event-time"})),
                title=First(Match("h1", equals={"id": "event-title"})),
            ),
        ),
    ),
    days=_parse_dotted_dates,
    dates=Dates.IN_RUN_YEAR,
)
