"""Layouts that group shows by day. Tag and class names match the source sites' HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import array, transform, when

from gigboard.functions.arrays import drop_first, default_if_empty
from gigboard.functions.dates import clean_date_text
from gigboard.functions.text import strip_text
from gigboard.functions.times import (
    first_timed_paragraph,
    extract_start_times,
    extract_time_tokens,
)
from gigboard.layouts.base import Dates, Layout, day, event
from gigboard.markup import Attribute, Children, Each, Fields, First, Match, Nth


def _parse_calendar_cells(cells: Column) -> Column:
    """Parse a month table. A cell's first child holds a three-letter weekday and the date; the rest are shows."""

    def parse_cell(cell: Column) -> Column:
        shows = transform(
            drop_first(cell["children"]),
            lambda show: event(array(show["time"]), show["title"]),
        )
        return day(clean_date_text(cell["heading"], drop_prefix=3), shows)

    return transform(cells, parse_cell)


CALENDAR_CELLS = Layout(
    markup=Each(
        Match("td", contains={"class": "has-event"}),
        Fields(
            heading=First(Match()),
            children=Children(
                Fields(
                    title=First(Match("h1", equals={"class": "headliners summary"})),
                    time=First(Match("h3", has_class="start-time")),
                )
            ),
        ),
    ),
    days=_parse_calendar_cells,
    dates=Dates.IN_RUN_YEAR,
)


def _parse_day_groups(groups: Column) -> Column:
    """Parse blocks with a date attribute. Each show lists set times or a time range, which must have a start time."""

    def parse_article(article: Column) -> Column:
        info = article["info"]
        times = default_if_empty(
            extract_start_times(info, "upper"), when(~info.contains("-"), array())
        )
        return event(times, strip_text(article["title"], "newlines"))

    return transform(
        groups,
        lambda group: day(group["date"], transform(group["articles"], parse_article)),
    )


DAY_GROUPS = Layout(
    markup=Each(
        Match("div", has_class="grid__listings--group"),
        Fields(
            date=Attribute("data-date"),
            articles=Each(
                Match("article"),
                Fields(
                    title=First(Match("h3", has_class="event__title")),
                    info=First(Match("p", has_class="event__info")),
                ),
            ),
        ),
    ),
    days=_parse_day_groups,
    checks_empty_days=True,
)

SHARED_ROOM_EVENT = Match("div", equals={"class": "flex-column day-event"})
_DIV = Match("div")


def _parse_shared_rooms(blocks: Column) -> Column:
    """Parse a calendar shared by several clubs. An event's first three divs hold its club, times and title."""

    def parse_entry(entry: Column) -> Column:
        return event(
            extract_time_tokens(entry["times"], "upper"),
            strip_text(entry["title"]),
            strip_text(entry["club"]),
        )

    return transform(
        blocks,
        lambda block: day(block["date"], transform(block["entries"], parse_entry)),
    )


SHARED_ROOMS = Layout(
    markup=Each(
        Match("div", contains={"class": "flex-column day-list"}),
        Fields(
            date=First(Match("div", has_class="title1"), Attribute("data-date")),
            entries=Each(
                SHARED_ROOM_EVENT,
                Fields(club=Nth(0, _DIV), times=Nth(1, _DIV), title=Nth(2, _DIV)),
            ),
        ),
    ),
    days=_parse_shared_rooms,
    checks_empty_days=True,
)


def _parse_paragraph_times(blocks: Column) -> Column:
    """Parse day blocks, taking each show's set times from the first description paragraph that contains any."""

    def parse_entry(entry: Column) -> Column:
        return event(
            first_timed_paragraph(entry["paragraphs"])["times"], entry["title"]
        )

    return transform(
        blocks,
        lambda block: day(block["date"], transform(block["entries"], parse_entry)),
    )


PARAGRAPH_TIMES = Layout(
    markup=First(
        Match("div", has_class="calendar"),
        Each(
            Match("div", has_class="cal_entries"),
            Fields(
                date=First(Match("h5", equals={"class": "dateHead txt-drk"})),
                entries=Each(
                    Match("div", equals={"class": "event_entry tab-pane active"}),
                    Fields(
                        title=First(Match("h3", equals={"class": "smkHead uppercase"})),
                        paragraphs=Each(Match("p")),
                    ),
                ),
            ),
        ),
    ),
    days=_parse_paragraph_times,
)
