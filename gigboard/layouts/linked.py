"""Layouts that locate shows through links. Tag and class names match the source sites' HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_substr,
    transform,
    when,
    zip_with,
)

from gigboard.functions.arrays import drop_first, let, fill_forward, has_null, non_empty
from gigboard.functions.ranges import announced_groups
from gigboard.functions.times import distinct_times, flatten_times
from gigboard.layouts.base import Dates, Layout, day, event
from gigboard.markup import Ancestor, Attribute, Each, Fields, First, Last, Match, Nth

CARD_ANCESTOR_LEVELS = 3
CARD_DATE_LINE = Match("h4", equals={"data-preserve-html-node": "true"})
CARD_HEADING = Match("h3")


def _parse_date_line(date_line: Column, title: Column) -> Column:
    def parse_group(group: Column) -> Column:
        events = array(event(group["times"], coalesce(title, lit(""))))
        return transform(
            group["days"],
            lambda day_number: day(concat_ws("/", group["month"], day_number), events),
        )

    groups_with_times = F.filter(
        announced_groups(date_line), lambda group: non_empty(group["times"])
    )
    return flatten(transform(groups_with_times, parse_group))


def _parse_range_cards(links: Column) -> Column:
    """Parse cards that have no selector of their own, located via internal links. The first link (home) is skipped.

    A missing date line or heading is forward-filled from the previous card.
    """
    origin = concat(regexp_substr("url", lit(r"\A[^:/?#]+://[^/?#]*")), lit("/"))
    internal_links = drop_first(
        F.filter(links, lambda link: link["href"].contains(origin))
    )

    def parse_cards(cards: Column) -> Column:
        days = zip_with(
            fill_forward(cards["date_line"]),
            fill_forward(cards["heading"]),
            _parse_date_line,
        )
        return when(~has_null(cards), flatten(days))

    return let(internal_links["card"], parse_cards)


RANGE_CARDS = Layout(
    markup=Each(
        Match("a"),
        Fields(
            href=Attribute("href"),
            card=Ancestor(
                CARD_ANCESTOR_LEVELS,
                Fields(date_line=Last(CARD_DATE_LINE), heading=Last(CARD_HEADING)),
            ),
        ),
    ),
    days=_parse_range_cards,
    dates=Dates.ROLLING_OVER_AT_JANUARY,
)

INDEX_LINKS = Nth(
    1,
    Match("div", has_class="edgtf-row-grid-section-wrapper"),
    Each(Match("a", has_class="edgtf-el-item-link-outer"), Attribute("href")),
)


def _parse_detail_page(page: Column) -> Column:
    """Parse a single-show detail page, treating each distinct time in its text as a set."""
    times = distinct_times(flatten_times(page["paragraphs"]))
    return array(day(page["date"], array(event(times, page["title"]))))


LINKED_DETAILS = Layout(
    links=INDEX_LINKS,
    markup=Fields(
        date=First(Match("span", has_class="offbeat-event-info-item-desc")),
        title=First(Match("h2", "h4")),
        paragraphs=Each(Match("p", "h4")),
    ),
    days=_parse_detail_page,
)
