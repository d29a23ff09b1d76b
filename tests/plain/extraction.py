"""Reference implementation of extraction. Each reader yields a page's `(date, time text, title)` tuples or raises."""

import calendar
import json
import re
from collections import defaultdict
from datetime import date, datetime
from functools import cache
from urllib.parse import urlsplit

from tests.helpers import label, read_rows
from tests.plain.spelling import (
    TIME_PATTERNS,
    parse_date_line,
    parse_full_date,
    parse_minute_of_day,
    month_day,
    tokens,
)
from tests.plain.tree import parse

PARSE_ERRORS = (AttributeError, LookupError, TypeError, ValueError)


@cache
def current_pages(folder, archive="snapshots"):
    snapshots = sorted(read_rows(folder, archive), key=lambda page: page.snapshot_id)
    return {(page.feed, page.as_of, page.url): page for page in snapshots}


def parse_html_pages(folder):
    return [
        (page, parse(page.body))
        for page in current_pages(folder).values()
        if (page.body or "").startswith("<")
    ]


def extract_index_hrefs(tree):
    wrapper = tree.all("div", token="edgtf-row-grid-section-wrapper")[1]
    return [
        link.attributes.get("href")
        for link in wrapper.all("a", token="edgtf-el-item-link-outer")
    ]


def _apply_year_rollover(page, shows):
    year = page.as_of.year
    for month, day, time, title in shows:
        if month == 1 and page.as_of.month != 1:
            year = page.as_of.year + 1
        yield date(year, month, day), time, title


def calendar_cells(page, *_):
    for cell in parse(page.body).all("td", part="has-event"):
        heading, *shows = cell.children
        for show in shows:
            day = date(page.as_of.year, *month_day(heading.text[3:]))
            yield day, show.first("h3", token="start-time").text, show.first(
                "h1", whole="headliners summary"
            ).text


def paged_list(page, *_):
    shows = []
    if page.page_no in (1, 2, 3):
        for item in (
            parse(page.body)
            .first("div", token="section-body")
            .all("li", whole="media theme-mod")
        ):
            line = item.first("p", whole="event-date theme-subTitle").text
            title = item.first("p", whole="event-name theme-title").first("a").text
            shows.append(
                (
                    *month_day(re.search("[A-Za-z]{3} [0-9]{1,2}", line)[0]),
                    tokens(line, "upper")[0],
                    title,
                )
            )
    return _apply_year_rollover(page, shows)


def text_calendar(page, *_):
    header = day = None
    for line in page.body.split("\n"):
        if re.fullmatch("[0-9]{1,2}", line.strip()):
            day = int(line.strip())
        elif tokens(line.lower(), "short"):
            time_match = list(re.finditer(TIME_PATTERNS["short"], line))[-1]
            yield parse_full_date(f"{header[1]} {day} {header[2]}"), time_match[
                0
            ], line[time_match.end() :]
        elif day is not None:
            return
        else:
            header = (
                re.fullmatch(
                    f"({'|'.join(calendar.month_name[1:])}).([0-9]{{4}})", line.strip()
                )
                or header
            )


def range_cards(page, *_):
    origin = "{0.scheme}://{0.netloc}/".format(urlsplit(page.url))
    date_lines, titles, shows = [], [""], []
    for link in [
        a for a in parse(page.body).all("a") if origin in a.attributes.get("href", "")
    ][1:]:
        card = link.ancestors()[2]
        date_lines += [
            node.text for node in card.all("h4", data_preserve_html_node="true")
        ]
        titles += [node.text for node in card.all("h3")]
        shows += [
            (*showtime, titles[-1]) for showtime in parse_date_line(date_lines[-1])
        ]
    return _apply_year_rollover(page, shows)


def day_groups(page, *_):
    for group in parse(page.body).all("div", token="grid__listings--group"):
        day = parse_full_date(group.attributes["data-date"])
        for article in group.all("article"):
            title, info = (
                article.first("h3", token="event__title").text,
                article.first("p", token="event__info").text,
            )
            times = tokens(info, "upper")
            yield from (
                (day, time, title.strip("\n"))
                for time in ([times[0]] if "-" in info else times)
            )


def ticket_rows(page, *_):
    view = parse(page.body).first("div", whole="sixteen columns", id="view")
    for row in view.all("div", whole="row performance show-divider"):
        date_text = " ".join(
            row.first("span", token=name).text for name in ("month", "date")
        )
        time = " ".join(
            row.first("div", token="performance-datetime").text.split(" ")[-2:]
        )
        title = row.first("h4", token="performance-name").first("a").text
        yield date(page.as_of.year, *month_day(date_text)), time, title


def dotted_dates(page, *_):
    for row in (
        parse(page.body).first("div", token="event-list").all("div", token="row")
    ):
        day = date(page.as_of.year, *month_day(row.first("p", id="event-date").text))
        yield day, row.first("p", id="event-time").text, row.first(
            "h1", id="event-title"
        ).text


def shared_rooms(page, source, _):
    for block in parse(page.body).all("div", part="flex-column day-list"):
        day = parse_full_date(
            block.first("div", token="title1").attributes["data-date"]
        )
        for event in block.all("div", whole="flex-column day-event"):
            venue, time_text, title = (
                node.text.strip() for node in event.all("div")[:3]
            )
            validated_times = [
                label(parse_minute_of_day(time)) for time in tokens(time_text, "upper")
            ]
            yield from (
                (day, time, title) for time in validated_times if venue == source.venue
            )


def paragraph_times(page, *_):
    for block in (
        parse(page.body).first("div", token="calendar").all("div", token="cal_entries")
    ):
        heading = block.first("h5", whole="dateHead txt-drk")
        for event in block.all("div", whole="event_entry tab-pane active"):
            time_paragraphs = [
                p.text for p in event.all("p") if tokens(p.text, "colon")
            ]
            for time in set(tokens(time_paragraphs[0], "colon")):
                yield parse_full_date(heading.text), time, event.first(
                    "h3", whole="smkHead uppercase"
                ).text


def json_feed(page, *_):
    events = json.loads(page.body)["events"]
    if not isinstance(events, list):
        raise TypeError(events)
    for event in events:
        start = datetime.fromisoformat(
            re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", event["start_at"])[0]
        )
        yield start.date(), f"{start:%I:%M %p}", event["name"][
            event["name"].index("-") + 1 :
        ].strip("\n")


def linked_details(page, _, pages):
    for href in extract_index_hrefs(parse(page.body)):
        detail_page = pages[page.feed, page.as_of, href]
        if detail_page.role != "detail":
            raise KeyError(href)
        tree = parse(detail_page.body)
        date_text = tree.first("span", token="offbeat-event-info-item-desc").text
        title = tree.first("h2", "h4").text
        for time in {
            token
            for node in tree.all("p", "h4")
            for token in tokens(node.text, "loose")
        }:
            yield parse_full_date(date_text), time, title


def plain_table(page, *_):
    for row in parse(page.body).first("table", token="shows").all("tr"):
        if cells := row.all("td"):
            yield parse_full_date(cells[0].text), cells[1].text, cells[2].text


BUILT_IN = (
    calendar_cells,
    paged_list,
    text_calendar,
    range_cards,
    day_groups,
    ticket_rows,
    dotted_dates,
    shared_rooms,
    paragraph_times,
    json_feed,
    linked_details,
)


@cache
def extract(folder, readers=BUILT_IN, archive="snapshots"):
    """Return `(source, venue, layout, as_of, snapshot_id, date, start_minute, start_time, title, failed)` rows."""
    readers_by_layout = {reader.__name__: reader for reader in readers}
    pages = current_pages(folder, archive)
    sources_by_feed, rows = defaultdict(list), []
    for source in read_rows(folder, "sources"):
        if source.enabled and source.layout in readers_by_layout:
            sources_by_feed[source.feed].append(source)
    for page in pages.values():
        for source in sources_by_feed[page.feed] if page.role == "listing" else []:
            metadata = (
                source.source,
                source.venue,
                source.layout,
                page.as_of,
                page.snapshot_id,
            )
            try:
                shows = [
                    (day, parse_minute_of_day(time), title)
                    for day, time, title in readers_by_layout[source.layout](
                        page, source, pages
                    )
                ]
                rows += [
                    (*metadata, day, start, label(start), title, False)
                    for day, start, title in shows
                ]
            except PARSE_ERRORS:
                rows.append((*metadata, None, None, None, None, True))
    return rows
