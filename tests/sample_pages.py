"""Builders for minimal test pages in each layout. All venues and artists are fictional."""

import json


def feed(*shows: tuple[str, str]) -> str:
    """Build a JSON feed from `(title, start)` tuples."""
    return json.dumps(
        {
            "events": [
                {"name": f"Live-{title}", "start_at": start} for title, start in shows
            ]
        }
    )


def calendar_cell(heading: str, *shows: tuple[str, str]) -> str:
    items = (
        f'\n<div><h1 class="headliners summary">{title}</h1><h3 class="start-time">{time}</h3></div>'
        for title, time in shows
    )
    return f'<td class="day has-event"><span>{heading}</span>{"".join(items)}</td>'


def paged_list(*shows: tuple[str, str]) -> str:
    items = (
        f'<li class="media theme-mod"><p class="event-name theme-title"><a>{title}</a></p>'
        f'<p class="event-date theme-subTitle">{datetime_text}</p></li>'
        for title, datetime_text in shows
    )
    return f'<div class="section-body"><ul>{"".join(items)}</ul></div>'


def cards(site: str, *contents: tuple[str | None, str | None]) -> str:
    link = f'<a href="https://{site}.example/show/1">Tickets</a>'
    sections = (
        (f"<h3>{title}</h3>" if title else "")
        + (f'<h4 data-preserve-html-node="true">{date_line}</h4>' if date_line else "")
        for title, date_line in contents
    )
    return link + "".join(
        f"<section>{section}<div><p>{link}</p></div></section>" for section in sections
    )


def day_group(day: str, *shows: tuple[str, str]) -> str:
    items = (
        f'<article><h3 class="event__title">{title}</h3><p class="event__info">{time}</p></article>'
        for title, time in shows
    )
    return (
        f'<div class="grid__listings--group" data-date="{day}">{"".join(items)}</div>'
    )


def ticket_row(month: str, day: str, datetime_text: str, title: str) -> str:
    return (
        '<div id="view" class="sixteen columns"><div class="row performance show-divider">'
        f'<span class="month">{month}</span><span class="date">{day}</span>'
        f'<div class="performance-datetime">{datetime_text}</div><h4 class="performance-name"><a>{title}</a></h4></div></div>'
    )


def dotted_list(*shows: tuple[str, str, str]) -> str:
    rows = (
        f'<div class="row"><p id="event-date">{day}</p><h1 id="event-title">{title}</h1><p id="event-time">{time}</p></div>'
        for day, time, title in shows
    )
    return f'<div class="event-list">{"".join(rows)}</div>'


def multi_event_day(day: str, *events: tuple[str, ...]) -> str:
    items = ("".join(f"<div>{field}</div>" for field in event) for event in events)
    events_html = "".join(
        f'<div class="flex-column day-event">{item}</div>' for item in items
    )
    return f'<div class="flex-column day-list wide"><div class="title1" data-date="{day}"></div>{events_html}</div>'


def calendar_entries(day: str, *shows: tuple[str, ...]) -> str:
    items = (
        f'<div class="event_entry tab-pane active"><h3 class="smkHead uppercase">{title}</h3>'
        + "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        + "</div>"
        for title, *paragraphs in shows
    )
    heading = f'<h5 class="dateHead txt-drk">{day}</h5>'
    return f'<div class="calendar"><div class="cal_entries">{heading}{"".join(items)}</div></div>'


def index(site: str, *paths: str) -> str:
    links = "".join(
        f'<a class="edgtf-el-item-link-outer" href="https://{site}.example/{path}"></a>'
        for path in paths
    )
    return "".join(
        f'<div class="edgtf-row-grid-section-wrapper">{content}</div>'
        for content in ("", links)
    )


def detail(title: str, day: str, description: str) -> str:
    return f'<h2>{title}</h2><span class="offbeat-event-info-item-desc">{day}</span><p>{description}</p>'
