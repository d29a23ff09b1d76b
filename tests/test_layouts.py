"""Hand-written parsing cases for every layout, as of 2021-12-08. The malformed pages are synthetic."""

from collections import defaultdict
from datetime import datetime

import pytest

from gigboard.layouts import BUILT_IN
from gigboard.operators.extraction import extract_listings
from gigboard.queries.extraction import PLAIN_TABLE
from tests import sample_pages as page
from tests.helpers import fetch, frame, source

# Case name -> (layout, page body, expected shows in page order or expected error message).
CASES = {
    "cells": (
        "calendar_cells",
        page.calendar_cell("Wed Dec 8", ("Amber Trio", "7:00 pm"))
        + page.calendar_cell("Sat Jan 1", (" B ", "9p")),
        ["2021-12-08 07:00 PM|Amber Trio", "2021-01-01 09:00 PM| B "],
    ),
    "cell_without_shows_needs_no_valid_date": (
        "calendar_cells",
        page.calendar_cell("Closed"),
        [],
    ),
    "cell_without_children": (
        "calendar_cells",
        '<td class="has-event">8</td>',
        "missing field",
    ),
    "cell_with_a_year": (
        "calendar_cells",
        page.calendar_cell("Wed Dec 8 2021", ("A", "7pm")),
        "bad date",
    ),
    "list_rolls_over": (
        "paged_list",
        page.paged_list(
            ("A", "Fri Dec 31 8:00 PM (Doors 6:00 PM)"),
            ("B", "Sat Jan 1 10:30 PM"),
            ("C", "Thu Dec 1 8PM"),
        ),
        ["2021-12-31 08:00 PM|A", "2022-01-01 10:30 PM|B", "2022-12-01 08:00 PM|C"],
    ),
    "list_from_february": (
        "paged_list",
        page.paged_list(("A", "Tue Feb 1 8:00 PM")),
        ["2021-02-01 08:00 PM|A"],
    ),
    "list_without_time": (
        "paged_list",
        page.paged_list(("A", "Tue Feb 1 8:00 pm")),
        "missing field",
    ),
    "list_outage": ("paged_list", "<h1>Back soon</h1>", "missing field"),
    "text": (
        "text_calendar",
        "Live\nDecember 2021\nSun Mon\n8\n7p Elm Quartet\n9\n10\n7p & 11:30p Gale Duo\nContact us\n11\n7p Never Read",
        ["2021-12-08 07:00 PM| Elm Quartet", "2021-12-10 11:30 PM| Gale Duo"],
    ),
    "text_event_before_a_day": (
        "text_calendar",
        "December 2021\nBack at 6pm",
        "bad date",
    ),
    "text_event_without_header": ("text_calendar", "8\n7p A", "bad date"),
    "text_in_capitals": ("text_calendar", "December 2021\n8\n7P A", "missing field"),
    "text_not_fetched": ("text_calendar", None, "fetch failed"),
    "cards": (
        "range_cards",
        page.cards(
            "cards",
            (None, "Dec 9–10 at 7:30pm"),
            ("A", "Jan 2 at 7pm & 9pm"),
            ("B", None),
            (None, "Feb 1 8pm"),
        ),
        [
            "2021-12-09 07:30 PM|",
            "2021-12-10 07:30 PM|",
            "2022-01-02 07:00 PM|A",
            "2022-01-02 09:00 PM|A",
        ]
        + ["2022-01-02 07:00 PM|B", "2022-01-02 09:00 PM|B", "2022-02-01 08:00 PM|B"],
    ),
    "showless": (
        "range_cards",
        page.cards("showless", ("A", "Jan 2 sold out"), ("B", "Dec 9 at 7pm")),
        ["2021-12-09 07:00 PM|B"],
    ),
    "undated": ("range_cards", page.cards("undated", ("A", None)), "missing field"),
    "overrun": (
        "range_cards",
        page.cards("overrun", ("A", "Dec 31–32 at 7pm")),
        "bad date",
    ),
    "cardless": (
        "range_cards",
        page.cards("cardless", ("A", "Dec 9 7pm")) + page.cards("cardless"),
        "missing field",
    ),
    "cards_of_another_site": (
        "range_cards",
        page.cards("elsewhere", ("A", "Dec 9 at 7pm")),
        [],
    ),
    "groups": (
        "day_groups",
        page.day_group(
            "2021-12-14",
            ("\n Iris Band\n", "7:30PM and 9:30PM"),
            ("Jam", "10PM-1AM"),
            ("Talk", "TBA"),
        ),
        [
            "2021-12-14 07:30 PM| Iris Band",
            "2021-12-14 09:30 PM| Iris Band",
            "2021-12-14 10:00 PM|Jam",
        ],
    ),
    "group_range_without_start": (
        "day_groups",
        page.day_group("2021-12-14", ("A", "all-ages")),
        "missing field",
    ),
    "empty_group_needs_a_valid_date": (
        "day_groups",
        page.day_group("2021-12-32"),
        "bad date",
    ),
    "tickets": (
        "ticket_rows",
        page.ticket_row("Dec", "9", "Thursday at 7:30 PM", "Kelp"),
        ["2021-12-09 07:30 PM|Kelp"],
    ),
    "ticket_with_one_word_time": (
        "ticket_rows",
        page.ticket_row("Dec", "9", "Thursday at 7pm", "Kelp"),
        "bad time",
    ),
    "dotted": (
        "dotted_dates",
        page.dotted_list(("12.10", "8:00 PM", "Larch")),
        ["2021-12-10 08:00 PM|Larch"],
    ),
    "dotted_empty": (
        "dotted_dates",
        '<div class="row">Book</div>' + page.dotted_list(),
        [],
    ),
    "dotted_leap_day": (
        "dotted_dates",
        page.dotted_list(("12.10", "8pm", "A"), ("2.29", "8pm", "B")),
        "bad date",
    ),
    "east": (
        "shared_rooms",
        page.multi_event_day(
            "Dec. 8, 2021",
            (" East ", "10:30 PM &amp; 12:00 AM", " Moss &amp; Oak "),
            ("EAST", "7 PM", "B"),
        ),
        ["2021-12-08 10:30 PM|Moss & Oak", "2021-12-08 12:00 AM|Moss & Oak"],
    ),
    "west": (
        "shared_rooms",
        page.multi_event_day(
            "Dec 8 2021", ("West", "7 PM", "A"), ("Annex", "13 PM", "B")
        ),
        "bad time",
    ),
    "north": (
        "shared_rooms",
        page.multi_event_day("Dec 8 2021", ("North", "7 PM", "A"), ("Annex", "")),
        "missing field",
    ),
    "paragraphs": (
        "paragraph_times",
        page.calendar_entries(
            "Friday, December 10, 2021",
            ("Reed", "New album", "7:00 PM, 07:00 PM; dinner 7:00 pm", "11:00 PM"),
        ),
        ["2021-12-10 07:00 PM|Reed", "2021-12-10 07:00 PM|Reed"],
    ),
    "paragraphs_without_time": (
        "paragraph_times",
        page.calendar_entries("Dec 10 2021", ("Reed", "From 7pm")),
        "missing field",
    ),
    "paragraphs_of_an_empty_day": (
        "paragraph_times",
        page.calendar_entries("Closed"),
        [],
    ),
    "feed": (
        "json_feed",
        page.feed((" Sage All-Stars\n", "2021-12-08T22:00:30-05:00")),
        ["2021-12-08 10:00 PM| Sage All-Stars"],
    ),
    "feed_empty": ("json_feed", page.feed(), []),
    "feed_cut_short": (
        "json_feed",
        page.feed(("A", "2021-12-08T22:00:00"))[:-1],
        "missing field",
    ),
    "feed_without_hyphen": (
        "json_feed",
        page.feed(("A", "2021-12-08T22:00:00")).replace("Live-", ""),
        "missing field",
    ),
    "table": (
        "plain_table",
        '<table class="shows"><tr><th>Date</th></tr><tr><td>12/9/2021</td><td>8pm</td><td>Yew</td></tr></table>',
        ["2021-12-09 08:00 PM|Yew"],
    ),
    "index_without_links": ("linked_details", page.index("none"), []),
    "index_without_wrapper": ("linked_details", "<p>Back soon</p>", "missing field"),
}


def collect_parse_results(spark, fetches, sources):
    layouts = {**BUILT_IN, "plain_table": PLAIN_TABLE}
    results_by_source = defaultdict(list)
    extracted_df = extract_listings(
        frame(spark, "snapshots", fetches), frame(spark, "sources", sources), layouts
    )
    for row in sorted(
        extracted_df.collect(), key=lambda row: (row.snapshot_id, row.pos or 0)
    ):
        results_by_source[row.source].append(
            row.error or f"{row.date} {row.start_time}|{row.title}"
        )
    return results_by_source


@pytest.fixture(scope="module")
def extracted(spark):
    fetches = [fetch(name, body) for name, (_, body, _) in CASES.items()]
    return collect_parse_results(
        spark, fetches, [source(name, layout) for name, (layout, _, _) in CASES.items()]
    )


@pytest.mark.parametrize("name", CASES)
def test_page_yields_expected_shows_or_error(extracted, name):
    expected = CASES[name][2]
    assert extracted[name] == ([expected] if isinstance(expected, str) else expected)


def test_links_resolve_to_latest_detail_page_in_same_run(spark):
    detail_html = page.detail(
        "Teak", "December 11, 2021", "At 7pm and 8:30 PM. First set 7PM"
    )
    details = {
        "twice": [{"body": None}, {"body": detail_html}],
        "retry_failed": [{"body": detail_html}, {"body": None}],
        "other_run": [{"body": detail_html, "as_of": datetime(2021, 12, 7, 3)}],
        "untimed": [{"body": page.detail("Teak", "Soon", "No times yet")}],
        "undated": [{"body": page.detail("Teak", "Soon", "At 7pm")}],
    }
    fetches = [fetch(name, page.index(name, "teak", "teak")) for name in details]
    fetches += [
        fetch(name, path="teak", role="detail", **fields)
        for name in details
        for fields in details[name]
    ]
    assert collect_parse_results(
        spark, fetches, [source(name, "linked_details") for name in details]
    ) == {
        "twice": ["2021-12-11 07:00 PM|Teak", "2021-12-11 08:30 PM|Teak"] * 2,
        "retry_failed": ["detail page: fetch failed"],
        "other_run": ["dead link"],
        "undated": ["detail page: bad date"],
    }


def test_extraction_deduplicates_pages_and_skips_ineligible_pages_and_sources(spark):
    body = page.paged_list(("A", "Jan 5 8PM"))
    duplicate = fetch("list", body, path="1")
    fetches = [
        fetch("list", None, path="1", snapshot_id=0),
        duplicate,
        duplicate,
        fetch("list", None, path="2", page_no=2),
    ]
    fetches += [
        fetch("list", body, path="4", page_no=4),
        fetch("list", body, path="?", page_no=None),
        fetch("stray", body),
    ]
    fetches += [fetch("january", body, datetime(2022, 1, 2))]
    sources = [
        source("list", "paged_list"),
        source("january", "paged_list"),
        source("unknown", "carousel", feed="list"),
    ]
    sources += [
        source(f"off_{flag}", "paged_list", feed="list", enabled=flag)
        for flag in (False, None)
    ]
    sources += [source("second_layout", "dotted_dates", feed="january")]
    assert collect_parse_results(spark, fetches, sources) == {
        "list": ["2022-01-05 08:00 PM|A", "fetch failed"],
        "january": ["2022-01-05 08:00 PM|A"],
        "second_layout": ["missing field"],
    }
