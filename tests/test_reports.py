"""Test reports and readers on small tables with hand-computed results. All names and errors are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pytest

from gigboard import queries
from tests import sample_pages as page
from tests.helpers import (
    RUN,
    SOON,
    TODAY,
    assert_matches_sql,
    assert_same_rows,
    fetch,
    listing,
    night,
    source,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given rows."""
    return lambda name, **tables: queries.find(name)(
        spark, write_tables(tmp_path, **tables)
    )


def published(*texts):
    return [
        {"file_id": n, "city": "Elm", "published_at": RUN, "csv_text": text}
        for n, text in enumerate(texts)
    ]


def test_grid_scan_reports_status_of_each_published_file(run):
    status_by_text = {
        None: "missing",
        'date,start_time\n2023-06-28,"7': "broken",
        "": "no_keys",
        "Date,start_time,A\n": "no_keys",
        "date,start_time,A\n2023-06-31,07:00 PM,X\n": "bad_date",
        "\r\nA,start_time,date\r\n": "ok",
    }
    result = run("grid_scan_or_empty", grid_files=published(*status_by_text))
    assert_same_rows(
        result,
        [
            (n, status, 0, int(status == "ok"), None, None)
            for n, status in enumerate(status_by_text.values())
        ],
    )


def test_schedule_page_preserves_row_order_and_values_of_latest_file(run):
    latest_csv = "start_time,date,date\n7,2023-06-28,N/A,surplus\n8,2023-06-28\n7,2023-06-29, \n9,2023-06-28,x"
    result = run(
        "schedule_page",
        grid_files=published("date,start_time\n2023-01-01,old", latest_csv),
    )
    assert_same_rows(
        result.select("row_no", "day_label", "rowspan", "venues", "cells"),
        [
            (1, "Wednesday 06/28/23", 2, ["date"], ["N/A"]),
            (2, "Wednesday 06/28/23", 0, ["date"], [""]),
            (3, "Thursday 06/29/23", 1, ["date"], [" "]),
            (4, "Wednesday 06/28/23", 1, ["date"], ["x"]),
        ],
    )


def test_link_detail_join_flags_missing_and_failed_links(run):
    body = page.index("a", "ok", "failed", "listed", "bare").replace(
        ' href="https://a.example/bare"', ""
    )
    pages = [
        fetch("a", body),
        fetch("a", "text", path="ok", role="detail"),
        fetch("a", "<p>", path="listed"),
    ]
    pages += [
        fetch("a", attempt_body, path="failed", role="detail")
        for attempt_body in ("first try", None)
    ]
    assert_same_rows(
        run("link_detail_join", snapshots=pages * 2).select(
            "pos", "status", "detail_body"
        ),
        [
            (0, "ok", "text"),
            (1, "failed", None),
            (2, "missing", None),
            (3, "missing", None),
        ],
    )


def test_nested_record_positions_include_empty_groups(run):
    body = '<div class="cal_entries"></div><div class="cal_entries"><div class="event_entry"><p>a<p>b</div><h5>Late'
    result = run(
        "page_nested_records",
        snapshots=[fetch("a", body), fetch("b", f" {body}"), fetch("c", None)],
    )
    assert_same_rows(result.drop("snapshot_id"), [(1, 0, "Late", None, ["ab", "b"])])


def test_performer_circles_returns_partner_counts_and_connected_components(run):
    titles = [
        "Di Fox, Bo Park & Cy Oh",
        "CY  OH Trio feat. Ann Lee",
        "Bo Park and Cy Oh",
        "Ed Ng with Ed Ng",
        "TBA",
        None,
    ]
    rows = [listing("a", title) for title in titles] + [
        listing("a", "Ed Ng & Di Fox", error="bad time")
    ]
    partner_counts = {"ann lee": 1, "bo park": 2, "cy oh": 3, "di fox": 2}
    expected = [(name, n, "ann lee", 4) for name, n in partner_counts.items()] + [
        ("ed ng", 0, "ed ng", 1)
    ]
    assert_same_rows(run("performer_circles", listings=rows * 2), expected)


def test_mirror_sources_finds_all_similar_pairs_among_overlapping_programmes(
    run, tmp_path
):
    rng = random.Random(7)
    rows = [
        listing(f"club{n}", f"Act {int(rng.expovariate(0.2))}")
        for n in range(150)
        for _ in range(rng.randint(1, 12))
    ]
    mirrors_df = run(
        "mirror_sources",
        listings=rows + [listing("club0", None), listing("club1", "TBA")],
    )
    assert_matches_sql(mirrors_df, str(tmp_path), "mirror_sources")
    assert mirrors_df.filter("similarity = 0.5").count() > 10


def test_approx_distinct_acts_counts_each_act_once_per_rollup_level(run):
    december = date(2021, 12, 1)
    january = date(2022, 1, 1)
    rows = [
        listing("a", "Ann Lee"),
        listing("a", " ANN LEE", on=january, as_of=night(1)),
        listing("b", "ann lee"),
    ]
    rows += [
        listing("a", "Bo Park"),
        listing("a", "TBA"),
        listing("a", None),
        listing("stray", "Cy Oh"),
    ]
    assert_same_rows(
        run(
            "approx_distinct_acts",
            listings=rows * 2,
            sources=[source("a", city="Ash"), source("b", city="Elm")],
        ),
        [
            ("Ash", december, 2),
            ("Ash", january, 1),
            ("Ash", None, 2),
            ("Elm", december, 1),
            ("Elm", None, 1),
            (None, None, 2),
        ],
    )


def test_layout_classifier_predicts_held_out_and_unregistered_feeds(run):
    body_builders = {
        "json_feed": lambda title: page.feed((title, SOON)),
        "text_calendar": lambda title: f"December 2021\n8\n7p {title}",
        "dotted_dates": lambda title: page.dotted_list(("12.10", "8pm", title)),
    }
    layout_by_feed = {
        f"{layout} {n}": layout for layout in body_builders for n in range(5)
    }
    pages = [
        fetch(feed, body_builders[layout](f"Act {n}"), snapshot_id=n)
        for n, (feed, layout) in enumerate(layout_by_feed.items())
    ]
    sources = [
        source(feed, layout)
        for feed, layout in layout_by_feed.items()
        if not feed.endswith("4")
    ]
    rows = run(
        "layout_classifier",
        snapshots=pages * 2 + [fetch("down", None, snapshot_id=99)],
        sources=sources,
    ).collect()
    assert {row.feed: row.predicted for row in rows} == layout_by_feed
    assert {row.split for row in rows} == {"train", "test", "unlabeled"}


def test_sold_out_model_trains_on_one_feed_and_scores_others(run):
    def make_feed(has_labels):
        starts = [datetime(2021, 12, 9, 20) + timedelta(n) for n in range(42)]
        events = [
            {
                "start_at": start.isoformat(),
                "sold_out": start.weekday() == 5 if has_labels else None,
            }
            for start in starts
        ]
        return json.dumps(
            {"events": [*events, {"name": "No start", "sold_out": True}, None]}
        )

    pages = [
        fetch(name, make_feed(name != "quiet"), snapshot_id=n)
        for n, name in enumerate(["held out", "train", "quiet"])
    ]
    rows = run(
        "sold_out_model",
        snapshots=pages,
        sources=[source(row["feed"]) for row in pages],
    ).collect()
    assert len(rows) == 3 * 42 and all(
        (row.chance > 0.5) == (row.pos % 7 == 2) for row in rows
    )


def test_venue_time_clusters_separates_brunch_dinner_and_late_venues(run):
    rng = random.Random(8)
    opening_hours = {"brunch": 10, "dinner": 17, "late": 21}
    rows = [
        listing(
            f"{venue_type} {n}",
            "X",
            (hour + rng.randrange(3)) * 60,
            TODAY + timedelta(day),
        )
        for venue_type, hour in opening_hours.items()
        for n in range(10)
        for day in range(12)
    ]
    result = run(
        "venue_time_clusters", listings=rows * 2 + [listing("broken", None)]
    ).collect()
    assert len(result) == 30
    assert len({(row.cluster, row.source.split()[0]) for row in result}) == len(
        {row.cluster for row in result}
    )
