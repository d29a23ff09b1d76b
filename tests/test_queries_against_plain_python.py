"""Compare queries that cannot be expressed in SQL against brute-force Python reference implementations."""

import itertools
from collections import defaultdict

import pytest

from gigboard.queries import (
    extraction,
    pages,
    programme,
    schedules,
    load_query_sql,
    streams,
    with_sql_definitions,
)
from tests.helpers import assert_same_rows, read_rows, rows_of, run_sql
from tests.plain import extraction as plain
from tests.plain.schedules import csv_text, grids, parse_schedule_file, compute_rowspans
from tests.plain.tree import parse


def extract_expected_shows(folder, reader):
    return [(row[0], *row[3:]) for row in plain.extract(folder, (reader,))]


def parse_web_pages(folder):
    return [
        (page.page_id, parse(page.html))
        for page in read_rows(folder, "pages")
        if page.html is not None
    ]


def published(folder):
    files = sorted(
        read_rows(folder, "grid_files"),
        key=lambda file: (file.published_at, file.file_id),
    )
    return [(file, parse_schedule_file(file.csv_text)) for file in files]


def read_valid_grids(folder):
    return [(file, grid) for file, grid in published(folder) if grid.status == "ok"]


def enumerate_index_hrefs(page):
    if page.role != "listing" or not (page.body or "").startswith("<"):
        return []
    try:
        return list(enumerate(plain.extract_index_hrefs(parse(page.body))))
    except IndexError:
        return []


@pytest.mark.parametrize("reader", plain.BUILT_IN)
def test_each_built_in_layout(spark, folder, reader):
    assert_same_rows(
        getattr(extraction, f"listings_{reader.__name__}")(spark, folder),
        extract_expected_shows(folder, reader),
    )


def test_custom_layout(spark, folder):
    assert_same_rows(
        extraction.listings_custom_layout(spark, folder),
        extract_expected_shows(folder, plain.plain_table),
    )


def test_listings_shared_room(spark, folder):
    rooms = [
        source
        for source in read_rows(folder, "sources")
        if source.enabled and source.layout == "shared_rooms"
    ]
    shows = extract_expected_shows(folder, plain.shared_rooms)
    primary_sources = {
        room.feed: room.source
        for room in sorted(
            rooms, key=lambda room: (room.ordinal, room.source), reverse=True
        )
    }
    assert_same_rows(
        extraction.listings_shared_room(spark, folder),
        [row for row in shows if row[0] in primary_sources.values()],
    )

    for venue in [room.venue for room in rooms[-1:]]:
        venue_sources = {room.source for room in rooms if room.venue == venue}
        assert_same_rows(
            extraction.listings_shared_room(spark, folder, venue),
            [r for r in shows if r[0] in venue_sources],
        )


@pytest.mark.parametrize("query", [extraction.extract_listings, streams.extract_stream])
def test_extracts_all_layouts(spark, folder, query):
    assert_same_rows(query(spark, folder), plain.extract(folder))


def test_nightly_schedule(spark, folder):
    latest_as_of = max(
        (page.as_of for page in read_rows(folder, "snapshots")), default=None
    )
    expected = [
        row
        for (_, as_of), rows in grids(folder).items()
        if as_of == latest_as_of
        for row in rows
    ]
    assert_same_rows(schedules.nightly_schedule(spark, folder), expected)


def test_refresh_stream(spark, folder):
    latest_by_city = {city: rows for (city, _), rows in sorted(grids(folder).items())}
    assert_same_rows(
        streams.refresh_stream(spark, folder), itertools.chain(*latest_by_city.values())
    )


def test_grid_csv_publish(spark, folder):
    headers = defaultdict(lambda: ["date", "start_time"])
    records = defaultdict(list)
    for city, as_of, _, _, venue, _ in sorted(
        rows_of(run_sql(folder, load_query_sql("nonempty_sources")))
    ):
        headers[city, as_of].append(venue)
    for city, as_of, _, day, start, _, cells in sorted(
        rows_of(run_sql(folder, load_query_sql("schedule_backfill")))
    ):
        records[city, as_of].append([day.isoformat(), start, *cells])
    expected = [
        (*run, len(records[run]), csv_text([headers[run], *records[run]]))
        for run in dict(sorted(headers)).items()
    ]
    assert_same_rows(schedules.grid_csv_publish(spark, folder), expected)


def test_grid_csv_sink(spark, folder):
    expected = {
        file.city: csv_text(
            [
                ["date", "start_time", *grid.venues],
                *([str(d), t, *cells] for d, t, cells in grid.rows),
            ]
        )
        for file, grid in read_valid_grids(folder)
    }
    assert_same_rows(schedules.grid_csv_sink(spark, folder), expected.items())


def test_grid_csv_scan(spark, folder):
    expected = [
        (file.file_id, row_no, column_no, venue, day, start, title)
        for file, grid in published(folder)
        for row_no, (day, start, cells) in enumerate(grid.rows, 1)
        for column_no, (venue, title) in enumerate(zip(grid.venues, cells), 1)
        if title not in ("", " ")
    ]
    assert_same_rows(schedules.grid_csv_scan(spark, folder), expected)


def test_grid_scan_or_empty(spark, folder):
    expected = []
    for file, grid in published(folder):
        days, venues = (
            ([row[0] for row in grid.rows], grid.venues)
            if grid.status == "ok"
            else ([], [])
        )
        date_range = min(days, default=None), max(days, default=None)
        expected.append(
            (file.file_id, grid.status, len(days), len(venues), *date_range)
        )
    assert_same_rows(schedules.grid_scan_or_empty(spark, folder), expected)


def test_schedule_page(spark, folder):
    expected = [
        (
            file.city,
            file.file_id,
            row_no,
            day,
            f"{day:%A %m/%d/%y}",
            rowspan,
            start,
            grid.venues,
            cells,
        )
        for file, grid in {
            file.city: (file, grid) for file, grid in published(folder)
        }.values()
        for row_no, ((day, start, cells), rowspan) in enumerate(
            zip(grid.rows, compute_rowspans(grid.rows)), 1
        )
        if grid.status == "ok"
    ]
    assert_same_rows(schedules.schedule_page(spark, folder), expected)


def test_day_labels_and_rowspans(spark, folder):
    rows = [
        (file.file_id, row_no, day, f"{day:%A %m/%d/%y}", start, cells, rowspan)
        for file, grid in read_valid_grids(folder)
        for row_no, ((day, start, cells), rowspan) in enumerate(
            zip(grid.rows, compute_rowspans(grid.rows)), 1
        )
    ]
    assert_same_rows(schedules.display_grid(spark, folder), [row[:-1] for row in rows])
    assert_same_rows(
        schedules.date_rowspan(spark, folder), [(*row[:3], row[-1]) for row in rows]
    )


def test_grid_html_report_round_trips(spark, folder):
    expected = []
    for file, grid in read_valid_grids(folder):
        for day in {row[0] for row in grid.rows}:
            table = [
                [("th", None, t), *(("td", None, cell) for cell in cells)]
                for d, t, cells in grid.rows
                if d == day
            ]
            table[0].insert(0, ("th", str(len(table)), f"{day:%A %m/%d/%y}"))
            expected.append(
                (
                    file.file_id,
                    day,
                    f"{day:%A %m/%d/%y}",
                    len(table),
                    len(grid.venues),
                    table,
                )
            )

    def parse_cells(html):
        (table,) = parse(html).children
        return [
            [
                (cell.tag, cell.attributes.get("rowspan"), cell.text)
                for cell in tr.descendants()
            ]
            for tr in table.children
        ]

    actual = [
        (*row[:-1], parse_cells(row[-1]))
        for row in rows_of(schedules.grid_html_report(spark, folder))
    ]
    assert_same_rows(actual, expected)


def test_page_elements(spark, folder):
    expected = []
    for page, tree in plain.parse_html_pages(folder):
        matches = {
            "tags": tree.all("h2", "h4"),
            "token": [
                row
                for container in tree.all("div", token="event-list")[:1]
                for row in container.all("div", token="row")
            ],
            "whole": tree.all("li", whole="media theme-mod"),
            "value": tree.all("p", id="event-time"),
            "substring": tree.all("td", part="has-event"),
        }
        expected += [
            (page.snapshot_id, rule, i, n.tag, n.text)
            for rule in matches
            for i, n in enumerate(matches[rule])
        ]
    assert_same_rows(pages.page_elements(spark, folder), expected)


def test_page_fields(spark, folder):
    expected = [
        (
            page_id,
            pos,
            a.first_text("h1"),
            a.first_text("p"),
            next((p.first_text("b") for p in a.all("p")), None),
        )
        for page_id, tree in parse_web_pages(folder)
        for pos, a in enumerate(tree.all("article"))
    ]
    assert_same_rows(pages.page_fields(spark, folder), expected)


def test_page_attributes(spark, folder):
    expected = [
        (page_id, pos, link.attributes.get("href"), link.text)
        for page_id, tree in parse_web_pages(folder)
        for pos, link in enumerate(tree.all("a"))
    ]
    assert_same_rows(pages.page_attributes(spark, folder), expected)


def test_page_positional(spark, folder):
    expected = [
        (page_id, block_pos, pos, child.tag, child.text, block.children[0].text)
        for page_id, tree in parse_web_pages(folder)
        for block_pos, block in enumerate(tree.all("ul", "article"))
        for pos, child in enumerate(block.children[1:], 1)
    ]
    assert_same_rows(pages.page_positional(spark, folder), expected)


def test_page_nested_records(spark, folder):
    expected = [
        (
            page.snapshot_id,
            group_pos,
            pos,
            day.first_text("h5"),
            show.first_text("h3"),
            [p.text for p in show.all("p")],
        )
        for page, tree in plain.parse_html_pages(folder)
        for group_pos, day in enumerate(tree.all("div", token="cal_entries"))
        for pos, show in enumerate(day.all("div", token="event_entry"))
    ]
    assert_same_rows(pages.page_nested_records(spark, folder), expected)


def test_page_ancestor_fields(spark, folder):
    expected = []
    for page, tree in plain.parse_html_pages(folder):
        for pos, link in enumerate(
            a for a in tree.all("a") if "/show/" in a.attributes.get("href", "")
        ):
            fields = None, None
            for card in link.ancestors()[2:3]:
                matches = card.all("h3"), card.all("h4", data_preserve_html_node="true")
                fields = [[node.text for node in nodes] for nodes in matches]
            expected.append((page.snapshot_id, pos, link.attributes["href"], *fields))
    assert_same_rows(pages.page_ancestor_fields(spark, folder), expected)


def test_link_detail_join(spark, folder):
    details = {
        key: page
        for key, page in plain.current_pages(folder).items()
        if page.role == "detail"
    }
    expected = []
    for page in plain.current_pages(folder).values():
        for pos, href in enumerate_index_hrefs(page):
            detail_fields = None, "missing", None
            if detail := details.get((page.feed, page.as_of, href)):
                detail_fields = (
                    detail.snapshot_id,
                    "failed" if detail.body is None else "ok",
                    detail.body,
                )
            expected.append((page.snapshot_id, pos, href, *detail_fields))
    assert_same_rows(pages.link_detail_join(spark, folder), expected)


def test_link_detail_stream(spark, folder):
    fetches = {
        page.snapshot_id: page for page in read_rows(folder, "snapshots")
    }.values()
    details = defaultdict(list)
    for page in fetches:
        if page.role == "detail" and page.body is not None:
            details[page.feed, page.as_of, page.url].append(page)
    expected = [
        (
            page.snapshot_id,
            pos,
            detail.snapshot_id,
            href,
            max(page.archived_at, detail.archived_at),
        )
        for page in fetches
        for pos, href in enumerate_index_hrefs(page)
        for detail in details[page.feed, page.as_of, href]
    ]
    assert_same_rows(streams.link_detail_stream(spark, folder), expected)


def test_performer_circles(spark, folder):
    performers_by_act = defaultdict(set)
    neighbors = defaultdict(set)
    for act, performer in rows_of(
        run_sql(folder, with_sql_definitions("SELECT act, performer FROM billed"))
    ):
        performers_by_act[act].add(performer)
    for names in performers_by_act.values():
        for name in names:
            neighbors[name] |= names
    components = {}
    for root in sorted(neighbors):
        members, frontier = set(), {root} - components.keys()
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbors[name] for name in frontier)) - members
        components |= dict.fromkeys(members, (root, len(members)))
    expected = [
        (name, len(neighbors[name]) - 1, *components[name]) for name in neighbors
    ]
    assert_same_rows(programme.performer_circles(spark, folder), expected)
