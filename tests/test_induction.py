"""Tests for show discovery and recovery using inferred layouts. All sites, acts and failures are synthetic."""

import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from hashlib import sha256
from itertools import groupby

import pytest

from gigboard import cli
from gigboard.layouts.extra import named_layout
from gigboard.markup import Cells
from gigboard.markup.outline import PAGE, Outline
from gigboard.operators.extraction import extract_listings
from gigboard.plans.discovery import discover_calendars
from gigboard.plans.recovery import recover_redesigned_runs
from gigboard.queries import models
from tests import sample_pages as page
from tests.helpers import (
    RUN,
    TODAY,
    assert_same_rows,
    fetch,
    frame,
    label,
    night,
    read_rows,
    rows_of,
    source,
    write_rows,
    write_tables,
)
from tests.mangling import fuzz_tables
from tests.plain.relaunches import PooledMetrics, RelaunchReference, normalize_text

ACTS = [
    "Amber Trio",
    "Reed & Moss",
    "Juniper Jam",
    "Ivo Larch with Bo Park",
    "Östra Quintet",
]


def generate_shows(first_day: int, n_days: int = 8) -> list[tuple[date, int, str]]:
    days = range(first_day, first_day + n_days)
    return [
        (TODAY + timedelta(n), minute, ACTS[(n + minute) % 5])
        for n in days
        for minute in (1170, 1291)
    ]


def render_shows(template: str, shows) -> str:
    """Render the template for each show, with unlabeled distractor fields: door time, deadline and support act."""
    return "".join(
        template.format(
            day=day,
            at=label(minute),
            act=act.replace("&", "&amp;"),
            **make_distractor_fields(day, minute),
        )
        for day, minute, act in shows
    )


def make_distractor_fields(day: date, minute: int) -> dict:
    return {
        "doors": label(minute - 50),
        "entered": day + timedelta(40),
        "support": f"Support Act No{day.day}{minute}",
    }


def group_by_day(shows):
    return [
        (day, list(day_shows))
        for day, day_shows in groupby(shows, lambda show: show[0])
    ]


def table(shows) -> dict:
    row = "<tr><td>{doors}</td><td>{entered}</td><td>{support}</td><td>{act}</td><td>{day}</td><td>{at}</td></tr>"
    return {"": f"<table>{render_shows(row, shows)}</table>"}


def headings(shows) -> dict:
    template = "<dt>{at}</dt><dd><b>{act}</b></dd>"
    return {
        "": "<dl>"
        + "".join(
            f"<h3>{day:%a %b %d}</h3>{render_shows(template, day_shows)}"
            for day, day_shows in group_by_day(shows)
        )
    }


def nested_json(shows) -> dict:
    def make_item(day, minute, act):
        distractors = make_distractor_fields(day, minute)
        return {
            "x": {"a": distractors["support"], "b": act},
            "y": {"a": distractors["doors"], "b": [label(minute)]},
        }

    return {
        "": json.dumps(
            {
                "data": {
                    str(day): [make_item(*show) for show in day_shows]
                    for day, day_shows in group_by_day(shows)
                }
            }
        )
    }


def detail_pages(shows) -> dict:
    template = '<div><p>{support}</p><p>{act}</p><time datetime="{day}">Soon</time><i>{doors}</i><i>{at}</i></div>'
    pages = {
        f"gig/{n}": f"<aside><p>Amber Trio</p></aside>{render_shows(template, [show])}"
        for n, show in enumerate(shows)
    }
    links = "".join(
        f'<li><a href="https://detail_pages.example/{path}">More</a></li>'
        for path in pages
    )
    nav = '<nav><a href="/menu">Menu</a><a href="https://detail_pages.example/gig/0">Tonight</a></nav>'
    return {"": f'{nav}<ol class="new">{links}</ol>', **pages}


REDESIGNS = {
    design.__name__: design for design in (table, headings, nested_json, detail_pages)
}


def make_fetches(site: str, pages: dict, as_of=RUN) -> list[dict]:
    def wrap_html(body):
        return f'<main class="new">{body}</main>' if body.startswith("<") else body

    return [
        fetch(site, wrap_html(body), as_of, path, role="detail" if path else "listing")
        for path, body in pages.items()
    ]


def render_original_feed(shows) -> str:
    return page.feed(
        *((act, f"{day}T{minute // 60}:{minute % 60}:00") for day, minute, act in shows)
    )


def write_input_tables(folder, fetches, sources) -> tuple[str, str]:
    return write_rows(folder / "pages", "snapshots", fetches), write_rows(
        folder / "sources", "sources", sources
    )


def folded(key: tuple, shows) -> list[tuple]:
    return [(*key, day, minute, normalize_text(act)) for day, minute, act in shows]


@pytest.fixture(scope="module")
def relaunched(spark, tmp_path_factory):
    """Run recovery on night 1 redesigns, plus a shared calendar, an outage, an image-only page and a site with no ok run."""
    folder = tmp_path_factory.mktemp("relaunched")
    rooms = ["Front Room", "Back Room", "Unlisted Room"]
    sites = [*REDESIGNS, "outage", "poster"]
    fetches = [fetch(site, render_original_feed(generate_shows(0))) for site in sites]
    fetches += [
        row
        for site, render in REDESIGNS.items()
        for row in make_fetches(site, render(generate_shows(1)), night(1))
    ]
    fetches += [
        fetch("outage", "<p>Back soon", night(1)),
        *make_fetches("poster", {"": "<img src=june.png>"}, night(1)),
    ]
    fetches += make_fetches("never-ok", table(generate_shows(1)), night(1))

    room_shows = [(room, "7:30 PM", act) for room, act in zip(rooms, ACTS)]
    cards = "".join(
        f"<li><p>{room}</p><p>{act}</p><p>Dec 10 at {start_time}</p></li>"
        for room, start_time, act in room_shows
    )
    fetches += [
        fetch("rooms", page.multi_event_day("Dec. 10, 2021", *room_shows)),
        *make_fetches("rooms", {"": cards}, night(1)),
    ]
    sources = [source(site) for site in (*sites, "never-ok")]
    sources += [source(room, "shared_rooms", feed="rooms") for room in rooms[:2]]
    return folder, recover_redesigned_runs(
        spark, *write_input_tables(folder, fetches * 2, sources), str(folder / "out")
    )


def test_recovery_uses_known_shows_to_distinguish_fields_from_distractors(
    spark, relaunched
):
    folder, shows = relaunched
    expected = [
        row for site in REDESIGNS for row in folded((site, night(1)), generate_shows(1))
    ]
    for room, act in zip(("Front Room", "Back Room"), ACTS):
        expected.append((room, night(1), date(2021, 12, 10), 1170, normalize_text(act)))
    assert_same_rows(shows, expected)
    unrecovered_df = spark.read.parquet(str(folder / "out" / "unrecovered"))
    assert rows_of(unrecovered_df) == [("poster", night(1), "poster", RUN, "no times")]


def test_saved_layouts_generalize_to_unseen_runs(spark, relaunched):
    layouts = dict(
        named_layout(f"{site}={relaunched[0]}/out/layouts/{site}.json")
        for site in REDESIGNS
    )
    assert [site for site, layout in layouts.items() if layout.links] == [
        "detail_pages"
    ]
    unseen_shows = [
        (day, minute + 15, f"New {act}") for day, minute, act in generate_shows(20, 10)
    ]
    fetches = [
        row
        for site, render in REDESIGNS.items()
        for row in make_fetches(site, render(unseen_shows), night(20))
    ]
    fetches += [fetch(site, "<p>Back soon", night(21)) for site in REDESIGNS]
    sources_df = frame(spark, "sources", [source(site, site) for site in REDESIGNS])
    listings_df = extract_listings(
        frame(spark, "snapshots", fetches), sources_df, layouts
    )
    expected = [(site, night(20), *show) for site in REDESIGNS for show in unseen_shows]
    expected_failures = [(site, night(21), None, None, None) for site in REDESIGNS]
    assert_same_rows(
        listings_df.select("source", "as_of", "date", "start_minute", "title"),
        expected + expected_failures,
    )


def test_nightly_job_accepts_saved_layout(spark, relaunched, tmp_path):
    fetches = make_fetches("detail_pages", detail_pages([(TODAY, 1200, "Amber Trio")]))
    archive, registry = write_input_tables(
        tmp_path, fetches, [source("detail_pages", "learnt", venue="Larch")]
    )
    layout = f"learnt={relaunched[0]}/out/layouts/detail_pages.json"
    cli.main(
        f"nightly --archive {archive} --registry {registry} --out {tmp_path} --layouts {layout}".split()
    )
    published = (tmp_path / "csv" / "schedule-Lemon+Falls.csv").read_text()
    assert published == "date,start_time,Larch\n2021-12-08,08:00 PM,Amber Trio\n"


def test_discovery_infers_layouts_and_drops_only_unparseable_input(spark, tmp_path):
    shows = generate_shows(20)
    card = "<li><p>Doors {doors}</p><p>Seats go fast</p><p>{act}</p><p>{at} - 11:55 PM</p><p>$20</p><a>Tickets</a></li>"
    day_sections = "".join(
        f"<h2>{day.month}/{day.day}</h2>{render_shows(card, day_shows)}"
        for day, day_shows in group_by_day(shows)
    )
    invalid_cards = render_shows(card, [(TODAY, 600, "")]) + render_shows(
        card.replace("{at}", "7:75 PM"), shows[:1]
    )
    invalid_cards += "<h2>2/30</h2>" + render_shows(card, shows[:1])
    lines = [
        f"{day:%B %Y}\n {day.day}\n{label(minute)[:5]}p {act}"
        for day, minute, act in shows
    ]
    split_date_card = "<div><span>{day:%b}</span><span>{day:%d}</span><h4>{act}</h4><p>{day:%A} at {at}</p></div>"
    badge_card = "<li><p><a>{act}</a> <i>New</i></p><p>{day:%a %b %d} {at} (Doors {doors})</p></li>"
    series_card = (
        "<li><h3>Winter series</h3><h3>{act}</h3><h4>{day:%b %d} at {at}</h4></li>"
    )
    parseable = {
        "headings": f"<h1>Larch Hall</h1><ul>{day_sections}{invalid_cards}</ul><aside><p>Old Act</p></aside><p>Bar from 5pm</p>",
        "text": "\n".join(["Larch Hall", *lines, "Open from 5pm daily"]),
        "feed": page.feed(
            *((act, f"{day}T{m // 60}:{m % 60}:00-05:00") for day, m, act in shows)
        ).replace("Live-", "8 PM - "),
        "tuples": json.dumps(
            [[str(day), label(minute), act, "sold out"] for day, minute, act in shows]
        ),
        "split": render_shows(split_date_card, shows),
        "badges": render_shows(badge_card, shows[:5])
        + render_shows(badge_card.replace("<i>New</i>", ""), shows[5:]),
        "series": render_shows(series_card, shows[:5])
        + render_shows(series_card.replace("<h3>Winter series</h3>", ""), shows[5:]),
    }
    unparseable = {
        "failed": (None, "fetch failed"),
        "empty": ("", "no times"),
        "cut": (parseable["feed"][:-9], "no times"),
        "undated": ("<p>Amber Trio</p><p>8pm</p>", "no dates"),
        "untitled": ("<p>Dec 9</p><p>8pm</p>", "no titles"),
        "deep": ("<div>" * 20_000 + "8pm", "no dates"),
        "nested": ("[" * 100_000, "no times"),
        "odd": (
            '{"\\ud800": ["\\udc00 99999999999999999999pm 0000-00-00", 1e999, '
            + "9" * 5_000
            + "]}",
            "no times",
        ),
    }
    fetches = [fetch(site, body) for site, body in parseable.items()]
    fetches += [fetch(site, body) for site, (body, _) in unparseable.items()]
    discovered_df = discover_calendars(
        spark,
        *write_input_tables(tmp_path, fetches, [source("text", enabled=None)]),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        discovered_df,
        [
            (*row, site == "text")
            for site in parseable
            for row in folded((site, RUN), shows)
        ],
    )
    reasons_df = spark.read.parquet(str(tmp_path / "out" / "unread")).select(
        "feed", "reason"
    )
    assert_same_rows(
        reasons_df, [(site, reason) for site, (_, reason) in unparseable.items()]
    )
    assert {path.stem for path in (tmp_path / "out" / "layouts").iterdir()} == set(
        parseable
    )


def test_discovery_and_saved_layouts_parse_date_ranges_with_12h_and_24h_times(
    spark, tmp_path
):
    templates = {
        "cards": "<li><h3>{act}</h3><p>{0:%b %d} – {1:%b %d} at 7 & 9:30pm; {2:%b %d} at 6pm</p></li>",
        "rows": "<tr><td>{0:%d.%m.%Y} - {1:%d.%m.%Y}</td><td>19:00, 21h30</td><td>{act}</td></tr>"
        "<tr><td>{2:%a %d %B}</td><td>18:00-23:00</td><td>{act}</td></tr>",
    }

    def make_bookings(first_day: int) -> list[tuple]:
        return [
            (act, [TODAY + timedelta(first_day + 5 * n + i) for i in (0, 2, 4)])
            for n, act in enumerate(ACTS)
        ]

    def make_snapshots(first_day: int, as_of: datetime) -> list[dict]:
        return [
            fetch(
                site,
                "".join(
                    template.format(*days, act=act)
                    for act, days in make_bookings(first_day)
                ),
                as_of,
            )
            for site, template in templates.items()
        ]

    def make_expected_shows(first_day: int) -> list[tuple]:
        expanded_dates = [
            (days[0] + timedelta(i), act)
            for act, days in make_bookings(first_day)
            for i in range(3)
        ]
        early_shows = [(days[2], 1080, act) for act, days in make_bookings(first_day)]
        return early_shows + [
            (day, minute, act) for day, act in expanded_dates for minute in (1140, 1290)
        ]

    discovered_df = discover_calendars(
        spark,
        *write_input_tables(tmp_path, make_snapshots(2, RUN), [source("cards")]),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        discovered_df.drop("registered"),
        [
            row
            for site in templates
            for row in folded((site, RUN), make_expected_shows(2))
        ],
    )

    layouts = dict([named_layout(f"learnt={tmp_path}/out/layouts/cards.json")])
    later_snapshots_df = frame(spark, "snapshots", make_snapshots(40, night(30)))
    sources = [source("cards", "learnt")]
    listings_df = extract_listings(
        later_snapshots_df, frame(spark, "sources", sources), layouts
    )
    assert_same_rows(
        listings_df.select("date", "start_minute", "title"), make_expected_shows(40)
    )


def test_infers_layout_for_site_with_detail_pages(spark, tmp_path):
    fetches = [fetch("a", page.index("a", "0", "1"))]
    fetches += [
        fetch(
            "a", page.detail(ACTS[n], "Dec 9", "Sets 7pm"), path=str(n), role="detail"
        )
        for n in (0, 1)
    ]
    rules_df = models.site_designs(
        spark, write_tables(tmp_path, relaunch_pages=fetches)
    )
    assert {rule.field: rule.place for rule in rules_df.collect()} == {
        "time": "/p",
        "date": "/span.offbeat-event-info-item-desc",
        "title": "/h2",
        "link": "div/a.edgtf-el-item-link-outer@href",
    }


def test_cells_merge_text_across_inline_markup():
    body = (
        "<head><title>No cell</title></head><ul><li data-day=9><p class='a b'>Ann <b>Lee</b></p><p><a><i>7pm</a></p>"
        "loose &amp; free<!-- <p>hidden</p> --><p> </p></li></ul>"
    )
    cells = Cells().read(Outline(body), PAGE)
    assert [(paths[:2], len(ancestors), text) for paths, ancestors, text in cells] == [
        (["ul/li@data-day", "ul/li[0]@data-day"], 2, "9"),
        (["ul/li/p.a.b", "ul/li/p[0]"], 2, "Ann Lee"),
        (["ul/li/p", "ul/li/p[1]"], 2, "7pm"),
        (["ul/li/text()", "ul/li[0]/text()"], 2, "loose & free"),
    ]


def by_run(rows) -> dict:
    grouped = defaultdict(set)
    for name, as_of, day, minute, title, *_ in rows:
        grouped[name, as_of].add((day, minute, title))
    assert sum(map(len, grouped.values())) == len(rows) and not any(
        None in row for row in rows
    )
    return grouped


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.1"


def test_recovered_sample_runs_match_adjacent_ok_runs(spark, sample):
    reference = RelaunchReference(sample)
    recovered = by_run(rows_of(models.relaunch_recovery(spark, sample)))
    metrics = PooledMetrics()
    assert set(recovered) <= reference.redesigned and len(recovered) >= 0.95 * len(
        reference.redesigned
    )
    for (name, as_of), shows in recovered.items():
        assert all(
            title and title in reference.page_text[reference.sources[name].feed, as_of]
            for *_, title in shows
        )
    for club, side, *shows in reference.cross_check(
        lambda club, as_of: recovered.get((club.source, as_of), set())
    ):
        metrics.add(side, *shows)
        metrics.add(club.layout, *shows)
    # Schedules change between nightly runs, so even a perfect extraction differs slightly from adjacent runs.
    assert all(
        min(scores) >= 0.85
        for n_expected, *scores in metrics.scores().values()
        if n_expected >= 100
    )


def test_tolerates_corrupt_pages_and_recovery_is_independent_of_later_runs(
    spark, data_root, tmp_path
):
    fuzzed_tables = fuzz_tables(f"{data_root}/sf0.01", 1)
    cutoff = datetime(2024, 3, 7)
    earlier_pages = [
        row for row in fuzzed_tables["relaunch_pages"] if row["as_of"] <= cutoff
    ]
    full_dir = write_tables(tmp_path / "whole", **fuzzed_tables)
    partial_dir = write_tables(
        tmp_path / "part",
        relaunch_pages=earlier_pages,
        sources=fuzzed_tables["sources"],
    )
    recovered, recovered_earlier = (
        by_run(rows_of(models.relaunch_recovery(spark, folder)))
        for folder in (full_dir, partial_dir)
    )
    assert (
        recovered_earlier
        == {run: shows for run, shows in recovered.items() if run[1] <= cutoff}
        != {}
    )
    assert len(by_run(rows_of(models.calendar_discovery(spark, full_dir)))) > len(
        recovered
    )


def test_discovered_sample_shows_match_extractors_with_obfuscated_class_names(
    spark, sample, tmp_path
):
    def hash_names(match):
        return re.sub(
            r"\S+",
            lambda name: "k" + sha256(name[0].encode()).hexdigest()[:8],
            match[0],
        )

    def obfuscate_body(body):
        return body and re.sub(
            r'(?<=class=")[^"]*|(?<=")[\w-]+(?=": )', hash_names, body
        )

    fetches = [
        vars(row) | {"body": obfuscate_body(row.body)}
        for row in read_rows(sample, "relaunch_pages")
    ]
    discovered = by_run(
        rows_of(
            models.calendar_discovery(
                spark, write_tables(tmp_path, relaunch_pages=fetches)
            )
        )
    )
    reference = RelaunchReference(sample)
    metrics = PooledMetrics()
    assert all(
        title and title in reference.page_text[key]
        for key, shows in discovered.items()
        for *_, title in shows
    )
    for (name, as_of), expected in reference.ok.items():
        if (club := reference.sources[name]).layout != "shared_rooms":
            metrics.add("ok", discovered[club.feed, as_of], expected)
            # The detail page extractor misparses the bar's closing time as a show time, which discovery must not do.
            if club.layout != "linked_details":
                metrics.add(club.layout, discovered[club.feed, as_of], expected)
    for club, _, *shows in reference.cross_check(
        lambda club, as_of: discovered[club.feed, as_of]
    ):
        if club.layout != "shared_rooms":
            metrics.add("redesigned", *shows)
    assert all(min(scores) >= 0.9 for _, *scores in metrics.scores().values())
