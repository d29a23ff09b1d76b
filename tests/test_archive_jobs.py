"""Tests for jobs built on extraction: archive rebuild, expiry and layout rollout. All failures are simulated."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from gigboard import cli
from gigboard.plans.archive import load_delivery
from gigboard.plans.expiry import expire_archive
from gigboard.queries import schedules, stores
from gigboard.sources.store import StoredTable
from tests import sample_pages as page
from tests.helpers import (
    RUN,
    SOON,
    SimulatedInterruption,
    assert_same_rows,
    fetch,
    frame,
    night,
    read_rows,
    source,
    stop_during_swap,
    write_rows,
    write_tables,
)
from tests.plain import extraction as plain
from tests.plain.schedules import csv_text, grids


def summarize_runs(folder, readers=plain.BUILT_IN):
    """Return the shows and failed page count per (source, run), plus the sorted keys of runs without failures."""
    shows, failures = defaultdict(list), Counter()
    for name, _, _, as_of, _, day, minute, _, title, failed in plain.extract(
        folder, readers
    ):
        failures[name, as_of] += failed
        shows[name, as_of] += [(day, minute, title)] * (not failed)
    return shows, failures, sorted(run for run in shows if not failures[run])


def read_enabled_sources(folder):
    return sorted(
        (row for row in read_rows(folder, "sources") if row.enabled),
        key=lambda row: (row.ordinal, row.source),
    )


def test_rebuild_matches_reference(spark, folder):
    (shows, failures, ok_runs), expected, n_columns, all_grids = (
        summarize_runs(folder),
        [],
        Counter(),
        grids(folder),
    )
    runs = sorted({as_of for _, as_of in failures})
    latest_ok_run = dict(ok_runs)
    for club in read_enabled_sources(folder):
        previous_shows = set()
        for as_of in runs:
            run_shows = shows[club.source, as_of]
            n_errors = failures[club.source, as_of]
            outputs = (None, 0, 0, 0)
            status = "failed" if n_errors else "ok" if run_shows else "empty"
            if status == "ok":
                column = n_columns[club.city, as_of] = n_columns[club.city, as_of] + 1
                n_cells = sum(
                    row[-1][column - 1] != " " for row in all_grids[club.city, as_of]
                )
                n_current = len(run_shows) * (latest_ok_run[club.source] == as_of)
                outputs = (
                    column,
                    n_cells,
                    n_current,
                    len(set(run_shows) - previous_shows),
                )
                previous_shows = set(run_shows)
            expected.append(
                (
                    club.source,
                    as_of,
                    club.city,
                    status,
                    len(run_shows),
                    n_errors,
                    *outputs,
                )
            )
    assert_same_rows(stores.archive_rebuild(spark, folder), expected)


def test_expiry_matches_reference(spark, folder):
    feed_by_source = {row.source: row.feed for row in read_rows(folder, "sources")}
    sizes_by_crawl = defaultdict(list)
    last_good = {
        (feed_by_source[name], as_of)
        for name, as_of in dict(summarize_runs(folder)[2]).items()
    }
    for snapshot in plain.current_pages(folder).values():
        sizes_by_crawl[snapshot.feed, snapshot.as_of].append(
            len((snapshot.body or "").encode())
        )
    cutoff = max(as_of for _, as_of in sizes_by_crawl) - timedelta(hours=24)
    expected = []
    for crawl, sizes in sizes_by_crawl.items():
        status = (
            "recent"
            if crawl[1] >= cutoff
            else "last_good" if crawl in last_good else "expired"
        )
        expected.append(
            (*crawl, status, len(sizes), sum(sizes), len(sizes) * (status != "expired"))
        )
    assert_same_rows(stores.archive_expiry(spark, folder), expected)


def test_rollout_matches_reference(spark, folder):
    readers = (*plain.BUILT_IN, plain.plain_table)
    latest_run = max(row.as_of for row in read_rows(folder, "snapshots"))
    ok_sources = {
        name
        for name, as_of in summarize_runs(folder, readers)[2]
        if as_of == latest_run
    }
    old_grids, expected = grids(folder), []
    for (city, as_of), rows in grids(folder, readers=readers).items():
        clubs = [club for club in read_enabled_sources(folder) if club.city == city]
        new_sources = [club.source for club in clubs if club.layout == "plain_table"]
        header = [
            "date",
            "start_time",
            *(club.venue for club in clubs if club.source in ok_sources),
        ]
        text = csv_text(
            [header, *([str(day), start, *cells] for *_, day, start, _, cells in rows)]
        )
        added, rejected = (
            [name for name in new_sources if (name in ok_sources) == is_ok]
            for is_ok in (True, False)
        )
        if as_of == latest_run:
            expected.append(
                (
                    city,
                    as_of,
                    added,
                    rejected,
                    len(old_grids.get((city, as_of), [])),
                    len(rows),
                    text,
                )
            )
    assert_same_rows(schedules.layout_rollout(spark, folder), expected)


def test_partial_calendar_is_excluded_from_grid_and_merge(spark, tmp_path):
    fetches = [
        fetch("a", page.feed(("Whole", SOON))),
        fetch("b", page.feed(("Other", SOON)), night(1)),
    ]
    fetches += [
        fetch("a", page.feed(("Half", SOON)), night(1)),
        fetch("a", None, night(1), "page-2"),
    ]
    data = write_tables(tmp_path, snapshots=fetches, sources=[source("a"), source("b")])
    out = tmp_path / "out"
    cli.main(
        f"extract --archive {data}/snapshots.parquet --registry {data}/sources.parquet --out {out}".split()
    )
    cli.main(
        f"backfill --listings {out}/listings --registry {data}/sources.parquet --out {out}".split()
    )
    cli.main(
        f"merge-current --listings {out}/listings --out {out}/current --buckets 2".split()
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/grids").select("as_of", "venues"),
        [(RUN, ["A"]), (night(1), ["B"])],
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/current").select("title"), [("Whole",), ("Other",)]
    )


def test_interrupted_expiry_and_retry_preserve_retained_pages(
    spark, tmp_path, monkeypatch
):
    valid_body = page.feed(("X", SOON))
    retained = [
        fetch("a", valid_body),
        fetch("a", None, night(5)),
        fetch("b", valid_body, night(5)),
    ]
    expired = [
        fetch("a", None, night(1)),
        fetch("b", valid_body),
        fetch("unregistered", valid_body),
    ]
    registry = write_rows(tmp_path / "sources", "sources", [source("a"), source("b")])
    archive = str(tmp_path / "pages")
    load_delivery(frame(spark, "snapshots", retained + expired), archive)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(StoredTable, "overwrite", stop_during_swap)
        expire_archive(spark, archive, registry, timedelta(days=1))
    report_df = expire_archive(spark, archive, registry, timedelta(days=1))
    assert_same_rows(
        report_df.select("verdict", "n_left"),
        [("last_good", 1), ("recent", 1), ("recent", 1)],
    )
    assert_same_rows(spark.read.parquet(archive).drop("run"), retained)


def test_expiry_rejects_non_archive_table(spark, tmp_path):
    write_rows(
        tmp_path / "run=20211208T030000" / "part-0.parquet",
        "snapshots",
        [fetch("a", "x")],
    )
    with pytest.raises(ValueError, match="not an archive"):
        expire_archive(spark, str(tmp_path), "never read", timedelta(0))


@pytest.mark.parametrize(
    "job", ["nightly --archive", "stream-refresh --progress {}/progress --arrivals"]
)
def test_cli_layout_option_applies_to_published_csv(spark, tmp_path, job):
    table = '<table class="shows"><tr><td>12/20/2021</td><td>8pm</td><td>Amber Trio</td></tr></table>'
    write_rows(
        tmp_path / "pages" / "0.parquet",
        "snapshots",
        [fetch("a", table), fetch("b", "<p>Closed")],
    )
    registry = write_rows(
        tmp_path / "sources", "sources", [source(name, "plain_table") for name in "ab"]
    )
    layout = "plain_table=gigboard.layouts.extra:PLAIN_TABLE"
    cli.main(
        f"{job.format(tmp_path)} {tmp_path}/pages --registry {registry} --out {tmp_path} --layouts {layout}".split()
    )
    published = (tmp_path / "csv" / "schedule-Lemon+Falls.csv").read_text()
    assert published == "date,start_time,A\n2021-12-20,08:00 PM,Amber Trio\n"
