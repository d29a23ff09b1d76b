"""Tests for the on-disk output of batch jobs, including reruns and interruptions. All failures are simulated."""

import itertools
import json
import logging
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from gigboard import cli
from gigboard.layouts import BUILT_IN
from gigboard.layouts.extra import PLAIN_TABLE
from gigboard.operators.extraction import extract_listings
from gigboard.plans.archive import InvalidDeliveryError, compact_archive, load_delivery
from gigboard.plans.backfill import run_backfill
from gigboard.plans.cleaning import run_cleaning, run_quarantine
from gigboard.plans.current import merge_current_listings
from gigboard.plans.extract import run_extraction
from gigboard.plans.history import merge_listing_history
from gigboard.plans.nightly import run_nightly
from gigboard.plans.publish import export_day_fragments, publish_latest_grids
from gigboard.sources.grid_files import grid_csv_scan, read_grid_folder
from gigboard.sources.json_feed import json_feed_scan
from gigboard.sources.snapshots import read_page_folder, snapshot_scan
from gigboard.sources.store import StoredTable
from tests import sample_pages as page
from tests.helpers import (
    RUN,
    SOON,
    TODAY,
    SimulatedInterruption,
    assert_matches_sql,
    assert_same_rows,
    fetch,
    frame,
    listing,
    night,
    rows_of,
    source,
    stop_during_swap,
    write_rows,
    write_tables,
)
from tests.plain.tree import parse


def texts(folder):
    return {path.name: path.read_bytes().decode() for path in folder.iterdir()}


def list_parquet_files(folder):
    return set(folder.rglob("*.parquet"))


def test_nightly_overwrites_files_and_skips_cities_without_ok_sources(
    spark, tmp_path, caplog
):
    table_html = '<table class="shows"><tr><td>12/20/2021</td><td>8pm</td><td>Ünï &lt;b&gt;, "C"</td></tr></table>'
    fetches = [fetch(name, page.feed(("Old", SOON))) for name in "abc"]
    fetches += [
        fetch("a", None, night(1)),
        fetch("c", page.feed(), night(1)),
        fetch("d", table_html, night(1)),
    ]
    fetches += [fetch("b", page.feed(("New", SOON)), night(1))]
    sources = [
        source("a"),
        source("b"),
        source("c", city="../Elm"),
        source("d", "plain_table"),
    ]
    inputs = write_rows(tmp_path / "pages", "snapshots", fetches), write_rows(
        tmp_path / "sources", "sources", sources
    )
    out = tmp_path / "out"
    layouts = {**BUILT_IN, "plain_table": PLAIN_TABLE}

    cli.main(
        [
            "nightly",
            "--archive",
            inputs[0],
            "--registry",
            inputs[1],
            "--out",
            str(out),
            "--run",
            RUN.isoformat(),
        ]
    )
    with caplog.at_level(logging.INFO, "gigboard"):
        result = run_nightly(spark, *inputs, str(out), layouts=layouts)

    assert texts(out / "csv") == {
        "schedule-Lemon+Falls.csv": 'date,start_time,B,D\n2021-12-20,08:00 PM,New,"Ünï <b>, ""C"""\n',
        "schedule-..%2FElm.csv": "date,start_time,C\n2021-12-20,08:00 PM,Old\n",
    }
    cells = {
        name: [cell.text for cell in parse(html).all("td")]
        for name, html in texts(out / "html").items()
    }
    assert cells == {
        "schedule-Lemon+Falls.html": ["New", 'Ünï <b>, "C"'],
        "schedule-..%2FElm.html": ["Old"],
    }
    statuses = [
        ("a", "failed", "fetch failed"),
        ("b", "ok", None),
        ("c", "empty", None),
        ("d", "ok", None),
    ]
    assert_same_rows(result.report.select("source", "status", "first_error"), statuses)
    assert result.as_of == night(1) and result.elapsed > timedelta(0)
    assert all(word in caplog.text for word in ("started", "fetch failed", "finished"))


def test_extraction_overwrites_only_selected_runs_and_clears_resolved_quarantine(
    spark, tmp_path
):
    fetches = [fetch("a", page.feed(("First", SOON))), fetch("a", None, night(1))]
    registry = write_rows(tmp_path / "sources", "sources", [source("a")])
    out = tmp_path / "out"
    run_extraction(
        spark, write_rows(tmp_path / "before", "snapshots", fetches), registry, str(out)
    )
    assert rows_of(spark.read.parquet(str(out / "quarantine")).select("error")) == [
        ("fetch failed",)
    ]
    first_run_files = list_parquet_files(out / "listings" / "run=20211208T030000")

    retry_path = write_rows(
        tmp_path / "after",
        "snapshots",
        [*fetches, fetch("a", page.feed(("Second", SOON)), night(1))],
    )
    for _ in range(2):
        run_extraction(spark, retry_path, registry, str(out), night(1))
    assert first_run_files < list_parquet_files(out / "listings")
    assert rows_of(
        spark.read.parquet(str(out / "listings" / "run=20211209T030000")).select(
            "title"
        )
    ) == [("Second",)]
    assert spark.read.parquet(str(out / "quarantine")).isEmpty()


def test_backfill_resumes_and_recomputes_only_changed_runs(
    spark, tmp_path, monkeypatch
):
    rows = [
        listing("a", f"Act {n}", on=night(9).date(), as_of=night(n)) for n in range(3)
    ]
    registry = write_rows(tmp_path / "sources", "sources", [source("a")])
    out = str(tmp_path / "out")
    attempted_runs = []
    original_overwrite = StoredTable.overwrite

    def interrupt_second_write(table, grids_df, runs):
        attempted_runs.extend(runs)
        if len(attempted_runs) == 2:
            raise SimulatedInterruption
        original_overwrite(table, grids_df, runs)

    monkeypatch.setattr(StoredTable, "overwrite", interrupt_second_write)
    listings_path = write_rows(tmp_path / "listings", "listings", rows)
    with pytest.raises(SimulatedInterruption):
        run_backfill(spark, listings_path, registry, out, runs_per_step=1)
    assert run_backfill(spark, listings_path, registry, out).count() == 3
    assert [run[6:8] for run in attempted_runs] == ["08", "09", "09", "10"]

    late_failure_path = write_rows(
        tmp_path / "later", "listings", [*rows, listing("a", None)]
    )
    assert_same_rows(
        run_backfill(spark, late_failure_path, registry, out).select("cells"),
        [(["Act 1"],), (["Act 2"],)],
    )
    assert [run[6:8] for run in attempted_runs[4:]] == ["08"]


def test_published_files_round_trip_and_render_as_html(spark, tmp_path):
    titles = [
        " edge ",
        "a,b",
        'say "x"',
        "two\r\nlines",
        "back\\slash",
        "N/A",
        "<i>é</i>",
    ]
    rows = [
        listing(name, title, 60 + n) for n, title in enumerate(titles) for name in "ab"
    ]
    sources = [
        source("a", venue="date", city="São Paulo/SP 100%*"),
        source("b", city=""),
    ]
    inputs = write_rows(tmp_path / "listings", "listings", rows), write_rows(
        tmp_path / "sources", "sources", sources
    )
    csv_dir = tmp_path / "csv"
    assert_same_rows(
        publish_latest_grids(spark, *inputs, str(csv_dir)).select("city", "n_rows"),
        [(s["city"], 7) for s in sources],
    )
    (csv_dir / "schedule-Cut.csv").write_text(
        'date,start_time,A\n2021-12-08,07:00 PM,"Half a tit'
    )
    (csv_dir / "schedule-Z%C3%A9ro+Bytes.csv").touch()

    files_df = read_grid_folder(spark, str(csv_dir))
    assert_same_rows(
        grid_csv_scan(files_df).select("venue", "title"),
        itertools.product(["date", "B"], titles),
    )
    assert read_grid_folder(spark, str(tmp_path / "nothing")).isEmpty()

    cli.main(
        ["render-pages", "--published", str(csv_dir), "--out", str(tmp_path / "html")]
    )
    tables = {
        name: parse(html).first("table")
        for name, html in texts(tmp_path / "html").items()
    }
    assert {table.attributes["class"] for table in tables.values()} == {
        "table-bordered table-striped table-hover"
    }
    assert (
        tables["schedule-Cut.html"].all("tr")
        == tables["schedule-Z%C3%A9ro+Bytes.html"].all("tr")
        == []
    )
    assert [cell.text for cell in tables["schedule-.html"].all("td")] == titles
    assert [cell.text for cell in tables["schedule-.html"].all("th", rowspan="7")] == [
        "Wednesday 12/08/21"
    ]

    export_day_fragments(files_df, str(tmp_path), classes=["wide", 'a"b'])
    lines = [
        line
        for path in (tmp_path / "fragments").glob("part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert [parse(line).first("table").attributes["class"] for line in lines] == [
        'wide a"b'
    ] * 2


def test_archive_is_independent_of_delivery_order(spark, tmp_path):
    first, retry = fetch("a", "é"), fetch("a", None)
    late = fetch("a", "x", path="2")
    other_run = fetch("a", "y", night(1))
    expected = [tuple(row.values()) for row in (retry, late, other_run)]
    delivery_orders = {
        "in-order": [[first, first, other_run], [late], [retry]],
        "mixed": [[retry, late], [first, other_run]] * 2,
    }
    for name, deliveries in delivery_orders.items():
        for delivery in deliveries:
            pages_df = load_delivery(
                frame(spark, "snapshots", delivery), str(tmp_path / name)
            )
        assert_same_rows(pages_df, expected)

    run_df = snapshot_scan(spark, str(tmp_path / "mixed"), run=night(1))
    (tmp_path / "mixed" / "run=20211208T030000" / "part-garbage.parquet").write_text(
        "never opened"
    )
    assert (
        rows_of(run_df)
        == rows_of(snapshot_scan(spark, str(tmp_path / "mixed"), run=night(1)))
        == expected[2:]
    )


def test_archive_rejects_schema_mismatches_and_null_urls(spark, tmp_path):
    pages_df = frame(spark, "snapshots", [fetch("a", "x")])
    invalid_dfs = [
        pages_df.drop("body"),
        pages_df.withColumn("page_no", lit("1")),
        pages_df.withColumn("extra", lit(1)),
    ]
    for delivery_df in [
        *invalid_dfs,
        frame(spark, "snapshots", [fetch("a", "x"), fetch("a", "x", url=None)]),
    ]:
        with pytest.raises(InvalidDeliveryError):
            load_delivery(delivery_df, str(tmp_path / "archive"))
    assert not (tmp_path / "archive").exists()


def test_retry_is_append_only_and_interrupted_compaction_loses_no_data(
    spark, tmp_path, monkeypatch
):
    load_delivery(
        frame(spark, "snapshots", [fetch("a", "old"), fetch("b", "kept")]),
        str(tmp_path),
    )
    initial_files = list_parquet_files(tmp_path)
    load_delivery(frame(spark, "snapshots", [fetch("a", "new")]), str(tmp_path))
    assert (
        initial_files < list_parquet_files(tmp_path)
        and spark.read.parquet(str(tmp_path)).count() == 3
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(StoredTable, "overwrite", stop_during_swap)
        compact_archive(spark, str(tmp_path))
    pages_df = load_delivery(
        frame(spark, "snapshots", [fetch("c", "next")]), str(tmp_path)
    )
    assert_same_rows(pages_df.select("body"), [("new",), ("kept",), ("next",)])
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_archive_ignores_uncommitted_files_from_killed_load(spark, tmp_path):
    delivery = [fetch("a", "x")]
    task_output_dir = tmp_path / "_temporary" / "0" / "task_202112080300_0001_m_000000"
    write_rows(
        task_output_dir / "run=20211208T030000" / "part-0.parquet",
        "snapshots",
        delivery,
    )
    assert (
        load_delivery(frame(spark, "snapshots", delivery), str(tmp_path)).count() == 1
    )


def test_only_newer_ok_run_replaces_current_listings(spark, tmp_path, monkeypatch):
    def merge(rows):
        return merge_current_listings(
            frame(spark, "listings", rows), str(tmp_path)
        ).select("source", "title")

    merge(
        [
            listing(name, title, as_of=night(1))
            for name in "abc"
            for title in ("Stays", "Goes")
        ]
    )
    batch = [listing("a", "Stays", as_of=night(2)), listing("b", "Older")]
    batch += [
        listing("c", "Failed", as_of=night(2)),
        listing("c", None, as_of=night(2)),
        listing("d", "X", error="bad time"),
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(StoredTable, "overwrite", stop_during_swap)
        merge(batch)
    assert_same_rows(
        merge(batch * 2), [("a", "Stays"), *itertools.product("bc", ("Stays", "Goes"))]
    )


def test_merge_rejects_changed_bucket_count(spark, tmp_path):
    batch_df = frame(spark, "listings", [listing("a", "X")])
    merge_current_listings(batch_df, str(tmp_path), buckets=4)
    with pytest.raises(ValueError, match="buckets"):
        merge_current_listings(batch_df, str(tmp_path), buckets=40)


@pytest.mark.parametrize(
    "run", [night(2).replace(hour=0), night(2).replace(microsecond=250_000)]
)
def test_snapshot_scan_reads_only_latest_run_partition(spark, tmp_path, run):
    load_delivery(
        frame(spark, "snapshots", [fetch("a", "old"), fetch("a", "new", run)]),
        str(tmp_path),
    )
    latest_df = snapshot_scan(spark, str(tmp_path))
    assert len(latest_df.inputFiles()) == 1 and rows_of(
        latest_df.select("as_of", "body")
    ) == [(run, "new")]


def test_history_merges_late_runs_and_recovers_from_interruption_between_writes(
    spark, tmp_path, monkeypatch
):
    nights_by_title = {
        "always": "012345",
        "gap": "0134",
        "only late": "2",
        "around": "13",
        "from late": "2345",
    }
    rows = [
        listing("a", title, as_of=night(int(n)))
        for title, nights in nights_by_title.items()
        for n in nights
    ]
    rows += [listing("a", None, as_of=night(4)), listing("b", "untouched")]

    def merge(*nights):
        batch = [row for row in rows if row["as_of"] in map(night, nights)]
        return merge_listing_history(
            frame(spark, "listings", batch), str(tmp_path / "out")
        )

    merge(0, 1, 3)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(
            StoredTable, "append", lambda table, *_: stop_during_swap(table, None, [])
        )
        merge(2, 4)
    merge(2, 4)
    assert_matches_sql(
        merge(5, 1), write_tables(tmp_path / "all", listings=rows), "listing_history"
    )


def test_new_run_does_not_rewrite_closed_interval_files(spark, tmp_path):
    closed_files = []
    for nights in ((0, 1), (2,)):
        batch_path = write_rows(
            tmp_path / f"load{nights[0]}",
            "listings",
            [listing("a", str(n), as_of=night(n)) for n in nights],
        )
        cli.main(
            [
                "merge-history",
                "--listings",
                batch_path,
                "--out",
                str(tmp_path),
                "--buckets",
                "3",
            ]
        )
        closed_files.append(set(tmp_path.glob("history/bucket_of_3=2021*/*.parquet")))
    assert closed_files[0] and closed_files[0] < closed_files[1]


def test_publish_supports_long_non_ascii_city_names(spark, tmp_path):
    cities = {"a": "夜の楽団/" * 12, "b": "夜" * 200 + "1", "c": "夜" * 200 + "2"}
    data = write_tables(
        tmp_path,
        listings=[listing(name, name) for name in cities],
        sources=[source(name, city=city) for name, city in cities.items()],
    )
    published_df = publish_latest_grids(
        spark, f"{data}/listings.parquet", f"{data}/sources.parquet", f"{data}/csv"
    )
    assert {row.csv_text[-2]: row.city for row in published_df.collect()} == cities
    assert (cities["a"],) in rows_of(
        read_grid_folder(spark, f"{data}/csv").select("city")
    )


def test_publish_rejects_unsupported_filesystem_before_reading_input(spark):
    with pytest.raises(Py4JJavaError, match='No FileSystem for scheme "other"'):
        publish_latest_grids(spark, "never read", "never read", "other://host/site")


def test_malformed_event_is_isolated_in_scan_but_fails_page_extraction(spark, tmp_path):
    valid = {"name": "8 PM - Amber Trio", "start_at": SOON}
    feeds = [
        [valid, 7, "x", [], None, valid],
        [valid | {"name": {"en": "x-y"}}],
        [json.dumps(valid)],
    ]
    fetches = [
        fetch("a", json.dumps({"events": events}), path=str(n), snapshot_id=n)
        for n, events in enumerate(feeds)
    ]
    input_dfs = frame(spark, "snapshots", fetches), frame(
        spark, "sources", [source("a")]
    )
    events_df = json_feed_scan(*input_dfs, str(tmp_path)).filter("snapshot_id = 0")
    assert_same_rows(
        events_df.select("pos", "name"),
        enumerate([valid["name"], None, None, None, None, valid["name"]]),
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).isEmpty()
    extracted_df = extract_listings(*input_dfs, {"json_feed": BUILT_IN["json_feed"]})
    assert_same_rows(
        extracted_df.select("snapshot_id", "failed"), [(0, True), (1, True), (2, True)]
    )


@pytest.mark.parametrize(
    ("on_error", "kept"), [("source", ["Other"]), ("row", ["Good", "Other"])]
)
def test_quarantine_applies_error_policy(spark, tmp_path, on_error, kept):
    rows = [
        listing("a", "Good"),
        listing("a", "Bad", error="bad date"),
        listing("a", "Other", as_of=night(1)),
    ]
    assert (
        run_quarantine(
            frame(spark, "listings", rows * 2), str(tmp_path), on_error
        ).count()
        == 3
    )
    valid_df = spark.read.parquet(str(tmp_path / "listings" / "verdict=kept"))
    assert sorted(row.title for row in valid_df.collect()) == kept


def test_rejected_records_preserve_raw_text(spark, tmp_path):
    record = {"source": "a", "as_of": RUN, "date_text": "Dec 8", "title": " A "}
    rows = [
        record | {"record_id": 1, "time_text": "7p"},
        record | {"record_id": 2, "time_text": "7pm & 13pm"},
    ]
    run_cleaning(frame(spark, "raw_shows", rows), str(tmp_path))
    shows_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("shows", "quarantine")
    )
    assert rows_of(shows_df.select("date", "start_time", "title")) == [
        (TODAY, "07:00 PM", "A")
    ]
    assert rows_of(rejected_df.select("error", "time_text", "title_text")) == [
        ("time", "7pm & 13pm", " A ")
    ]


def test_unparseable_feeds_are_quarantined(spark, tmp_path):
    fetches = [
        fetch("a", body, path=str(n))
        for n, body in enumerate([page.feed(("X", SOON)), page.feed(), None, "{"])
    ]
    events_df = json_feed_scan(
        frame(spark, "snapshots", fetches),
        frame(spark, "sources", [source("a")]),
        str(tmp_path),
    )
    assert rows_of(events_df.select("name")) == [("Live-X",)]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "snapshot_id"
    )
    assert_same_rows(quarantined_df, [(row["snapshot_id"],) for row in fetches[2:]])


def test_read_page_folder_loads_html_files_as_snapshots(spark, tmp_path):
    (tmp_path / "shows.html").write_bytes("<p>é\r\n\n".encode())
    (tmp_path / "shows-page-2.html").write_text("two")
    assert_same_rows(
        read_page_folder(spark, str(tmp_path), "a.example", RUN).select(
            "url", "page_no", "as_of", "body"
        ),
        [
            ("https://a.example/shows.html", 1, RUN, "<p>é\r\n\n"),
            ("https://a.example/shows-page-2.html", 2, RUN, "two"),
        ],
    )


def test_cli_rejects_wrong_schema_and_unknown_run(spark, tmp_path):
    data = write_tables(tmp_path / "data", snapshots=[fetch("a", None)])
    nightly_args = [
        "nightly",
        "--registry",
        f"{data}/sources.parquet",
        "--out",
        str(tmp_path / "out"),
    ]
    with pytest.raises(ValueError, match="lacks the columns feed"):
        cli.main([*nightly_args, "--archive", f"{data}/listings.parquet"])
    with pytest.raises(ValueError, match="newest is 2021-12-08 03:00:00"):
        cli.main(
            [
                *nightly_args,
                "--archive",
                f"{data}/snapshots.parquet",
                "--run",
                "2021-12-08",
            ]
        )
    assert not (tmp_path / "out").exists()


def test_cli_runs_named_query(spark, tmp_path):
    data = write_tables(tmp_path / "data", listings=[listing("a", " TBA")])
    cli.main(
        [
            "query",
            "--name",
            "frequent_titles",
            "--data",
            data,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == [("tba", 1)]
    with pytest.raises(ValueError, match="frequent_titles"):
        cli.main(["query", "--name", "nothing", "--data", data])
