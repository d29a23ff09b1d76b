"""Test streaming queries with late, duplicate and out-of-order input, restarting after each file."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gigboard import cli, schemas
from gigboard.sources import tiered
from gigboard.sources.store import StoredTable
from gigboard.streaming import announcements, extract, monitors, refresh
from gigboard.streaming.arrivals import Arrivals, replay_as_stream
from tests import sample_pages as page
from tests.helpers import (
    RUN,
    SOON,
    TODAY,
    SimulatedInterruption,
    assert_same_rows,
    fetch,
    listing,
    night,
    rows_of,
    source,
    stop_during_swap,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes an input file and runs a stream until all available data is processed."""
    stream_input = Arrivals(
        str(tmp_path / "in"), str(tmp_path / "progress"), state_partitions=2
    )

    def run_stream(start_stream, table, rows, *args):
        if rows:
            write_rows(
                tmp_path / "in" / f"{len(list(tmp_path.glob('in/*')))}.parquet",
                table,
                rows,
            )
        start_stream(
            spark, stream_input, *args, str(tmp_path / "out")
        ).awaitTermination()
        return str(tmp_path / "out")

    return run_stream


def test_refresh_publishes_latest_valid_run(spark, tmp_path, deliver):
    sources_path = write_rows(
        tmp_path / "sources", "sources", [source("a"), source("b", city="Elm")]
    )

    def ingest_and_read_grid(*fetches):
        out = deliver(
            refresh.start_refresh_stream, "snapshots", list(fetches), sources_path
        )
        return {
            row.city: (row.as_of, row.cells)
            for row in refresh.read_published_grid(spark, out).collect()
        }

    latest_fetches = [fetch(name, page.feed(("New", SOON)), night(1)) for name in "ab"]
    expected_grid = {"Lemon Falls": (night(1), ["New"]), "Elm": (night(1), ["New"])}
    assert ingest_and_read_grid(*latest_fetches) == expected_grid
    assert (
        ingest_and_read_grid(
            fetch("a", page.feed(("Cancelled", SOON))), latest_fetches[0]
        )
        == expected_grid
    )
    assert ingest_and_read_grid(
        *(fetch(name, None, night(1), "page-2") for name in "ab")
    ) == {"Lemon Falls": (RUN, ["Cancelled"])}


def test_late_pages_update_extracted_listings(spark, tmp_path, deliver, monkeypatch):
    sources_path = write_rows(
        tmp_path / "sources", "sources", [source("a", "linked_details")]
    )

    def ingest_and_read_listings(*fetches):
        out = deliver(
            extract.start_extract_stream, "snapshots", list(fetches), sources_path
        )
        return rows_of(
            extract.StreamedListings(spark, out).read().select("title", "error")
        )

    def fail_before_version_write(table, *args, original_add=tiered.TieredTable.add):
        if table.path.endswith("versions"):
            raise SimulatedInterruption
        original_add(table, *args)

    monkeypatch.setattr(tiered, "FANOUT", 2)
    stale, fresh = (
        fetch("a", page.detail(title, "Dec 9 2021", "7pm"), path="x", role="detail")
        for title in ("Old", "New")
    )
    assert ingest_and_read_listings(fetch("a", page.index("a", "x"))) == [
        (None, "dead link")
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tiered.TieredTable, "add", fail_before_version_write)
        ingest_and_read_listings(fresh)
    extract.compact_page_stream(
        spark, str(tmp_path / "out"), str(tmp_path / "progress")
    )
    assert ingest_and_read_listings(stale) == [("New", None)]
    assert ingest_and_read_listings(fetch("a", page.index("a"))) == []
    cli.main(
        f"compact-stream --out {tmp_path}/out --progress {tmp_path}/progress".split()
    )
    assert len(list(tmp_path.glob("*/*/run=*/**/"))) == 3
    assert ingest_and_read_listings(fetch("a", page.index("a", "x"))) == [("New", None)]


def test_batch_does_not_rewrite_files_of_other_crawls(spark, tmp_path, deliver):
    sources_path = write_rows(
        tmp_path / "sources", "sources", [source("a"), source("b")]
    )
    files_after_batch = []
    for name in "ab":
        out = deliver(
            extract.start_extract_stream,
            "snapshots",
            [fetch(name, page.feed((name, SOON)))],
            sources_path,
        )
        files_after_batch.append(set(tmp_path.glob("out/listings/*/*/*.parquet")))
    assert files_after_batch[0] < files_after_batch[1]
    assert_same_rows(
        extract.StreamedListings(spark, out).read().select("title"), [("a",), ("b",)]
    )


def test_late_page_reprocesses_only_its_crawl_and_city(
    spark, tmp_path, deliver, monkeypatch
):
    names = [f"club{n}" for n in range(30)]
    sources_path = write_rows(
        tmp_path / "sources", "sources", [source(name, city=name) for name in names]
    )
    deliver(
        refresh.start_refresh_stream,
        "snapshots",
        [fetch(name, page.feed((name, SOON))) for name in names],
        sources_path,
    )
    old_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("out/[cl]*/**/[ps]*.*")
    }

    row_counts = []
    original = refresh.nonempty_sources
    monkeypatch.setattr(
        refresh,
        "nonempty_sources",
        lambda *dfs: row_counts.append(dfs[0].count()) or original(*dfs),
    )
    late_fetch = fetch("club7", page.feed(("Late", SOON)), path="page-2")
    out = deliver(refresh.start_refresh_stream, "snapshots", [late_fetch], sources_path)
    new_files = [
        str(path)
        for path in tmp_path.glob("out/listings/*/*/*.parquet")
        if path not in old_mtimes
    ]
    assert_same_rows(
        spark.read.parquet(*new_files).select("title"), [("club7",), ("Late",)]
    )
    assert [
        path.name
        for path, mtime in old_mtimes.items()
        if path.stat().st_mtime_ns != mtime
    ] == ["schedule-club7.csv"]
    assert row_counts == [2]

    listings = extract.StreamedListings(spark, out)
    listings.compact()
    assert listings.rows.read().count() == listings.read().count() == 31


def test_state_uses_multiple_partitions_for_small_history(spark, tmp_path):
    history_path = write_rows(
        tmp_path / "history", "listings", [listing("a", "Ann Lee")]
    )
    stream_input = replay_as_stream(
        spark, history_path, schemas.LISTINGS, str(tmp_path)
    )
    query = announcements.start_new_show_stream(
        spark, stream_input, str(tmp_path / "out")
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 8


def test_fetch_windows_count_late_and_duplicate_rows_once(spark, deliver):
    first = fetch("a", "é")
    late = fetch(
        "b", None, fetched_at=RUN + timedelta(minutes=10), archived_at=night(40)
    )
    deliver(
        monitors.start_fetch_window_stream,
        "snapshots",
        [first, fetch("a", "x", night(40), role="detail")],
    )
    out = deliver(monitors.start_fetch_window_stream, "snapshots", [first, late])
    expected_counts = {
        -20: (1, 0, 0, 2),
        -10: (2, 1, 1, 2),
        0: (2, 1, 1, 2),
        10: (1, 1, 1, 0),
    }
    assert_same_rows(
        monitors.fetch_windows_table(spark, out).read().filter("role = 'listing'"),
        [
            (RUN + timedelta(minutes=offset), "listing", *values)
            for offset, values in expected_counts.items()
        ],
    )


def test_late_invalid_row_marks_run_failed_after_crash_recovery(
    spark, deliver, monkeypatch
):
    start_stream = monitors.start_source_health_stream
    deliver(
        start_stream,
        "listings",
        [listing("a", "X", as_of=night(n)) for n in range(3)] + [listing("b", None)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "overwrite", stop_during_swap)
        deliver(
            start_stream,
            "listings",
            [listing("a", None, as_of=night(n)) for n in (1, 2)],
        )
    assert_same_rows(
        monitors.source_health_table(
            spark, deliver(start_stream, "listings", [])
        ).read(),
        [("a", 3, 2, night(2), RUN, 2), ("b", 1, 1, RUN, None, 1)],
    )


def test_new_show_stream_deduplicates_shows(spark, deliver):
    def ingest_and_read_acts(*rows):
        out = deliver(announcements.start_new_show_stream, "listings", list(rows))
        return sorted(
            row.act for row in announcements.read_new_shows(spark, out).collect()
        )

    past_listing = listing("a", "Gone", on=TODAY - timedelta(1))
    assert ingest_and_read_acts(
        listing("a", "Ann Lee"), listing("a", "TBA"), past_listing
    ) == ["ann lee"]
    assert ingest_and_read_acts(
        listing("a", " ANN\xa0 LEE"), listing("a", "Bo Park", as_of=night(-400))
    ) == ["ann lee", "bo park"]


def test_links_join_detail_pages_in_either_arrival_order(spark, deliver):
    index = fetch("a", page.index("a", "early", "late", "failed"), archived_at=night(1))
    early = fetch("a", "x", path="early", role="detail")
    late = fetch("a", "x", path="late", role="detail", archived_at=night(9))
    for rows in (
        [early],
        [index, fetch("a", None, path="failed", role="detail")],
        [late, index, early],
    ):
        out = deliver(announcements.start_link_detail_stream, "snapshots", rows)
    assert_same_rows(
        announcements.read_linked_pages(spark, out).select(
            "pos", "detail_id", "complete_at"
        ),
        [(0, early["snapshot_id"], night(1)), (1, late["snapshot_id"], night(9))],
    )


@pytest.mark.parametrize("table", ["snapshots", "listings"])
def test_replay_emits_all_rows_across_multiple_batches(spark, folder, tmp_path, table):
    schema = getattr(schemas, table.upper())
    sizes = []
    stream_input = replay_as_stream(
        spark, f"{folder}/{table}.parquet", schema, str(tmp_path)
    )
    writer = stream_input.read(spark, schema).writeStream.foreachBatch(
        lambda df, _: sizes.append(df.count())
    )
    stream_input.start(writer).awaitTermination()
    assert len(sizes) >= 3 and all(sizes)
    assert sum(sizes) == spark.read.parquet(f"{folder}/{table}.parquet").count()
