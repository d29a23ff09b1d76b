"""Test in-place restatement of stored and published outputs, including on a Hadoop-only file system."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from gigboard.layouts import BUILT_IN
from gigboard.plans import rebuild
from gigboard.plans.rebuild import rebuild_from_archive
from gigboard.plans.restatement import restate_outputs
from gigboard.session import temporary_settings
from gigboard.sources.files import read_text_files, write_text_files
from gigboard.sources.locations import open_location
from tests import sample_pages as page
from tests.helpers import (
    RUN,
    SOON,
    SimulatedInterruption,
    assert_same_rows,
    fetch,
    night,
    rows_of,
    source,
    write_rows,
)

LAYOUTS = {"json_feed": BUILT_IN["json_feed"]}
TABLES = ("listings", "quarantine", "report", "grids", "current", "history", "runs")


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a ViewFS URI for `tmp_path` that resolves only through the session's Hadoop configuration."""
    mount_table = uuid.uuid4().hex
    with pytest.raises(OSError):
        open_location(f"viewfs://{mount_table}/site")
    with temporary_settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./site": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/site"


def make_feed_fetch(feed, as_of, *titles, **fields):
    return fetch(feed, page.feed(*((title, SOON) for title in titles)), as_of, **fields)


def inputs(folder, fetches, sources):
    return write_rows(folder / "pages", "snapshots", fetches), write_rows(
        folder / "sources", "sources", sources
    )


def assert_same_outputs(actual_dir, expected_dir):
    for table in TABLES:
        files = [
            (output_dir / table).glob("**/*.parquet")
            for output_dir in (actual_dir, expected_dir)
        ]
        arrow_tables = (
            [
                pq.ParquetFile(path).read()
                for path in paths
                if "_pending" not in path.parts
            ]
            for paths in files
        )
        assert_same_rows(
            *(
                [row for part in parts for row in rows_of(part)]
                for parts in arrow_tables
            )
        )
    for path in (expected_dir / "csv").glob("*.csv"):
        assert (actual_dir / "csv" / path.name).read_text() == path.read_text()


def test_write_text_files_overwrites_only_named_files_via_hadoop(
    spark, tmp_path, mounted
):
    def publish(**files):
        write_text_files(
            spark.createDataFrame(list(files.items()), "name string, text string"),
            f"{mounted}/csv",
        )

    long_name = "夜%20+" * 30 + ".csv"
    text = 'date,"Café\r\nMoss"\n\n 🎷 \n'
    publish(**{"kept.csv": "old\n", long_name: "old\n"})
    publish(**{long_name: text, "page.html": "<p>"})
    expected = {"kept.csv": "old\n", long_name: text, "page.html": "<p>\n"}
    assert {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "csv").glob("[!.]*")
    } == expected
    assert_same_rows(
        read_text_files(spark, f"{mounted}/csv").select("name", "text"),
        expected.items(),
    )
    assert not [path for path in (tmp_path / "csv").iterdir() if path.is_dir()]


def test_restatement_matches_full_rebuild_after_interruption(
    spark, tmp_path, mounted, monkeypatch
):
    sources = [
        source(name, city=name.title())
        for name in ("fails", "heals", "retitled", "off", "moves", "same")
    ]
    initial_fetches = [
        make_feed_fetch(name, night(n), "Amber")
        for name in ("fails", "retitled", "off", "same")
        for n in (0, 1)
    ]
    initial_fetches += [
        make_feed_fetch("fails", night(2), "Half"),
        fetch("heals", None),
        make_feed_fetch("moves", RUN, "Reed"),
    ]
    updated_fetches = [
        fetch("fails", None, night(2), "page-2"),
        make_feed_fetch("heals", RUN, "Moss", "Moss"),
    ]
    updated_fetches += [
        make_feed_fetch("retitled", night(1), "Juniper"),
        make_feed_fetch("same", RUN, "Amber"),
        *initial_fetches,
    ]
    source_updates = {"off": {"enabled": None}, "moves": {"city": "Same"}}
    before = inputs(tmp_path / "before", initial_fetches, sources)
    after = inputs(
        tmp_path / "after",
        updated_fetches * 2,
        [row | source_updates.get(row["source"], {}) for row in sources],
    )
    output_dir = f"{mounted}/out"
    with pytest.raises(ValueError, match="no finished rebuild"):
        restate_outputs(spark, *after, output_dir, LAYOUTS)
    rebuild_from_archive(spark, *before, output_dir, LAYOUTS, buckets=2)

    def raise_interruption(*_):
        raise SimulatedInterruption

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(rebuild, "grid_csv_sink", raise_interruption)
        restate_outputs(spark, *after, output_dir, LAYOUTS)
    assert_same_rows(
        restate_outputs(spark, *after, output_dir, LAYOUTS),
        [
            ("fails", night(2), "Fails", "ok", "failed", 0, 1, 0, 0),
            ("heals", RUN, "Heals", "failed", "ok", 1, 0, 2, 1),
            ("retitled", night(1), "Retitled", "ok", "ok", 1, 1, 1, 1),
            *(("off", night(n), "Off", "ok", "disabled", 0, 1, 0, 0) for n in (0, 1)),
            ("off", night(2), "Off", "empty", "disabled", 0, 0, 0, 0),
        ],
    )
    rebuild_from_archive(spark, *after, str(tmp_path / "fresh"), LAYOUTS, buckets=2)
    assert_same_outputs(tmp_path / "out", tmp_path / "fresh")
    assert (
        tmp_path / "out" / "csv" / "schedule-Moves.csv"
    ).read_text() == "date,start_time\n"

    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in (tmp_path / "out").rglob("*")}

    mtimes_before = get_mtimes()
    assert (
        restate_outputs(spark, *after, output_dir, LAYOUTS).isEmpty()
        and get_mtimes() == mtimes_before
    )


def test_in_place_rebuild_retracts_failed_and_deleted_runs(spark, tmp_path):
    common_fetches = [
        make_feed_fetch("a", RUN, "Amber"),
        make_feed_fetch("a", night(1), "Half"),
    ]
    before = inputs(
        tmp_path / "before",
        [*common_fetches, make_feed_fetch("b", night(2), "Gone")],
        [source("a"), source("b")],
    )
    after = inputs(
        tmp_path / "after",
        [*common_fetches, fetch("a", None, night(1), "page-2")],
        [source("a")],
    )
    steps = (before, "out"), (after, "out"), (after, "fresh")
    _, in_place_df, fresh_df = (
        rebuild_from_archive(
            spark, *input_paths, str(tmp_path / output_dir), LAYOUTS, 2
        )
        for input_paths, output_dir in steps
    )
    assert_same_rows(in_place_df, fresh_df)
    assert_same_outputs(tmp_path / "out", tmp_path / "fresh")
    assert json.loads((tmp_path / "out" / "_built.json").read_text())["revision"] == 2
