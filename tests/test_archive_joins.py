"""Tests for joins that avoid shuffling page bodies by using archive bucketing and Bloom filters."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from gigboard.functions import bloom
from gigboard.functions.bloom import BloomFilter
from gigboard.layouts import BUILT_IN
from gigboard.operators.extraction import extract_listings, parse_pages
from gigboard.operators.links import link_detail_join
from gigboard.plans.archive import compact_archive, load_delivery
from gigboard.queries.stores import stored_archive_extraction
from gigboard.session import temporary_settings
from gigboard.sources.archive import is_bucketed, join_layout_routes, read_archive
from gigboard.sources.json_feed import json_feed_scan
from gigboard.sources.snapshots import snapshot_scan
from gigboard.sources.tables import DataFolder
from tests import sample_pages as page
from tests.helpers import (
    RUN,
    assert_same_rows,
    fetch,
    frame,
    night,
    rows_of,
    source,
    write_rows,
)
from tests.plain import extraction as plain
from tests.test_plans import plan_of, shuffles_of_bodies


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def data(spark, data_root):
    return DataFolder(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def archive(data, tmp_path_factory):
    """Load the sample pages into an archive in two batches, so that some pages have a superseded version."""
    path = str(tmp_path_factory.mktemp("stored") / "club's pages")
    for parity in (0, 1):
        load_delivery(
            data.snapshots.filter(col("snapshot_id") % 2 == parity), path, buckets=5
        )
    return path


def test_bucketed_archive_extraction_does_not_shuffle_bodies(spark, data, archive):
    archive_df = read_archive(spark, archive)
    pages_df = parse_pages(archive_df, data.sources)
    assert "Bucketed: true" in plan_of(pages_df) and "ubquery" not in plan_of(pages_df)
    assert not shuffles_of_bodies(pages_df)
    assert_same_rows(
        extract_listings(archive_df, data.sources).drop("pos", "error"),
        plain.extract(data.folder),
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_stored_archive_extraction_matches_reference(spark, folder):
    assert_same_rows(
        stored_archive_extraction(spark, folder).drop("pos", "error"),
        plain.extract(folder),
    )


def test_skewed_feed_is_distributed_across_all_partitions(spark, tmp_path):
    fetches = [
        fetch("huge" if n % 3 == 0 else f"club{n}", "<p>", path=str(n))
        for n in range(1200)
    ]
    load_delivery(frame(spark, "snapshots", fetches), str(tmp_path))
    routes_df = frame(spark, "sources", [source("huge")]).select("feed", "layout")
    routed_df = join_layout_routes(
        read_archive(spark, str(tmp_path), RUN), routes_df, BUILT_IN
    )
    partition_sizes = [
        size for _, size in routed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert not shuffles_of_bodies(routed_df)
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == 400
        and max(partition_sizes) < 75
    )


def test_snapshot_scan_and_link_join_on_archive_do_not_shuffle_bodies(
    spark, data, archive
):
    def build_queries(path):
        return snapshot_scan(
            spark, path, data.sources.filter("enabled")
        ), link_detail_join(read_archive(spark, path))

    for bucketed_df, unbucketed_df in zip(
        build_queries(archive), build_queries(data.path("snapshots"))
    ):
        assert not shuffles_of_bodies(bucketed_df)
        assert_same_rows(bucketed_df, unbucketed_df)


def test_compaction_preserves_bucketing(spark, tmp_path):
    first_batch = [fetch("a", "old"), fetch("b", "kept"), fetch("a", "later", night(1))]
    load_delivery(frame(spark, "snapshots", first_batch), str(tmp_path), buckets=3)
    retry_df = frame(spark, "snapshots", [fetch("a", "new")])
    with pytest.raises(ValueError, match="not made with 4 buckets"):
        load_delivery(retry_df, str(tmp_path), buckets=4)
    load_delivery(retry_df, str(tmp_path))
    assert compact_archive(spark, str(tmp_path)).count() == 3
    assert_same_rows(
        snapshot_scan(spark, str(tmp_path), run=RUN).select("body"),
        [("new",), ("kept",)],
    )


def test_unbucketed_runs_remain_readable(spark, tmp_path):
    write_rows(
        tmp_path / "run=20211208T030000" / "part-0.parquet",
        "snapshots",
        [fetch("a", "x")],
    )
    assert (
        load_delivery(
            frame(spark, "snapshots", [fetch("b", "y")]), str(tmp_path)
        ).count()
        == 2
    )
    assert not is_bucketed(read_archive(spark, str(tmp_path)))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(0, 200_000, 4))
    filtered_df = bloom_filter.sift(spark.range(200_000))
    assert (
        bloom_filter.is_selective
        and filtered_df.filter("id % 4 = 0").count() == 50_000
        and filtered_df.count() < 50_030
    )
    assert BloomFilter(spark.range(0)).sift(spark.range(1_000)).isEmpty()


@pytest.mark.parametrize("max_fill", [1.0, 0.35], ids=["sifted", "joined"])
def test_saturated_bloom_filter_does_not_change_results(
    spark, data, monkeypatch, max_fill
):
    def build_queries():
        return json_feed_scan(data.snapshots, data.sources), link_detail_join(
            data.snapshots
        )

    expected = list(map(rows_of, build_queries()))
    monkeypatch.setattr(bloom, "MAX_SLOTS", 1)
    monkeypatch.setattr(bloom, "_MAX_FILL", max_fill)
    assert BloomFilter(data.sources.select("feed")).is_selective == (max_fill == 1)
    for actual_df, expected_rows in zip(build_queries(), expected):
        assert_same_rows(actual_df, expected_rows)
    assert_same_rows(
        extract_listings(data.snapshots, data.sources).drop("pos", "error"),
        plain.extract(data.folder),
    )


def test_superseded_and_unlinked_details_are_filtered_at_scan(spark, monkeypatch):
    details = [
        fetch("a", body, path="x", role="detail") for body in ("superseded", "current")
    ]
    details += [
        fetch("a", "unlinked", path=f"other-{n}", role="detail") for n in range(500)
    ]
    filtered_dfs, original_sift = [], BloomFilter.sift
    monkeypatch.setattr(
        BloomFilter,
        "sift",
        lambda *args: filtered_dfs.append(original_sift(*args)) or filtered_dfs[-1],
    )
    joined_df = link_detail_join(
        frame(
            spark,
            "snapshots",
            [fetch("a", page.index("a", "x", "x", "dead")), *details * 2],
        )
    )
    assert_same_rows(
        joined_df.select("pos", "detail_body"),
        [(0, "current"), (1, "current"), (2, None)],
    )
    assert {row.body for df in filtered_dfs for row in df.collect()} == {"current"}
