"""Test the physical plan properties that the jobs depend on at scale."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from gigboard import queries
from gigboard.operators.extraction import extract_listings, parse_pages
from gigboard.plans.restatement import _build_run_facts
from gigboard.session import temporary_settings
from gigboard.sources.tables import DataFolder
from gigboard.workspace import scratch_folder, shared_folder, stage

NATIVE_QUERIES = """listings_json_feed listings_text_calendar classify_lines grid_csv_scan normalize_time parse_listing_date
    year_rollover expand_day_ranges last_match_or_previous outer_align venue_pivot schedule_changes final_programme
    night_itinerary night_order_slots programme_rollup top_performers residencies source_outages grid_size_audit
    registry_audit stale_pages frequent_titles""".split()


def plan_of(rows) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


@pytest.fixture
def data(spark, data_root):
    """Yield the sample tables with automatic broadcast joins disabled."""
    with temporary_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield DataFolder(spark, f"{data_root}/sf0.001")


@pytest.fixture
def steps_of(spark, data, monkeypatch):
    """Return a function that runs a query and lists each DataFrame it checkpoints or writes, then its result."""
    steps = []

    def spy_on(cls: type, method: str, get_df) -> None:
        original = getattr(cls, method)
        monkeypatch.setattr(
            cls,
            method,
            lambda self, *args: steps.append(get_df(self).select("*"))
            or original(self, *args),
        )

    spy_on(type(data.sources), "checkpoint", lambda df: df)
    for method in ("parquet", "save"):
        spy_on(DataFrameWriter, method, lambda writer: writer._df)

    def run_query(name: str) -> list:
        result = queries.find(name)(spark, data.folder)
        return [*steps, result]

    return run_query


def shuffles_of_bodies(rows) -> list[str]:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\n(.*)\n(.*)", stdout.getvalue(), re.MULTILINE
    )
    return [
        partitioning
        for columns, partitioning in exchanges
        if re.search("body#|markup#", columns)
    ]


def test_nightly_schedule_parses_once_publishes_once_and_limits_before_shuffle(
    steps_of,
):
    plan = "".join(map(plan_of, steps_of("nightly_schedule")))
    assert plan.count("snapshots.parquet") == 1 and plan.count("MapInArrow") == 2
    assert len(re.findall(r"WindowGroupLimit .* 350, Partial", plan)) == 2
    assert not re.search("Broadcast|CartesianProduct|SinglePartition", plan)


@pytest.mark.parametrize("name", ["extract_listings", "json_feed_scan"])
def test_registry_join_does_not_shuffle_page_bodies(steps_of, name):
    assert not any(map(shuffles_of_bodies, steps_of(name)))


@pytest.mark.parametrize("name", ["snapshot_scan", "link_detail_join"])
def test_returned_page_bodies_are_shuffled_once_by_snapshot_id(steps_of, name):
    (shuffle,) = [
        shuffle for step in steps_of(name) for shuffle in shuffles_of_bodies(step)
    ]
    assert "hashpartitioning(snapshot_id#" in shuffle


def test_union_pages_scans_snapshots_once(steps_of):
    assert (
        "".join(map(plan_of, steps_of("union_pages"))).count("snapshots.parquet") == 1
    )


def test_all_layouts_share_one_scan_and_one_python_stage(data):
    plan = plan_of(parse_pages(data.snapshots, data.sources))
    assert plan.count("snapshots.parquet") == plan.count("MapInArrow") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_as_of_filter_is_pushed_down_to_scan(spark, data):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(as_of",
        plan_of(queries.find("snapshot_scan")(spark, data.folder)),
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert scratch_folder(spark, "a").startswith(shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in shared_folder(spark)
    assert scratch_folder(spark, "a") != scratch_folder(spark, "a")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def get_shuffle_keys(steps) -> list[set[str]]:
    """Return the hash-partitioning column names of each shuffle."""
    keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", "".join(map(plan_of, steps))
    )
    return [set(re.findall(r"(\w+)#", key)) for key in keys]


INDUCTION_QUERIES = [
    "site_designs",
    "relaunch_recovery",
    "calendar_discovery",
]


@pytest.mark.parametrize("name", INDUCTION_QUERIES)
def test_rule_induction_avoids_mode_aggregate_and_hash_joins_on_feed_and_run(
    steps_of, name
):
    plan = "".join(map(plan_of, steps_of(name)))
    assert "mode(" not in plan
    assert len(re.findall(r"ShuffledHashJoin \[feed#\d+, as_of#\d+\]", plan)) == 2


def test_listing_history_deduplicates_shows_without_extra_shuffle(steps_of):
    assert not any(
        {"as_of", "title"} <= key
        for key in get_shuffle_keys(steps_of("listing_history"))
    )


def test_withdrawal_risk_groups_show_observations_in_one_shuffle(steps_of):
    assert (
        sum("title" in key for key in get_shuffle_keys(steps_of("withdrawal_risk")))
        == 1
    )


def test_backfill_deduplicates_and_builds_cells_without_extra_shuffles(steps_of):
    assert not any(
        key & {"snapshot_id", "column_no"}
        for key in get_shuffle_keys(steps_of("schedule_backfill"))
    )


def test_outer_align_deduplicates_without_extra_shuffle(steps_of):
    assert not any(
        "snapshot_id" in key for key in get_shuffle_keys(steps_of("outer_align"))
    )


def test_rebuild_builds_each_schedule_once_and_counts_records_without_extra_shuffle(
    steps_of,
):
    steps = steps_of("archive_rebuild")
    assert sum(", 350, Final" in plan_of(step) for step in steps) == 1
    assert not any({"pos", "good"} <= key for key in get_shuffle_keys(steps))


def test_restatement_reads_stale_runs_without_shuffling_by_title(data):
    run_facts_df = _build_run_facts(
        data.listings.select("source", "as_of").distinct(), data.sources, data.listings
    )
    assert not any("title" in key for key in get_shuffle_keys([run_facts_df]))


def test_shows_are_exploded_after_join_with_sources(data):
    plan = plan_of(extract_listings(data.snapshots, data.sources))
    assert plan.index("posexplode(shows#") < plan.index("Join")


def test_streamed_listings_are_read_back_without_a_sort(spark, data):
    assert "Sort" not in plan_of(queries.find("extract_stream")(spark, data.folder))
