"""Test that task counts scale with row counts, even when the session config would produce a single task."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from gigboard import queries, workspace
from gigboard.session import temporary_settings
from tests.helpers import (
    TODAY,
    assert_matches_sql,
    listing,
    night,
    source,
    write_tables,
)

SINGLE_TASK_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
ROWS_PER_TASK = 100


@pytest.fixture
def calendars(spark, tmp_path, monkeypatch):
    """Synthetic listings for about 40 small tasks, with duplicates and a failed run. All titles change on each run."""
    clubs = [f"club{n}" for n in range(100)]
    rows = [
        listing(
            club,
            f"act {run}",
            1200 + 30 * slot,
            TODAY + timedelta(days=day),
            night(-run),
        )
        for club in clubs
        for run in range(4)
        for day in range(5)
        for slot in range(2)
    ]
    rows += [*rows[::50], listing("club0", None)]
    sources = [source(club, city=f"city{n % 90}") for n, club in enumerate(clubs)]
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    with temporary_settings(spark, SINGLE_TASK_CONF):
        yield write_tables(tmp_path, listings=rows, sources=sources)


def assert_task_sizes_bounded(
    spark, data_dir: str, query_name: str, partition_fn=spark_partition_id
) -> None:
    result_df = queries.find(query_name)(spark, data_dir)
    assert_matches_sql(result_df, data_dir, query_name)
    sizes = (
        result_df.withColumn("part", partition_fn())
        .toArrow()["part"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    assert sum(sizes) > 25 * ROWS_PER_TASK
    assert max(sizes) <= 2.5 * ROWS_PER_TASK


def test_night_order_slots_has_bounded_task_sizes(spark, calendars):
    assert_task_sizes_bounded(spark, calendars, "night_order_slots")


def test_quarantine_write_has_bounded_task_sizes(spark, calendars):
    assert_task_sizes_bounded(spark, calendars, "quarantine_sources", input_file_name)


def test_schedule_changes_has_bounded_task_sizes(spark, calendars):
    assert_task_sizes_bounded(spark, calendars, "schedule_changes")


def test_upcoming_deduplication_has_bounded_task_sizes(spark, calendars):
    assert_task_sizes_bounded(spark, calendars, "upcoming_filter")
