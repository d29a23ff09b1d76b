"""Test tiered tables used as streaming sinks: size-tiered merging, compaction and crash recovery."""

import pytest
from pyspark.sql.functions import sha2

from gigboard import schemas
from gigboard.sources import tiered
from gigboard.sources.snapshots import current_pages
from gigboard.sources.store import StoredTable
from gigboard.sources.tables import format_run_key
from gigboard.sources.tiered import TieredTable
from tests.helpers import (
    RUN,
    SimulatedInterruption,
    assert_same_rows,
    fetch,
    frame,
    night,
    stop_during_swap,
)


@pytest.fixture
def table(spark, tmp_path):
    return TieredTable(spark, str(tmp_path), schemas.SNAPSHOTS, current_pages)


def add(table, batch_id, *fetches):
    run_keys = {format_run_key(row["as_of"]) for row in fetches} or [
        format_run_key(RUN)
    ]
    table.add(
        frame(table.spark, "snapshots", list(fetches)).coalesce(1), run_keys, batch_id
    )


def read_sorted_bodies(table, run_keys=None):
    return sorted(row.body for row in table.read(run_keys).collect())


def stop(*_, **__):
    raise SimulatedInterruption


def test_directory_count_scales_with_runs_not_batches(table, tmp_path):
    fetches = [fetch(f"club{n % 20}", str(n), night(n % 2)) for n in range(50)]
    for batch_id, row in enumerate(fetches):
        add(table, batch_id, row)
    assert len(list(tmp_path.glob("run=*/segment=*"))) <= 2 * (tiered.FANOUT + 1)
    assert_same_rows(current_pages(table.read()), fetches[-20:])

    table.compact()
    assert [path.name for path in sorted(tmp_path.glob("run=*/**/"))] == [
        f"run={format_run_key(night(n))}" for n in (0, 1)
    ]
    assert_same_rows(table.spark.read.parquet(str(tmp_path)).drop("run"), fetches[-20:])
    add(table, 50, fetch("late", "late"))
    assert read_sorted_bodies(table, [format_run_key(RUN)]) == [
        *map(str, range(30, 50, 2)),
        "late",
    ]


def test_merging_small_segments_does_not_rewrite_large_segment(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiered, "FANOUT", 2)
    monkeypatch.setattr(tiered, "SMALL_BYTES", 20_000)
    large_df = frame(
        table.spark, "snapshots", [fetch("a", "", path=str(n)) for n in range(3_000)]
    )
    table.add(large_df.withColumn("body", sha2("url", 256)), [format_run_key(RUN)], 0)
    large_segment_files = set(tmp_path.rglob("*.parquet"))
    for batch_id in (1, 2, 3):
        add(table, batch_id, fetch("b", str(batch_id), path=str(batch_id)))
    assert (
        large_segment_files < set(tmp_path.rglob("*.parquet"))
        and len(table.segments()) == 2
    )
    add(table, 4)
    assert table.read().count() == 3_003


def test_retrying_interrupted_batch_is_idempotent(table, tmp_path, monkeypatch):
    add(table, 0, fetch("a", "first"))
    second_fetch = fetch("b", "second")
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(
            tiered, "write_note", lambda spark, path, _: stop(open(path, "w").close())
        )
        add(table, 1, second_fetch)
    assert read_sorted_bodies(table) == ["first"]
    for maintenance_op in (table.recover, table.compact, table.recover):
        add(table, 1, second_fetch)
        assert read_sorted_bodies(table) == ["first", "second"]
        maintenance_op()
    with pytest.raises(ValueError, match="is at batch 1"):
        add(table, 0, second_fetch)


@pytest.mark.parametrize(
    ("step", "failure"), [("rewrite", stop), ("overwrite", stop_during_swap)]
)
def test_interrupted_compaction_preserves_all_rows(table, monkeypatch, step, failure):
    add(table, 0, fetch("a", "first"), fetch("a", "other run", night(1)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(StoredTable, step, failure)
        table.compact()
    add(table, 1, fetch("b", "second"))
    assert read_sorted_bodies(table) == ["first", "other run", "second"]
