"""Test that record counts exclude duplicates."""

from gigboard.reports.health import source_volume_drops
from tests.helpers import RUN, frame, listing, rows_of
from tests.test_plans import get_shuffle_keys


def test_counts_distinct_records_per_run_without_shuffling_by_record_key(spark):
    positions = [-1, 0, 1, 31, 32, 63, 64, 127, 128, 2**31 - 1]
    rows = [
        listing("a", "Amber Trio", snapshot_id=snapshot_id, pos=pos)
        for snapshot_id in (1, 2)
        for pos in positions
    ] * 2
    rows += [
        listing("b", "Amber Trio", snapshot_id=3),
        listing("b", None, snapshot_id=4),
    ]
    drops_df = source_volume_drops(frame(spark, "listings", rows))
    assert not any(
        {"snapshot_id", "pos"} <= key for key in get_shuffle_keys([drops_df])
    )
    assert rows_of(drops_df) == [("a", RUN, 2 * len(positions), None, False)]
