"""Test that venue alignment matches the Cartesian product, including products too large to materialize."""

import itertools
import random
from datetime import timedelta
from functools import reduce

import pytest

from gigboard.operators import grid
from gigboard.operators.alignment import build_city_table, outer_align, venue_pivot
from gigboard.reports.health import grid_size_audit
from tests.helpers import RUN, TODAY, assert_same_rows, frame, listing, rows_of, source


def build_test_schedules(spark, listings, sources, **options):
    listings = frame(spark, "listings", listings)
    return grid.build_schedules(
        listings,
        grid.nonempty_sources(listings, frame(spark, "sources", sources)),
        **options,
    )


def collect_ordered_cells(schedules_df):
    return [
        row[0]
        for row in rows_of(
            grid.flatten_schedules(schedules_df).orderBy("row_no").select("cells")
        )
    ]


@pytest.mark.parametrize("limit", [1, 7, 350])
def test_limit_keeps_first_rows_of_sorted_cartesian_product(spark, limit):
    rng = random.Random(limit)
    clubs = "abcd"
    listings = []
    expected = []
    for minute in (60, 120, 180):
        titles = [
            rng.choices(
                ["", " ", "A", "A", "B", "é", "🎺", "～"], k=rng.randint(i == 0, 9)
            )
            for i in range(4)
        ]
        listings += [
            listing(club, title, minute)
            for club, club_titles in zip(clubs, titles)
            for title in club_titles
        ]
        expected += sorted(
            itertools.product(*(club_titles or [" "] for club_titles in titles))
        )
    assert (
        collect_ordered_cells(
            build_test_schedules(spark, listings, list(map(source, clubs)), limit=limit)
        )
        == expected[:limit]
    )


def test_handles_slot_whose_combination_count_overflows_long(spark):
    clubs = [f"club{n:02}" for n in range(16)]
    titles = [f"act{n:03}" for n in range(400)]
    listings = [listing(club, title) for club in clubs for title in titles]
    sources = list(map(source, clubs))
    assert collect_ordered_cells(build_test_schedules(spark, listings, sources)) == [
        (*titles[:1] * 15, title) for title in titles[:350]
    ]
    audit_df = grid_size_audit(
        frame(spark, "listings", listings), frame(spark, "sources", sources)
    )
    assert audit_df.first().n_rows is None


def test_drops_failed_and_empty_sources_but_keeps_sources_with_only_past_shows(spark):
    listings = [
        listing("good", "A"),
        listing("past", "B", on=TODAY - timedelta(1)),
        listing("broken", "C"),
    ]
    listings += [
        listing("broken", None),
        listing("only_past", "D", on=TODAY - timedelta(1)),
    ]
    sources = [
        source("good", ordinal=2),
        source("past"),
        source("broken"),
        source("empty"),
        source("only_past", city="Elm"),
    ]
    assert_same_rows(
        build_test_schedules(spark, listings, sources),
        [
            ("Lemon Falls", RUN, ["Past", "Good"], [(TODAY, "08:00 PM", [" ", "A"])]),
            ("Elm", RUN, ["Only_Past"], []),
        ],
    )


@pytest.mark.parametrize(
    ("order", "minutes"), [("label", [60, 1140, 690, 0]), ("night", [690, 1140, 0, 60])]
)
def test_sort_order_within_day(spark, order, minutes):
    listings = [listing("a", str(minute), minute) for minute in sorted(minutes)]
    assert collect_ordered_cells(
        build_test_schedules(spark, listings, [source("a")], order=order)
    ) == [(str(minute),) for minute in minutes]


@pytest.mark.parametrize("chunk_size", [2, 1_000])
def test_outer_align_matches_chained_full_outer_joins(spark, chunk_size):
    rng = random.Random(1)
    venues = {"a": "St. Anne's (Loft)", "b": 'Club "`B`"', "c": "date"}
    rows = [
        listing(
            rng.choice("aabc"), rng.choice("XYZ"), rng.choice([0, 0, 0, 30, 60, 90])
        )
        for _ in range(40)
    ]
    rows += [listing("b", "alone", 120), listing("c", "beside copies", 120)]
    listings_df = frame(spark, "listings", rows + rows[-2:-1] * 9)
    sources_df = frame(
        spark, "sources", [source(name, venue=venue) for name, venue in venues.items()]
    )

    join_keys = ["as_of", "date", "start_time"]
    venue_dfs = [
        listings_df.distinct()
        .filter(f"source = '{name}'")
        .selectExpr(*join_keys, f"title AS {name}")
        for name in venues
    ]
    wide_df = build_city_table(
        outer_align(listings_df, sources_df, chunk_size), sources_df, "Lemon Falls"
    )
    assert wide_df.columns == [*join_keys, *venues.values()]
    assert_same_rows(
        wide_df.collect(),
        reduce(lambda left, right: left.join(right, join_keys, "full"), venue_dfs),
    )


def test_pivot_matches_outer_align_but_concatenates_conflicting_titles(spark):
    rows = [listing("a", "X"), listing("c", "Y"), listing("c", "Z", 0)]
    sources_df = frame(spark, "sources", list(map(source, "abc")))
    unique_df = frame(spark, "listings", rows)
    assert_same_rows(
        venue_pivot(unique_df, sources_df).drop("n_venues"),
        outer_align(unique_df, sources_df),
    )

    conflicting_df = venue_pivot(
        frame(spark, "listings", [*rows[:1], listing("a", "W"), listing("a", "X")]),
        sources_df,
    )
    assert_same_rows(
        build_city_table(conflicting_df, sources_df, "Lemon Falls").select(
            "A", "B", "C"
        ),
        [("W / X", None, None)],
    )


def test_venue_name_supports_special_characters(spark):
    name = 'St. Anne\'s "Loft" (`Upstairs`)'
    rows = [
        listing("a", "X", venue=f"\xa0{name} "),
        listing("a", "Y", venue=name.upper()),
        listing("a", None, venue=name),
    ]
    venue_df = grid.venue_table(frame(spark, "listings", rows * 2), name)
    assert (venue_df.columns[-1], rows_of(venue_df)) == (
        name,
        [(RUN, TODAY, "08:00 PM", "X")],
    )
