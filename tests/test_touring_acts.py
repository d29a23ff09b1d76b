"""Test entity resolution for acts that play in many cities. All names and typos are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from gigboard.models.act_resolution import resolve_acts
from tests.helpers import frame, listing, source
from tests.test_plans import plan_of

NAME = "Annika Lindgren"
TYPO = "Annika Lindgran"
N_CITIES = 32


@pytest.fixture(scope="module")
def tour(spark):
    """Return the resolved acts and each intermediate table's query plan for a tour misspelled in its first two cities."""
    plans, write_parquet = {}, DataFrameWriter.parquet
    sources = [source(f"club{n}", city=f"City {n}") for n in range(N_CITIES)]
    listings = [listing(f"club{n}", TYPO if n < 2 else NAME) for n in range(N_CITIES)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda self, path: plans.update({path: plan_of(self._df)})
            or write_parquet(self, path),
        )
        return (
            resolve_acts(
                frame(spark, "listings", listings), frame(spark, "sources", sources)
            ),
            plans,
        )


def test_title_and_name_tables_are_not_broadcast(tour):
    acts_df, plans = tour
    assert "Broadcast" not in plan_of(acts_df)
    assert all(
        "/titles-" in path for path, plan in plans.items() if "Broadcast" in plan
    )


def test_name_is_compared_once_across_cities_and_corrected_in_every_city(spark, tour):
    acts_df, plans = tour
    assert [row.act for row in acts_df.collect()] == [NAME.lower()] * N_CITIES
    (near_spellings_df,) = (
        spark.read.parquet(path) for path in plans if "/near-spellings-" in path
    )
    assert near_spellings_df.filter("NOT is_local").count() == 2
