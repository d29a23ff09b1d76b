"""Test that every query returns an empty result for empty input tables."""

import pytest

from gigboard import queries
from tests.helpers import write_tables


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(queries.all_queries()))
def test_empty_input_returns_no_rows(spark, empty_folder, name):
    assert queries.find(name)(spark, empty_folder).collect() == []
