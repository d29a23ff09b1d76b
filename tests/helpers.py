"""Helpers for building small test tables and comparing results as multisets of rows."""

import itertools
from collections import Counter
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gigboard import schemas
from gigboard.queries import load_query_sql
from gigboard.sources.store import empty_table

RUN = datetime(2021, 12, 8, 3)
TODAY = RUN.date()
SOON = "2021-12-20T20:00:00"

SCHEMAS = {
    "sources": schemas.SOURCES,
    "snapshots": schemas.SNAPSHOTS,
    "listings": schemas.LISTINGS,
    "raw_shows": schemas.RAW_SHOWS,
    "raw_cards": schemas.RAW_CARDS,
    "grid_files": schemas.GRID_FILES,
    "pages": schemas.WEB_PAGES,
    "relaunch_pages": schemas.SNAPSHOTS,
}

_ids = itertools.count(1)


class SimulatedInterruption(Exception):
    """Raised by a test to simulate a job failing midway."""


def stop_during_swap(table, _, partitions):
    """Stub for `StoredTable.overwrite` that fails at the worst point: old rows deleted, new rows not yet written."""
    for key in partitions:
        empty_table(table.spark, table.schema).write.mode("overwrite").parquet(
            f"{table.path}/{table.partition}={key}"
        )
    raise SimulatedInterruption


def night(number: int) -> datetime:
    """Return the run timestamp `number` days after `RUN`."""
    return RUN + timedelta(days=number)


def label(minute: int) -> str:
    return (datetime.min + timedelta(minutes=minute)).strftime("%I:%M %p")


def source(name: str, layout: str = "json_feed", **fields) -> dict:
    row = {
        "source": name,
        "feed": name,
        "layout": layout,
        "venue": name.title(),
        "ordinal": 1,
    }
    return row | {"enabled": True, "city": "Lemon Falls"} | fields


def fetch(
    feed: str, body: str | None, as_of: datetime = RUN, path: str = "", **fields
) -> dict:
    """Build a snapshot row with a higher `snapshot_id` than all previously built rows."""
    row = {
        "snapshot_id": next(_ids),
        "feed": feed,
        "url": f"https://{feed}.example/{path}",
        "role": "listing",
    }
    return (
        row
        | {
            "page_no": 1,
            "as_of": as_of,
            "body": body,
            "fetched_at": as_of,
            "archived_at": as_of,
        }
        | fields
    )


def listing(
    name: str,
    title: str | None,
    minute: int = 1200,
    on: date = TODAY,
    as_of: datetime = RUN,
    **fields,
) -> dict:
    row = {
        "source": name,
        "venue": name.title(),
        "as_of": as_of,
        "snapshot_id": next(_ids),
        "pos": 0,
        "date": on,
    }
    return (
        row
        | {
            "start_minute": minute,
            "start_time": label(minute),
            "title": title,
            "error": None,
        }
        | fields
    )


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def frame(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(arrow_table(table, rows), SCHEMAS[table])


def write_rows(path: Path, table: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to `folder` and return its path. Unspecified tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


@cache
def read_rows(folder: str, table: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def rows_of(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list, converting nested lists and structs to tuples."""

    def to_hashable(value):
        if isinstance(value, dict):
            value = list(value.values())
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [to_hashable(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    actual = Counter(rows_of(actual))
    expected = Counter(rows_of(expected))
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    rows_match = not unexpected and not missing
    assert (
        rows_match
    ), f"{len(unexpected)} surplus, like {unexpected[:3]}; {len(missing)} lacking, like {missing[:3]}"


def assert_matches_sql(result, folder: str, name: str) -> None:
    expected = run_sql(folder, load_query_sql(name))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
