"""Builders for small corpus tables, and brute-force reference implementations shared across tests."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gigboard.llm import tables
from gigboard.llm.links import tile_block_indices
from gigboard.llm.queries import get_query_sql
from tests.helpers import assert_same_rows


def arrow_rows(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, schema: str, rows):
    return spark.createDataFrame(arrow_rows(schema, rows))


def write_corpus(folder: Path, **rows_by_table) -> str:
    for name, schema in tables.SCHEMAS.items():
        pq.write_table(
            arrow_rows(schema, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_matches_sql(result, folder: str, query_name: str) -> None:
    with duckdb.connect() as connection:
        for view in tables.SCHEMAS:
            connection.read_parquet(f"{folder}/{view}.parquet").create_view(view)
        expected = connection.sql(get_query_sql(query_name)).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def track_pair_count(spark, monkeypatch, module, func_name: str):
    """Patch a module's function and return an accumulator that counts the pairs in every tile passed to it."""
    n_pairs = spark.sparkContext.accumulator(0)
    original_func = getattr(module, func_name)

    def counting_wrapper(tile, *args):
        left, right = tile_block_indices(tile)
        n_pairs.add(len(left) * len(right))
        return original_func(tile, *args)

    monkeypatch.setattr(module, func_name, counting_wrapper)
    return n_pairs


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(ids, edges) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    degrees = Counter(node for edge in edges for node in edge)
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: (degrees[node], min(components[node])) for node in ids}


def make_shingles(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def reference_jaccard_components(
    docs, shingle_size: int, threshold: str
) -> list[tuple]:
    """Compute `(doc_id, n_shingles, n_links, component_id)` using all-pairs Jaccard similarity."""
    shingles = {doc_id: make_shingles(text, shingle_size) for doc_id, text in docs}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if not x.isdisjoint(y)
        and Fraction(len(x & y), len(x | y)) >= Fraction(threshold)
    ]
    return [
        (doc_id, len(shingles[doc_id]), *stats)
        for doc_id, stats in reference_components(shingles, edges).items()
    ]
