"""Row helpers shared by the operators: deduplication, pass-through columns and size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from gigboard.llm.memory import release_memory
from gigboard.workspace import prepare_for_skew_join

SLICE_LENGTH = 1 << 21
MAX_BROADCAST_VALUES = 4_000_000


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null `key` and keep the greatest row per key, so that `key` uniquely identifies a row.

    Rows are compared by `order_by`, then by all columns. Duplicates are detected from the keys alone, so the other
    columns are not shuffled if there are no duplicates.
    """
    df = df.filter(col(key).isNotNull())
    keyed = df.select(
        col(key).alias("key"),
        struct(*order_by, pack_other_columns(df).alias("row")).alias("ranked"),
    )
    duplicate_keys = prepare_for_skew_join(
        keyed.groupBy("key").count().filter("count > 1")
    )
    if duplicate_keys.isEmpty():
        return df
    deduplicated = (
        keyed.join(duplicate_keys, "key", "semi")
        .groupBy("key")
        .agg(F.max("ranked").alias("ranked"))
    )
    return (
        keyed.join(duplicate_keys, "key", "anti")
        .unionByName(deduplicated)
        .select("ranked.row.*")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised numeric table if a count shows it is small, to avoid shuffling wide rows."""
    return broadcast(df) if df.count() * len(df.columns) <= MAX_BROADCAST_VALUES else df


def pack_other_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except `excluded` into a struct to avoid name collisions with intermediate columns."""
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return struct(*(col(f"`{name}`") for name in escaped_names))


def iter_slices(values: pa.Array, n_elements: int = SLICE_LENGTH) -> Iterator[slice]:
    """Split a binary or list column into row slices of about `n_elements` elements to bound memory usage."""
    length_fn = (
        pc.list_value_length if hasattr(values.type, "value_type") else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // n_elements, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*slice_starts, len(values)])
    )


def sliced_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by applying `iter_slices` to `column`. Unused memory is released before and after iteration."""
    release_memory()
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column])
    )
    release_memory()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into a list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def iter_matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(row_indices, matrix)` per vector dimension, skipping vectors with null or non-finite components."""
    dimensions = pc.list_value_length(vectors).fill_null(0).to_numpy().copy()
    is_invalid = ~np.asarray(pc.is_finite(pc.list_flatten(vectors)).fill_null(False))
    dimensions[np.repeat(np.arange(len(vectors)), dimensions)[is_invalid]] = 0
    for dimension in np.unique(dimensions[dimensions > 0]):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, to_matrix(vectors.take(row_indices))
