"""Exact top-k search by inner product with a vector-approximation file (Weber, Schek and Blott, 1998).

The file is a table of pages. Each page quantizes every dimension of its vectors into equal-frequency cells and stores
one byte per component for the cell index, separately from the exact vectors. The distance is the negated inner product,
so a cell's lower bound on the distance is an upper bound on the score (`ceiling`), and vice versa (`floors`).

In the filter phase, blocks of queries scan the cells of all pages. A query's kth highest lower bound is a threshold
(`assured`) that its results are guaranteed to reach, so pages whose upper bound is below it are pruned. The scans run
in rounds of increasing size, each pruned by the thresholds from earlier rounds, so a query emits a few candidate pages
per round rather than per scan. In the refinement phase, each page is cogrouped with its remaining queries, and its
exact vectors are scored in descending order of upper bound until no remaining vector can enter the top k.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from gigboard.llm.rows import (
    to_list_array,
    iter_matrices_by_dimension,
    to_matrix,
    deduplicate_by_key,
)
from gigboard.workspace import prepare_for_skew_join, stage

PAGE_VALUES = 1 << 18
PAGES_PER_SCAN = 32
QUERIES_PER_BLOCK = 4096
WAVE_GROWTH = 4

_BOUNDS_AT_ONCE = 1 << 20
# Relative tolerance used to widen cells, far larger than the floating-point error of any inner product.
_ROUNDING = 1e-9
_SIGHTINGS = pa.schema(
    {
        "query_id": pa.int64(),
        "page": pa.int64(),
        "ceiling": pa.float64(),
        "floors": pa.list_(pa.float64()),
    }
)


def build_approximation_file(
    vectors: DataFrame, bits: int = 6, page_values: int = PAGE_VALUES
) -> DataFrame:
    """Build and materialize a reusable index of `(vec_id, embedding)` rows, with `2 ** bits` cells per dimension.

    Integer vectors are stored and scored as integers; all others use double precision. Vectors that are null or empty,
    or have a null or non-finite component, are skipped. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the greatest row. Other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8.")
    element_type = _infer_numeric_type(vectors)
    pages = _prepare_vectors(vectors, element_type).mapInArrow(
        lambda batches: _build_pages(batches, bits, page_values),
        f"dimension int, ids array<long>, marks binary, cells binary, exact array<{element_type}>",
    )
    return stage(
        pages.withColumn("page", monotonically_increasing_id()), "approximations"
    )


def top_k(
    queries: DataFrame,
    pages: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` highest inner products for each query, as `(query_id, rank, vec_id, score)` rows.

    `pages` is the output of `build_approximation_file`, and `queries` are `(vec_id, embedding)` rows subject to the
    same input rules. A query is only compared with vectors of the same dimension. Ranks start at 1, and ties go to the
    smaller `vec_id`. Vectors may have any magnitude: the search fails only if a required score overflows its type.
    """
    element_type = pages.schema["exact"].dataType.elementType.simpleString()
    if k < 1 or element_type == "bigint" != _infer_numeric_type(queries):
        raise ValueError(
            "k must be positive, and the queries of integer vectors must be integers."
        )
    queries = stage(
        _prepare_vectors(queries, element_type).withColumnRenamed("id", "query_id"),
        "queries",
    )
    candidates = _find_candidate_pages(
        queries, pages.drop("exact"), k, skip_own_id, block_size
    )

    # Salt hot pages to spread their queries across several tasks.
    n_parts = candidates.groupBy("page").agg(
        ceil(count("*") / block_size).alias("n_parts")
    )
    candidates = candidates.join(prepare_for_skew_join(n_parts), "page").withColumn(
        "part", pmod(xxhash64("query_id"), "n_parts")
    )
    candidates = stage(candidates.join(queries, "query_id"), "visits")
    salted_keys = (
        candidates.select("page", "part").distinct().toDF("wanted", "wanted_part")
    )
    scored = (
        pages.join(salted_keys, col("page") == col("wanted"))
        .groupBy("wanted", "wanted_part")
        .cogroup(candidates.groupBy("page", "part"))
        .applyInArrow(
            lambda page, page_queries: _score_page_exactly(
                page, page_queries, k, skip_own_id
            ),
            f"query_id long, vec_id long, score {element_type}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _find_candidate_pages(
    queries: DataFrame, pages: DataFrame, k: int, skip_own_id: bool, block_size: int
) -> DataFrame:
    """Return `(query_id, page, assured)` for each page whose upper bound reaches the query's score threshold."""
    n_pages = pages.count()
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    n_scans = max(1, min(n_pages, parallelism), math.ceil(n_pages / PAGES_PER_SCAN))
    n_blocks = max(1, math.ceil(queries.count() / block_size))
    pages = pages.withColumn("scan", pmod(xxhash64("page"), lit(n_scans)).cast("int"))
    queries = queries.withColumn(
        "block", pmod(xxhash64("query_id"), lit(n_blocks)).cast("int")
    )

    def replicate_and_group(df: DataFrame, bucket_col: str, buckets: range):
        bucket_id = explode(sequence(lit(buckets[0]), lit(buckets[-1])))
        return df.withColumn(bucket_col, bucket_id).groupBy("scan", "block")

    threshold_window = Window.partitionBy("query_id").orderBy(desc("assured"))
    round_results = []
    scans = range(min(n_scans, parallelism))
    bounded_queries = queries.withColumn("assured", lit(-math.inf))
    while scans:
        grouped_pages = replicate_and_group(
            pages.filter(col("scan").between(scans[0], scans[-1])),
            "block",
            range(n_blocks),
        )
        round_bounds = grouped_pages.cogroup(
            replicate_and_group(bounded_queries, "scan", scans)
        ).applyInArrow(
            lambda page_group, block: _scan_score_bounds(
                page_group, block, k, skip_own_id
            ),
            "query_id long, page long, ceiling double, floors array<double>",
        )
        round_results.append(stage(round_bounds, "sightings"))
        page_bounds = reduce(DataFrame.union, round_results)
        lower_bounds = page_bounds.select(
            "query_id", explode("floors").alias("assured")
        )
        thresholds = (
            lower_bounds.withColumn("rank", row_number().over(threshold_window))
            .filter(col("rank") == k)
            .drop("rank")
        )
        bounded_queries = queries.join(thresholds, "query_id", "left").fillna(
            {"assured": -math.inf}
        )
        scans = range(scans.stop, min(n_scans, scans.stop * WAVE_GROWTH))
    return (
        page_bounds.join(thresholds, "query_id")
        .filter("ceiling >= assured")
        .select("query_id", "page", "assured")
    )


class _PageCells:
    """Bounding boxes of the vectors in one page."""

    def __init__(self, page: pa.Table):
        dimension = page["dimension"][0].as_py()
        bin_edges = np.frombuffer(page["marks"][0].as_py()).reshape(-1, dimension)
        cells = np.frombuffer(page["cells"][0].as_py(), np.uint8).reshape(-1, dimension)
        low = np.take_along_axis(bin_edges[:-1], cells, 0)
        high = np.take_along_axis(bin_edges[1:], cells, 0)
        self.ids = page["ids"][0].values.to_numpy()
        self.centres = (low + high) / 2
        self.radii = (high - low) / 2 + _ROUNDING * (np.abs(low) + np.abs(high))

    def bounds(
        self, ids: np.ndarray, queries: np.ndarray, skip_own_id: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the lower and upper bounds of all scores, one batch of queries at a time."""
        batch_size = _BOUNDS_AT_ONCE // len(self.ids) + 1
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float64)
            with np.errstate(over="ignore", invalid="ignore"):
                estimates, margins = (
                    batch @ self.centres.T,
                    np.abs(batch) @ self.radii.T,
                )
                lower_bounds, upper_bounds = estimates - margins, estimates + margins
                unbounded = ~np.isfinite(upper_bounds - lower_bounds)
            lower_bounds[unbounded], upper_bounds[unbounded] = -np.inf, np.inf
            if skip_own_id:
                is_self_match = ids[start : start + batch_size, None] == self.ids
                lower_bounds[is_self_match] = upper_bounds[is_self_match] = -np.inf
            yield lower_bounds, upper_bounds


def _infer_numeric_type(vectors: DataFrame) -> str:
    element_type = vectors.select("embedding").schema[0].dataType.elementType
    return "bigint" if isinstance(element_type, IntegralType) else "double"


def _prepare_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS long) AS id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    )
    return deduplicate_by_key(typed_df, "id")


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Integer sums wrap around, so they are correct whenever the final result fits."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (vectors * query).sum(axis=1)
    if scores.dtype.kind == "f":
        in_range = np.isfinite(scores).all()
    else:
        near_limit = np.abs(vectors * query.astype(np.float64)).sum(axis=1) >= 2.0**62
        in_range = not near_limit.any() or np.all(
            vectors[near_limit].astype(object) @ query == scores[near_limit]
        )
    if not in_range:
        raise OverflowError(
            f"An inner product does not fit {scores.dtype}. Scale the vectors down."
        )
    return scores


def _build_pages(
    batches: Iterator[pa.RecordBatch], bits: int, page_values: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for positions, values in iter_matrices_by_dimension(batch["vector"]):
            all_ids = batch["id"].to_numpy()[positions]
            n_pages = min(len(values), math.ceil(values.size / page_values))
            for ids, vectors in zip(
                np.array_split(all_ids, n_pages), np.array_split(values, n_pages)
            ):
                quantile_indices = (
                    np.linspace(0, len(ids) - 1, 2**bits + 1).round().astype(np.int64)
                )
                bin_edges = np.sort(vectors, axis=0)[quantile_indices].astype(
                    np.float64
                )
                cells = np.column_stack(
                    list(map(_quantize, bin_edges[1:-1].T, vectors.T))
                ).astype(np.uint8)
                yield pa.record_batch(
                    {
                        "dimension": pa.array([vectors.shape[1]], pa.int32()),
                        "ids": to_list_array(ids, [len(ids)]),
                        "marks": [bin_edges.tobytes()],
                        "cells": [cells.tobytes()],
                        "exact": to_list_array(vectors.ravel(), [vectors.size]),
                    }
                )


def _quantize(inner_marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Map values to cell indices. A value on several bin edges, like zero in sparse vectors, gets a zero-width cell."""
    return (
        np.searchsorted(inner_marks, values, "left")
        + np.searchsorted(inner_marks, values, "right")
    ) // 2


def _top_k_values(values: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` largest values of each row, with the kth largest first, padding short rows with `-inf`."""
    padded = np.pad(
        values, [(0, 0), (max(0, k - values.shape[1]), 0)], constant_values=-np.inf
    )
    return np.partition(padded, -k, axis=1)[:, -k:].copy()


def _scan_score_bounds(
    pages: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the maximum upper bound and top `k` lower bounds for each query and page.

    Pairs pruned by this scan or by earlier rounds are omitted.
    """
    results = [_SIGHTINGS.empty_table()]
    for positions, queries in iter_matrices_by_dimension(
        block["vector"].combine_chunks()
    ):
        ids = block["query_id"].to_numpy()[positions]
        thresholds = block["assured"].to_numpy()[positions]
        page_bounds = []
        top_lower_bounds = np.full((len(ids), k), -np.inf)
        for row in np.flatnonzero(pages["dimension"].to_numpy() == queries.shape[1]):
            bounds = _PageCells(pages.slice(row, 1)).bounds(ids, queries, skip_own_id)
            lower_bounds, upper_bounds = map(
                np.concatenate,
                zip(
                    *((_top_k_values(low, k), high.max(axis=1)) for low, high in bounds)
                ),
            )
            page_bounds.append((pages["page"][row].as_py(), lower_bounds, upper_bounds))
            top_lower_bounds = _top_k_values(
                np.hstack([top_lower_bounds, lower_bounds]), k
            )
        for page, lower_bounds, upper_bounds in page_bounds:
            candidates = np.flatnonzero(
                (upper_bounds >= np.maximum(top_lower_bounds[:, 0], thresholds))
                & (upper_bounds > -np.inf)
            )
            lower_bound_lists = to_list_array(
                lower_bounds[candidates].ravel(), np.full(len(candidates), k)
            )
            results.append(
                pa.table(
                    [
                        ids[candidates],
                        np.full(len(candidates), page),
                        upper_bounds[candidates],
                        lower_bound_lists,
                    ],
                    schema=_SIGHTINGS,
                )
            )
    return pa.concat_tables(results)


def _score_page_exactly(
    page: pa.Table, page_queries: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's exact top `k` in a page, among the vectors whose upper bound reaches its threshold."""
    cells = _PageCells(page)
    ids = page_queries["query_id"].to_numpy()
    queries = to_matrix(page_queries["vector"])
    vectors = page["exact"][0].values.to_numpy().reshape(len(cells.ids), -1)
    all_upper_bounds = (
        row
        for _, upper_bounds in cells.bounds(ids, queries, skip_own_id)
        for row in upper_bounds
    )
    results = []
    for query_id, query, threshold, upper_bounds in zip(
        ids, queries, page_queries["assured"].to_numpy(), all_upper_bounds
    ):
        candidates = np.flatnonzero(
            (upper_bounds >= threshold) & (upper_bounds > -np.inf)
        )
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        top_ids = cells.ids[:0]
        scores = query[:0]
        batch_size = k
        while len(candidates) and (
            len(top_ids) < k or upper_bounds[candidates[0]] >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            top_ids = np.append(top_ids, cells.ids[batch])
            scores = np.append(scores, _inner_products(vectors[batch], query))
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[order], scores[order]
        results.append((np.full(len(top_ids), query_id), top_ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
