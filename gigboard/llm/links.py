"""Compute link counts and connected components from groups of candidate rows, without materialising a row per pair.

Exact duplicates are collapsed into one *point*, identified by their smallest id and weighted by the number of `copies`.
A group of points that is too large for one task is split into blocks, and each pair of blocks is a *tile*. One task
compares the points in a tile and emits a row per linked point, with its link count within the tile and the smallest
point in its tile-local component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from gigboard.functions.arrays import integers
from gigboard.operators.components import (
    connected_components,
    local_connected_components,
)
from gigboard.workspace import prepare_for_skew_join, stage

TILE_COLUMNS = ("left", "right")
LINK_RESULT_SCHEMA = "point long, n_links long, leader long"


def group_by_digest(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Collapse `(id, digest)` rows into `(digest, point, copies)`, dropping rows with a null digest.

    `extra_cols` are preserved and must be functionally dependent on the digest.
    """
    points = members.filter(col("digest").isNotNull()).groupBy("digest", *extra_cols)
    return stage(
        points.agg(F.min("id").alias("point"), count("*").alias("copies")), "points"
    )


def replicate_to_tiles(df: DataFrame, block: Column, n_partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its `block` with one of the first `n_partners` blocks."""
    replicated = df.withColumn("block", block).withColumn(
        "partner", explode(integers(lit(0), n_partners - 1))
    )
    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_keys).drop("partner")


def build_tiles_around_core(df: DataFrame, in_core: Column) -> DataFrame:
    """Build tiles covering all pairs except those within the core. `df` must have `core_blocks` and `rim_blocks`."""
    point_hash = xxhash64("point")
    rim_blocks = col("rim_blocks")
    return replicate_to_tiles(
        df,
        block=when(in_core, rim_blocks + pmod(point_hash, "core_blocks")).otherwise(
            pmod(point_hash, rim_blocks)
        ),
        n_partners=when(in_core, rim_blocks).otherwise(rim_blocks + col("core_blocks")),
    )


def tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right blocks, which are identical for a diagonal tile."""
    block = tile["block"].to_numpy()
    return np.flatnonzero(block == tile["left"][0].as_py()), np.flatnonzero(
        block == tile["right"][0].as_py()
    )


def mask_to_pairs(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a left-by-right boolean mask to unique pairs of row indices, with the smaller index first."""
    rows, cols = np.nonzero(np.triu(mask, 1) if np.array_equal(left, right) else mask)
    return np.minimum(left[rows], right[cols]), np.maximum(left[rows], right[cols])


def findings(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Summarize links between row indices `src` and `dst` as `LINK_RESULT_SCHEMA`. `tile` must be sorted by point."""
    points = tile["point"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = (
        np.bincount(src, copies[dst], len(points))
        + np.bincount(dst, copies[src], len(points))
    ).astype(np.int64)
    component_ids = points[local_connected_components(src, dst, len(points))]
    is_linked = n_links > 0
    return pa.table(
        {
            "point": points[is_linked],
            "n_links": n_links[is_linked],
            "leader": component_ids[is_linked],
        }
    )


def classes(
    members: DataFrame, points: DataFrame, link_results: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id`, the smallest id in the connected component, to each member.

    `link_results` holds the `LINK_RESULT_SCHEMA` rows from all tiles.
    """
    link_results = stage(link_results, "findings")
    degrees = link_results.groupBy("point").agg(
        F.sum("n_links").alias("to_other_points")
    )
    components = connected_components(
        link_results.filter("point != leader").selectExpr("point AS a", "leader AS b")
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labels = components.join(prepare_for_skew_join(min_ids), "component").select(
        col("node").alias("point"), "smallest"
    )
    linked = (
        points.join(degrees.join(labels, "point"), "point", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("to_other_points", lit(0))).alias("n_links"),
            coalesce("smallest", "point").alias("component_id"),
        )
        .filter("n_links > 0")
    )
    singleton_defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "id"),
    }
    return members.join(linked, "digest", "left").withColumns(singleton_defaults)
