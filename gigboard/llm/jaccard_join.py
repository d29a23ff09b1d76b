"""Exact Jaccard similarity self-join over the word shingles of documents, implemented as a metric-space join.

Two documents are linked if their Jaccard distance is at most `radius = 1 - threshold`. A document's home region is the
Voronoi region of its nearest pivot (see `pivots`). By the triangle inequality, the distances from two linked documents
to any pivot differ by at most `radius`. Each document is therefore replicated to every pivot that is at most `radius`
farther away than its nearest, which co-locates a linked pair in the home region of whichever document is closer to its
own pivot. The pair is counted only in that region, so it is counted once. Outliers, for which no pivot holds more than
a fraction `radius` of their shingles, share a single home region.

A region too large for one task is split recursively, using new pivots that exclude the shingles most of its documents
share. If splitting does not reduce the cost enough, it is a dense region of near-duplicates. Its core, the documents
within `radius / 2` of its centre, is fully linked (again by the triangle inequality) and needs no pairwise comparison.
All other pairs are compared in tiles (see `links`). If only the connected components are needed, the core is first
expanded to the largest component found in one pass over the dense region.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_max,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from gigboard.llm.links import (
    LINK_RESULT_SCHEMA,
    TILE_COLUMNS,
    classes,
    findings,
    replicate_to_tiles,
    mask_to_pairs,
    group_by_digest,
    tile_block_indices,
    build_tiles_around_core,
)
from gigboard.llm.pivots import count_pivot_overlaps
from gigboard.llm.rows import broadcast_if_small, deduplicate_by_key, sliced_batches
from gigboard.llm.words import hash_words, build_shingle_sets
from gigboard.operators.components import connected_components
from gigboard.workspace import prepare_for_skew_join, stage

SHINGLES_PER_REGION = 1_000_000

# A split may keep at most this fraction of a region's candidate pairs, which also ensures the recursion terminates.
_MAX_SPLIT_COST_RATIO = 0.8
# Tolerance for bounds compared as doubles. A looser bound adds a little work but never loses a link.
_EPSILON = 1e-9
_COLUMNS_PER_BATCH = 2048
_SET_SUMMARY_SCHEMA = "id long, n_shingles long, digest binary"
_SETS_SCHEMA = "member long, region long, shingles array<long>"
# `closeness` and `home` are arrays with one entry per recursion level.
_PLACEMENT_COLUMNS = ("region", "point", "copies", "n_shingles", "closeness", "home")


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_size: int = 1000,
    count_links: bool = True,
) -> DataFrame:
    """Return `(doc_id, n_shingles, n_links, component_id)` for each document in the `(doc_id, text)` input.

    A document's shingles are its distinct n-grams of `shingle_words` words, with ASCII letters lowercased. A shorter
    document has one shingle containing all its words. `n_links` counts the other documents with a similarity of at
    least `threshold`, and `component_id` is the smallest id in the connected component. Shingles are compared by
    64-bit hash. Each task compares at most about `region_size` by `region_size` documents; this setting does not
    affect the result. If `count_links` is false, `n_links` is omitted and the same components are computed with far
    fewer comparisons among near-duplicates.

    Documents with null text or no words have no links. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the greatest text. Other columns are ignored.
    """
    if shingle_words < 1 or region_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words and region_size must be positive, and threshold in (0, 1]."
        )
    radius = 1 - Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_key(
        docs.selectExpr(
            "CAST(doc_id AS long) AS member", "CAST(text AS binary) AS text"
        ),
        "member",
    )
    read_sets = partial(_read_shingle_sets, shingle_words=shingle_words)

    members = stage(
        texts.mapInArrow(
            lambda batches: map(_summarize_sets, read_sets(batches)),
            _SET_SUMMARY_SCHEMA,
        ),
        "documents",
    )
    points = group_by_digest(members, "n_shingles")
    corpus = points.withColumns(
        {
            "member": col("point"),
            "region": lit(0).cast("long"),
            "n_free": col("n_shingles"),
            "closeness": array().cast("array<double>"),
            "home": array().cast("array<boolean>"),
        }
    )
    assignments = _split_regions(
        corpus,
        count_pivot_overlaps(texts, read_sets, _sum_column(members, "n_shingles")),
        radius,
    )

    # From here on, shingle sets are only needed for documents that share a region with another document.
    candidate_ids = stage(assignments.select(col("point").alias("member")), "needed")
    sets = texts.join(broadcast_if_small(candidate_ids), "member", "semi").mapInArrow(
        read_sets, _SETS_SCHEMA
    )
    assignments = sets.select(col("member").alias("point"), "shingles").join(
        broadcast_if_small(assignments), "point"
    )

    link_results = reduce(
        DataFrame.unionByName,
        _join_regions(stage(assignments, "sets"), radius, region_size, count_links),
    )
    result = classes(members, points, link_results).selectExpr(
        "id AS doc_id", "n_shingles", "n_links", "component_id"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component. Rows with a null id are dropped."""
    duplicates = jaccard_join(docs, shingle_words, threshold, count_links=False).filter(
        "doc_id != component_id"
    )
    duplicates = broadcast_if_small(
        stage(duplicates.select("doc_id"), "near-duplicates")
    )
    return (
        deduplicate_by_key(docs, "doc_id", "text")
        .join(duplicates, "doc_id", "anti")
        .to(docs.schema)
    )


def _split_regions(
    members: DataFrame, pivot_overlaps: DataFrame, radius: Fraction
) -> DataFrame:
    """Assign members to subregions, adding the `parent` region and the subregion size as `n_points` and `volume`."""
    other_overlaps = coalesce("foreign", array())
    own_overlap = col("n_free") - aggregate(
        other_overlaps, lit(0).cast("long"), lambda acc, x: acc + x["count"]
    )
    max_overlap = col("nearest.count")
    size = col("n_shingles")

    def is_within_radius(overlap: Column) -> Column:
        return (overlap["count"] > 0) & _ratio_at_most(
            max_overlap - overlap["count"], size, radius
        )

    outlier = when(
        _ratio_at_most(max_overlap, size, radius),
        col("nearest").withField("pivot", lit(None).cast("long")),
    )
    candidates = stage(
        members.join(pivot_overlaps, "member", "left")
        .withColumn(
            "shares",
            array_append(
                other_overlaps,
                struct(own_overlap.alias("count"), col("member").alias("pivot")),
            ),
        )
        .withColumn("nearest", array_max("shares"))
        .withColumn(
            "visit",
            explode(
                array_compact(
                    array_append(F.filter("shares", is_within_radius), outlier)
                )
            ),
        )
        .select(
            col("region").alias("parent"),
            xxhash64("region", "visit.pivot").alias("region"),
            "point",
            "copies",
            "n_shingles",
            (col("visit.count") / size).alias("share"),
            array_append("closeness", max_overlap / size).alias("closeness"),
            array_append("home", col("visit") == coalesce(outlier, "nearest")).alias(
                "home"
            ),
        ),
        "visits",
    )

    # A replica is only needed within `radius` of a home member that is at least as close to its own pivot.
    closeness = element_at("closeness", -1)
    is_home = element_at("home", -1)
    home_members = candidates.filter(is_home).groupBy("region")
    bounds = home_members.agg(
        F.min(closeness).alias("outer"), F.max(closeness).alias("inner")
    )
    pruned = candidates.join(prepare_for_skew_join(bounds), "region").filter(
        (col("share") >= col("outer") - float(radius) - _EPSILON)
        & (closeness <= col("inner"))
    )
    # Group by a struct so the count does not reuse the join's shuffle, which puts a large region in a single task.
    by_region = pruned.groupBy(struct("region").alias("key"))
    sizes = by_region.agg(
        count("*").alias("n_points"), F.sum("n_shingles").alias("volume")
    ).filter("n_points > 1")
    assignments = pruned.join(
        prepare_for_skew_join(sizes.select("key.region", "n_points", "volume")),
        "region",
    )
    return stage(
        assignments.select("parent", *_PLACEMENT_COLUMNS, "n_points", "volume"),
        "regions",
    )


def _join_regions(
    assignments: DataFrame, radius: Fraction, region_size: int, count_links: bool
) -> Iterator[DataFrame]:
    """Yield link results level by level, recursively splitting large regions. `assignments` must include `shingles`."""
    fits_in_task = _n_blocks(col("n_points"), col("volume"), region_size) <= 1
    yield _compare_tiles(
        replicate_to_tiles(
            assignments.filter(fits_in_task), block=lit(0), n_partners=lit(1)
        ),
        radius,
    )
    if assignments.filter(~fits_in_task).isEmpty():
        return

    oversized = _add_residual_shingles(assignments.filter(~fits_in_task), radius)
    residuals = oversized.select("member", "region", col("free").alias("shingles"))
    pivot_overlaps = count_pivot_overlaps(
        residuals,
        partial(sliced_batches, column="shingles"),
        _sum_column(oversized, "n_free"),
    )
    subregions = _split_regions(oversized, pivot_overlaps, radius)

    # Each member is in `n_points - 1` pairs. A region is dense if its subregions exceed its budget of pairs.
    pair_budget = oversized.select(
        "region", (_MAX_SPLIT_COST_RATIO * (col("n_points") - 1)).alias("pairs")
    )
    pair_cost = subregions.select("parent", 1.0 - col("n_points"))
    remaining_budget = (
        pair_budget.union(pair_cost)
        .groupBy("region")
        .agg(F.sum("pairs").alias("balance"))
    )
    dense_regions = stage(remaining_budget.filter("balance < 0"), "crowds")
    if not dense_regions.isEmpty():
        dense_members = oversized.join(dense_regions, "region", "semi")
        yield _join_dense_regions(
            (
                dense_members
                if count_links
                else _expand_cores(dense_members, radius, region_size)
            ),
            radius,
            region_size,
        )
    subregions = subregions.join(
        dense_regions.select(col("region").alias("parent")), "parent", "anti"
    )
    if not subregions.isEmpty():
        sets = oversized.select(col("region").alias("parent"), "point", "shingles")
        yield from _join_regions(
            subregions.join(sets, ["parent", "point"]), radius, region_size, count_links
        )


def _add_residual_shingles(members: DataFrame, radius: Fraction) -> DataFrame:
    """Add `free`, each member's shingles that are not in the region's centre, and flag the `core` members.

    The centre is the set of shingles found in over half of the members, so it is at most twice the average set size.
    """
    exploded = members.select(
        "region", "n_points", explode("shingles").alias("shingle")
    )
    common = (
        exploded.groupBy("region", "n_points", "shingle")
        .count()
        .filter("2 * count > n_points")
    )
    centres = common.groupBy("region").agg(collect_list("shingle").alias("centre"))
    union_size = coalesce(array_size("centre"), lit(0)) + col("n_free")
    symmetric_diff_size = union_size - (col("n_shingles") - col("n_free"))
    return stage(
        members.join(prepare_for_skew_join(centres), "region", "left")
        .withColumn("free", coalesce(array_except("shingles", "centre"), "shingles"))
        .withColumn("n_free", array_size("free").cast("long"))
        .withColumn(
            "core",
            array_min("home")
            & _ratio_at_most(symmetric_diff_size, union_size, radius / 2),
        )
        .withColumn("member", monotonically_increasing_id())
        .select(
            "member",
            *_PLACEMENT_COLUMNS,
            "n_points",
            "shingles",
            "free",
            "n_free",
            "core",
        ),
        "large-regions",
    )


def _layouts(members: DataFrame, region_size: int) -> DataFrame:
    """Return each dense region's non-core and core block counts, and its core's document count and smallest point."""
    is_core = col("core")

    def count_blocks(condition: Column) -> Column:
        return _n_blocks(
            count_if(condition), F.sum(when(condition, col("n_shingles"))), region_size
        )

    layouts = members.groupBy("region").agg(
        count_blocks(~is_core).alias("rim_blocks"),
        count_blocks(is_core).alias("core_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("point"))).alias("leader"),
    )
    return stage(layouts, "layouts")


def _join_dense_regions(
    members: DataFrame, radius: Fraction, region_size: int
) -> DataFrame:
    members = members.join(_layouts(members, region_size), "region")
    core_links = members.filter("core").selectExpr(
        "point", "core_copies - copies AS n_links", "leader"
    )
    return _compare_tiles(
        build_tiles_around_core(members, col("core")), radius
    ).unionByName(core_links)


def _expand_cores(members: DataFrame, radius: Fraction, region_size: int) -> DataFrame:
    """Set each dense region's `core` to the largest component found by comparing all its members against one block.

    The expanded core is connected but no longer a clique. This pass costs as much as one non-core block, so it is
    skipped for regions with few non-core blocks.
    """
    layouts = _layouts(members, region_size)
    should_expand = col("rim_blocks") > 2
    if layouts.filter(should_expand).isEmpty():
        return members
    with_layout = members.join(layouts, "region")
    n_blocks = col("rim_blocks") + col("core_blocks")
    block = pmod(xxhash64("point"), n_blocks)
    # Treat every member as home: any link establishes connectivity, even one that is counted in another region.
    home_members = with_layout.filter(should_expand).withColumn(
        "home", transform("home", lambda _: lit(True))
    )
    probe_links = _compare_tiles(
        replicate_to_tiles(
            home_members, block, when(block == 0, n_blocks).otherwise(1)
        ),
        radius,
    )
    edges = probe_links.select("point", "leader").union(
        with_layout.filter("core").select("point", "leader")
    )
    labels = stage(
        connected_components(edges.toDF("a", "b")).toDF("point", "class"), "probed"
    )

    sizes = members.join(labels, "point").groupBy("region", "class").count()
    largest = sizes.groupBy("region").agg(
        F.max(struct("count", "class"))["class"].alias("largest")
    )
    labelled = members.join(labels, "point", "left").join(
        stage(largest, "largest"), "region", "left"
    )
    expanded = labelled.withColumn(
        "core", coalesce(col("class") == col("largest"), lit(False))
    )
    return expanded.select(*members.columns)


def _compare_tiles(tiles: DataFrame, radius: Fraction) -> DataFrame:
    by_tile = tiles.select(
        *_PLACEMENT_COLUMNS, *TILE_COLUMNS, "block", "shingles"
    ).groupBy("region", *TILE_COLUMNS)
    return by_tile.applyInArrow(
        lambda tile: _join_tile(tile, radius), LINK_RESULT_SCHEMA
    )


def _join_tile(tile: pa.Table, radius: Fraction) -> pa.Table:
    tile = tile.sort_by("point")
    left, right = tile_block_indices(tile)
    sizes = tile["n_shingles"].to_numpy()
    intersection = _intersection_sizes(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes, left, right
    )
    union = sizes[left, None] + sizes[right] - intersection
    src, dst = mask_to_pairs(
        _ratio_at_most(union - intersection, union, radius), left, right
    )
    levels = (
        pc.list_flatten(tile[name]).to_numpy().reshape(len(tile), -1).T
        for name in ("closeness", "home")
    )
    for closeness, is_home in zip(*levels):
        is_home_pair = is_home[np.where(closeness[src] >= closeness[dst], src, dst)]
        src, dst = src[is_home_pair], dst[is_home_pair]
    return findings(tile, src, dst)


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute left-by-right set intersection sizes by multiplying column batches of the incidence matrix."""
    order = np.argsort(shingles)
    _, doc_freqs = np.unique(shingles[order], return_counts=True)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersection = np.zeros((len(left), len(right)), np.int64)
    offset = 0
    for start in range(0, len(doc_freqs), _COLUMNS_PER_BATCH):
        counts = doc_freqs[start : start + _COLUMNS_PER_BATCH]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[rows[offset : offset + len(columns)], columns] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        offset += len(columns)
    return intersection


def _read_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in sliced_batches(batches, "text"):
        shingles = build_shingle_sets(hash_words(batch["text"]), shingle_words)
        root_region = np.zeros(len(batch), np.int64)
        yield pa.record_batch(
            {"member": batch["member"], "region": root_region, "shingles": shingles}
        )


def _summarize_sets(sets: pa.RecordBatch) -> pa.RecordBatch:
    sizes = pc.list_value_length(sets["shingles"]).to_numpy().astype(np.int64)
    doc_hashes = np.split(sets["shingles"].flatten().to_numpy(), np.cumsum(sizes)[:-1])
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
            for hashes in doc_hashes
        ],
        pa.binary(),
    )
    return pa.record_batch(
        {"id": sets["member"], "n_shingles": sizes, "digest": digests}
    )


def _ratio_at_most(
    part: Column | np.ndarray, total: Column | np.ndarray, limit: Fraction
) -> Column | np.ndarray:
    """Check `part / total <= limit` using exact integer arithmetic."""
    return part * limit.denominator <= total * limit.numerator


def _n_blocks(n_points: Column, n_shingles: Column, region_size: int) -> Column:
    return ceil(greatest(n_points / region_size, n_shingles / SHINGLES_PER_REGION))


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
