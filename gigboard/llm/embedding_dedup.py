"""Near-duplicate detection for embeddings, using binary codes of randomly rotated vectors (RaBitQ; Gao and Long, 2024).

A vector's code is the sign of each coordinate after a random rotation, and its correction factor is the cosine between
the code and the vector. The inner product of one vector's code with a 4-bit quantization of another, divided by that
factor, is an unbiased estimate of their cosine similarity with a known error bound. Candidate pairs are filtered on the
upper confidence bound of that estimate. Full vectors are fetched only for the remaining pairs, and each pair's exact
cosine similarity is computed once.

To avoid an all-pairs comparison within a large label, codes are bucketed by locality-sensitive hashing (LSH) with bands
of random hyperplanes. The bits per band grow with the size of the largest label, and the number of bands grows to keep
the false negative rate constant.

LSH cannot split a dense cluster of near-duplicates. The cluster's core is the set of vectors within half the threshold
angle of its centre. All pairs in a core match by the triangle inequality, so their links are counted directly, and core
vectors are compared only with the other vectors in their buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from gigboard.llm.links import (
    LINK_RESULT_SCHEMA,
    TILE_COLUMNS,
    classes,
    findings,
    mask_to_pairs,
    group_by_digest,
    tile_block_indices,
    build_tiles_around_core,
)
from gigboard.llm.rows import (
    to_list_array,
    iter_matrices_by_dimension,
    to_matrix,
    deduplicate_by_key,
    sliced_batches,
)
from gigboard.workspace import prepare_for_skew_join, stage

_CODE = ("signs", "factor", "levels", "lowest", "step")
_CODED = (
    "id long, label string, digest binary, dimension int, vector array<double>, keys array<long>, sides binary, "
    "signs binary, factor double, levels binary, lowest double, step double"
)
_BUCKET = ("label", "dimension", "band", "key")
_SCREENED = "label string, dimension int, band int, key long, left long, right long, point long, partners binary"
_TOP_LEVEL = 15
_VALUES_AT_ONCE = 1 << 20
# Shrinks each core slightly, so floating-point error never admits a pair below the threshold.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SketchConfig:
    """Encoding and filtering parameters. `miss_rate` is split evenly between LSH banding and the confidence bound."""

    threshold: float
    miss_rate: float
    band_bits: int
    seed: int

    @property
    def n_bands(self) -> int:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.band_bits
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def randomness(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate the rotation (padded to a multiple of 64 dimensions), dithering offsets and LSH hyperplanes."""
        rng = np.random.default_rng([self.seed, dimension])
        padded_dim = -(-dimension // 64) * 64
        rotation, triangular = np.linalg.qr(
            rng.standard_normal((padded_dim, dimension))
        )
        hyperplanes = rng.standard_normal((dimension, self.n_bands * self.band_bits))
        return (
            (rotation * np.sign(triangular.diagonal())).T,
            rng.random(padded_dim),
            hyperplanes,
        )

    def encode(
        self, vectors: np.ndarray, random_params: tuple[np.ndarray, ...]
    ) -> dict[str, pa.Array | np.ndarray]:
        rotation, offsets, hyperplanes = random_params
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        rotated = normalized @ rotation
        minimum = rotated.min(axis=1)
        step = np.ptp(rotated, axis=1) / _TOP_LEVEL
        quantized = np.minimum(
            (rotated - minimum[:, None]) / step[:, None] + offsets, _TOP_LEVEL
        ).astype(np.uint8)
        lsh_bits = (normalized @ hyperplanes > 0).reshape(
            len(normalized), self.n_bands, self.band_bits
        )
        return {
            "keys": to_list_array(
                (lsh_bits @ (1 << np.arange(self.band_bits))).ravel(),
                np.full(len(normalized), self.n_bands),
            ),
            "sides": _to_binary_array(np.packbits(lsh_bits, axis=2)),
            "signs": _to_binary_array(np.packbits(rotated > 0, axis=1)),
            "factor": np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]),
            "levels": _to_binary_array(quantized[:, 0::2] << 4 | quantized[:, 1::2]),
            "lowest": minimum,
            "step": step,
        }

    def estimate(
        self, codes: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated cosines between left and right rows, and bounds on the underestimate for matching pairs."""
        factor, minimum, step = (
            codes[name].to_numpy() for name in ("factor", "lowest", "step")
        )
        signs = np.unpackbits(_to_byte_matrix(codes["signs"]), axis=1)
        nibbles = _to_byte_matrix(codes["levels"])
        padded_dim = signs.shape[1]
        dequantized = (
            np.dstack([nibbles >> 4, nibbles & _TOP_LEVEL]).reshape(signs.shape)
            * step[:, None]
            + minimum[:, None]
        )
        dot_products = (
            (2.0 * signs[left] - 1) @ dequantized[right].T / math.sqrt(padded_dim)
        )
        # Both errors have sub-Gaussian tails. The binary code's error shrinks as the true cosine rises above the threshold.
        code_variance = (
            (1 - factor[left, None] ** 2) * (1 - self.threshold**2) / (padded_dim - 1)
        )
        margins = np.sqrt(
            2 * math.log(2 / self.miss_rate) * (code_variance + step[right] ** 2 / 4)
        )
        return dot_products / factor[left, None], margins / factor[left, None]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-5,
    block_size: int = 1000,
    seed: int = 0,
    banded: bool = True,
) -> DataFrame:
    """Find near-duplicates in `(vec_id, embedding, label)` rows, returning `(vec_id, n_links, component_id, kept)`.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    `threshold`. There are no false positives. A pair at the threshold is missed with probability at most `miss_rate`,
    more similar pairs far less often, and exact duplicates never. `component_id` is the smallest id in the connected
    component, and that vector is marked `kept`. Each task compares at most about `block_size` by `block_size` vectors.
    If `banded` is false, all pairs within a label are screened in tiles of that size, at a cost quadratic in label size.

    A vector has no links if it is null, empty, zero or unlabelled, or has a null or non-finite component. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the greatest row. Other columns are ignored.
    """
    if block_size < 1 or not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "block_size must be positive, threshold in (0, 1] and miss_rate in (0, 1)."
        )
    vectors_df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
        col("label").cast("string").alias("label"),
    )
    vectors_df = deduplicate_by_key(vectors_df, "id")
    labelled_df = vectors_df.filter(col("label").isNotNull())
    max_label_size = (
        labelled_df.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    band_bits = (
        max(0, math.ceil(math.log2(4 * max_label_size / block_size))) if banded else 0
    )
    sketch = SketchConfig(threshold, miss_rate, band_bits, seed)

    encoded_df = stage(
        labelled_df.mapInArrow(
            lambda batches: _encode_sketches(batches, sketch), _CODED
        ),
        "codes",
    )
    points_df = group_by_digest(encoded_df)
    encoded_points_df = encoded_df.withColumnRenamed("id", "point").join(
        points_df.drop("digest"), "point"
    )

    bucket_sizes_df = stage(
        _explode_bands(encoded_points_df).groupBy(*_BUCKET).count().filter("count > 1"),
        "buckets",
    )
    cores_df = _find_cores(
        encoded_points_df, bucket_sizes_df.filter(col("count") > block_size), threshold
    )
    tiles_df = _build_tiles(
        encoded_points_df.join(cores_df.drop("copies"), "point", "left"),
        bucket_sizes_df,
        block_size,
    )
    candidates_df = tiles_df.groupBy(*_BUCKET, *TILE_COLUMNS).applyInArrow(
        lambda tile: _screen(tile, sketch), _SCREENED
    )

    candidate_vectors_df = candidates_df.join(
        encoded_points_df.select("point", "copies", "vector"), "point"
    )
    links_df = candidate_vectors_df.groupBy(*_BUCKET, *TILE_COLUMNS).applyInArrow(
        lambda tile: _verify(tile, threshold), LINK_RESULT_SCHEMA
    )
    members_df = vectors_df.select("id").join(
        encoded_df.select("id", "digest"), "id", "left"
    )
    components_df = classes(
        members_df, points_df, links_df.unionByName(_count_core_links(cores_df))
    )
    return components_df.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _explode_bands(points_df: DataFrame, *extra_cols: str) -> DataFrame:
    return points_df.select(
        "point",
        "label",
        "dimension",
        *extra_cols,
        posexplode("keys").alias("band", "key"),
    )


def _find_cores(
    points_df: DataFrame, oversized_buckets_df: DataFrame, threshold: float
) -> DataFrame:
    """Return `(point, copies, core)` for the points in a core. A point's cluster is its largest oversized bucket.

    The cluster centre is the coordinate-wise median, which is robust to outliers in the bucket.
    """

    def dot(a: str, b: str) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    if oversized_buckets_df.isEmpty():
        return points_df.select("point", "copies", col("point").alias("core")).filter(
            lit(False)
        )
    largest_bucket_id = F.max(struct("count", xxhash64(*_BUCKET).alias("core")))["core"]
    clusters_df = (
        _explode_bands(points_df)
        .join(oversized_buckets_df, list(_BUCKET))
        .groupBy("point")
        .agg(largest_bucket_id.alias("core"))
    )
    members_df = points_df.join(stage(clusters_df, "crowds"), "point").withColumn(
        "norm", sqrt(dot("vector", "vector"))
    )
    centres_df = (
        members_df.select("core", "norm", posexplode("vector").alias("axis", "x"))
        .groupBy("core", "axis")
        .agg(percentile_approx(col("x") / col("norm"), 0.5, 100).alias("x"))
        .groupBy("core")
        .agg(sort_array(collect_list(struct("axis", "x")))["x"].alias("centre"))
    )
    cosine = try_divide(
        dot("vector", "centre"), col("norm") * sqrt(dot("centre", "centre"))
    )
    core_points_df = members_df.join(prepare_for_skew_join(centres_df), "core").filter(
        cosine >= math.sqrt((1 + threshold) / 2) + _ROUNDING
    )
    return stage(core_points_df.select("point", "copies", "core"), "cores")


def _count_core_links(cores_df: DataFrame) -> DataFrame:
    totals_df = cores_df.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("point").alias("leader")
    )
    return cores_df.join(prepare_for_skew_join(totals_df), "core").selectExpr(
        "point", "total - copies AS n_links", "leader"
    )


def _build_tiles(
    points_df: DataFrame, bucket_sizes_df: DataFrame, block_size: int
) -> DataFrame:
    """Partition each bucket's codes into tiles that cover all pairs except those within the bucket's largest core.

    Each row's `sides` column is truncated to the LSH bits of the earlier bands.
    """
    core_sizes_df = (
        _explode_bands(points_df.filter("core IS NOT NULL"), "core")
        .groupBy(*_BUCKET, "core")
        .count()
    )
    largest_core_df = core_sizes_df.groupBy(*_BUCKET).agg(
        F.max(struct("count", "core")).alias("largest")
    )
    core_size = coalesce("largest.count", lit(0))
    layouts_df = bucket_sizes_df.join(largest_core_df, list(_BUCKET), "left").select(
        *_BUCKET,
        col("largest.core").alias("largest"),
        ceil(core_size / block_size).alias("core_blocks"),
        ceil((col("count") - core_size) / block_size).alias("rim_blocks"),
    )
    earlier_band_bits = expr(
        "substr(sides, 1, CAST(band * octet_length(sides) DIV array_size(keys) AS int))"
    )
    entries_df = (
        _explode_bands(points_df, "core", "keys", "sides", *_CODE)
        .withColumn("sides", earlier_band_bits)
        .drop("keys")
    )
    entries_df = entries_df.join(prepare_for_skew_join(layouts_df), list(_BUCKET))
    return build_tiles_around_core(entries_df, col("core") == col("largest")).drop(
        "largest", "core_blocks", "rim_blocks"
    )


def _encode_sketches(
    batches: Iterator[pa.RecordBatch], sketch: SketchConfig
) -> Iterator[pa.RecordBatch]:
    params_by_dimension = {}
    for batch in sliced_batches(batches, "vector"):
        for row_indices, vectors in iter_matrices_by_dimension(batch["vector"]):
            dimension, max_abs = vectors.shape[1], np.abs(vectors).max(axis=1)
            if not max_abs.any():
                continue
            # Scaling by a power of two preserves cosines and prevents overflow or underflow when squaring.
            vectors, rows = np.ldexp(vectors, -np.frexp(max_abs)[1][:, None])[
                max_abs > 0
            ], batch.take(row_indices[max_abs > 0])
            if dimension not in params_by_dimension:
                params_by_dimension[dimension] = sketch.randomness(dimension)
            digests = [
                xxhash.xxh3_128_digest(
                    f"{dimension} {label}".encode() + vector.tobytes()
                )
                for label, vector in zip(rows["label"].to_pylist(), vectors)
            ]
            base_columns = {
                "id": rows["id"],
                "label": rows["label"],
                "digest": pa.array(digests, pa.binary()),
                "dimension": np.full(len(rows), dimension, np.int32),
                "vector": to_list_array(vectors.ravel(), np.full(len(rows), dimension)),
            }
            yield pa.record_batch(
                base_columns | sketch.encode(vectors, params_by_dimension[dimension])
            )


def _screen(tile: pa.Table, sketch: SketchConfig) -> pa.Table:
    """Return the points of a tile that belong to a new pair whose cosine similarity may reach the threshold.

    A pair is new unless both points are in the same core or collided in an earlier band. Estimation is skipped for
    points with no new pair. `partners` is a bitmap over the returned points, in row order, and each pair is recorded
    on the point with the smaller id.
    """
    tile = tile.sort_by("point")
    left, right = tile_block_indices(tile)
    pair_mask = _new_pair_mask(tile, left, right)
    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    if row_mask.any():
        estimates, margins = sketch.estimate(tile, left[row_mask], right[col_mask])
        pair_mask[np.ix_(row_mask, col_mask)] &= estimates + margins >= sketch.threshold
    src, dst = mask_to_pairs(pair_mask, left, right)
    is_candidate = np.bincount(np.concatenate([src, dst]), minlength=len(tile)) > 0
    output_index = np.cumsum(is_candidate) - 1
    adjacency = np.zeros((is_candidate.sum(), is_candidate.sum()), bool)
    adjacency[output_index[src], output_index[dst]] = True
    candidates = tile.select([*_BUCKET, *TILE_COLUMNS, "point"]).filter(is_candidate)
    return candidates.append_column(
        "partners", _to_binary_array(np.packbits(adjacency, axis=1))
    )


def _new_pair_mask(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    group_ids = pc.coalesce(tile["core"], tile["point"]).to_numpy()
    pair_mask = group_ids[left, None] != group_ids[right]
    if n_earlier_bands := tile["band"][0].as_py():
        band_bytes = _to_byte_matrix(tile["sides"]).reshape(
            len(tile), n_earlier_bands, -1
        )
        for band_keys in (band_bytes @ 256 ** np.arange(band_bytes.shape[2])).T:
            pair_mask &= band_keys[left, None] != band_keys[right]
    return pair_mask


def _verify(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify the candidate pairs from `_screen` using exact cosine similarity."""
    tile = tile.sort_by("point")
    src, dst = np.nonzero(np.unpackbits(_to_byte_matrix(tile["partners"]), axis=1))
    vectors = to_matrix(tile["vector"])
    is_match = np.zeros(len(src), bool)
    norms = np.linalg.norm(vectors, axis=1)
    chunk_size = _VALUES_AT_ONCE // vectors.shape[1] + 1
    for start in range(0, len(src), chunk_size):
        i = src[start : start + chunk_size]
        j = dst[start : start + chunk_size]
        cosines = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j])
        is_match[start : start + chunk_size] = cosines >= threshold
    return findings(tile, src[is_match], dst[is_match])


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _to_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8).reshape(len(column), -1)
