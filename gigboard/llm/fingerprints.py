"""Additive document fingerprints, computed as a homomorphic hash of the multiset of paragraphs.

Each paragraph (non-empty line) is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo powers
of two. As a result, fingerprints are independent of paragraph order, can be updated incrementally by hashing only the
changed paragraphs, and can be summed across documents to fingerprint a shard or corpus.

The vector has two parts. The `identity` lanes are uniform modulo 2^64 and distinguish any two multisets; they protect
against accidental collisions, not adversarial ones. The `sketch` lanes are +1 or -1 modulo 2^16, so the inner product
of two sums estimates the number of paragraphs they share.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from gigboard.llm.rows import pack_other_columns

IDENTITY_LANES, SKETCH_LANES = 16, 256

_VECTOR_DTYPE = np.dtype(
    [("identity", "<u8", IDENTITY_LANES), ("sketch", "<i2", SKETCH_LANES)]
)
_DIGEST_DTYPE = np.dtype(
    [("identity", "<u8", IDENTITY_LANES), ("signs", "u1", SKETCH_LANES // 8)]
)
_PARAGRAPHS_PER_BATCH = 4_096
_MAX_ESTIMATED_SIMILARITY = 1 - 1e-9


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text` without a shuffle.

    Null and empty texts get the zero fingerprint, and texts are never truncated. Each row is processed independently,
    including duplicates, and all other columns are preserved regardless of their names.
    """
    fingerprinted_df = docs_df.select(
        pack_other_columns(docs_df, "fingerprint").alias("row"),
        fingerprint(col("text")).alias("sum"),
    )
    return fingerprinted_df.select("row.*", col("sum").alias("fingerprint"))


def fingerprint(text: Column) -> Column:
    """Compute the binary fingerprint of a text. Null is treated as empty text."""
    return _apply_row_udf(
        lambda text_bytes: _sum_paragraph_vectors(_count_paragraphs(text_bytes)), text
    )


def update_fingerprint(
    current_fingerprint: Column, removed_text: Column, inserted_text: Column
) -> Column:
    """Update a fingerprint by subtracting the paragraphs of `removed_text` and adding those of `inserted_text`.

    The rest of the document is not needed. Paragraphs present in both texts cancel out before hashing, so the full old
    and new versions can also be passed. Null is treated as empty text or the zero fingerprint.
    """

    def apply_delta(
        current: bytes | None, removed: bytes | None, inserted: bytes | None
    ) -> bytes:
        count_deltas = _count_paragraphs(inserted)
        count_deltas.subtract(_count_paragraphs(removed))
        return _sum_fingerprints([current, _sum_paragraph_vectors(count_deltas)])

    return _apply_row_udf(apply_delta, current_fingerprint, removed_text, inserted_text)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the Dice similarity of two fingerprints, from 0 to 1: twice the shared paragraphs over the total.

    The result is 1 if and only if the fingerprints are equal. Otherwise it is an estimate with a standard error of at
    most 1/16, in which a repeated paragraph is weighted by the square of its count. More than 32,767 copies of a
    paragraph overflow the sketch, which affects only the estimate. Null is treated as the zero fingerprint.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        a = _decode_fingerprints(left.to_pylist())
        b = _decode_fingerprints(right.to_pylist())
        x = a["sketch"].astype(np.float64)
        y = b["sketch"].astype(np.float64)
        estimate = 2 * (x * y).sum(axis=1) / np.maximum((x * x + y * y).sum(axis=1), 1)
        return pa.array(
            np.where(a == b, 1.0, estimate.clip(0, _MAX_ESTIMATED_SIMILARITY))
        )

    return compare(first, second)


def combine_fingerprints(df: DataFrame, by: str) -> DataFrame:
    """Sum the fingerprints in each group and return `(by, fingerprint)`. Null is a valid grouping key.

    Equal results show that two copies of a shard contain the same paragraphs, regardless of row boundaries and order.
    Each batch is pre-aggregated before the shuffle, and each group's partial sums are merged one batch at a time.
    """
    keyed_df = df.select(col(by).alias("key"), "fingerprint")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fingerprint_lists = (
                pa.table(batch)
                .group_by("key", use_threads=False)
                .aggregate([("fingerprint", "list")])
            )
            yield from pa.table(
                [keys, list(map(_sum_fingerprints, fingerprint_lists.to_pylist()))],
                schema=batch.schema,
            ).to_batches()

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            key = batch["key"][:1]
            total = _sum_fingerprints([total, *batch["fingerprint"].to_pylist()])
        yield pa.record_batch([key, [total]], ["key", "fingerprint"])

    partial_sums_df = keyed_df.mapInArrow(compute_partial_sums, keyed_df.schema)
    return (
        partial_sums_df.groupBy("key")
        .applyInArrow(merge_partial_sums, keyed_df.schema)
        .toDF(by, "fingerprint")
    )


def _apply_row_udf(func: Callable[..., bytes], *columns: Column) -> Column:
    @arrow_udf("binary")
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(array.to_pylist() for array in arrays)), pa.binary()
        )

    return apply(*(column.cast("binary") for column in columns))


def _count_paragraphs(text: bytes | None) -> Counter:
    return Counter(filter(None, (text or b"").splitlines()))


def _sum_paragraph_vectors(paragraph_counts: Counter) -> bytes:
    """Sum the paragraphs' hash vectors, weighted by their counts. Counts may be negative."""
    nonzero_items = [item for item in paragraph_counts.items() if item[1]]
    total = np.zeros(1, _VECTOR_DTYPE)
    for start in range(0, len(nonzero_items), _PARAGRAPHS_PER_BATCH):
        texts, counts = zip(*nonzero_items[start : start + _PARAGRAPHS_PER_BATCH])
        digests = np.frombuffer(
            b"".join(
                [shake_128(text).digest(_DIGEST_DTYPE.itemsize) for text in texts]
            ),
            _DIGEST_DTYPE,
        )
        weights = np.array(counts)
        signs = np.unpackbits(digests["signs"], axis=1).astype(np.int16) * 2 - 1
        total["identity"] += weights.astype(np.uint64) @ digests["identity"]
        total["sketch"] += weights.astype(np.int16) @ signs
    return total.tobytes()


def _decode_fingerprints(fingerprints: Iterable[bytes | None]) -> np.ndarray:
    return np.frombuffer(
        b"".join([value or bytes(_VECTOR_DTYPE.itemsize) for value in fingerprints]),
        _VECTOR_DTYPE,
    )


def _sum_fingerprints(fingerprints: Iterable[bytes | None]) -> bytes:
    vectors = _decode_fingerprints(fingerprints)
    return b"".join(
        vectors[field].sum(axis=0, dtype=vectors[field].dtype).tobytes()
        for field in _VECTOR_DTYPE.names
    )
