"""Build pivots for shingle sets under the Jaccard distance and compute each set's distance to every pivot.

Sampled documents are poor pivots: nearly every other document is at distance 1 from all of them, so it lies on every
partition boundary. Instead, the sets are ordered randomly, and each set's pivot is the vocabulary of its shingles that
appear in no earlier set. A set's distance to a pivot is its Jaccard distance to the nearest subset of that vocabulary,
which is one minus the fraction of its shingles in the vocabulary. Since each shingle belongs to exactly one pivot, a
single shuffle of the shingles yields all distances below 1, regardless of the number of pivots.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, struct

from gigboard.llm.rows import to_list_array

SetReader = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

SHINGLES_PER_BUCKET = 1_000_000

_BUCKET_PAYLOAD_SCHEMA = "bucket long, keys array<int>, holders array<long>, followers array<struct<member long, leader long, slot long>>"
# Multiplying by an odd number permutes the 64-bit integers, which gives the members a pseudorandom order.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def count_pivot_overlaps(
    sets: DataFrame, read_sets: SetReader, n_shingles: int
) -> DataFrame:
    """Count each set's shingles in every pivot except its own.

    Returns `(member, foreign)` rows, where `foreign` is an array of `(count, pivot)`. `read_sets` converts the batches
    of `sets` to size-bounded batches of `(member, region, shingles)`, with `n_shingles` shingles in total. Pivots are
    computed per region. Shingles are shuffled as short keys; colliding shingles simply share a pivot.

    To avoid skew from very common shingles, only the first set in a batch that contains a shingle (the leader) is sent
    to that shingle's bucket to resolve its owner. The other sets (the followers) are spread evenly across the batch's
    buckets and inherit their leader's result afterwards.
    """
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(n_shingles / SHINGLES_PER_BUCKET))
    payloads = sets.mapInArrow(
        lambda batches: (
            _pack_by_bucket(batch, n_buckets) for batch in read_sets(batches)
        ),
        _BUCKET_PAYLOAD_SCHEMA,
    )
    owners = payloads.groupBy("bucket").applyInArrow(
        _resolve_owners, "member long, leader long, slot long, owner long"
    )
    pivot = coalesce(
        F.max("owner").over(Window.partitionBy("leader", "slot")), "leader"
    )
    # A leader has at most one batch of rows. Co-locating them lets the count aggregate partially before its shuffle.
    resolved = owners.repartition("leader").select("member", pivot.alias("pivot"))
    overlap_counts = (
        resolved.filter("pivot != member").groupBy("member", "pivot").count()
    )
    return overlap_counts.groupBy("member").agg(
        collect_list(struct("count", "pivot")).alias("foreign")
    )


def _pack_by_bucket(batch: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    set_sizes = pc.list_value_length(batch["shingles"]).to_numpy()
    members = np.repeat(batch["member"].to_numpy(), set_sizes)
    slots = (
        batch["shingles"].flatten().to_numpy()
        ^ np.repeat(batch["region"].to_numpy(), set_sizes)
    ) % (n_buckets << 32)
    leaders = _find_first_holders(slots, members)
    is_leader = leaders == members
    followers = pa.StructArray.from_arrays(
        [members[~is_leader], leaders[~is_leader], slots[~is_leader]],
        ["member", "leader", "slot"],
    )

    slots = slots[is_leader]
    members = members[is_leader]
    buckets = (slots >> 32).astype(np.min_scalar_type(n_buckets))
    bucket_order = np.argsort(buckets, kind="stable")
    unique_buckets, n_keys = np.unique(buckets, return_counts=True)
    n_followers = np.diff(
        np.linspace(0, len(followers), len(unique_buckets) + 1).astype(np.int64)
    )
    return pa.record_batch(
        {
            "bucket": unique_buckets.astype(np.int64),
            "keys": to_list_array(slots[bucket_order].astype(np.int32), n_keys),
            "holders": to_list_array(members[bucket_order], n_keys),
            "followers": to_list_array(followers, n_followers),
        }
    )


def _resolve_owners(parcels: pa.Table) -> pa.Table:
    """Return the owner for each leader that does not own its key, and pass followers through with a null owner."""
    keys, holders = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("keys", "holders")
    )
    owners = _find_first_holders(keys, holders)
    is_non_owner = owners != holders
    slots = parcels["bucket"][0].as_py() << 32 | keys[is_non_owner].view(
        np.uint32
    ).astype(np.int64)
    leader_rows = pa.table(
        {
            "member": holders[is_non_owner],
            "leader": holders[is_non_owner],
            "slot": slots,
            "owner": owners[is_non_owner],
        }
    )
    followers = parcels["followers"].combine_chunks().flatten()
    follower_rows = pa.table(
        [*followers.flatten(), pa.nulls(len(followers), pa.int64())],
        schema=leader_rows.schema,
    )
    return pa.concat_tables([leader_rows, follower_rows])


def _find_first_holders(keys: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """For each `(key, holder)` pair, return the holder of that key that ranks first in the pseudorandom order."""
    key_order = np.argsort(keys)
    sorted_keys = keys[key_order]
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
    min_hashes = np.minimum.reduceat(
        holders.view(np.uint64)[key_order] * np.uint64(_HASH_MULTIPLIER), group_starts
    )
    first_holders = np.empty(len(keys), np.uint64)
    first_holders[key_order] = np.repeat(
        min_hashes * np.uint64(pow(_HASH_MULTIPLIER, -1, 1 << 64)),
        np.diff(group_starts, append=len(keys)),
    )
    return first_holders.view(np.int64)
