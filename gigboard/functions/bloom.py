"""Bloom filters for dropping non-matching wide rows at scan time, before a join shuffles them."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Caps a filter at 16 MB, which stays selective up to about nine million keys.
MAX_SLOTS = 1 << 21

_BITS_PER_KEY = 6
_SLOTS_PER_KEY = 2
# At this fill ratio, the false positive rate is about 1%.
_MAX_FILL = 0.35


class BloomFilter:
    """A blocked Bloom filter over the rows of `keys`, where each key sets a few bits in one 64-bit slot.

    There are no false negatives, so an exact join can follow. The bits are aggregated on the executors, so at most
    `MAX_SLOTS` values are collected to the driver and shipped with the tasks, regardless of the number of keys.

    Attributes:
        is_selective: False if the filter is saturated and has a high false positive rate.
    """

    def __init__(self, keys: DataFrame):
        self._columns = keys.columns
        hashed_df = keys.select(
            _slot_index(keys.columns, MAX_SLOTS).alias("slot"),
            _bit_mask(keys.columns).alias("bits"),
        )
        slot_bits = (
            hashed_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        )

        # Build at the maximum size and then shrink, which avoids an extra pass to count the keys.
        self._n_slots = min(
            MAX_SLOTS, 1 << (slot_bits.num_rows * _SLOTS_PER_KEY).bit_length()
        )
        slots = np.zeros(self._n_slots, np.int64)
        np.bitwise_or.at(
            slots,
            slot_bits["slot"].to_numpy() % self._n_slots,
            slot_bits["bits"].to_numpy(),
        )
        self.is_selective = bool(
            np.bitwise_count(slots.view(np.uint64)).mean() <= 64 * _MAX_FILL
        )
        slots_table = pa.table(
            {"slots": pa.ListArray.from_arrays([0, self._n_slots], slots)}
        )
        self._slots = keys.sparkSession.createDataFrame(slots_table).scalar()

    def sift(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus a few false positives, without a shuffle.

        The key columns of `rows` must have the same names and types as those of `keys`.
        """
        mask = _bit_mask(self._columns)
        return rows.filter(
            get(self._slots, _slot_index(self._columns, self._n_slots)).bitwiseAND(mask)
            == mask
        )


def _slot_index(key: list[str], n_slots: int) -> Column:
    return (shiftrightunsigned(xxhash64(*key), 6 * _BITS_PER_KEY) % n_slots).cast("int")


def _bit_mask(key: list[str]) -> Column:
    key_hash = xxhash64(*key)
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in positions),
    )
