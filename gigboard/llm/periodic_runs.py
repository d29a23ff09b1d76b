"""Find periodic runs of repeated words in text using online square detection.

A *square* (tandem repeat) is a word sequence immediately followed by itself. Each complete, aligned block of 2^k words
gets a *matcher*, which compares it with the last 2^k words after every appended word and is active from two to four
block lengths later. The first half of any square contains a block whose matcher is active at the square's period, so
every square is detected by the time its last word arrives. Only two matchers per block size are active at a time, so
each word costs O(log n) comparisons. Overlapping squares with the same period are merged into a *run*.

Matchers compare rolling hashes. Every run is then verified word by word, so hash collisions only affect performance.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from gigboard.llm.memory import releasing_memory
from gigboard.llm.rows import to_list_array, pack_other_columns, iter_slices

# Each append is vectorised over its words; this size keeps the arrays within the CPU cache.
WORDS_PER_APPEND = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15
_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: binary>"


def find_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Find periodic runs in `text`, adding or replacing the `runs` and `collapsed` columns without a shuffle.

    `runs` lists the `(start, length, period)` of every span that is maximal for its smallest period and at least
    `min_length` words and `min_exponent` periods long. Values are in words, sorted by start and period. `collapsed` is
    the text with each run reduced to its first period and its words joined by single spaces.

    Words are split on ASCII whitespace and compared exactly. A null or empty text has no runs and collapses to an empty
    string. Texts are never truncated. Each row is processed independently, including duplicates, and all other columns
    are preserved regardless of their names.
    """
    if min_exponent < 2:
        raise ValueError("A run repeats its period at least twice.")

    @arrow_udf(_RESULT_SCHEMA)
    @releasing_memory
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _scan_texts(texts[row_slice], min_length, min_exponent)
                for row_slice in iter_slices(texts)
            )

    packed_row = pack_other_columns(docs, "runs", "collapsed").alias("row")
    scanned = docs.select(
        packed_row, scan_batches(col("text").cast("binary")).alias("found")
    )
    return scanned.select(
        "row.*", "found.runs", col("found.collapsed").cast("string").alias("collapsed")
    )


class SquareDetector:
    """Online square detector for a stream of up to `capacity` word ids.

    A *match* `(period, low, high)` means that the words in `[low, high)` equal those one period earlier. Matches are
    stored as array columns, and those that end at the latest word stay open for the next append.

    Attributes:
        runs: Maps the `(start, period)` of each run found so far to its end position.
    """

    def __init__(
        self, capacity: int, max_period: int, min_length: int = 2, min_exponent: int = 2
    ):
        self.runs: dict[tuple[int, int], int] = {}
        self._min_length = min_length
        self._min_exponent = min_exponent
        self._n_words = 0
        self._words = np.empty(capacity, np.int32)
        self._sums = np.zeros(capacity + 1, np.uint64)
        self._scales = np.ones(capacity + 1, np.uint64)
        block_sizes = [
            1 << level for level in range(max(max_period.bit_length() - 1, 1))
        ]
        self._open = {size: np.empty((3, 0), np.int64) for size in block_sizes}

    def append(self, words: np.ndarray) -> None:
        """Append word ids to the stream and merge any newly completed squares into `runs`."""
        offset, self._n_words = self._n_words, self._n_words + len(words)
        new_slice = slice(offset + 1, self._n_words + 1)
        self._words[offset : self._n_words] = words
        self._sums[new_slice] = self._sums[offset] + np.cumsum(
            words.astype(np.uint64) * _hash_powers(1, offset, len(words))
        )
        self._scales[new_slice] = _hash_powers(-1, offset, len(words))

        seen_spans: set[tuple[int, int]] = set()
        for size, open_matches in self._open.items():
            matches = self._widen(
                _merge_matches(
                    np.hstack([open_matches, *self._catch(size, offset + 1)])
                ),
                size,
            )
            self._open[size] = matches[:, matches[2] == self._n_words]
            self._report(matches, seen_spans)

    def _catch(self, size: int, first_end: int) -> Iterator[np.ndarray]:
        """Yield matches between aligned blocks of `size` words and the suffixes ending at the new words."""
        first, last = max(first_end, size), self._n_words
        if first > last:
            return
        suffix_hashes = (
            self._sums[first : last + 1] - self._sums[first - size : last + 1 - size]
        )
        suffix_hashes *= self._scales[first : last + 1]
        # Single-word blocks also check period 1, since there is no smaller block size to cover it.
        for lag in (1, 2, 3) if size == 1 else (2, 3):
            block_ends = (np.arange(first // size, last // size + 1) - lag) * size
            block_hashes = np.repeat(
                self._hashes(np.maximum(block_ends, size), size), size
            )[first % size :]
            ends = first + np.flatnonzero(
                suffix_hashes == block_hashes[: len(suffix_hashes)]
            )
            ends = ends[ends >= (lag + 1) * size]
            yield np.stack([lag * size + ends % size, ends - size, ends])

    def _widen(self, matches: np.ndarray, size: int) -> np.ndarray:
        """Extend matches into both adjacent blocks, which were not matched in full and so can only match partially."""
        period, low, high = matches
        while len(period) and (size := size // 2):
            low -= size * self._repeats(low, period, size)
            high += size * self._repeats(high + size, period, size)
        return matches

    def _repeats(self, ends: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
        """Check that the `size` words before each end are in bounds and hash the same as those one period earlier."""
        in_bounds = (ends <= self._n_words) & (ends - period >= size)
        later_ends = np.where(in_bounds, ends, size)
        earlier_ends = np.where(in_bounds, ends - period, size)
        return in_bounds & (
            self._hashes(later_ends, size) == self._hashes(earlier_ends, size)
        )

    def _hashes(self, ends: np.ndarray, size: int) -> np.ndarray:
        return (self._sums[ends] - self._sums[ends - size]) * self._scales[ends]

    def _report(self, matches: np.ndarray, seen_spans: set[tuple[int, int]]) -> None:
        """Verify and record long enough matches. Periods ascend, so a seen span already has a smaller period."""
        required_lengths = np.maximum(self._min_length, self._min_exponent * matches[0])
        is_long_enough = matches[2] - matches[1] + matches[0] >= required_lengths
        for period, low, high, required_length in np.vstack(
            [matches, required_lengths]
        )[:, is_long_enough].T.tolist():
            if (low - period, high) in seen_spans:
                continue
            mismatches = low + np.flatnonzero(
                self._words[low:high] != self._words[low - period : high - period]
            )
            for previous, end in pairwise([low - 1, *mismatches.tolist(), high]):
                start = previous + 1 - period
                if end - start >= required_length and (start, end) not in seen_spans:
                    seen_spans.add((start, end))
                    self.runs[start, period] = end


def _hash_powers(sign: int, offset: int, count: int) -> np.ndarray:
    """Return the `count` powers after `offset` of the hash base (its inverse if `sign` is -1), modulo 2^64."""
    powers = np.cumprod(np.full(count, pow(_HASH_BASE, sign, 1 << 64), np.uint64))
    return powers * np.uint64(pow(_HASH_BASE, sign * offset, 1 << 64))


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent matches with the same period. The result is sorted by period."""
    period, low, high = matches[:, np.lexsort(matches[1::-1])]
    is_group_start = np.ones(len(period), bool)
    is_group_start[1:] = (period[1:] != period[:-1]) | (low[1:] > high[:-1])
    return np.stack(
        [period[is_group_start], low[is_group_start], high[np.roll(is_group_start, -1)]]
    )


def _scan_texts(texts: pa.Array, min_length: int, min_exponent: int) -> pa.StructArray:
    """Scan a batch of texts as one stream, with a unique sentinel after each so that runs cannot span texts."""
    tokens = pc.ascii_split_whitespace(
        texts.cast(pa.binary()).fill_null(b"").view(pa.string())
    )
    is_nonempty = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().view(pa.binary()).filter(is_nonempty)
    text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
    n_words = np.bincount(text_indices, minlength=len(texts))

    stream = ~np.arange(len(words) + len(texts), dtype=np.int32)
    word_positions = np.arange(len(words)) + text_indices
    stream[word_positions] = words.dictionary_encode().indices.to_numpy()
    detector = SquareDetector(
        len(stream), int(n_words.max()) // min_exponent, min_length, min_exponent
    )
    for start in range(0, len(stream), WORDS_PER_APPEND):
        detector.append(stream[start : start + WORDS_PER_APPEND])

    keep_mask = np.ones(len(stream), bool)
    for (start, period), end in detector.runs.items():
        keep_mask[start + period : end] = False
    keep_mask = keep_mask[word_positions]
    collapsed = pc.binary_join(
        to_list_array(
            words.filter(keep_mask),
            np.bincount(text_indices[keep_mask], minlength=len(texts)),
        ),
        b" ",
    )
    return pa.StructArray.from_arrays(
        [_group_runs_by_text(detector.runs, n_words), collapsed], ["runs", "collapsed"]
    )


def _group_runs_by_text(
    runs: dict[tuple[int, int], int], n_words: np.ndarray
) -> pa.ListArray:
    start, period, end = (
        np.array(sorted((*key, end) for key, end in runs.items()), np.int64)
        .reshape(-1, 3)
        .T
    )
    text_starts = np.cumsum(n_words + 1) - n_words - 1
    text_indices = np.searchsorted(text_starts, start, "right") - 1
    run_structs = pa.StructArray.from_arrays(
        [start - text_starts[text_indices], end - start, period.copy()], _RUN_FIELDS
    )
    return to_list_array(run_structs, np.bincount(text_indices, minlength=len(n_words)))
