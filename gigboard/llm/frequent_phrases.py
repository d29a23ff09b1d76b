"""Frequent phrase mining with exact counts, using Toivonen's algorithm.

Mining a sample at a lowered support threshold yields a set of *proposed* phrases. Their *negative border* consists of
every other phrase that is a single word, or whose prefix and suffix (one word shorter) are both proposed. One pass over
the corpus counts the proposed phrases and the border exactly. Any frequent phrase that the sample missed contains a
frequent border phrase, so the result is complete if no border phrase is frequent. Otherwise the frequent border phrases
are added to the proposed set, and another pass counts only the phrases that this adds to the border.

The proposed set grows with the corpus, so it is broadcast as Bloom filters of bounded size. A false positive adds a
phrase to the border along with all its occurrences, which increases shuffle volume but never affects correctness.
"""

import math
import string
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, length, lit, regexp_count

from gigboard.llm.memory import releasing_memory
from gigboard.llm.rows import to_list_array
from gigboard.workspace import repartition_to_cores, stage

PHRASE = ["lang", "phrase"]
# Caps each Bloom filter at 32 MB, enough for 16 million phrases at the target false positive rate of about 0.5%.
MAX_FILTER_SLOTS = 1 << 22

# Segment delimiters, which a phrase never spans, and the remaining word separators.
_PIECE_ENDS, _GAPS = b".,;:!?\n\v\f\r", b" \t"
_FOLD = bytes.maketrans(
    string.ascii_uppercase.encode() + _PIECE_ENDS + _GAPS,
    string.ascii_lowercase.encode() + b"\n" * len(_PIECE_ENDS) + b" " * len(_GAPS),
)
_PHRASES_PER_SLOT = 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each hash bucket is aggregated in memory, so the number of buckets scales with the input size.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_PACKS = "lang string, bucket long, phrases binary, counts array<int>"
_COUNTS = "lang string, phrase binary, count long"


def frequent_phrases(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    sample_rate: float,
    max_filter_slots: int = MAX_FILTER_SLOTS,
) -> DataFrame:
    """Return `(lang, phrase, count)` for phrases of up to `max_words` words with a count of at least `min_count`.

    Counts are per language, and `texts` must have non-null `lang` and `text` columns. The empty phrase matches any
    word, so its count is the language's total word count. Sampling and Bloom filter size do not affect the result.
    """
    texts = texts.select("lang", col("text").cast("binary"))
    sample_df = repartition_to_cores(stage(texts.sample(sample_rate, seed=0), "sample"))
    # Lower the threshold to one standard deviation below the expected sample count of the rarest frequent phrase.
    # Require at least 2, since a single occurrence is not informative.
    expected_count = min_count * sample_rate
    sample_min_count = max(2, math.ceil(expected_count - math.sqrt(expected_count)))
    # Maximum-length phrases are never extended and are already in the border, so they need not be proposed.
    proposed_df = _count_until_converged(
        sample_df, [], sample_min_count, max_words - 1, max_filter_slots
    )
    proposed = _extend_bloom_filters([], proposed_df, max_words, max_filter_slots)
    frequent_df = _count_until_converged(
        texts, proposed, min_count, max_words, max_filter_slots
    )
    return frequent_df.withColumn("phrase", col("phrase").cast("string"))


def _count_until_converged(
    texts: DataFrame,
    proposed: Sequence[Broadcast],
    min_count: int,
    max_words: int,
    max_slots: int,
) -> DataFrame:
    """Count proposed and border phrases, repeating until no frequent one is left to extend (at most `max_words` passes)."""
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    pass_dfs = []
    n_buckets = (
        n_bytes // _TEXT_BYTES_PER_BUCKET
        + texts.sparkSession.sparkContext.defaultParallelism
    )
    while True:
        packed_df = _count_border(
            texts, proposed, max_words, n_buckets, only_new=bool(pass_dfs)
        )
        counts_df = packed_df.groupBy("lang", "bucket").applyInArrow(
            lambda bucket: _merge_packed_counts(bucket, min_count), _COUNTS
        )
        pass_dfs.append(stage(counts_df, "phrases"))
        extended_filters = _extend_bloom_filters(
            proposed, pass_dfs[-1], max_words, max_slots
        )
        if len(extended_filters) == len(proposed):
            return reduce(DataFrame.union, pass_dfs)
        proposed = extended_filters


def _count_border(
    texts: DataFrame,
    proposed: Sequence[Broadcast],
    max_words: int,
    n_buckets: int,
    only_new: bool,
) -> DataFrame:
    """Count proposed and border phrases per batch. With `only_new`, count only those added by the last Bloom filter.

    Most border phrases occur only once, and the overhead of one row per phrase would exceed the phrase itself, so each
    batch packs the phrases of each hash bucket into a single row.
    """

    @releasing_memory
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filters = [broadcast.value for broadcast in proposed]
        for batch in batches:
            for lang, lang_texts in zip(
                *pa.table(batch)
                .group_by("lang", use_threads=False)
                .aggregate([("text", "list")])
            ):
                words, same_segment = _tokenize(b"\n".join(lang_texts.as_py()))
                if not only_new:
                    yield _pack_counts(
                        lang,
                        pa.array([b""]),
                        np.array([len(words)]),
                        np.zeros(1, np.int64),
                    )
                for n_words, starts, hashes in _generate_candidates(
                    lang.as_py(),
                    words,
                    same_segment,
                    bloom_filters,
                    max_words,
                    only_new,
                ):
                    phrases = pc.binary_join_element_wise(
                        *(words.take(starts + i) for i in range(n_words)), b" "
                    )
                    encoded = phrases.dictionary_encode()
                    phrase_ids = encoded.indices.to_numpy()
                    buckets = np.empty(len(encoded.dictionary), np.int64)
                    buckets[phrase_ids] = _slots(hashes, n_buckets)
                    yield _pack_counts(
                        lang, encoded.dictionary, np.bincount(phrase_ids), buckets
                    )

    return texts.mapInArrow(count_batches, _PACKS)


def _pack_counts(
    lang: pa.Scalar, phrases: pa.Array, counts: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    order = pc.sort_indices(buckets).to_numpy()
    runs = pc.run_end_encode(buckets[order])
    sizes = np.diff(runs.run_ends.to_numpy(), prepend=0)
    packed = pc.binary_join(
        to_list_array(phrases.take(order), sizes), b"\n"
    ), to_list_array(counts[order].astype(np.int32), sizes)
    return pa.record_batch(
        [pa.repeat(lang, len(sizes)), runs.values, *packed],
        ["lang", "bucket", "phrases", "counts"],
    )


def _merge_packed_counts(packed_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum the partial counts for one language and bucket, and return the phrases that reach `min_count`."""
    phrases = pc.list_flatten(pc.split_pattern(packed_counts["phrases"], b"\n"))
    counts = pc.list_flatten(packed_counts["counts"])
    totals = (
        pa.table({"phrase": phrases, "n": counts})
        .group_by("phrase", use_threads=False)
        .aggregate([("n", "sum")])
    )
    frequent = totals.filter(pc.greater_equal(totals["n_sum"], min_count))
    return pa.table(
        [pa.repeat(packed_counts["lang"][0], frequent.num_rows), *frequent.columns],
        [*PHRASE, "count"],
    )


def _generate_candidates(
    lang: str,
    words: pa.Array,
    same_segment: np.ndarray,
    bloom_filters: Sequence[np.ndarray],
    max_words: int,
    only_new: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each phrase length with the start positions and hashes of the candidate phrases to count.

    `filters_needed` is the number of Bloom filters, taken in order, needed to propose both a phrase's prefix and its
    suffix. It determines the pass in which the phrase first becomes a candidate.
    """
    encoded = words.dictionary_encode()
    word_hashes = _hashes(encoded.dictionary)[encoded.indices.to_numpy()]
    hashes = _extend_hashes(_hashes(pa.array([lang])), word_hashes)
    starts = np.arange(len(words))
    filters_needed = np.zeros(len(words), np.int8)
    for n_words in range(1, max_words + 1):
        selected = filters_needed == len(bloom_filters) if only_new else slice(None)
        yield n_words, starts[selected], hashes[selected]
        if n_words == max_words:
            return
        unmatched = np.arange(len(hashes))
        for filter_number, bloom_filter in enumerate(bloom_filters, 1):
            filters_needed[unmatched] = np.maximum(
                filters_needed[unmatched], filter_number
            )
            unmatched = unmatched[~_bloom_contains(bloom_filter, hashes[unmatched])]
        filters_needed[unmatched] = len(bloom_filters) + 1
        filters_needed = np.maximum(filters_needed[:-1], filters_needed[1:])
        extendable = np.flatnonzero(
            (filters_needed <= len(bloom_filters))
            & (np.diff(starts) == 1)
            & same_segment[starts[1:]]
        )
        starts = starts[extendable]
        filters_needed = filters_needed[extendable]
        hashes = _extend_hashes(hashes[extendable], word_hashes[starts + n_words])


def _tokenize(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of a text, and whether each is in the same segment as the previous word."""
    normalized = b"\n" + text.translate(_FOLD) + b"\n"
    text_bytes = np.frombuffer(normalized, np.uint8)
    is_segment_end = text_bytes == ord("\n")
    is_separator = is_segment_end | (text_bytes == ord(" "))
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1])
    offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2])).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.translate(None, b"\n ")),
    ]
    same_segment = np.ones(len(offsets), bool)
    same_segment[np.searchsorted(boundaries[::2], np.flatnonzero(is_segment_end))] = (
        False
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers), same_segment


def _hash_phrases(batch: pa.RecordBatch) -> np.ndarray:
    """Hash each `(lang, phrase)` to the same value that `_generate_candidates` computes."""
    phrases = pc.split_pattern(batch["phrase"], b" ")
    word_hashes = _hashes(phrases.flatten())
    lengths = pc.list_value_length(phrases).to_numpy()
    starts = np.cumsum(lengths) - lengths
    hashes = _hashes(batch["lang"])
    for position in range(lengths.max(initial=0)):
        has_word = lengths > position
        hashes[has_word] = _extend_hashes(
            hashes[has_word], word_hashes[starts[has_word] + position]
        )
    return hashes


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(values)), np.uint64, len(values)
    )


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * _ODD_MULTIPLIER + word_hashes


def _slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(n_slots)) >> np.uint64(32)).view(
        np.int64
    )


def _bloom_slots_and_masks(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's 64-bit slot in a blocked Bloom filter, and the mask of its four bits within that slot."""
    bits = (
        np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
        for shift in (0, 6, 12, 18)
    )
    return _slots(hashes, n_slots), reduce(np.bitwise_or, bits).view(np.int64)


def _bloom_contains(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots, masks = _bloom_slots_and_masks(hashes, len(bloom_filter))
    return bloom_filter[slots] & masks == masks


def _extend_bloom_filters(
    proposed: Sequence[Broadcast], phrases_df: DataFrame, max_words: int, max_slots: int
) -> list[Broadcast]:
    """Return the Bloom filters, appending a new one if any phrase shorter than `max_words` is missing from them.

    The new filter's bits are aggregated on the executors, so at most `max_slots` rows are collected to the driver.
    """
    n_slots = min(phrases_df.count() // _PHRASES_PER_SLOT + 1, max_slots)

    def compute_missing_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _hash_phrases(batch)
            for broadcast in proposed:
                hashes = hashes[~_bloom_contains(broadcast.value, hashes)]
            yield pa.record_batch(
                list(_bloom_slots_and_masks(hashes, n_slots)), ["slot", "bits"]
            )

    n_words = regexp_count(col("phrase").cast("string"), lit("[^ ]+"))
    masks_df = phrases_df.filter(n_words.between(1, max_words - 1)).mapInArrow(
        compute_missing_masks, "slot long, bits long"
    )
    slot_masks = masks_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    if not slot_masks.num_rows:
        return list(proposed)
    new_filter = np.zeros(n_slots, np.int64)
    new_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return [*proposed, phrases_df.sparkSession.sparkContext.broadcast(new_filter)]
