"""Tokenize text on ASCII whitespace, and hash words and shingles for use within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from gigboard.llm.rows import to_list_array

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]++"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Flattened word hashes and byte lengths for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenize binary texts and hash each word after ASCII lowercasing. A null text has no words."""
    unvalidated_strings = (
        texts.cast(pa.large_binary()).fill_null(b"").view(pa.large_string())
    )
    tokens = pc.ascii_split_whitespace(unvalidated_strings)
    encoded = tokens.flatten().view(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    lowercased = map(bytes.lower, np.asarray(vocabulary))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(vocabulary)
    )
    lengths = pc.binary_length(vocabulary).to_numpy()[token_ids]
    # Leading or trailing whitespace produces an empty token.
    non_empty = lengths > 0
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[non_empty], minlength=len(texts)
    )
    return HashedWords(hashes[token_ids[non_empty]], lengths[non_empty], word_counts)


def build_shingle_sets(words: HashedWords, size: int) -> pa.ListArray:
    """Return each text's distinct `size`-word shingles as sorted 64-bit hashes. A shorter text is a single shingle."""
    end_offsets = np.cumsum(words.per_text)
    words_left = np.repeat(end_offsets, words.per_text) - np.arange(len(words.hashes))
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    shingles = np.zeros(len(words.hashes), np.uint64)
    for offset in range(size):
        shingles += padded[offset : offset + len(shingles)] * (words_left > offset)
        shingles *= _ODD_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)

    n_shingles = np.minimum(words.per_text, np.maximum(words.per_text - size + 1, 1))
    shingles = shingles[
        words_left >= np.repeat(np.minimum(words.per_text, size), words.per_text)
    ].view(np.int64)
    for text_shingles in np.split(shingles, np.cumsum(n_shingles)[:-1]):
        text_shingles.sort()
    text_indices = np.repeat(np.arange(len(n_shingles)), n_shingles)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return to_list_array(
        shingles[is_first],
        np.bincount(text_indices[is_first], minlength=len(n_shingles)),
    )
