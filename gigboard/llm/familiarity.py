"""Out-of-distribution detection for language ID: check whether a text is in any of a sample's languages.

A classifier can only choose among the languages it was trained on, and may be confident even for an unseen script. Such
text can be detected by its low n-gram coverage: few of the byte 4-grams in its words occur in the sample. The expected
coverage for in-distribution text is the Good-Turing estimate, based on the n-grams seen exactly once (Good, 1953).
"""

from dataclasses import dataclass

import numpy as np

_TABLE_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)
_GAP = ord(" ")
# Translation table that lowercases ASCII letters and maps all other ASCII bytes to a space.
_FOLDED = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else _GAP for byte in range(256)
).lower()
_BYTES_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class Spellings:
    seen: np.ndarray  # bitmap indexed by n-gram hash
    expected_share: float

    @classmethod
    def of(cls, sample: list[bytes]) -> "Spellings":
        hashes, counts = np.unique(
            _hash_byte_ngrams(_concat_normalized(sample))[1], return_counts=True
        )
        seen = np.zeros(1 << _TABLE_BITS, bool)
        seen[hashes] = True
        return cls(
            np.packbits(seen, bitorder="little"),
            counts[counts > 1].sum() / max(counts.sum(), 1),
        )

    def familiarity(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's ratio of observed to expected known n-grams, capped at 1, or 1 if none are expected."""
        text_bytes = _concat_normalized(texts)
        end_offsets = np.cumsum([len(text) + 1 for text in texts])
        n_known, n_total = np.zeros((2, len(texts)))
        for start in range(0, len(text_bytes), _BYTES_AT_ONCE):
            positions, hashes = _hash_byte_ngrams(
                text_bytes[start : start + _BYTES_AT_ONCE + 3]
            )
            known_positions = positions[self.seen[hashes >> 3] >> (hashes & 7) & 1 == 1]
            n_known += np.diff(
                np.searchsorted(known_positions, end_offsets - start), prepend=0
            )
            n_total += np.diff(
                np.searchsorted(positions, end_offsets - start), prepend=0
            )
        n_expected = n_total * self.expected_share
        return np.divide(
            n_known, n_expected, out=np.ones(len(texts)), where=n_known < n_expected
        )


def _concat_normalized(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b" ".join([b"", *texts, b""]).translate(_FOLDED), np.uint8)


def _hash_byte_ngrams(text_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all byte 4-grams within a single word, including its surrounding spaces."""
    as_uint32 = text_bytes.astype(np.uint32)
    positions = np.flatnonzero((text_bytes[1:-2] != _GAP) & (text_bytes[2:-1] != _GAP))
    packed = (
        as_uint32[:-3]
        | as_uint32[1:-2] << 8
        | as_uint32[2:-1] << 16
        | as_uint32[3:] << 24
    )
    return positions, packed[positions] * _MULTIPLIER >> (32 - _TABLE_BITS)
