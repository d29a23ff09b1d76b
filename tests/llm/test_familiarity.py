import re
from collections import Counter

import pytest

from gigboard.llm import familiarity
from gigboard.llm.familiarity import Spellings

SAMPLE = [b"The cat sat on the mat.", "η γάτα, the other cat".encode(), b"a mat"]


def pieces_of(text: bytes) -> list[bytes]:
    words = (b" %s " % word for word in re.findall(rb"[a-z\x80-\xff]+", text.lower()))
    return [word[start : start + 4] for word in words for start in range(len(word) - 3)]


@pytest.mark.parametrize("bytes_at_once", [1, 7, 1 << 17])
def test_matches_reference_ngram_coverage(monkeypatch, bytes_at_once):
    monkeypatch.setattr(familiarity, "_BYTES_AT_ONCE", bytes_at_once)
    ngram_counts = Counter(ngram for text in SAMPLE for ngram in pieces_of(text))
    baseline_coverage = (
        sum(count for count in ngram_counts.values() if count > 1)
        / ngram_counts.total()
    )
    texts = [
        b"THE dog barked loudly",
        b"cat",
        b"xq zzk",
        "γάλα milk".encode(),
        b"\xff\xfe on-line " * 300,
    ]
    expected = [
        min(
            1,
            sum(ngram in ngram_counts for ngram in ngrams)
            / (baseline_coverage * len(ngrams)),
        )
        for ngrams in map(pieces_of, texts)
    ]
    assert Spellings.of(SAMPLE).familiarity(texts).tolist() == pytest.approx(expected)
    assert 0 < expected[0] < 1


def test_score_defaults_to_one_when_text_or_sample_has_no_ngrams():
    assert Spellings.of(SAMPLE).familiarity([b"", b"x", b"1 2 3"]).tolist() == [1, 1, 1]
    assert Spellings.of([]).familiarity([b"word"]).tolist() == [1]
    assert Spellings.of(SAMPLE).familiarity([]).tolist() == []
