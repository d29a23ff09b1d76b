import random
import re
from collections import Counter

import pytest

from gigboard.llm import frequent_phrases
from gigboard.llm.collocations import top_collocations, collocations
from gigboard.llm.queries import phrase_collocations
from tests.helpers import assert_same_rows
from tests.llm.helpers import assert_matches_sql, table

DOCS_SCHEMA = "lang string, text string"


def reference_collocations(
    docs, min_count: int, max_words: int = 5, percent: int = 100
) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    candidates = [
        (lang, phrase, count)
        for (lang, phrase), count in counts.items()
        if count >= min_count and " " in phrase
    ]
    rows = []
    for lang, phrase, count in candidates:
        others = (
            (f" {other} ", other_count)
            for other_lang, other, other_count in candidates
            if other_lang == lang and other != phrase
        )
        if not any(
            f" {phrase} " in other and 100 * other_count >= percent * count
            for other, other_count in others
        ):
            words, total = phrase.split(" "), totals[lang]
            splits = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 1000 * count * total // (split[0] * split[1])
            )
            rows.append(
                (
                    lang,
                    phrase,
                    count,
                    left,
                    right,
                    total,
                    1000 * count * total // (left * right),
                )
            )
    return rows


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(3)
    words = [
        "a",
        "A",
        "of",
        "É",
        "é",
        "x\xa0y",
        "new york",
        "once upon a time there was",
        *map(str, range(40)),
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0c", "?!"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = (
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, weights, k=n % 60)
        )
        for n in range(150)
    )
    return [(rng.choice(["en", "en", "und", None, ""]), text) for text in texts]


@pytest.mark.parametrize(
    "cost", [{"sample_rate": 0.3}, {"sample_rate": 0.0}, {"max_filter_slots": 1}]
)
def test_matches_brute_force_for_any_sample_rate_and_filter_size(spark, prose, cost):
    assert_same_rows(
        collocations(table(spark, DOCS_SCHEMA, prose), min_count=6, **cost),
        reference_collocations(prose, 6),
    )


def test_drops_subphrases_when_longer_phrase_meets_count_threshold(spark, prose):
    result_df = collocations(
        table(spark, DOCS_SCHEMA, prose),
        min_count=8,
        max_words=3,
        absorbed_at_percent=30,
    )
    assert_same_rows(
        result_df, reference_collocations(prose, 8, max_words=3, percent=30)
    )


@pytest.mark.parametrize(("sample_rate", "n_passes"), [(1.0, 1), (0.0, 3)])
def test_only_negative_border_failures_trigger_extra_passes(
    spark, monkeypatch, sample_rate, n_passes
):
    count_border = frequent_phrases._count_border
    max_words_per_call = []

    def count_border_spy(texts, candidates, max_words, *args, **kwargs):
        max_words_per_call.append(max_words)
        return count_border(texts, candidates, max_words, *args, **kwargs)

    monkeypatch.setattr(frequent_phrases, "_count_border", count_border_spy)
    docs_df = table(spark, DOCS_SCHEMA, [("en", "salt and pepper")] * 9)
    result_df = collocations(docs_df, min_count=9, max_words=3, sample_rate=sample_rate)
    assert_same_rows(result_df, [("en", "salt and pepper", 9, 9, 9, 27, 3000)])
    assert max_words_per_call.count(3) == n_passes


def test_edge_cases_and_ties(spark):
    rows = [
        (None, None),
        ("en", ""),
        ("en", " .. "),
        *[("de", "é b. z b. b a")] * 3,
        ("xx", "la " * 400_000),
    ]
    docs_df = table(
        spark, f"{DOCS_SCHEMA}, phrase int, count int", [(*row, 1, 2) for row in rows]
    )
    result_df = collocations(docs_df, min_count=3, max_words=2)
    assert_same_rows(result_df, reference_collocations(rows, 3, max_words=2))
    ranked_df = top_collocations(result_df, 2).select("lang", "rank", "phrase")
    assert_same_rows(
        ranked_df, [("de", 1, "b a"), ("de", 2, "z b"), ("xx", 1, "la la")]
    )
    assert top_collocations(collocations(docs_df.limit(0)), 5).collect() == []


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total = 9 * 10**14 + 7
    count = 10**12 + 1
    left = 3 * 10**13 + 1
    right = 7 * 10**12 + 3
    rows = [
        ("en", "", total),
        ("en", "of the", count),
        ("en", "of", left),
        ("en", "the", right),
    ]
    counts_df = table(spark, "lang string, phrase string, count long", rows)
    monkeypatch.setattr(
        "gigboard.llm.collocations.frequent_phrases", lambda *_: counts_df
    )
    assert collocations(
        table(spark, DOCS_SCHEMA, [])
    ).first().score == 1000 * count * total // (left * right)


def test_query_matches_sql(spark, corpus):
    assert_matches_sql(
        phrase_collocations(spark, corpus), corpus, "phrase_collocations"
    )
