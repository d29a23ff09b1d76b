import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gigboard.llm import bpe
from gigboard.llm.queries import bpe_round_trip
from tests.helpers import assert_same_rows, read_rows, rows_of
from tests.llm.helpers import table

DOCS_SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabulary(vocabulary_path):
    return bpe.Vocabulary.load(vocabulary_path)


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(vocabulary_path)


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("max_frequent_words", [0, 40, bpe.MAX_FREQUENT_WORDS])
def test_edge_cases_match_reference_tokenizer_for_any_broadcast_size(
    spark, vocabulary, library, max_frequent_words
):
    rng = random.Random(max_frequent_words)
    fragments = [
        *" \n\t\r\0\x1c\x85\xa0᠎ 　﻿'<|>.1²aZé́漢🎷\U00011f04\U00011f50",
        "  ",
        "'s",
        "'ll",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>", "endoftext", "word"], k=30))
        for _ in range(1500)
    ]
    texts += [
        None,
        "",
        "!" * 20_000,
        " " * 20_000,
        " ".join(f"w{i % 5000}" for i in range(150_000)),
    ]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        (None, texts[4]),
        (None, None),
    ]
    docs_df = table(
        spark,
        f"{DOCS_SCHEMA}, `pos.x` int, word string, token_ids string",
        [(*doc, 7, "kept") for doc in docs],
    )
    encoded_df = bpe.encode(docs_df, vocabulary, max_frequent_words).withColumn(
        "ids", col("token_ids")
    )
    expected = [
        (
            doc_id,
            7,
            "kept",
            np.array(ids := encode_token_ids(library, text), "<u4").tobytes(),
            ids,
            text or "",
        )
        for doc_id, text in docs
    ]
    assert_same_rows(bpe.decode(encoded_df, vocabulary), expected)


def test_word_boundaries_are_subset_of_pre_tokenizer_boundaries(
    spark, vocabulary, library
):
    code_points = [
        code
        for code in [*range(0x20000), *range(0x20000, 0x110000, 97)]
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(f"a{chr(code)}!{chr(code)}\n\n" for code in code_points[i::4096])
        for i in range(4096)
    ]
    actual = rows_of(
        table(spark, "text string", zip(texts)).select(
            "text", vocabulary.words(col("text"))
        )
    )
    for text, words in actual:
        boundaries = {
            end for _, (_, end) in library.pre_tokenizer.pre_tokenize_str(text)
        }
        assert "".join(words) == text and boundaries.issuperset(
            np.cumsum(list(map(len, words))).tolist()
        )


def test_word_table_is_deduplicated_and_broadcast_is_bounded(spark, vocabulary):
    words_df = bpe.build_word_table(
        table(spark, DOCS_SCHEMA, [(1, "a b b b b c c"), (2, f" {'x' * 40}" * 9)]),
        vocabulary,
    )
    assert_same_rows(
        words_df.select("word", "count"),
        [("a", 1), (" b", 4), (" c", 2), (f" {'x' * 40}", 9)],
    )
    assert_same_rows(
        words_df.filter(bpe._frequent_word_condition(words_df, 2)).select("word"),
        [(" b",), (" c",)],
    )


def test_decodes_arbitrary_token_ids(spark, vocabulary, library):
    rng = random.Random(0)
    sequences = [
        list(range(50257)),
        [],
        [60000, 15],
        *(rng.choices(range(300), k=6) for _ in range(2000)),
    ]
    expected = [
        (i, library.decode(ids, skip_special_tokens=False))
        for i, ids in enumerate(sequences)
    ]
    tokens_df = table(
        spark,
        "doc_id long, token_ids array<int>",
        [*enumerate(sequences), (None, None), (-1, [None, 15])],
    )
    assert_same_rows(
        bpe.decode(tokens_df, vocabulary), [*expected, (None, ""), (-1, "0")]
    )


def test_empty_table(spark, vocabulary):
    assert bpe.decode(
        bpe.encode(table(spark, DOCS_SCHEMA, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_unsupported_tokenizer(vocabulary_path):
    with pytest.raises(ValueError, match="normaliser"):
        bpe.Vocabulary.load(Path(vocabulary_path).with_name("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, corpus, library):
    expected = [
        (
            doc.doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(doc.text.encode()).hexdigest(),
        )
        for doc in read_rows(corpus, "documents")
        for ids in [encode_token_ids(library, doc.text)]
    ]
    assert_same_rows(bpe_round_trip(spark, corpus), expected)
