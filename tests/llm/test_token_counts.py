import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, substring_index

from gigboard.llm.token_counts import count_tokens, list_token_files
from tests.helpers import assert_same_rows
from tests.llm.helpers import table

FILES_SCHEMA = "path string, length long"
SEPARATOR = 0x0102


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "section_blocks"),
    [("<u2", 7, 5), (">u4", 1, 64), ("<i4", 10**6, 9)],
)
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens, section_blocks
):
    rng, expected = random.Random(0), []
    files = {
        "plain.bin": (
            [rng.choice([0, 0, 1, 6, 7, 13, 150]) for _ in range(60)],
            0,
            b"",
        ),
        "open end %20é.bin": ([3, 0], 400, b""),
        "no separator.bin": ([], 20, b""),
        "cut in a token.bin": ([6], 0, b"\x02"),
        "empty.bin": ([], 0, b""),
    }
    for name, (lengths, n_trailing, partial_token_bytes) in files.items():
        tokens = []
        for doc_index, length in enumerate(
            [*lengths, n_trailing] if n_trailing else lengths
        ):
            expected.append(
                (name, doc_index, len(tokens), length, doc_index < len(lengths))
            )
            # When adjacent, these tokens contain the separator's bytes at an offset that is not token-aligned.
            tokens += rng.choices([0x0200, 0x0001, 0x0201], k=length) + [SEPARATOR] * (
                doc_index < len(lengths)
            )
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + partial_token_bytes
        )

    files_df = list_token_files(spark, str(tmp_path))
    dirty_df = files_df.union(files_df).union(
        table(spark, FILES_SCHEMA, [(None, 8), ("file:/unlisted", None)])
    )
    result_df = count_tokens(
        dirty_df.withColumn("block", lit("clash")),
        SEPARATOR,
        dtype,
        block_tokens,
        section_blocks,
    )
    assert_same_rows(
        result_df.withColumn("path", substring_index("path", "/", -1)), expected
    )


def test_handles_empty_table(spark):
    assert count_tokens(table(spark, FILES_SCHEMA, []), SEPARATOR).isEmpty()


def test_rejects_separator_outside_dtype_range(spark):
    with pytest.raises(ValueError, match="separator"):
        count_tokens(table(spark, FILES_SCHEMA, []), 100_257, "<u2")
