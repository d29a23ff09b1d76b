import random
import re
import struct
from collections import Counter
from hashlib import shake_128
from statistics import mean

from pyspark.sql.functions import col

from gigboard.llm import tables
from gigboard.llm.fingerprints import (
    combine_fingerprints,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    update_fingerprint,
)
from tests.helpers import assert_same_rows, read_rows
from tests.llm.helpers import table


def reference_fingerprint(text: str | None) -> bytes:
    """Compute the expected fingerprint by summing each lane with plain Python integers."""
    identity, sketch = [0] * 16, [0] * 256
    for paragraph, count in Counter(re.findall(r"[^\r\n]+", text or "")).items():
        digest = shake_128(paragraph.encode()).digest(160)
        signs = f"{int.from_bytes(digest[128:]):0256b}"
        identity = [
            (total + count * lane) % 2**64
            for total, lane in zip(identity, struct.unpack_from("<16Q", digest))
        ]
        sketch = [
            (total + count * (2 * int(sign) - 1)) % 2**16
            for total, sign in zip(sketch, signs)
        ]
    return struct.pack("<16Q256H", *identity, *sketch)


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = table(spark, "a string, b string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint(col("a")), fingerprint(col("b")))
        ).collect()
    ]


def test_sample_documents_match_reference_fingerprints(spark, data_root):
    result_df = fingerprint_documents(
        tables.read(spark, f"{data_root}/sf0.001", "documents")
    )
    expected = [
        (doc.doc_id, reference_fingerprint(doc.text))
        for doc in read_rows(f"{data_root}/sf0.001", "documents")
    ]
    assert_same_rows(result_df.select("doc_id", "fingerprint"), expected)


def test_equality_ignores_paragraph_order_but_not_duplicates(spark):
    same = [("a\nb\nb", "b\r\n\na\nb\n"), (None, ""), ("\n", "")]
    different = [
        ("a\nb\nb", "a\na\nb"),
        ("a", "a" + "\nb" * 65_536),
        ("a b", "b a"),
        ("", "a"),
    ]
    assert [value == 1 for value in compute_similarities(spark, same + different)] == [
        True
    ] * 3 + [False] * 4


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        ("a\nb\nb\nc", "b", "d\ne", "a\nb\nc\nd\ne"),
        ("a\nb", "a\nb", "b\nc", "c\nb"),
        ("a", "a", None, ""),
        (None, None, "é", "é"),
    ]
    docs_df = fingerprint_documents(
        table(
            spark, "text string, removed string, inserted string, after string", edits
        )
    )
    updated_df = docs_df.select(
        "after", update_fingerprint(col("fingerprint"), col("removed"), col("inserted"))
    )
    assert_same_rows(
        updated_df, [(after, reference_fingerprint(after)) for *_, after in edits]
    )


def test_similarity_estimates_paragraph_overlap(spark):
    rng, pairs, overlaps = random.Random(1), [], []
    for pair_id in range(200):
        n_shared = rng.randint(0, 20)
        paragraphs = [f"paragraph {i} of pair {pair_id}" for i in range(40)]
        pairs.append(
            (
                "\n".join(paragraphs[:20]),
                "\n".join(paragraphs[20 - n_shared : 40 - n_shared]),
            )
        )
        overlaps.append(n_shared / 20)
    errors = [
        abs(estimate - overlap)
        for estimate, overlap in zip(compute_similarities(spark, pairs), overlaps)
    ]
    assert mean(errors) < 0.05 and max(errors) < 0.25


def test_combined_fingerprint_matches_concatenated_group_text(spark):
    docs = [
        ("hot" if n % 3 else None, f"line {n % 50}\nfooter") for n in range(30_000)
    ] + [("empty", None)]
    combined_df = combine_fingerprints(
        fingerprint_documents(table(spark, "key string, text string", docs)), "key"
    )
    text_by_key = {
        key: "\n".join(text or "" for doc_key, text in docs if doc_key == key)
        for key in ("hot", None, "empty")
    }
    assert_same_rows(
        combined_df,
        [(key, reference_fingerprint(text)) for key, text in text_by_key.items()],
    )


def test_edge_cases(spark):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "x" * 3_000_000,
        "\n".join(map(str, range(9_000))),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, fingerprint int, sum int",
        [(None, text, 1, 2) for text in texts],
    )
    assert_same_rows(
        fingerprint_documents(docs_df),
        [(None, text, 2, reference_fingerprint(text)) for text in texts],
    )
    assert (
        combine_fingerprints(
            fingerprint_documents(docs_df.limit(0)), "doc_id"
        ).collect()
        == []
    )
