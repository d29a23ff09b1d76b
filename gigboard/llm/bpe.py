"""Byte-level BPE tokenization using a lookup table of the corpus's distinct words.

Spark splits the texts into words. Each distinct word is encoded once, and its token ids are joined back to every
occurrence. The most frequent words are hot keys that would skew the join, so a bounded number of them are broadcast;
the long tail uses a shuffle join. Decoding joins each token id to its bytes in the broadcast vocabulary.

Both broadcast joins are implemented as hash joins on Arrow columns, keeping one row per document. Exploding to one row
per word or token would make reassembling the documents several times as expensive as all other steps combined.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)
from tokenizers import Tokenizer

from gigboard.llm.memory import releasing_memory
from gigboard.llm.rows import to_list_array, pack_other_columns, iter_slices
from gigboard.workspace import stage

# There is at most one token id per byte, so the broadcast words and their ids cannot exceed 300,000 * 32 * 5 bytes.
MAX_FREQUENT_WORDS = 300_000
MAX_FREQUENT_WORD_BYTES = 32
MAX_VOCABULARY_SIZE = 1_000_000

_SPACE = r"\p{IsWhite_Space}"
# Bounds memory use: gathering and decoding a slice holds about a dozen intermediate representations of each word.
_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, stored in the JSON format of the `tokenizers` library."""

    definition: str
    added_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file local to the driver. Rejects tokenizers that cannot encode each word independently."""
        config = json.loads(Path(path).read_text("utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        checks = {
            "a model other than BPE without dropout": model["type"] != "BPE"
            or model.get("dropout"),
            "a normaliser": config["normalizer"],
            "a split other than the byte-level one": pre_tokenizer.get("type")
            != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True),
            "added tokens that take in their neighbours": any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or token["content"][0] not in "<[{"
                for token in added_tokens
            ),
            f"over {MAX_VOCABULARY_SIZE} ids": len(model["vocab"]) + len(added_tokens)
            > MAX_VOCABULARY_SIZE,
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"{path} has {' and '.join(errors)}.")
        return cls(
            json.dumps(config), tuple(token["content"] for token in added_tokens)
        )

    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def words(self, text: Column) -> Column:
        """Split text into words made of whitespace, then non-letters, then letters, e.g. ` word`, `,` or `\\n"Word`.

        The tokenizer always splits at these boundaries too. Added tokens are never split, nor is the text following a
        code point that is unassigned in Java, since a later Unicode version may classify it as a letter.
        """
        added_pattern = "".join(
            rf"\Q{token}\E|"
            for token in sorted(self.added_tokens, key=len, reverse=True)
        )
        prefix_pattern = rf"{_SPACE}*+(?:{added_pattern}[^\p{{L}}{_SPACE}])*+"
        pattern = rf"(?!\z){prefix_pattern}\p{{L}}*+(?:\p{{Cn}}[^{_SPACE}]*+)?"
        # Fast paths for the two most common cases of the pattern above.
        fast_paths = r"[ \n]\p{L}++(?!\p{Cn})|[.,](?=[ \n])"
        return regexp_extract_all(text, lit(f"{fast_paths}|{pattern}"), 0)

    def pieces(self) -> pa.RecordBatch:
        """Return `(id, part)` rows mapping each token id to its bytes."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        remapped = enumerate(sorted(set(range(256)) - set(printable)), 256)
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(code_point): byte for code_point, byte in remapped
        }
        tokens, ids = zip(*self.tokenizer().get_vocab().items())
        parts = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in tokens
        ]
        return pa.record_batch(
            {"id": pa.array(ids, pa.int32()), "part": pa.array(parts, pa.binary())}
        )


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `(word, count, part)` per distinct word in `text`; `part` packs its token ids as little-endian uint32."""

    @arrow_udf("binary")
    @releasing_memory
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = vocabulary.tokenizer()
        for words in batches:
            encoded = tokenizer.encode(
                words.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            end_offsets = (
                np.cumsum(np.bincount(encoded.word_ids, minlength=len(words))) * 4
            )
            buffers = [
                np.append(0, end_offsets).astype(np.int32),
                np.array(encoded.ids, "<u4"),
            ]
            yield pa.Array.from_buffers(
                pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
            )

    word_counts = (
        docs.select(explode(vocabulary.words(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    return stage(word_counts.withColumn("part", encode_words("word")), "words")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    read_back: bool = False,
) -> DataFrame:
    """Tokenize `(doc_id, text)` rows, replacing `text` with `token_ids` and `packed` (the ids as little-endian uint32).

    The ids match the `tokenizers` library with no added special tokens, truncation or padding; a special token that
    appears in the text maps to its own id. Each input row yields one output row, even if `doc_id` is null or
    duplicated. Null text is treated as empty. Other columns are preserved unless their names clash with the new ones.

    With `read_back`, the output also has the decoded `text`. This saves a Python worker per task compared to `decode`.
    """
    word_table = build_word_table(docs, vocabulary)
    is_frequent = _frequent_word_condition(word_table, max_frequent_words)
    ranked_words = (
        word_table.filter(is_frequent).toArrow().sort_by([("count", "descending")])
    )
    frequent_words = docs.sparkSession.sparkContext.broadcast(
        ranked_words.select(["word", "part"])
    )
    # Hash both columns for the join key: the id spreads duplicate texts across partitions, the text disambiguates ids.
    row_hash = sha2(
        concat(coalesce(col("doc_id").cast("string"), lit("")), lit("\0"), "text"), 256
    )
    keyed_docs = docs.select(
        coalesce(
            unhex(substring(row_hash, 1, 32)),
            col("doc_id").cast("string").cast("binary"),
        ).alias("key"),
        pack_other_columns(docs, "text", "token_ids", "packed").alias("row"),
        "text",
    )
    words = vocabulary.words(col("text"))

    tail_tokens = (
        keyed_docs.select("key", posexplode(words).alias("pos", "word"))
        .join(broadcast(word_table.filter(is_frequent).select("word")), "word", "anti")
        .join(word_table.filter(~is_frequent), "word")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("pos", "part")))["part"].alias("tail"))
    )
    doc_ranks = keyed_docs.select(
        "key", "row", _rank_words(words, frequent_words).alias("ranks")
    )
    # Sort-merge join: the tail grows with the corpus, and a broadcast would run both UDFs in one task, doubling workers.
    joined = doc_ranks.join(stage(tail_tokens, "tails").hint("merge"), "key", "left")
    pieces = (
        docs.sparkSession.sparkContext.broadcast(vocabulary.pieces())
        if read_back
        else None
    )
    encoded = joined.select(
        "row",
        _gather_ids(col("ranks"), col("tail"), frequent_words, pieces).alias("ids"),
    )
    return encoded.select("row.*", "ids.*")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's `token_ids` with the decoded `text`, including special tokens.

    Each input row yields one output row. A null or empty array decodes to an empty string, null and unknown ids are
    skipped, and invalid UTF-8 becomes U+FFFD. Other columns are preserved, except for an existing `text`.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    @arrow_udf("string")
    @releasing_memory
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode_ids(batch[rows], pieces.value)
            for batch in batches
            for rows in iter_slices(batch)
        )

    return (
        encoded.drop("text")
        .withColumn("text", decode_batches("token_ids"))
        .drop("token_ids")
    )


def _frequent_word_condition(word_table: DataFrame, max_words: int) -> Column:
    """Build a predicate that selects at most `max_words` of the most frequent short words."""
    is_short = octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    frequency_bucket = floor(8 * log2("count"))
    n_words = 0
    for bucket, count in sorted(
        word_table.filter(is_short).groupBy(frequency_bucket).count().collect(),
        reverse=True,
    ):
        n_words += count
        if n_words > max_words:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _rank_words(words: Column, frequent_words: Broadcast) -> Column:
    """Map each word to its 1-based rank among the frequent words, or to 0 for a long-tail word.

    Ranks are stored as byte planes (all lowest bytes, then all second bytes, etc.) to compress well in the shuffle.
    """

    @arrow_udf("binary")
    @releasing_memory
    def lookup_ranks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranked_words = frequent_words.value["word"].combine_chunks()
        for docs in (batch[rows] for batch in batches for rows in iter_slices(batch)):
            ranks = (
                pc.index_in(docs.flatten(), ranked_words).fill_null(-1).to_numpy() + 1
            ).astype("<u4")
            ranks_by_doc = np.split(
                ranks.view(np.uint8).reshape(-1, 4), np.cumsum(_list_lengths(docs))[:-1]
            )
            yield pa.array(
                [doc_ranks.T.tobytes() for doc_ranks in ranks_by_doc], pa.binary()
            )

    return lookup_ranks(words)


def _gather_ids(
    ranks: Column, tail: Column, frequent_words: Broadcast, pieces: Broadcast | None
) -> Column:
    """Assemble each document's token ids, looking up frequent words by rank and taking the rest in order from `tail`."""

    @arrow_udf(
        "token_ids array<int>, packed binary" + (", text string" if pieces else "")
    )
    @releasing_memory
    def assemble_token_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        frequent_parts = frequent_words.value["part"].combine_chunks()
        for batch_ranks, batch_tails in batches:
            for rows in iter_slices(batch_ranks, 4 * _WORDS_PER_BATCH):
                planes = [
                    np.frombuffer(doc_ranks, np.uint8).reshape(4, -1)
                    for doc_ranks in batch_ranks[rows].to_pylist()
                ]
                indices = np.frombuffer(np.hstack(planes).T.tobytes(), "<i4")
                indices = (
                    np.where(
                        indices, indices, len(frequent_parts) + np.cumsum(indices == 0)
                    )
                    - 1
                )
                parts = (
                    pa.concat_arrays([frequent_parts, batch_tails[rows].flatten()])
                    .cast(pa.binary())
                    .take(indices)
                )
                packed = pc.binary_join(
                    to_list_array(
                        parts, [doc_planes.shape[1] for doc_planes in planes]
                    ),
                    b"",
                )
                token_counts = pc.binary_length(packed).to_numpy() // 4
                ids = to_list_array(
                    np.frombuffer(b"".join(packed.to_pylist()), "<i4"), token_counts
                )
                decoded = {"text": _decode_ids(ids, pieces.value)} if pieces else {}
                yield pa.record_batch(
                    {"token_ids": ids, "packed": packed} | decoded
                ).to_struct_array()

    return assemble_token_ids(ranks, tail)


def _decode_ids(ids: pa.Array, pieces: pa.RecordBatch) -> pa.Array:
    parts = pieces["part"].take(pc.index_in(ids.flatten(), pieces["id"])).fill_null(b"")
    texts = pc.binary_join(to_list_array(parts, _list_lengths(ids)), b"").to_pylist()
    return pa.array([text.decode("utf-8", "replace") for text in texts], pa.string())


def _list_lengths(column: pa.Array) -> np.ndarray:
    return pc.list_value_length(column).fill_null(0).to_numpy()
