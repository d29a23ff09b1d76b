"""Count tokens per document in flat, unindexed token files, where an end-of-document id terminates each document.

Files are split into blocks by byte range, so one huge file parallelises as well as many small ones. Each block is
searched for the separator with one vectorised comparison. A prefix scan over the blocks then gives each block the
number of preceding documents and the position of the last preceding separator. This is enough to resolve the block's
first document, regardless of how many blocks that document spans.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    struct,
    transform,
)

from gigboard.functions.arrays import integers
from gigboard.llm.rows import to_list_array
from gigboard.sources.locations import open_location
from gigboard.workspace import stage

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 32
BLOCKS_PER_SECTION = 4096


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `(path, length)` of matching files in a folder without reading their contents."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", "length")
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    section_blocks: int = BLOCKS_PER_SECTION,
) -> DataFrame:
    """Return `(path, document, start, n_tokens, terminated)` per document in `(path, length)` files of `dtype` ids.

    `document` is the index within the file and `start` is the offset of the first token, both zero-based. Separators
    are not counted, and consecutive separators delimit an empty document. Tokens after the last separator form a
    document with `terminated` set to false, and trailing bytes shorter than a token are ignored. Empty files yield no
    documents, and duplicate paths count once. Rows with a null path or length are dropped, as are any other columns.
    Tasks read the files through `pyarrow.fs`.
    """
    token_bytes = np.dtype(dtype).itemsize
    id_range = np.iinfo(dtype)
    if (
        not id_range.min <= separator <= id_range.max
        or min(block_tokens, section_blocks) < 1
    ):
        raise ValueError(
            f"The separator must be a {dtype} value, and blocks and sections must not be empty."
        )
    file_sizes = (
        files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(expr(f"max(length) div {token_bytes}").alias("file_tokens"))
    )
    block_indices = integers(lit(0), ceil(col("file_tokens") / block_tokens) - 1)
    blocks = file_sizes.withColumn("block", explode(block_indices))
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(blocks.count() / BLOCKS_PER_TASK),
    )
    scanned_blocks = stage(
        blocks.repartition(n_tasks, "path", "block")
        .mapInArrow(
            lambda batches: _find_document_ends(
                batches, separator, np.dtype(dtype), block_tokens
            ),
            "path string, file_tokens long, block long, ends array<long>",
        )
        .select(
            "*",
            floor(col("block") / section_blocks).alias("section"),
            array_size("ends").alias("n_ends"),
            array_max("ends").alias("last_end"),
        ),
        "separators",
    )

    def build_prefix_columns(window: Window, level: str) -> dict:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            f"ended_in_{level}": coalesce(F.sum("n_ends").over(frame), lit(0)),
            f"last_in_{level}": F.max("last_end").over(frame),
        }

    # Use a two-level prefix scan so that the per-file window sees only one row per section, even for a huge file.
    sections = (
        scanned_blocks.groupBy("path", "section")
        .agg(F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end"))
        .withColumns(
            build_prefix_columns(
                Window.partitionBy("path").orderBy("section"), "sections"
            )
        )
        .drop("n_ends", "last_end")
    )
    blocks_with_offsets = scanned_blocks.join(
        sections, ["path", "section"]
    ).withColumns(
        build_prefix_columns(
            Window.partitionBy("path", "section").orderBy("block"), "blocks"
        )
    )
    previous_end = coalesce("last_in_blocks", "last_in_sections", lit(-1))
    spans = transform(
        "ends",
        lambda end, i: struct(
            (col("ended_in_sections") + col("ended_in_blocks") + i).alias("document"),
            (coalesce(get("ends", i - 1), previous_end) + 1).alias("start"),
            end.alias("end"),
        ),
    )
    return blocks_with_offsets.select("path", "file_tokens", inline(spans)).selectExpr(
        "path",
        "document",
        "start",
        "end - start AS n_tokens",
        "end < file_tokens AS terminated",
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Add `ends`, the token offsets in the file where a block's documents end. EOF ends an unterminated document."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start = block["block"] * block_tokens
            stop = min(start + block_tokens, block["file_tokens"])
            file_system, path = open_location(block["path"])
            with file_system.open_input_file(path) as file:
                content = file.read_at(
                    (stop - start) * dtype.itemsize, start * dtype.itemsize
                )
            if len(content) < (stop - start) * dtype.itemsize:
                raise OSError(f"{block['path']} is shorter than its listed length.")
            tokens = np.frombuffer(content, dtype)
            ends = start + np.flatnonzero(tokens == separator)
            if stop == block["file_tokens"] and tokens[-1] != separator:
                ends = np.append(ends, stop)
            yield batch.take([row_index]).append_column(
                "ends", to_list_array(ends, [len(ends)])
            )
