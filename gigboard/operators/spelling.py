"""Find texts at edit distance one without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
    xxhash64,
)


def one_edit_links(texts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return `(a, b)` edges connecting distinct `(id, text)` rows that differ by one insertion, deletion or substitution.

    Each text is indexed by its single-character deletion variants. Texts with the same variant at the same position
    differ by a substitution, and a text that *equals* another's variant differs by an insertion. Texts in a group
    are linked to its minimum id instead of to each other, which gives the same connected components with a linear
    number of edges. Variants are shuffled as 128-bit hashes, so shuffle size is linear in text length, not quadratic.
    """

    def hash_columns(text):
        scope_cols = [col(name) for name in within]
        return [
            xxhash64(lit(seed), *scope_cols, text).alias(f"digest_{seed}")
            for seed in (0, 1)
        ]

    hash_key = ["digest_0", "digest_1"]
    positions = texts.withColumn("place", explode(sequence(lit(1), length("text"))))
    deletion_variant = concat(
        left("text", col("place") - 1), substr("text", col("place") + 1)
    )
    deletions = positions.withColumn("rest", deletion_variant).select(
        "id", "place", *hash_columns(col("rest"))
    )
    originals = texts.select("id", lit(0).alias("place"), *hash_columns(col("text")))

    # Nearly all variants are unique to one text, so filtering to shared hashes first keeps the join small.
    variants = deletions.unionByName(originals)
    shared_hashes = (
        variants.groupBy(*hash_key)
        .agg((F.min("id") != F.max("id")).alias("shared"))
        .filter("shared")
        .select(*hash_key)
    )
    variants = variants.join(shared_hashes, hash_key, "left_semi")
    min_ids = variants.groupBy(*hash_key, "place").agg(F.min("id").alias("b"))
    probes = variants.filter("place > 0").withColumn(
        "place", explode(array("place", lit(0)))
    )
    return (
        probes.join(min_ids, [*hash_key, "place"])
        .filter("id != b")
        .select(col("id").alias("a"), "b")
        .distinct()
    )
