"""Collocation extraction: find frequent phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    xxhash64,
)

from gigboard.llm.frequent_phrases import MAX_FILTER_SLOTS, PHRASE, frequent_phrases

UNKNOWN_LANGUAGE = "und"

# Phrases are first ranked within salted partitions, so only each partition's top rows reach a language's final task.
_NUM_SALTS = 256


def collocations(
    docs_df: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_at_percent: int = 100,
    sample_rate: float = 0.05,
    max_filter_slots: int = MAX_FILTER_SLOTS,
) -> DataFrame:
    """Score the phrases of 2 to `max_words` words that occur at least `min_count` times.

    Returns `(lang, phrase, a, l, r, n, score)`. Texts are ASCII-lowercased and split at punctuation and line breaks.
    All counts are per language: `a` is the phrase count, including overlapping occurrences, and `n` is the total word
    count. A split into two parts with counts `l` and `r` scores `floor(1000 * a * n / (l * r))`, computed exactly. The
    lowest-scoring split is used, with ties going to the leftmost. A phrase is excluded if a longer frequent phrase
    contains it and has at least `absorbed_at_percent` percent of its count.

    Rows are not deduplicated and texts are never truncated. Null text is treated as empty and a null `lang` as `und`.
    Other columns are ignored, and input with no words returns no rows. `sample_rate` and `max_filter_slots` affect
    performance only, never the result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be positive and max_words at least 2.")
    texts_df = docs_df.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    ).dropna()
    counts_df = frequent_phrases(
        texts_df, min_count, max_words, sample_rate, max_filter_slots
    )
    totals_df = counts_df.filter("phrase = ''").select("lang", col("count").alias("n"))
    candidates_df = (
        counts_df.toDF(*PHRASE, "a")
        .withColumn("size", array_size(split("phrase", " ")))
        .filter("size > 1")
    )

    def take_words(n_words: Column) -> Column:
        return call_function("substring_index", "phrase", lit(" "), n_words)

    size, split_pos = col("size"), col("cut")
    subphrases_df = candidates_df.select(
        "lang",
        explode(array(take_words(size - 1), take_words(1 - size))).alias("phrase"),
        "a",
    )
    extension_counts_df = subphrases_df.groupBy(*PHRASE).agg(F.max("a").alias("longer"))
    splits_df = (
        candidates_df.join(extension_counts_df, PHRASE, "left")
        .filter(
            col("longer").isNull()
            | (100 * col("longer") < absorbed_at_percent * col("a"))
        )
        .withColumn("cut", explode(sequence(lit(1), size - 1)))
        .withColumns(
            {"left": take_words(split_pos), "right": take_words(split_pos - size)}
        )
        .join(counts_df.toDF("lang", "left", "l"), ["lang", "left"])
        .join(counts_df.toDF("lang", "right", "r"), ["lang", "right"])
        .join(totals_df, "lang")
    )
    score = call_function(
        "div",
        _as_decimal("a") * _as_decimal("n") * 1000,
        _as_decimal("l") * _as_decimal("r"),
    )
    min_score_split = F.min(
        struct(score.alias("score"), "cut", "a", "l", "r", "n")
    ).alias("weakest")
    scored_df = (
        splits_df.groupBy(*PHRASE).agg(min_score_split).select(*PHRASE, "weakest.*")
    )
    return scored_df.select(*PHRASE, "a", "l", "r", "n", "score")


def top_collocations(scored_df: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top `collocations` rows with a `rank`, by descending score and count, then by phrase."""
    sort_cols = [desc("score"), desc("a"), "phrase"]

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked_df = df.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_cols)),
        )
        return ranked_df.filter(col("rank") <= per_language)

    top_df = take_top_n(
        take_top_n(scored_df, "lang", pmod(xxhash64("phrase"), lit(_NUM_SALTS))), "lang"
    )
    return top_df.select(
        "lang", col("rank").cast("long"), *scored_df.drop("lang").columns
    )


def _as_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(19, 0)")
