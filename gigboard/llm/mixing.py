"""Mix sources to target weights with word-level precision, using native Spark operations.

Each source's documents are ordered by a hash key and read for as many epochs as its budget allows. The key space is
split into ranges so that a source of any size is aggregated in parallel. Prefix sums over the ranges locate the cutoff
range, where the budget ends. The last epoch includes all earlier ranges and excludes all later ones, which is decided
during the scan; only documents in the cutoff range are shuffled and sorted to compute a running sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    regexp_substr,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gigboard.functions.arrays import integers
from gigboard.llm.rows import pack_other_columns
from gigboard.llm.words import SPACE_PATTERN, WORD_PATTERN, word_count
from gigboard.workspace import stage

PLAN_COLUMNS = ("size", "source_size", "target", "taken")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how much of each `(doc_id, text, source)` row to sample, adding or replacing `PLAN_COLUMNS`.

    The total budget is `volume` times the size of all documents, allocated by the `(source, weight)` rows in `weights`.
    Each `target` is capped at `max_epochs` times its `source_size`, and the excess is redistributed by weight. A
    source's `taken` sums to its rounded target: full epochs, then full documents in hash order, then a prefix of the
    next document. `size` defaults to the word count but can be any column, such as a token count.

    All rows are included, even duplicates and rows with a null id. A null text or size counts as size 0, and a null
    source is treated as its own source. A source without a positive weight gets no budget, and multiple weights for
    one source are summed. The result is deterministic for the same rows and `seed`.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("volume must not be negative and max_epochs must be positive.")
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_key = xxhash64(lit(seed), "doc_id", "text")
    keyed = docs.select(
        pack_other_columns(docs, *PLAN_COLUMNS).alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").alias("name")).alias("source"),
        floor((hash_key / 2.0**64 + 0.5) * n_ranges).alias("range"),
        hash_key.alias("key"),
        greatest(
            word_count(col("text")) if size is None else size.cast("long"), lit(0)
        ).alias("size"),
    )
    range_sizes = stage(
        keyed.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges"
    )
    source_sizes = range_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    with_cutoffs = keyed.join(
        stage(
            _add_budget_cutoffs(
                range_sizes,
                _allocate_targets(source_sizes, weights, volume, max_epochs),
            ),
            "cuts",
        ),
        "source",
    )

    last_epoch_size = when(col("range") < col("last_range"), col("size")).otherwise(0)
    non_cutoff_rows = with_cutoffs.filter("range != last_range").withColumn(
        "in_last_epoch", last_epoch_size
    )
    remaining = col("left") - _preceding_size(
        Window.partitionBy("source").orderBy("key", "size")
    )
    cutoff_rows = with_cutoffs.filter("range = last_range").withColumn(
        "in_last_epoch", least(greatest(remaining, lit(0)), "size")
    )
    plan = non_cutoff_rows.unionByName(cutoff_rows).withColumn(
        "taken", col("epochs") * col("size") + col("in_last_epoch")
    )
    return plan.select("row.*", *PLAN_COLUMNS)


def apply_mix(plan: DataFrame) -> DataFrame:
    """Expand a word-based `plan_mix` result to one row per document and zero-based `epoch`.

    The text that exhausts a source's budget is truncated after its last sampled word. Unsampled rows are dropped.
    """
    n_epochs = ceil(try_divide("taken", "size"))
    remaining = col("taken") - col("epoch") * col("size")
    truncated_text = regexp_substr(
        "text",
        format_string(rf"\A(?:{SPACE_PATTERN}*+{WORD_PATTERN}){{%d}}+", remaining),
    )
    exploded = plan.withColumn("epoch", explode(integers(lit(0), n_epochs - 1)))
    return exploded.withColumn(
        "text", when(remaining < col("size"), truncated_text).otherwise(col("text"))
    ).drop(*PLAN_COLUMNS)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return `(source, weight)` rows, assigning weights round-robin to sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = array(*(lit(float(weight)) for weight in weight_cycle))[
        source_index % len(weight_cycle)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def _preceding_size(window) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _add_budget_cutoffs(range_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full `epochs`, cutoff range (`last_range`) and remaining budget for that range (`left`)."""
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    range_offsets = range_sizes.select(
        "source",
        "range",
        _preceding_size(Window.partitionBy("source").orderBy("range")).alias("start"),
    )
    range_budgets = range_offsets.join(targets, "source").withColumn(
        "left", budget % epoch_size - col("start")
    )
    return (
        range_budgets.filter(col("left") >= 0)
        .groupBy(*targets.columns)
        .agg(F.max("range").alias("last_range"), F.min("left").alias("left"))
        .withColumn("epochs", call_function("div", budget, epoch_size))
    )


def _allocate_targets(
    source_sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate capped per-source targets by weighted water-filling. The global windows see only one row per source.

    Sources reach their caps in order of cap per unit of weight. Treating each prefix of that order as capped gives a
    candidate level (words per unit of weight) for the rest. Wrong prefixes underestimate it, so the maximum is correct.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    weights_by_source = valid_weights.groupBy(
        struct(col("source").alias("name")).alias("source")
    )
    sources = source_sizes.join(
        weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
        "source",
        "left",
    )

    weight = col("weight")
    cap = when(weight.isNotNull(), col("source_size") * max_epochs).otherwise(0)
    ascending_window = Window.orderBy(cap / weight, "source").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    descending_window = ascending_window.orderBy((cap / weight).desc(), desc("source"))
    global_window = Window.partitionBy()
    remaining_budget = volume * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(ascending_window) - cap
    )
    with_levels = sources.withColumn(
        "level", remaining_budget / F.sum(weight).over(descending_window)
    )
    target = least(cap.cast("double"), F.max("level").over(global_window) * weight)
    return with_levels.select("source", "source_size", target.alias("target"))
