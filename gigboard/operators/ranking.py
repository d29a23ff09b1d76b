"""Order-dependent operations on groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from gigboard.workspace import materialize


def range_partition(
    df: DataFrame, order_by: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows into task-sized partitions regardless of skew, adding the partition ID as `section`.

    The range boundaries are sampled, so the result is checkpointed to give all consumers the same partitioning.
    """
    partitioned = (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn("section", spark_partition_id()))


def add_row_number(
    df: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Add `output_col`, a 1-based row number by `order_by` within each group. `group_by` columns must not be null.

    Each range partition is numbered independently and offset by the row counts of the preceding ones, so for a
    large group only the per-partition counts are shuffled to a single task.
    """
    partitioned = range_partition(df, [*group_by, *order_by], n_partitions)
    section_key = [*group_by, "section"]
    running_window = Window.partitionBy(*group_by).orderBy("section")
    offset = F.sum("count").over(running_window) - col("count")
    offsets = (
        partitioned.groupBy(*section_key)
        .count()
        .select(*section_key, offset.alias("offset"))
        .filter("offset > 0")
    )
    row_number = coalesce("offset", lit(0)) + F.row_number().over(
        Window.partitionBy(*section_key).orderBy(*order_by)
    )
    return partitioned.join(offsets, section_key, "left").select(
        *df.columns, row_number.cast("int").alias(output_col)
    )
