"""Utilities for intermediate results: persisting them to shared storage so they survive executor loss, and
partitioning them across tasks.
"""

import math
import re
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from gigboard.session import temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# A listing takes about 150 bytes in each of a task's hash tables and sort buffers.
ROWS_PER_TASK = 400_000

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="gigboard-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once with a reliable checkpoint so that multiple consumers can reuse the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` as Parquet to the checkpoint directory and read them back.

    Unlike a checkpoint, the result is columnar and has size statistics for planning downstream joins.
    The upstream shuffle files are no longer needed, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    with temporary_settings(spark, _RELEASE_SHUFFLES):
        rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back on its grouping key to rows that may be skewed on that key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. An aggregate is already
    partitioned by its key and would not be shuffled again, so the hint forces it. A small aggregate is still broadcast.
    """
    return agg_df.hint("rebalance")


def disable_broadcast_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable automatic broadcast joins within a `with` block, for staged tables that all scale with the input.

    Spark decides to broadcast based on on-disk size, but staged text is many times larger in driver memory.
    """
    return temporary_settings(spark, _NO_BROADCASTS)


def task_count(table: DataFrame, fan_out: int = 1) -> int:
    """Return a partition count for a stored table: at least one per core, with at most `ROWS_PER_TASK` rows each.

    By default Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions, so
    per-task memory grows with the table. `fan_out` is the number of rows that each input row will expand to.
    """
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        math.ceil(table.count() * fan_out / ROWS_PER_TASK),
    )


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition an input with few files across all cores before expensive per-row work.

    An input with at least one file per core already has enough parallelism and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 0 < len(rows.inputFiles()) < cores else rows
