"""SparkSession creation and the default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split join partitions skewed by a hot source or feed, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Calendar data is repetitive and compresses more than 10x, so on-disk size understates the processing cost.
    # Lower minimum sizes keep every core busy on a single nightly run and have no effect on large inputs.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Maximum sizes are lower for the same reason. A listing takes about 10 bytes in a file or shuffle but about 150
    # in each of a task's hash tables and sorts, so these cap a task at about a million rows regardless of table size.
    "spark.sql.files.maxPartitionBytes": "12m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # Each Python operator in a task buffers a few Arrow batches off-heap, so wide rows need small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Keep the last value of a duplicate JSON key, consistent with the rest of Spark.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The analyzer resolves nested lambdas one level at a time, and a layout parses a whole page in one expression.
    "spark.sql.analyzer.maxIterations": "400",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Recording the Python call site of every expression makes building a large plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for the jobs. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("gigboard").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding explicitly configured values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
