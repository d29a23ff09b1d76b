"""Load deliveries of fetched pages into the archive, and compact it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest

from gigboard import schemas
from gigboard.sources.archive import open_archive_table, create_archive
from gigboard.sources.snapshots import PAGE_KEY, current_pages
from gigboard.sources.tables import collect_per_run
from gigboard.workspace import prepare_for_skew_join

_OPTIONAL_COLUMNS = ("page_no", "body")


class InvalidDeliveryError(ValueError):
    """Raised when a delivery does not match the archive schema. No rows are loaded."""


def load_delivery(
    delivery: DataFrame, archive: str, buckets: int | None = None
) -> DataFrame:
    """Merge a delivery into the archive and return the archive's current pages.

    The latest snapshot of each page takes precedence, so loads are idempotent and order-independent. Loads are
    append-only: superseded snapshots are ignored by page readers but stay on disk until `compact_archive` runs.
    The first load fixes the number of `buckets`, which is the number of tasks that later parse the archive.
    """
    spark = delivery.sparkSession
    run_keys = _validate_delivery(delivery)
    create_archive(spark, archive, buckets)
    table = open_archive_table(spark, archive)
    stored_ids = (
        table.read(run_keys)
        .groupBy(*PAGE_KEY)
        .agg(F.max("snapshot_id").alias("stored_id"))
    )
    pages = current_pages(delivery.select(*schemas.SNAPSHOTS.names)).join(
        stored_ids, PAGE_KEY, "left"
    )
    table.append(pages.filter("stored_id IS NULL OR stored_id < snapshot_id"), run_keys)
    return current_pages(table.read())


def compact_archive(
    spark: SparkSession, archive: str, min_superseded_ratio: float = 0.0
) -> DataFrame:
    """Compact runs whose fraction of superseded snapshots exceeds `min_superseded_ratio`, and return all stored rows."""
    table = open_archive_table(spark, archive)
    pages = (
        table.read()
        .groupBy(*PAGE_KEY)
        .agg(F.max("snapshot_id").alias("snapshot_id"), count("*").alias("n"))
    )
    superseded_ratios = pages.groupBy("as_of").agg(
        (1 - count("*") / F.sum("n")).alias("superseded")
    )
    run_keys = table.partitions_of(
        superseded_ratios.filter(col("superseded") > min_superseded_ratio)
    )
    table.rewrite(
        table.read(run_keys).join(
            prepare_for_skew_join(pages.filter(table.key.isin(*run_keys))),
            "snapshot_id",
            "semi",
        ),
        run_keys,
    )
    return table.read()


def _validate_delivery(delivery: DataFrame) -> list[str]:
    """Validate a delivery's schema and required values, and return its run keys."""
    expected_fields = {
        (field.name, field.dataType.simpleString()) for field in schemas.SNAPSHOTS
    }
    actual_fields = set(delivery.dtypes)
    if actual_fields != expected_fields:
        missing = sorted(expected_fields - actual_fields)
        unexpected = sorted(actual_fields - expected_fields)
        raise InvalidDeliveryError(
            f"Missing columns: {missing}. Unexpected columns: {unexpected}."
        )

    required = [
        name for name in schemas.SNAPSHOTS.names if name not in _OPTIONAL_COLUMNS
    ]
    is_incomplete = greatest(*(col(name).isNull() for name in required))
    runs = collect_per_run(delivery, count_if(is_incomplete).alias("n_incomplete"))
    if n_incomplete := sum(run.n_incomplete for run in runs):
        raise InvalidDeliveryError(
            f"{n_incomplete} rows lack one of {', '.join(required)}"
        )
    return [run.key for run in runs]
