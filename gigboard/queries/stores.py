"""Queries that build each stored table from scratch by loading the input in arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from gigboard.plans.archive import compact_archive, load_delivery
from gigboard.plans.cleaning import run_quarantine
from gigboard.plans.current import merge_current_listings
from gigboard.plans.expiry import expire_archive
from gigboard.plans.extract import run_extraction
from gigboard.plans.history import merge_listing_history
from gigboard.plans.rebuild import rebuild_from_archive
from gigboard.sources.tables import DataFolder, wall_clock
from gigboard.workspace import scratch_folder


def snapshot_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all batches into the archive, compact it and return the current snapshot of each page per run."""
    archive_path = scratch_folder(spark, "archive")
    for batch in _split_at_time_midpoint(
        DataFolder(spark, folder).snapshots, "archived_at"
    ):
        load_delivery(batch, archive_path)
    pages = compact_archive(spark, archive_path)
    body_bytes = octet_length("body").cast("long").alias("body_bytes")
    return pages.select(
        "feed", "as_of", "url", "snapshot_id", "role", "page_no", body_bytes
    )


def stored_archive_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archive and return its shows and failed pages, parsed per bucket without shuffling page bodies."""
    data = DataFolder(spark, folder)
    archive_path = scratch_folder(spark, "archive")
    for batch in _split_at_time_midpoint(data.snapshots, "archived_at"):
        load_delivery(batch, archive_path)
    return run_extraction(
        spark, archive_path, data.path("sources"), scratch_folder(spark, "extraction")
    )


def archive_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each crawl's expiry outcome when an archive copy retains one day plus every latest valid calendar."""
    data = DataFolder(spark, folder)
    archive_path = scratch_folder(spark, "archive")
    load_delivery(data.snapshots, archive_path)
    return expire_archive(
        spark, archive_path, data.path("sources"), timedelta(hours=24)
    )


def archive_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the report, schedules, current calendars and history from pages and summarize them per source and run."""
    data = DataFolder(spark, folder)
    return rebuild_from_archive(
        spark,
        data.path("snapshots"),
        data.path("sources"),
        scratch_folder(spark, "rebuild"),
    )


def current_listings_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all runs and return the latest valid calendar for each source."""
    table_path = scratch_folder(spark, "current")
    for batch in _split_at_time_midpoint(DataFolder(spark, folder).listings, "as_of"):
        current = merge_current_listings(batch, table_path)
    return current


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all runs and return the history of when each show was listed."""
    output_path = scratch_folder(spark, "history")
    for batch in _split_at_time_midpoint(DataFolder(spark, folder).listings, "as_of"):
        history = merge_listing_history(batch, output_path)
    return history


def quarantine_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each listing as kept, invalid, or discarded because its source's run contains an invalid listing."""
    classified = run_quarantine(
        DataFolder(spark, folder).listings, scratch_folder(spark, "quarantine")
    )
    return classified.select("snapshot_id", "pos", "source", "as_of", "verdict")


def _split_at_time_midpoint(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    """Split the rows into two batches at the midpoint of their time range."""
    min_ts, max_ts = df.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    if min_ts is None:
        return [df]
    is_first_half = col(timestamp_col) <= wall_clock(min_ts + (max_ts - min_ts) / 2)
    return [df.filter(is_first_half), df.filter(~is_first_half)]
