"""Queries that run each streaming job over a replay of its stored input until all of it is processed."""

from pyspark.sql import DataFrame, SparkSession

from gigboard import schemas
from gigboard.sources.tables import DataFolder
from gigboard.streaming import announcements, extract, monitors, refresh
from gigboard.streaming.arrivals import Arrivals, replay_as_stream
from gigboard.workspace import scratch_folder


def extract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the extraction stream and return the final listings table."""
    stream_input, output_path = _replay_pages(spark, folder)
    extract.start_extract_stream(
        spark, stream_input, DataFolder(spark, folder).path("sources"), output_path
    ).awaitTermination()
    return extract.StreamedListings(spark, output_path).read().drop("pos", "error")


def refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's published schedule after all pages have been processed."""
    stream_input, output_path = _replay_pages(spark, folder)
    refresh.start_refresh_stream(
        spark, stream_input, DataFolder(spark, folder).path("sources"), output_path
    ).awaitTermination()
    return refresh.read_published_grid(spark, output_path)


def fetch_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return crawl metrics aggregated over 30-minute sliding windows."""
    stream_input, output_path = _replay_pages(spark, folder)
    monitors.start_fetch_window_stream(
        spark, stream_input, output_path
    ).awaitTermination()
    return monitors.fetch_windows_table(spark, output_path).read()


def link_detail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return index links joined to their detail pages, with the time each pair was completed."""
    stream_input, output_path = _replay_pages(spark, folder)
    announcements.start_link_detail_stream(
        spark, stream_input, output_path
    ).awaitTermination()
    return announcements.read_linked_pages(spark, output_path)


def new_show_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return all announced shows, deduplicated."""
    stream_input, output_path = _replay_listings(spark, folder)
    announcements.start_new_show_stream(
        spark, stream_input, output_path
    ).awaitTermination()
    return announcements.read_new_shows(spark, output_path)


def source_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's last successful run and the number of consecutive failures since."""
    stream_input, output_path = _replay_listings(spark, folder)
    monitors.start_source_health_stream(
        spark, stream_input, output_path
    ).awaitTermination()
    return monitors.source_health_table(spark, output_path).read()


def _replay_pages(spark: SparkSession, folder: str) -> tuple[Arrivals, str]:
    work_dir = scratch_folder(spark, "stream")
    return (
        replay_as_stream(
            spark,
            DataFolder(spark, folder).path("snapshots"),
            schemas.SNAPSHOTS,
            work_dir,
        ),
        f"{work_dir}/out",
    )


def _replay_listings(spark: SparkSession, folder: str) -> tuple[Arrivals, str]:
    work_dir = scratch_folder(spark, "stream")
    return (
        replay_as_stream(
            spark,
            DataFolder(spark, folder).path("listings"),
            schemas.LISTINGS,
            work_dir,
        ),
        f"{work_dir}/out",
    )
