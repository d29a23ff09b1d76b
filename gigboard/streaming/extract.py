"""Streaming extraction: incrementally maintain a listings table that matches the batch result."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gigboard import schemas
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.operators.extraction import assemble_listings, parse_pages
from gigboard.sources.snapshots import CRAWL_KEY, current_pages, filter_by_feeds
from gigboard.sources.tables import read_table, list_run_keys
from gigboard.sources.tiered import TieredTable
from gigboard.streaming.arrivals import Arrivals
from gigboard.workspace import prepare_for_skew_join, materialize

_VERSION_KEY = [*CRAWL_KEY, "batch"]
_VERSIONS_SCHEMA = schemas.schema(
    feed=schemas.TEXT, as_of=schemas.WALL_CLOCK, batch=schemas.LONG
)
_STORED_LISTINGS_SCHEMA = StructType(
    [*schemas.EXTRACTED, _VERSIONS_SCHEMA["feed"], _VERSIONS_SCHEMA["batch"]]
)
_PAGE_LOG_SCHEMA = StructType([*schemas.READ_PAGES, _VERSIONS_SCHEMA["batch"]])

# Maximum number of feeds to push down as a scan filter for data skipping. A longer list would not skip any files.
_MAX_PUSHDOWN_FEEDS = 100


class StreamedListings:
    """Versioned listings. Each batch adds a version of every crawl it touches, and reads return the latest version.

    A version is committed to the small `versions` table only after its rows are written, so readers never see a
    partial version, and an empty version still supersedes the previous one.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.rows = TieredTable(
            spark, f"{out}/listings", _STORED_LISTINGS_SCHEMA, self._not_superseded
        )
        self.versions = TieredTable(
            spark, f"{out}/versions", _VERSIONS_SCHEMA, _latest_versions
        )

    def read(
        self, runs: Collection[str] | None = None, feeds: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version of each crawl as `schemas.EXTRACTED`, optionally filtered by runs and feeds."""
        versions = self.versions.read(runs)
        listings = self.rows.read(runs)
        if feeds is not None:
            versions = filter_by_feeds(versions, feeds)
            listings = listings.filter(_feed_pushdown_filter(feeds))
        # Each version has many listings, so use a shuffle hash join to avoid sorting the large side.
        latest = prepare_for_skew_join(_latest_versions(versions)).hint("shuffle_hash")
        return listings.join(latest, _VERSION_KEY, "semi").select(
            *schemas.EXTRACTED.names
        )

    def compact(self) -> None:
        """Compact to one directory per run and drop superseded versions. The stream must be stopped."""
        self.versions.compact()
        self.rows.compact()

    def _not_superseded(self, df: DataFrame) -> DataFrame:
        """Drop rows of superseded versions, keeping versions that are written but not yet committed."""
        latest = _latest_versions(
            self.versions.read(list_run_keys(df))
        ).withColumnRenamed("batch", "newest")
        return df.join(prepare_for_skew_join(latest), CRAWL_KEY, "left").filter(
            "newest IS NULL OR batch >= newest"
        )


def page_log_table(spark: SparkSession, progress_dir: str) -> TieredTable:
    """Return the table of pages that a stream has parsed so far, each tagged with its batch ID."""
    return TieredTable(
        spark,
        f"{progress_dir}/pages",
        _PAGE_LOG_SCHEMA,
        lambda pages: current_pages(pages, "layout"),
    )


def compact_page_stream(spark: SparkSession, out: str, progress_dir: str) -> None:
    """Compact the listings and page log of a stopped stream."""
    StreamedListings(spark, out).compact()
    page_log_table(spark, progress_dir).compact()


def start_extract_stream(
    spark: SparkSession,
    arrivals: Arrivals,
    registry: str,
    out: str,
    layouts: Layouts = BUILT_IN,
) -> StreamingQuery:
    """Start a stream that keeps the `StreamedListings` in `out` equal to `extract_listings` over all ingested pages."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sources = read_table(batch_df.sparkSession, registry, schemas.SOURCES)
        process_page_batch(
            batch_df,
            batch_id,
            sources,
            arrivals.progress,
            StreamedListings(batch_df.sparkSession, out),
            layouts,
        )

    return arrivals.start(
        arrivals.read(spark, schemas.SNAPSHOTS).writeStream.foreachBatch(process_batch)
    )


def process_page_batch(
    batch_df: DataFrame,
    batch_id: int,
    sources: DataFrame,
    progress_dir: str,
    listings: StreamedListings,
    layouts: Layouts,
) -> tuple[DataFrame, list[str]]:
    """Update `listings` with a micro-batch of fetches and return the affected feeds and run keys.

    Each body is parsed once, in the batch it arrives in, and only the parsed output is stored. Only the affected
    crawls are then rebuilt from the parsed pages, so a retried fetch replaces its page and a late detail page
    completes its index. A replayed batch skips any table that has already committed it.
    """
    batch_id_col = lit(batch_id).cast("long")
    affected_crawls = materialize(
        batch_df.select(*CRAWL_KEY).distinct().withColumn("batch", batch_id_col)
    )
    runs = list_run_keys(affected_crawls)
    page_log = page_log_table(batch_df.sparkSession, progress_dir)
    page_log.add(
        parse_pages(batch_df, sources, layouts).withColumn("batch", batch_id_col),
        runs,
        batch_id,
    )

    parsed_pages = (
        page_log.read(runs)
        .filter(_feed_pushdown_filter(affected_crawls))
        .join(affected_crawls, CRAWL_KEY, "semi")
    )
    assembled = assemble_listings(
        materialize(current_pages(parsed_pages, "layout")), sources, layouts, ["feed"]
    )
    listings.versions.recover()
    listings.rows.add(assembled.withColumn("batch", batch_id_col), runs, batch_id)
    listings.versions.add(affected_crawls, runs, batch_id)
    return affected_crawls.select("feed"), runs


def _feed_pushdown_filter(feeds: DataFrame) -> Column:
    """Build a feed predicate that can be pushed down to Parquet. It matches all rows if there are too many feeds."""
    feed_names = [
        row.feed
        for row in feeds.select("feed").distinct().take(_MAX_PUSHDOWN_FEEDS + 1)
    ]
    return (
        col("feed").isin(feed_names)
        if len(feed_names) <= _MAX_PUSHDOWN_FEEDS
        else lit(True)
    )


def _latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*CRAWL_KEY).agg(F.max("batch").alias("batch"))
