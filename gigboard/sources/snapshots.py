"""Read, filter and deduplicate page snapshots."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    posexplode,
    regexp_extract,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gigboard import schemas
from gigboard.functions.calendar_text import split_lines
from gigboard.sources.archive import read_archive, join_page_columns
from gigboard.sources.files import read_text_files
from gigboard.sources.tables import resolve_run, wall_clock

# A crawl is one feed in one run; a page is one URL within a crawl.
CRAWL_KEY = ["feed", "as_of"]
PAGE_KEY = [*CRAWL_KEY, "url"]


def current_pages(fetches: DataFrame, *also_by: str) -> DataFrame:
    """Deduplicate to the latest fetch of each page in each run, regardless of its body.

    Spark keeps only the top row per page before the shuffle, so duplicates do not cause skew. The key is a single
    struct so that Spark cannot reuse an upstream join's partitioning by feed, which would put a large feed in one task.

    All columns are shuffled and few fetches are superseded, so callers should first replace the body with the values
    they need from it. Keep a row for every fetch, since a failed or unparseable retry also supersedes earlier fetches.
    """
    page_key = struct(*PAGE_KEY, *also_by)
    page_window = Window.partitionBy(xxhash64(page_key), page_key).orderBy(
        desc("snapshot_id")
    )
    return (
        fetches.withColumn("_rank", row_number().over(page_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def current_listing_pages(fetches: DataFrame) -> DataFrame:
    """Return the current pages with the `listing` role (calendars and indexes)."""
    return current_pages(fetches).filter(col("role") == "listing")


def filter_by_feeds(fetches: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the fetches whose feed appears in the `feed` column of `feeds`."""
    return fetches.join(feeds.select("feed"), "feed", "left_semi").select(
        *fetches.columns
    )


def filter_by_layout(fetches: DataFrame, sources: DataFrame, layout: str) -> DataFrame:
    """Return the fetches whose feed has a source, enabled or not, with the given layout."""
    return filter_by_feeds(fetches, sources.filter(col("layout") == layout))


def listing_pages_for_layout(
    snapshots: DataFrame, sources: DataFrame, layout: str
) -> DataFrame:
    """Return the current listing pages among the fetches selected by `filter_by_layout`."""
    return current_listing_pages(filter_by_layout(snapshots, sources, layout))


def mask_bodies_unless(fetches: DataFrame, condition: Column) -> DataFrame:
    """Select the keys, role and body of every fetch, setting the body to null unless `condition` is true."""
    return fetches.select(
        "snapshot_id", *PAGE_KEY, "role", when(condition, col("body")).alias("body")
    )


def snapshot_scan(
    spark: SparkSession,
    archive_path: str,
    feeds: DataFrame | None = None,
    run: datetime | None = None,
) -> DataFrame:
    """Read the current pages for one run (default: the latest) and the given feeds (default: all).

    Pages are filtered and deduplicated without their bodies, which are joined back last.
    """
    fetches = read_archive(spark, archive_path, run or resolve_run(spark, archive_path))
    latest_pages = current_pages(
        (fetches if feeds is None else filter_by_feeds(fetches, feeds)).drop("body")
    )
    return join_page_columns(latest_pages, fetches, "body").select(
        *schemas.SNAPSHOTS.names
    )


def read_page_folder(
    spark: SparkSession,
    folder: str,
    feed: str,
    run: datetime,
    role: str = "listing",
    base_url: str | None = None,
) -> DataFrame:
    """Read a folder of UTF-8 files, one page per file, as fetches of a single feed and run.

    Each URL is `base_url` (default: `https://<feed>/`) followed by the file name. A listing's page number is
    parsed from a file name like `shows-page-2.html` and defaults to 1.
    """
    url = concat(lit(base_url or f"https://{feed}/"), "name")
    page_no = coalesce(
        regexp_extract("name", r"page\D?(\d+)", 1).try_cast("int"), lit(1)
    )
    saved_at = coalesce("modified_at", wall_clock(run))
    return read_text_files(spark, folder, keep_empty=True).select(
        shiftrightunsigned(xxhash64(url, wall_clock(run)), 1).alias("snapshot_id"),
        lit(feed).alias("feed"),
        url.alias("url"),
        lit(role).alias("role"),
        when(lit(role == "listing"), page_no).alias("page_no"),
        wall_clock(run).alias("as_of"),
        col("text").alias("body"),
        saved_at.alias("fetched_at"),
        saved_at.alias("archived_at"),
    )


def is_within_page_limit(max_page: int) -> Column:
    """Return whether `page_no` is between 1 and `max_page`, inclusive."""
    return col("page_no").between(1, max_page)


def union_pages(*snapshots: DataFrame, max_page: int = 3) -> DataFrame:
    """Union the snapshots and keep the first `max_page` result pages. Duplicates are preserved."""
    return reduce(DataFrame.unionByName, snapshots).filter(
        is_within_page_limit(max_page)
    )


def text_line_scan(pages: DataFrame) -> DataFrame:
    """Explode `body` into one row per line, replacing it with `pos` and `line`."""
    return pages.select(
        "*", posexplode(split_lines(col("body"))).alias("pos", "line")
    ).drop("body")
