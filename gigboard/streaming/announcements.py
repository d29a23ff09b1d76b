"""Append-only streams that write each result exactly once using Spark's transactional file sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from gigboard import schemas
from gigboard.layouts.linked import INDEX_LINKS
from gigboard.markup import Selector
from gigboard.operators.links import extract_index_links
from gigboard.operators.runs import filter_valid_listings, normalize_titles_to_acts
from gigboard.schemas import DATE, INT, LONG, TEXT, WALL_CLOCK, schema
from gigboard.sources.snapshots import PAGE_KEY
from gigboard.sources.tables import read_table
from gigboard.streaming.arrivals import Arrivals, deduplicate_stream

NEW_SHOWS = schema(source=TEXT, date=DATE, start_minute=INT, act=TEXT)
LINKED_PAGES = schema(
    snapshot_id=LONG, pos=INT, detail_id=LONG, url=TEXT, complete_at=WALL_CLOCK
)


def start_new_show_stream(
    spark: SparkSession, arrivals: Arrivals, out: str
) -> StreamingQuery:
    """Emit each upcoming show in the first micro-batch that lists it, dropping duplicates from later runs."""
    listings = filter_valid_listings(arrivals.read(spark, schemas.LISTINGS))
    upcoming = listings.filter(col("date") >= col("as_of").cast("date"))
    shows = deduplicate_stream(
        normalize_titles_to_acts(upcoming).select(*NEW_SHOWS.names), NEW_SHOWS.names
    )
    return arrivals.start_stateful(
        spark, shows.writeStream.format("parquet").option("path", f"{out}/new_shows")
    )


def read_new_shows(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, f"{out}/new_shows", NEW_SHOWS)


def start_link_detail_stream(
    spark: SparkSession, arrivals: Arrivals, out: str, links: Selector = INDEX_LINKS
) -> StreamingQuery:
    """Join each index link to every successful fetch of its detail page as soon as both have arrived.

    Page bodies are dropped before the stream-stream join, so its state holds only IDs and URLs.
    """
    fetches = arrivals.read(spark, schemas.SNAPSHOTS)
    index_links = extract_index_links(
        fetches.select("snapshot_id", "feed", "as_of", "role", "archived_at", "body"),
        links,
    )
    details = fetches.filter("role = 'detail' AND body IS NOT NULL").select(
        "feed",
        "as_of",
        "url",
        col("snapshot_id").alias("detail_id"),
        col("archived_at").alias("detail_at"),
    )
    joined_df = (
        deduplicate_stream(
            index_links.withColumnRenamed("href", "url").drop("role"),
            ["snapshot_id", "pos"],
        )
        .join(deduplicate_stream(details, ["detail_id"]), PAGE_KEY)
        .withColumn("complete_at", greatest("archived_at", "detail_at"))
        .select(*LINKED_PAGES.names)
    )
    return arrivals.start_stateful(
        spark,
        joined_df.writeStream.format("parquet").option("path", f"{out}/linked_pages"),
    )


def read_linked_pages(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, f"{out}/linked_pages", LINKED_PAGES)
