"""Parse archived JSON feeds into event rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when

from gigboard.functions.arrays import once
from gigboard.functions.bloom import BloomFilter
from gigboard.functions.dates import iso_wall_clock
from gigboard.functions.feeds import feed_events
from gigboard.sources.snapshots import PAGE_KEY, current_listing_pages, filter_by_feeds
from gigboard.sources.store import save
from gigboard.workspace import materialize


def json_feed_scan(
    snapshots: DataFrame, sources: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Return one row per event of every current JSON feed, with its local start time as `wall_clock`.

    Unparseable bodies yield no rows. If `output_dir` is set, their IDs and reasons go to `output_dir/quarantine`.
    Bodies are never shuffled: feeds that pass a Bloom filter are parsed during the scan, before the exact join.
    """
    json_feeds = sources.filter("layout = 'json_feed'").select("feed")
    candidates = BloomFilter(json_feeds).sift(snapshots)
    fetches = candidates.select(
        "snapshot_id",
        *PAGE_KEY,
        "role",
        col("body").isNotNull().alias("fetched"),
        once(feed_events(col("body"))).alias("events"),
    )
    pages = current_listing_pages(filter_by_feeds(fetches, json_feeds))
    if output_dir:
        pages = materialize(pages)
        reason = when(
            col("fetched"), "not a JSON object with an events array"
        ).otherwise("fetch failed")
        quarantine_df = pages.filter("events IS NULL").select(
            "snapshot_id", "feed", "as_of", reason.alias("reason")
        )
        save(quarantine_df, f"{output_dir}/quarantine")
    events = pages.select(
        "snapshot_id", "feed", "as_of", posexplode("events").alias("pos", "event")
    )
    return events.select(
        "snapshot_id",
        "feed",
        "as_of",
        "pos",
        "event.*",
        iso_wall_clock(col("event.start_at")).alias("wall_clock"),
    )
