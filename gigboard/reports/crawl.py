"""Reports on the page archive: crawl metrics and site changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    lower,
    make_dt_interval,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from gigboard.functions.arrays import collect_sorted_list
from gigboard.functions.text import SPACE, strip_text
from gigboard.layouts.calendars import SHARED_ROOM_EVENT
from gigboard.markup import Attribute, Each, First, Match, is_html, select_markup
from gigboard.operators.runs import explode_run_comparisons, with_neighbour_runs
from gigboard.sources.snapshots import (
    CRAWL_KEY,
    PAGE_KEY,
    mask_bodies_unless,
    current_listing_pages,
    filter_by_layout,
)
from gigboard.workspace import materialize


def run_duration_report(snapshots: DataFrame) -> DataFrame:
    """Report each run's duration, failed and repeated fetch counts, and slowest feed."""
    fetches = snapshots.selectExpr(
        "snapshot_id", *PAGE_KEY, "fetched_at", "body IS NULL AS failed"
    ).distinct()
    crawls = fetches.groupBy(*CRAWL_KEY).agg(
        count("*").alias("fetches"),
        count_if("failed").alias("failures"),
        count_distinct("url").alias("pages"),
        F.min("fetched_at").alias("began"),
        F.max("fetched_at").alias("ended"),
    )
    duration_desc_key = struct(col("began") - col("ended"), "feed")
    elapsed = (
        (F.max("ended") - col("as_of"))
        .cast("interval second")
        .cast("decimal(24, 6)")
        .cast("double")
    )
    return crawls.groupBy("as_of").agg(
        F.sum("fetches").alias("n_fetches"),
        F.sum("failures").alias("n_failed"),
        count("*").alias("n_feeds"),
        (F.sum("fetches") - F.sum("pages")).alias("n_refetches"),
        F.max("ended").alias("finished_at"),
        elapsed.alias("elapsed_seconds"),
        F.min(duration_desc_key)["feed"].alias("slowest_feed"),
    )


def extraction_failures(extracted: DataFrame) -> DataFrame:
    """Count failed pages and sources per run, layout and error, to tell a broken extractor from a broken site."""
    return (
        extracted.filter("failed")
        .groupBy("as_of", "layout", "error")
        .agg(
            count_distinct("snapshot_id").alias("n_pages"),
            count_distinct("source").alias("n_sources"),
            F.min("snapshot_id").alias("example_page"),
        )
    )


def stale_pages(snapshots: DataFrame, stale_hours: int = 48) -> DataFrame:
    """Count each calendar page's changes between runs and flag pages unchanged for at least `stale_hours`.

    Page bodies are hashed with SHA-256 at scan time, so they are never shuffled.
    """
    digests = snapshots.select(
        "snapshot_id", *PAGE_KEY, "role", unhex(sha2("body", 256)).alias("digest")
    )
    previous_digest = lag("digest").over(
        Window.partitionBy("feed", "url").orderBy("as_of")
    )
    stale_at = col("unchanged_since") + make_dt_interval(hours=lit(stale_hours))
    return (
        current_listing_pages(digests)
        .filter("digest IS NOT NULL")
        .withColumn("changed", col("digest") != previous_digest)
        .groupBy("feed", "url")
        .agg(
            count("*").cast("int").alias("n_runs"),
            count_if("changed").cast("int").alias("n_changes"),
            F.max("as_of").alias("last_run"),
            coalesce(F.max(when(col("changed"), col("as_of"))), F.min("as_of")).alias(
                "unchanged_since"
            ),
        )
        .withColumn("stale", col("last_run") >= stale_at)
    )


def layout_drift(snapshots: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return the CSS class names that each feed `lost` and `gained` since its previous run.

    A feed is flagged as `redesigned` if the Jaccard `similarity` of the two sets is below `min_similarity`.
    """
    pages = mask_bodies_unless(
        snapshots, (col("role") == "listing") & is_html(col("body"))
    )
    page_classes = select_markup(
        pages, {"classes": Each(Match(contains={"class": ""}), Attribute("class"))}
    )
    tokens = array_remove(
        split(array_join(array_distinct("classes"), " "), f"{SPACE}+"), ""
    )
    current = current_listing_pages(
        page_classes.withColumn("classes", array_distinct(tokens))
    )
    crawl_tokens = materialize(
        current.select(*CRAWL_KEY, explode("classes").alias("token")).distinct()
    )
    runs = with_neighbour_runs(crawl_tokens.select(*CRAWL_KEY).distinct(), owner="feed")

    comparison_key = [*CRAWL_KEY, "previous_as_of"]
    token_presence = (
        explode_run_comparisons(crawl_tokens.join(runs, CRAWL_KEY))
        .groupBy(*comparison_key, "token")
        .agg(
            bool_or(~col("is_later")).alias("before"),
            bool_or("is_later").alias("after"),
        )
    )

    def collect_missing_tokens(presence_col: str) -> Column:
        return collect_sorted_list(when(~col(presence_col), col("token")))

    similarity = count_if(col("before") & col("after")) / count("*")
    return (
        token_presence.groupBy(*comparison_key)
        .agg(
            collect_missing_tokens("after").alias("lost"),
            collect_missing_tokens("before").alias("gained"),
            similarity.alias("similarity"),
        )
        .withColumn("redesigned", col("similarity") < min_similarity)
    )


def unregistered_clubs(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Find clubs on shared calendars that match no registered venue, suggesting any case-insensitive match."""
    pages = mask_bodies_unless(
        filter_by_layout(snapshots, sources, "shared_rooms"), col("role") == "listing"
    )
    club_names = current_listing_pages(
        select_markup(pages, {"names": Each(SHARED_ROOM_EVENT, First(Match("div")))})
    )
    clubs = (
        club_names.select(*CRAWL_KEY, explode(array_compact("names")).alias("name"))
        .groupBy("feed", strip_text(col("name")).alias("club"))
        .agg(
            count("*").alias("n_events"),
            count_distinct("as_of").cast("int").alias("n_runs"),
            F.max("as_of").alias("last_run"),
        )
    )
    lowercase_venue_lookup = sources.groupBy(
        "feed", lower("venue").alias("folded")
    ).agg(F.min("source").alias("likely_source"))
    return (
        clubs.join(
            sources.select("feed", col("venue").alias("club")),
            ["feed", "club"],
            "left_anti",
        )
        .withColumn("folded", lower("club"))
        .join(lowercase_venue_lookup, ["feed", "folded"], "left")
        .drop("folded")
    )
