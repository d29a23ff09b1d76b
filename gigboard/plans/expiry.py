"""Expire old crawls from the archive while retaining the pages of each enabled source's latest successful run."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, when

from gigboard import schemas
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.operators.extraction import extract_listings
from gigboard.operators.runs import latest_ok_runs, join_registry
from gigboard.sources.archive import open_archive_table
from gigboard.sources.snapshots import CRAWL_KEY, PAGE_KEY, current_pages
from gigboard.sources.tables import read_table, wall_clock
from gigboard.workspace import stage


def expire_archive(
    spark: SparkSession,
    archive: str,
    registry: str,
    retention: timedelta,
    layouts: Layouts = BUILT_IN,
) -> DataFrame:
    """Delete expired crawls from an archive written by `load_delivery`, and return each crawl's `verdict`.

    A crawl is `recent` if it is within `retention` of the latest run, otherwise `last_good` if it is an enabled
    source's latest successful run, otherwise `expired`. Pass the deployed `layouts`, or the sources that use them
    will have no successful run to retain. `n_pages` and `body_bytes` describe a crawl's current pages before expiry,
    and `n_left` counts those remaining. Runs with no expired crawl are not rewritten, and an interrupted expiry is
    completed by the next job that opens the archive.
    """
    if retention < timedelta(0):
        raise ValueError("The retention must not be negative.")
    table = open_archive_table(spark, archive)
    sources = read_table(spark, registry, schemas.SOURCES)
    pages = table.read()
    latest_as_of = pages.agg(F.max("as_of")).first()[0]
    is_recent = (
        col("as_of") >= wall_clock(latest_as_of - retention)
        if latest_as_of
        else lit(True)
    )

    # Most sources have a recent successful run, so older pages only need parsing for the remaining sources.
    recent_ok_runs = latest_ok_runs(
        extract_listings(pages.filter(is_recent), sources, layouts)
    )
    stale_sources = stage(
        sources.join(recent_ok_runs, "source", "anti"), "ailing-sources"
    )
    older_listings = extract_listings(pages.filter(~is_recent), stale_sources, layouts)
    last_good_runs = join_registry(
        latest_ok_runs(older_listings), stale_sources, "feed"
    )

    verdict = (
        when(is_recent, "recent")
        .when(col("is_last_good"), "last_good")
        .otherwise("expired")
    )
    crawls = stage(
        _crawl_sizes(pages)
        .join(
            last_good_runs.select(
                *CRAWL_KEY, lit(True).alias("is_last_good")
            ).distinct(),
            CRAWL_KEY,
            "left",
        )
        .select(*CRAWL_KEY, verdict.alias("verdict"), "n_pages", "body_bytes"),
        "crawls",
    )
    run_keys = table.partitions_of(crawls.filter("verdict = 'expired'"))
    table.rewrite(
        table.read(run_keys).join(
            crawls.filter("verdict != 'expired'"), CRAWL_KEY, "semi"
        ),
        run_keys,
    )

    remaining_counts = _crawl_sizes(table.read()).select(
        *CRAWL_KEY, col("n_pages").alias("n_left")
    )
    return stage(
        crawls.join(remaining_counts, CRAWL_KEY, "left").fillna({"n_left": 0}), "expiry"
    )


def _crawl_sizes(pages: DataFrame) -> DataFrame:
    sizes = pages.select(
        "snapshot_id", *PAGE_KEY, coalesce(octet_length("body"), lit(0)).alias("size")
    )
    return (
        current_pages(sizes)
        .groupBy(*CRAWL_KEY)
        .agg(count("*").alias("n_pages"), F.sum("size").alias("body_bytes"))
    )
