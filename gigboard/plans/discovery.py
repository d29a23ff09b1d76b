"""Onboard clubs without writing extractors, by extracting shows from any site with no layout or labelled examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from gigboard import schemas
from gigboard.models.induction import Induction, lacking_rule, page_cells
from gigboard.sources.archive import read_archive
from gigboard.sources.snapshots import CRAWL_KEY
from gigboard.sources.store import save
from gigboard.sources.tables import read_table
from gigboard.workspace import prepare_for_skew_join, stage


def discover_calendars(
    spark: SparkSession, archive: str, registry: str, out: str
) -> DataFrame:
    """Extract shows from each crawl independently, write the distinct sets to `out/shows`, and return them.

    Titles are normalized, and `registered` flags feeds that some source references. `out/unread` lists the crawls that
    yielded no shows, each with a `reason`. `out/layouts` holds each feed's latest inferred layout for the nightly job.
    """
    pages = stage(page_cells(read_archive(spark, archive)), "cells")
    induction = Induction(pages)
    registered_feeds = (
        read_table(spark, registry, schemas.SOURCES)
        .select("feed", lit(True).alias("registered"))
        .distinct()
    )
    extracted = induction.shows.select(
        *CRAWL_KEY, "date", "start_minute", "title"
    ).join(prepare_for_skew_join(registered_feeds), "feed", "left")
    shows = save(extracted.fillna({"registered": False}).distinct(), f"{out}/shows")

    crawls = pages.groupBy(*CRAWL_KEY).agg(
        count("*").alias("n_pages"), count("cells.date").alias("n_fetched")
    )
    empty_crawls = crawls.join(
        shows.select(*CRAWL_KEY).distinct(), CRAWL_KEY, "anti"
    ).join(induction.designs, CRAWL_KEY, "left")
    reason = coalesce(
        when(col("n_fetched") == 0, "fetch failed"),
        lacking_rule(col("design")),
        lit("no whole record"),
    )
    save(
        empty_crawls.select(*CRAWL_KEY, "n_pages", reason.alias("reason")),
        f"{out}/unread",
    )
    induction.save_layouts(shows, f"{out}/layouts")
    return shows
