"""Recover the listings of clubs whose site was redesigned.

A redesign changes a site's markup but not its programme or usual set times. The shows from its last successful run
can therefore serve as labels for the new pages, whether those are HTML, JSON, or an index with a detail page per show.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    json_object_keys,
    lit,
    split,
    when,
)

from gigboard import schemas
from gigboard.functions.bloom import BloomFilter
from gigboard.functions.text import SPACE, normalize_title
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.markup import Attribute, Each, Match, is_html, select_markup
from gigboard.models.induction import Induction, lacking_rule, page_cells
from gigboard.operators.extraction import assemble_listings, parse_pages
from gigboard.operators.runs import SOURCE_RUN_KEY, enabled
from gigboard.sources.archive import read_archive
from gigboard.sources.snapshots import (
    CRAWL_KEY,
    mask_bodies_unless,
    current_listing_pages,
)
from gigboard.sources.store import save
from gigboard.sources.tables import read_table
from gigboard.workspace import prepare_for_skew_join, stage

# A run counts as redesigned only if its markup tokens' Jaccard similarity to the last successful run's is below this.
MAX_SIMILARITY = 0.5

_SET_KEY = ["date", "start_minute", "title"]


def recover_redesigned_runs(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    layouts: Layouts = BUILT_IN,
) -> DataFrame:
    """Write the distinct sets of every redesigned run of an enabled source to `out/shows`, and return them.

    Titles are normalized. On a shared calendar, each source gets only the shows for its own venue. A run's rows never
    depend on later runs. `out/unrecovered` lists the redesigned runs that yielded no shows, each with a `reason`, and
    `out/layouts` holds each feed's latest inferred layout for the nightly job.
    """
    snapshots = read_archive(spark, archive)
    sources = enabled(read_table(spark, registry, schemas.SOURCES))
    parsed_pages = stage(parse_pages(snapshots, sources, layouts), "readings")
    broken_runs = stage(
        _find_broken_runs(parsed_pages, sources, layouts), "broken-runs"
    )
    redesigned_runs = stage(
        _filter_redesigned_runs(broken_runs, snapshots), "redesigned-runs"
    )
    labels = stage(_expected_values(redesigned_runs, parsed_pages), "known-values")

    crawls = prepare_for_skew_join(redesigned_runs.select(*CRAWL_KEY).distinct())
    pages = stage(
        page_cells(BloomFilter(crawls).sift(snapshots)).join(crawls, CRAWL_KEY, "semi"),
        "cells",
    )
    induction = Induction(pages, labels)

    # A calendar that named its clubs must still do so, or one club would be assigned every club's shows.
    shared_calendars = (
        labels.filter("field = 'club'").select(*CRAWL_KEY, "field").distinct()
    )
    club = when(col("field").isNotNull(), col("venue"))
    source_clubs = redesigned_runs.join(shared_calendars, CRAWL_KEY, "left").select(
        "source", *CRAWL_KEY, array(club).alias("club")
    )
    matched_shows = induction.shows.withColumn("club", array("club")).join(
        source_clubs, [*CRAWL_KEY, "club"]
    )
    shows = save(
        matched_shows.select(*SOURCE_RUN_KEY, *_SET_KEY).distinct(), f"{out}/shows"
    )

    recovered = shows.select(*SOURCE_RUN_KEY).distinct()
    unrecovered = redesigned_runs.join(recovered, SOURCE_RUN_KEY, "anti").join(
        induction.designs, CRAWL_KEY, "left"
    )
    reason = coalesce(lacking_rule(col("design")), lit("no whole record of this club"))
    save(
        unrecovered.select(*SOURCE_RUN_KEY, "feed", "last_ok", reason.alias("reason")),
        f"{out}/unrecovered",
    )
    induction.save_layouts(
        redesigned_runs.join(recovered, SOURCE_RUN_KEY, "semi"), f"{out}/layouts"
    )
    return shows


def _find_broken_runs(
    parsed_pages: DataFrame, sources: DataFrame, layouts: Layouts
) -> DataFrame:
    """Return the runs in which a source's layout extracts no shows, each with its last successful run as `last_ok`."""
    count_aggs = (
        count_if(~col("failed")).alias("n_shows"),
        count_if("failed").alias("n_failed"),
    )
    run_counts = (
        assemble_listings(parsed_pages, sources, layouts)
        .groupBy(*SOURCE_RUN_KEY)
        .agg(*count_aggs)
    )
    crawled_runs = (
        parsed_pages.select(*CRAWL_KEY, "layout")
        .distinct()
        .join(sources, ["feed", "layout"])
    )
    last_ok = F.max(when(col("n_failed") == 0, col("as_of"))).over(
        Window.partitionBy("source").orderBy("as_of")
    )
    return (
        crawled_runs.join(run_counts, SOURCE_RUN_KEY, "left")
        .withColumn("last_ok", last_ok)
        .filter("last_ok IS NOT NULL AND coalesce(n_shows, 0) = 0")
        .select("source", "venue", "layout", *CRAWL_KEY, "last_ok")
    )


def _filter_redesigned_runs(broken_runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep the broken runs whose markup tokens mostly changed, indicating a redesign, not an outage or empty calendar."""
    comparison_key = [*CRAWL_KEY, "last_ok"]
    compared_crawls = (
        broken_runs.select(*comparison_key)
        .distinct()
        .withColumn("side", explode(array("as_of", "last_ok")))
    )
    candidate_snapshots = BloomFilter(
        compared_crawls.select("feed", col("side").alias("as_of"))
    ).sift(snapshots)
    is_new = col("side") == col("as_of")
    in_old_markup = col("before")
    in_new_markup = col("after")
    is_redesign = bool_or(~in_old_markup) & (
        count_if(in_old_markup & in_new_markup) < MAX_SIMILARITY * count("*")
    )
    comparisons = (
        _markup_tokens(candidate_snapshots)
        .withColumnRenamed("as_of", "side")
        .join(compared_crawls, ["feed", "side"])
        .groupBy(*comparison_key, "token")
        .agg(bool_or(~is_new).alias("before"), bool_or(is_new).alias("after"))
        .groupBy(*comparison_key)
        .agg(is_redesign.alias("differs"))
    )
    return broken_runs.join(comparisons.filter("differs"), comparison_key, "semi")


def _markup_tokens(snapshots: DataFrame) -> DataFrame:
    """Return the distinct `token`s of each crawl's listing pages: HTML class names and top-level JSON keys."""
    masked = mask_bodies_unless(snapshots, col("role") == "listing")
    html_body = when(is_html(col("body")), col("body"))
    with_json_keys = masked.withColumns(
        {"keys": when(html_body.isNull(), json_object_keys("body")), "body": html_body}
    )
    parsed = select_markup(
        with_json_keys,
        {"classes": Each(Match(contains={"class": ""}), Attribute("class"))},
    )
    classes = array_remove(
        split(array_join(array_distinct("classes"), " "), f"{SPACE}+"), ""
    )
    pages = parsed.withColumn("keys", array_distinct(coalesce(classes, "keys"))).drop(
        "classes"
    )
    return (
        current_listing_pages(pages)
        .select(*CRAWL_KEY, explode("keys").alias("token"))
        .distinct()
    )


def _expected_values(runs: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Return the values expected from the last successful run: its set times and clubs, and upcoming dates and titles.

    Past titles would cause false matches, because they persist in sections like "Heard here before".
    """

    def null_if_past(value: Column) -> Column:
        return when(col("date") >= col("as_of").cast("date"), value)

    previous_pages = parsed_pages.select(
        "feed", "layout", col("as_of").alias("last_ok"), "shows"
    )
    target_crawls = prepare_for_skew_join(
        runs.select(*CRAWL_KEY, "layout", "last_ok").distinct()
    )
    field_values = {
        "time": col("start_minute").cast("string"),
        "club": normalize_title(col("club")),
        "date": null_if_past(col("date").cast("string")),
        "title": null_if_past(normalize_title(col("title"))),
    }
    shows = previous_pages.join(target_crawls, ["feed", "layout", "last_ok"]).select(
        *CRAWL_KEY, inline("shows")
    )
    return (
        shows.withColumns(field_values)
        .unpivot(CRAWL_KEY, list(field_values), "field", "value")
        .dropna()
        .distinct()
    )
