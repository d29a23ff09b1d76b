"""Extraction of typed listings from archived pages.

`parse_pages` parses each page independently, covering all layouts in one pass. `assemble_listings` then resolves
links and joins the shows to their sources. Only the first step reads page bodies, so streaming jobs run it once
per fetch and repeat just the second when a run gains pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from gigboard import schemas
from gigboard.functions.arrays import non_empty, collect_sorted_list
from gigboard.functions.times import time_label
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.layouts.reader import apply_layouts
from gigboard.operators.runs import enabled
from gigboard.sources.archive import join_layout_routes
from gigboard.sources.snapshots import current_pages
from gigboard.workspace import materialize

_PAGE_COLUMNS = ["feed", "layout", "as_of", "snapshot_id"]


def extract_listings(
    snapshots: DataFrame, sources: DataFrame, layouts: Layouts = BUILT_IN
) -> DataFrame:
    """Return one `schemas.EXTRACTED` row per show of every enabled source whose layout is in `layouts`.

    Malformed page content never raises. A page with any error yields one row per source, with `failed` set and
    the reason in `error`. To add a layout, pass `{**BUILT_IN, "my_layout": Layout(...)}`.
    """
    pages = parse_pages(snapshots, sources, layouts)
    return assemble_listings(
        materialize(pages) if _follows_links(layouts) else pages, sources, layouts
    )


def parse_pages(
    snapshots: DataFrame, sources: DataFrame, layouts: Layouts = BUILT_IN
) -> DataFrame:
    """Return one row per current page and layout of its feed, with its `shows`, `links` or `error`.

    A page that its layout skips has none of the three, but still supersedes earlier fetches. Every fetch is
    parsed before any shuffle; only then is the current one selected and, in `assemble_listings`, joined to its
    sources. Until that join, a few pages may appear under a layout that no source of their feed uses.
    """
    routes = (
        _enabled_sources_for_layouts(sources, layouts)
        .select("feed", "layout")
        .distinct()
    )
    return current_pages(
        apply_layouts(join_layout_routes(snapshots, routes, layouts), layouts), "layout"
    )


def assemble_listings(
    pages: DataFrame,
    sources: DataFrame,
    layouts: Layouts = BUILT_IN,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build `extract_listings` rows from the current `parse_pages` rows, keeping the listing pages' `extra_cols`."""
    page_cols = list(dict.fromkeys([*_PAGE_COLUMNS, *extra_cols]))
    calendars = pages.filter("role = 'listing' AND links IS NULL").select(
        *page_cols, "shows", "error"
    )
    if _follows_links(layouts):
        calendars = calendars.unionByName(_join_detail_shows(pages, page_cols))

    # If a page names no club, all its shows share a join key, so they are shuffled and joined as one batch.
    has_club = exists("shows.club", lambda club: club.isNotNull())
    batched_shows = when(
        has_club, transform("shows", lambda show: array(show))
    ).otherwise(array("shows"))
    batches = calendars.filter(
        non_empty(col("shows")) | col("error").isNotNull()
    ).select(*page_cols, "error", posexplode(batched_shows).alias("parcel_no", "shows"))

    # A show matches its own club or, if it has none, every source of its feed. Each source gets a join key for
    # both cases, so even a calendar with many clubs uses an equi-join instead of comparing against every club.
    keyed_sources = _enabled_sources_for_layouts(sources, layouts).select(
        "feed",
        "layout",
        "source",
        "venue",
        explode(array(array(lit(None)), array("venue"))).alias("address"),
    )
    return (
        batches.withColumn("address", array(get("shows", 0)["club"]))
        .join(keyed_sources, ["feed", "layout", "address"])
        .select("*", posexplode_outer("shows").alias("show_no", "show"))
        .select(
            "*", "show.*", (col("parcel_no") + coalesce("show_no", lit(0))).alias("pos")
        )
        .withColumns(
            {
                "start_time": time_label(col("start_minute")),
                "failed": col("error").isNotNull(),
            }
        )
        .select(*schemas.EXTRACTED.names, *extra_cols)
    )


def _enabled_sources_for_layouts(sources: DataFrame, layouts: Layouts) -> DataFrame:
    return enabled(sources).filter(col("layout").isin(*layouts))


def _follows_links(layouts: Layouts) -> bool:
    return any(layout.links for layout in layouts.values())


def _join_detail_shows(pages: DataFrame, page_cols: Sequence[str]) -> DataFrame:
    """Return each index page with the shows from its detail pages, or the first error among them.

    The join key includes the link URL, so a feed with many pages is spread over all tasks. Each group in the
    subsequent aggregation is bounded by the links of one index page.
    """
    links = pages.select(*page_cols, posexplode("links").alias("link_no", "url"))
    details = pages.filter("role = 'detail'").select(
        "feed", "layout", "as_of", "url", "role", "shows", "error"
    )
    link_error = when(col("role").isNull(), "dead link").otherwise(
        concat(lit("detail page: "), "error")
    )
    index_pages = (
        links.join(details, ["feed", "layout", "as_of", "url"], "left")
        .groupBy(*page_cols)
        .agg(
            collect_sorted_list(
                struct("link_no", "shows", link_error.alias("fault"))
            ).alias("details")
        )
        .withColumn("error", get(array_compact("details.fault"), 0))
    )
    return index_pages.select(
        *page_cols,
        when(col("error").isNull(), flatten("details.shows")).alias("shows"),
        "error"
    )
