"""Links between archived pages. Links are resolved only within the same feed and run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when

from gigboard.layouts.linked import INDEX_LINKS
from gigboard.markup import Selector, is_html, select_markup
from gigboard.sources.archive import join_page_columns
from gigboard.sources.snapshots import (
    CRAWL_KEY,
    PAGE_KEY,
    mask_bodies_unless,
    current_pages,
)
from gigboard.workspace import stage


def extract_index_links(
    pages: DataFrame, link_selector: Selector = INDEX_LINKS
) -> DataFrame:
    """Replace the body of each HTML listing page with one row per link, as `pos` and `href`."""
    index_pages = pages.filter((col("role") == "listing") & is_html(col("body")))
    parsed = select_markup(index_pages, {"links": link_selector})
    return parsed.select("*", posexplode("links").alias("pos", "href")).drop("links")


def link_detail_join(
    snapshots: DataFrame, link_selector: Selector = INDEX_LINKS
) -> DataFrame:
    """Join each index link to its current detail page, with a `status` of `ok`, `failed` (fetch error) or `missing`.

    Links are resolved to snapshot IDs before bodies are joined, so superseded and unlinked bodies are never shuffled.
    """
    masked_snapshots = mask_bodies_unless(
        snapshots, (col("role") == "listing") & is_html(col("body"))
    )
    pages = stage(
        current_pages(select_markup(masked_snapshots, {"links": link_selector})),
        "linked-pages",
    )
    links = pages.select(
        *CRAWL_KEY,
        col("snapshot_id").alias("index_id"),
        posexplode("links").alias("pos", "url")
    )
    details = pages.filter("role = 'detail'").select(*PAGE_KEY, "snapshot_id")
    joined = stage(links.join(details, PAGE_KEY, "left"), "links")

    is_missing = col("snapshot_id").isNull()
    with_bodies = join_page_columns(
        joined.filter(~is_missing), snapshots.filter("role = 'detail'"), "body"
    )
    status = (
        when(is_missing, "missing").when(col("body").isNull(), "failed").otherwise("ok")
    )
    return (
        with_bodies.unionByName(joined.filter(is_missing), allowMissingColumns=True)
        .select("index_id", "pos", "url", "snapshot_id", status, "body")
        .toDF("snapshot_id", "pos", "href", "detail_id", "status", "detail_body")
    )
