"""Link depth of each page in a crawl, measured from the crawl's listing pages."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit

from gigboard.markup import Attribute, Each, Match, is_html, select_markup
from gigboard.schemas import INT, LONG, schema
from gigboard.sources.snapshots import (
    CRAWL_KEY,
    PAGE_KEY,
    mask_bodies_unless,
    current_pages,
)
from gigboard.workspace import scratch_folder, stage

_DEPTH_SCHEMA = schema(snapshot_id=LONG, depth=INT)


def page_reachability(snapshots: DataFrame) -> DataFrame:
    """Return each current page's shortest link `depth` from a listing page: 0 for listings, null if unreachable."""
    fetches = mask_bodies_unless(snapshots, is_html(col("body")))
    pages = stage(
        current_pages(
            select_markup(fetches, {"hrefs": Each(Match("a"), Attribute("href"))})
        ),
        "pages",
    )
    targets = pages.filter("role != 'listing'").select(
        *PAGE_KEY, col("snapshot_id").alias("target")
    )
    url = explode(array_distinct("hrefs"))
    links = pages.select(
        *CRAWL_KEY, col("snapshot_id").alias("origin"), url.alias("url")
    )
    depths = _breadth_first_search(
        pages.filter("role = 'listing'").select("snapshot_id"),
        links.join(targets, PAGE_KEY),
    )
    return pages.join(depths, "snapshot_id", "left").select(
        "snapshot_id", *CRAWL_KEY, "depth"
    )


def _breadth_first_search(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search over all crawls at once, using page-level joins, until the frontier is empty.

    Each iteration prunes the edges into and out of the current level, so later ones only process unexplored edges.
    """
    reader = edges.sparkSession.read.schema(_DEPTH_SCHEMA)
    depths_path = scratch_folder(edges.sparkSession, "depths")
    for depth in itertools.count():
        frontier.toDF("snapshot_id").withColumn("depth", lit(depth)).write.parquet(
            f"{depths_path}/{depth}"
        )
        level = reader.parquet(f"{depths_path}/{depth}").select("snapshot_id")
        if level.isEmpty():
            return reader.option("recursiveFileLookup", True).parquet(depths_path)
        edges = stage(
            edges.join(level.toDF("target"), "target", "anti").select(
                "origin", "target"
            ),
            "links",
        )
        frontier = (
            edges.join(level.toDF("origin"), "origin", "semi")
            .select("target")
            .distinct()
        )
        edges = edges.join(level.toDF("origin"), "origin", "anti")
