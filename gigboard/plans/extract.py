"""Extract listings from the page archive and quarantine failed pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gigboard import schemas
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.operators.extraction import assemble_listings, parse_pages
from gigboard.sources.archive import read_archive
from gigboard.sources.files import make_folder
from gigboard.sources.store import StoredTable
from gigboard.sources.tables import resolve_run, read_table, list_run_keys
from gigboard.workspace import materialize


def run_extraction(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    run: datetime | None = None,
    layouts: Layouts = BUILT_IN,
) -> DataFrame:
    """Extract one run, or all runs by default, and return the stored rows.

    `out/listings` is the input to every job that reads listings. It includes failed pages alongside the shows, so
    downstream jobs can detect incomplete calendars. `out/quarantine` holds a copy of the failed pages, with the reason
    in `error`. Both are partitioned by run, and only the partitions of the extracted runs are overwritten.
    """
    snapshots = read_archive(spark, archive, run and resolve_run(spark, archive, run))
    sources = read_table(spark, registry, schemas.SOURCES)
    run_keys = list_run_keys(snapshots)
    extracted = assemble_listings(
        materialize(parse_pages(snapshots, sources, layouts)), sources, layouts
    )

    listings_table = StoredTable.by_run(
        spark, make_folder(spark, f"{out}/listings"), schemas.EXTRACTED
    )
    listings_table.overwrite(extracted, run_keys)
    stored_listings = listings_table.read(run_keys)
    StoredTable.by_run(spark, f"{out}/quarantine", schemas.EXTRACTED).overwrite(
        stored_listings.filter("failed"), run_keys
    )
    return stored_listings
