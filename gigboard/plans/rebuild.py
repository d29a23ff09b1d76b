"""Rebuild all outputs derived from the page archive by running extraction and then the downstream listing jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode
from pyspark.sql.types import DecimalType

from gigboard import schemas
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.operators.grid import (
    CITY_RUN_KEY,
    latest_schedule_columns,
    assign_column_numbers,
    restore_schedules,
)
from gigboard.operators.runs import SOURCE_RUN_KEY, join_registry
from gigboard.plans.backfill import fingerprint, run_backfill
from gigboard.plans.cleaning import run_source_report
from gigboard.plans.current import restate_current_listings
from gigboard.plans.extract import run_extraction
from gigboard.plans.history import restate_listing_history
from gigboard.sources.archive import read_archive
from gigboard.sources.files import read_json_metadata, write_note
from gigboard.sources.grid_files import BLANK, grid_csv_sink, fill_missing_schedules
from gigboard.sources.snapshots import CRAWL_KEY, PAGE_KEY
from gigboard.sources.store import BUCKETS, StoredTable, save
from gigboard.sources.tables import read_table, list_run_keys
from gigboard.workspace import stage

_CRAWLS = schemas.schema(
    feed=schemas.TEXT, as_of=schemas.WALL_CLOCK, pages=DecimalType(38, 0)
)
_NOTE = "_built.json"


class Inputs(NamedTuple):
    """The inputs of a build: the source registry and a fingerprint of each crawl's current pages."""

    sources: DataFrame
    crawls: DataFrame

    @classmethod
    def of(cls, snapshots: DataFrame, sources: DataFrame) -> "Inputs":
        """Fingerprint each crawl. Snapshots with the same id are identical, so page bodies are not read."""
        latest_snapshots = snapshots.groupBy(*PAGE_KEY).agg(
            F.max("snapshot_id").alias("snapshot_id")
        )
        return cls(
            sources,
            stage(
                latest_snapshots.groupBy(*CRAWL_KEY).agg(
                    fingerprint(latest_snapshots).alias("pages")
                ),
                "crawls",
            ),
        )


class DerivedOutputs(NamedTuple):
    """The stored outputs derived from the listings, plus the `columns` of all schedules."""

    report: DataFrame
    columns: DataFrame
    grids: DataFrame
    current: DataFrame
    history: DataFrame

    def with_counts(self, runs: DataFrame) -> DataFrame:
        """Add each run's count of current listings (`n_current`) and of history intervals it opened (`n_opened`)."""
        opened_intervals = self.history.withColumnRenamed("valid_from", "as_of")
        return (
            runs.join(
                _count_by_key(self.current, SOURCE_RUN_KEY, "n_current"),
                SOURCE_RUN_KEY,
                "left",
            )
            .join(
                _count_by_key(opened_intervals, SOURCE_RUN_KEY, "n_opened"),
                SOURCE_RUN_KEY,
                "left",
            )
            .fillna(0, ["n_current", "n_opened"])
        )


class Outputs:
    """The output folder of a rebuild. Every job that modifies it ends by committing its inputs as a new `revision`."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self._spark = spark
        self._folder = folder
        self._buckets = buckets
        self.revision = read_json_metadata(spark, f"{folder}/{_NOTE}").get(
            "revision", 0
        )
        self.next_revision = f"{folder}/revisions/{self.revision + 1}"
        self.listings = StoredTable.by_run(
            spark, f"{folder}/listings", schemas.EXTRACTED
        )
        self.quarantine = StoredTable.by_run(
            spark, f"{folder}/quarantine", schemas.EXTRACTED
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Outputs":
        """Open the outputs of a completed rebuild. Raise `ValueError` for any other folder."""
        metadata = read_json_metadata(spark, f"{folder}/{_NOTE}")
        if "buckets" not in metadata:
            raise ValueError(f"{folder} holds no finished rebuild.")
        return cls(spark, folder, metadata["buckets"])

    def built_from(self) -> Inputs:
        revision_path = f"{self._folder}/revisions/{self.revision}"
        table_schemas = {"sources": schemas.SOURCES, "crawls": _CRAWLS}
        return Inputs(
            *(
                read_table(self._spark, f"{revision_path}/{name}", schema)
                for name, schema in table_schemas.items()
            )
        )

    def invalidate(self) -> None:
        """Mark the folder as incomplete, so that `open` fails until the next `commit`."""
        write_note(self._spark, f"{self._folder}/{_NOTE}", {"revision": self.revision})

    def commit(self, inputs: Inputs) -> None:
        for name, table in inputs._asdict().items():
            save(table, f"{self.next_revision}/{name}")
        write_note(
            self._spark,
            f"{self._folder}/{_NOTE}",
            {"revision": self.revision + 1, "buckets": self._buckets},
        )

    def derive(
        self,
        registry: str,
        cities: DataFrame,
        affected_sources: DataFrame | None = None,
    ) -> DerivedOutputs:
        """Refresh the downstream outputs after the stored listings changed for `affected_sources` (all by default).

        Publishes the latest schedule for each of `cities`, or a header-only file if it has none. Schedules are read
        from the grids, and successful runs from the report, to avoid recomputing either from the listings.
        """
        spark, out = self._spark, self._folder
        listings = read_table(spark, self.listings.path, schemas.LISTINGS)
        sources = read_table(spark, registry, schemas.SOURCES)
        report = run_source_report(listings, sources, out).drop("first_error")
        successful_runs = report.filter("status = 'ok'")
        columns = stage(
            assign_column_numbers(
                join_registry(successful_runs, sources, "venue", "ordinal"),
                CITY_RUN_KEY,
            ),
            "columns",
        )

        grids = run_backfill(spark, self.listings.path, registry, out, retract=True)
        latest_schedules = restore_schedules(
            grids, latest_schedule_columns(columns.join(cities, "city", "semi"))
        )
        grid_csv_sink(
            fill_missing_schedules(cities.distinct(), latest_schedules), f"{out}/csv"
        )
        return DerivedOutputs(
            report,
            columns,
            grids,
            restate_current_listings(
                listings,
                affected_sources,
                f"{out}/current",
                self._buckets,
                successful_runs,
            ),
            restate_listing_history(
                listings, affected_sources, out, self._buckets, successful_runs
            ),
        )


def rebuild_from_archive(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    layouts: Layouts = BUILT_IN,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Write `listings` under `out`, then derive `report`, `grids`, `current`, `history` and each city's `csv` from them.

    Returns the report row of each enabled source and run, joined with statistics from the other outputs: `column_no`
    and `n_cells` in the schedule, `n_current` current listings and `n_opened` history intervals.

    This is a full refresh: it replaces all earlier data in these tables and removes runs no longer in the archive.
    """
    outputs = Outputs(spark, out, buckets)
    inputs = Inputs.of(
        read_archive(spark, archive), read_table(spark, registry, schemas.SOURCES)
    )
    all_sources = (
        inputs.sources.union(outputs.built_from().sources)
        if outputs.revision
        else inputs.sources
    )
    outputs.invalidate()
    run_extraction(spark, archive, registry, out, layouts=layouts)
    run_keys = set(list_run_keys(inputs.crawls))
    for table in (outputs.listings, outputs.quarantine):
        table.overwrite(table.read([]), table.partitions() - run_keys)
    derived = outputs.derive(registry, all_sources.select("city"))
    outputs.commit(inputs)

    column_key = [*CITY_RUN_KEY, "column_no"]
    cells = derived.grids.select(*CITY_RUN_KEY, posexplode("cells").alias("at", "cell"))
    cell_counts = _count_by_key(
        cells.withColumn("column_no", col("at") + 1).filter(col("cell") != BLANK),
        column_key,
        "n_cells",
    )
    columns = derived.columns.join(cell_counts, column_key, "left").select(
        *SOURCE_RUN_KEY, "column_no", "n_cells"
    )
    return derived.with_counts(
        derived.report.join(columns, SOURCE_RUN_KEY, "left").fillna({"n_cells": 0})
    )


def _count_by_key(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    return rows.groupBy(*key).agg(count("*").alias(name))
