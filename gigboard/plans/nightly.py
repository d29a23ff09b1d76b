"""Nightly job that builds and publishes every city's schedule from one run's archived pages."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, count, inline, lit

from gigboard import schemas
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.operators.extraction import extract_listings
from gigboard.operators.grid import (
    MAX_ROWS,
    SlotOrder,
    build_schedules,
    build_schedule_columns,
    flatten_schedules,
    summarise_runs,
)
from gigboard.operators.runs import (
    expected_runs,
    is_valid_listing,
    run_count_aggregates,
    with_run_status,
)
from gigboard.plans.publish import render_html_file
from gigboard.sources.archive import read_archive
from gigboard.sources.files import make_folder, write_text_files
from gigboard.sources.grid_files import render_csv_file
from gigboard.sources.store import save
from gigboard.sources.tables import resolve_run, read_table
from gigboard.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyRunResult:
    """Result of a nightly job: the extracted listings, the published rows and the status of each enabled source."""

    as_of: datetime | None
    started_at: datetime
    finished_at: datetime
    listings: DataFrame
    grid: DataFrame
    report: DataFrame

    @property
    def elapsed(self) -> timedelta:
        return self.finished_at - self.started_at


def run_nightly(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    run: datetime | None = None,
    layouts: Layouts = BUILT_IN,
    limit: int = MAX_ROWS,
    order: SlotOrder = "label",
) -> NightlyRunResult:
    """Publish the schedules of one run (the latest by default) to `out/csv` and `out/html`.

    A source with a failed page or no shows is omitted from the schedule and listed in `out/report`; other sources
    are unaffected. A city with no remaining sources keeps its previously published files.
    """
    started_at = datetime.now(UTC)
    log.info("Nightly job started at %s", started_at)
    run = resolve_run(spark, archive, run)
    snapshots = read_archive(spark, archive, run)
    sources = read_table(spark, registry, schemas.SOURCES)

    formats = {"csv": render_csv_file(), "html": render_html_file()}
    for folder in formats:
        make_folder(spark, f"{out}/{folder}")

    listings = materialize(extract_listings(snapshots, sources, layouts))
    summary = materialize(
        summarise_runs(listings, *run_count_aggregates(is_valid_listing()))
    )
    report = save(
        with_run_status(
            expected_runs(listings, sources, [run] if run else []), summary
        ),
        f"{out}/report",
    )
    _log_failures(report, f"{out}/report")

    schedules = materialize(
        build_schedules(
            listings, build_schedule_columns(summary, sources), limit, order
        )
    )
    files = [
        file.withField("name", concat(lit(f"{folder}/"), file["name"]))
        for folder, file in formats.items()
    ]
    write_text_files(schedules.select(inline(array(*files))), out)

    result = NightlyRunResult(
        run,
        started_at,
        datetime.now(UTC),
        listings,
        flatten_schedules(schedules),
        report,
    )
    log.info(
        "Nightly job for run %s finished at %s after %s",
        run,
        result.finished_at,
        result.elapsed,
    )
    return result


def _log_failures(report: DataFrame, report_path: str) -> None:
    """Log one warning per failure reason. Extraction has only a few distinct reasons, so collecting them is safe."""
    failures = (
        report.filter("status = 'failed'")
        .groupBy("first_error")
        .agg(count("*"), F.min("source"))
    )
    for reason, n_sources, example_source in failures.collect():
        log.warning(
            "Sources that failed with '%s': %d, such as %s. See %s",
            reason,
            n_sources,
            example_source,
            report_path,
        )
