"""Backfill the schedule of every past run and city from stored listings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64

from gigboard import schemas
from gigboard.operators.grid import (
    MAX_ROWS,
    build_schedules,
    build_schedule_columns,
    flatten_schedules,
    summarise_runs,
)
from gigboard.sources.files import read_json_metadata, write_note
from gigboard.sources.store import StoredTable
from gigboard.sources.tables import collect_per_run, read_table, wall_clock
from gigboard.workspace import stage

log = logging.getLogger(__name__)


def run_backfill(
    spark: SparkSession,
    listings: str,
    registry: str,
    out: str,
    limit: int = MAX_ROWS,
    runs_per_step: int = 30,
    force: bool = False,
    retract: bool = False,
) -> DataFrame:
    """Write the grids of all runs to `out/grids`, partitioned by run, and return them.

    Runs are built in batches of `runs_per_step`, and each batch checkpoints a fingerprint of its runs' inputs.
    Later calls rebuild only runs whose listings, registry or limit changed, so an interrupted backfill resumes
    where it stopped. `force` rebuilds all runs. `retract` deletes the grids of runs that no longer have listings.
    """
    records = read_table(spark, listings, schemas.LISTINGS)
    sources = read_table(spark, registry, schemas.SOURCES)
    grids = StoredTable.by_run(spark, f"{out}/grids", schemas.GRID)
    checkpoint_path = f"{grids.path}/_finished.json"

    # Find usable sources and fingerprint the runs in one pass. The scraped venue is excluded as no schedule uses it.
    summary = stage(
        summarise_runs(records, fingerprint(records.drop("venue")).alias("content")),
        "runs",
    )
    config_fingerprint = f"{sources.agg(fingerprint(sources)).first()[0]}/{limit}/"
    runs = collect_per_run(
        summary,
        concat(lit(config_fingerprint), F.sum("content").cast("string")).alias(
            "built_from"
        ),
    )
    checkpoint = read_json_metadata(spark, checkpoint_path)
    if retract and (stale_run_keys := grids.partitions() - {run.key for run in runs}):
        checkpoint = {
            key: input_fingerprint
            for key, input_fingerprint in checkpoint.items()
            if key not in stale_run_keys
        }
        write_note(spark, checkpoint_path, checkpoint)
        grids.overwrite(grids.read([]), stale_run_keys)
    pending = [
        run for run in runs if force or checkpoint.get(run.key) != run.built_from
    ]
    log.info("Backfilling %d of %d runs", len(pending), len(runs))

    for start in range(0, len(pending), runs_per_step):
        batch = pending[start : start + runs_per_step]
        write_note(
            spark, checkpoint_path, checkpoint | {run.key: None for run in batch}
        )
        in_batch = col("as_of").isin(*(wall_clock(run.as_of) for run in batch))
        columns = build_schedule_columns(summary.filter(in_batch), sources)
        schedules = build_schedules(
            records.filter(in_batch),
            columns.hint("shuffle_hash"),
            limit,
            has_copies=True,
        )
        grids.overwrite(flatten_schedules(schedules), [run.key for run in batch])
        checkpoint |= {run.key: run.built_from for run in batch}
        write_note(spark, checkpoint_path, checkpoint)
    return grids.read([run.key for run in runs])


def fingerprint(df: DataFrame) -> Column:
    """Return an aggregate expression that computes an order-independent checksum of the rows."""
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    return F.sum(row_hash.cast("decimal(28, 0)"))
