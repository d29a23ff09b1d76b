"""Incrementally restate the outputs of a rebuild in place after late-arriving pages or registry changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from gigboard import schemas
from gigboard.functions.bloom import BloomFilter
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.operators.extraction import extract_listings
from gigboard.operators.runs import (
    SHOW_KEY,
    SOURCE_RUN_KEY,
    enabled,
    expected_runs,
    run_ok_flags,
)
from gigboard.plans.rebuild import Inputs, Outputs
from gigboard.schemas import DATE, INT, LONG, TEXT, WALL_CLOCK, schema
from gigboard.sources.archive import read_archive
from gigboard.sources.snapshots import CRAWL_KEY
from gigboard.sources.store import StoredTable, empty_table, save
from gigboard.sources.tables import read_table
from gigboard.workspace import stage

CORRECTIONS = schema(
    source=TEXT,
    as_of=WALL_CLOCK,
    city=TEXT,
    old_status=TEXT,
    new_status=TEXT,
    n_added=LONG,
    n_retracted=LONG,
    n_current=LONG,
    n_opened=LONG,
)
# Output state of a source run: one status row, plus one row per distinct show if the status is ok.
RUN_FACTS = schema(
    source=TEXT, as_of=WALL_CLOCK, status=TEXT, date=DATE, start_minute=INT, title=TEXT
)


def restate_outputs(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    layouts: Layouts = BUILT_IN,
) -> DataFrame:
    """Update the outputs of an earlier rebuild to match a full rebuild, and return the `CORRECTIONS` rows.

    Returns one row per source and run whose status (`disabled`, `failed`, `empty` or `ok`) or shows changed. A source
    removed from the registry counts as disabled. Corrections are stored in `out/corrections`, partitioned by revision.

    A crawl is reparsed only if its current pages or its source's registry row changed; if there are no such crawls,
    nothing is written. Rerun an interrupted job to resume it. `layouts` must match those used for the rebuild. Changes
    to layout code cannot be detected and require a full rebuild.
    """
    outputs = Outputs.open(spark, out)
    snapshots = read_archive(spark, archive)
    old = outputs.built_from()
    new = Inputs.of(snapshots, read_table(spark, registry, schemas.SOURCES))
    outputs.listings.recover()

    # Back up the old run facts first, since a retry cannot read them from the outputs once they are overwritten.
    backup = StoredTable.by_run(spark, f"{outputs.next_revision}/replaced", RUN_FACTS)
    runs_to_back_up = stage(
        _find_stale_runs(old, new).join(
            _runs_with_status(backup.read()), SOURCE_RUN_KEY, "anti"
        ),
        "stale-runs",
    )
    backup.append(
        _build_run_facts(runs_to_back_up, old.sources, outputs.listings.read()),
        backup.partitions_of(runs_to_back_up),
    )
    if not backup.partitions():
        return empty_table(spark, CORRECTIONS)

    stale_runs = stage(_runs_with_status(backup.read()), "stale-runs")
    new_listings = outputs.listings.replace(
        stale_runs, _extract_runs(stale_runs, snapshots, new.sources, layouts)
    )
    outputs.quarantine.replace(stale_runs, new_listings.filter("failed"))
    affected_sources = stage(stale_runs.select("source").distinct(), "affected-sources")
    affected_cities = (
        old.sources.union(new.sources)
        .join(affected_sources, "source", "semi")
        .select("city")
    )
    derived = outputs.derive(registry, affected_cities, affected_sources)

    changes = _diff_run_facts(
        backup.read(),
        _build_run_facts(stale_runs, new.sources, outputs.listings.read()),
    )
    source_cities = new.sources.unionByName(
        old.sources.join(new.sources, "source", "anti")
    ).select("source", "city")
    corrections = derived.with_counts(changes.join(source_cities, "source")).select(
        *CORRECTIONS.names
    )
    saved_corrections = save(
        corrections, f"{out}/corrections/revision={outputs.revision + 1}"
    )
    outputs.commit(new)
    return saved_corrections


def _find_stale_runs(old: Inputs, new: Inputs) -> DataFrame:
    """Return all runs of sources whose registry row changed, plus the source runs whose crawl changed."""

    def symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
        return before.union(after).groupBy(*before.columns).count().filter("count = 1")

    changed_sources = symmetric_difference(old.sources, new.sources).withColumn(
        "enabled", lit(True)
    )
    changed_runs = (
        symmetric_difference(old.crawls, new.crawls)
        .join(enabled(new.sources), "feed")
        .select(*SOURCE_RUN_KEY)
    )
    return (
        expected_runs(old.crawls.union(new.crawls), changed_sources)
        .drop("city")
        .union(changed_runs)
        .distinct()
    )


def _extract_runs(
    runs: DataFrame, snapshots: DataFrame, sources: DataFrame, layouts: Layouts
) -> DataFrame:
    crawl_filter = BloomFilter(runs.join(enabled(sources), "source").select(*CRAWL_KEY))
    return extract_listings(crawl_filter.sift(snapshots), sources, layouts).join(
        runs, SOURCE_RUN_KEY, "semi"
    )


def _build_run_facts(
    runs: DataFrame, sources: DataFrame, listings: DataFrame
) -> DataFrame:
    """Build the `RUN_FACTS` rows for the given runs from the stored listings."""
    run_flags = stage(
        runs.join(run_ok_flags(listings), SOURCE_RUN_KEY, "left"), "verdicts"
    )
    ok = col("ok")
    status = (
        when(col("enabled").isNull(), "disabled")
        .when(~ok, "failed")
        .when(ok, "ok")
        .otherwise("empty")
    )
    statuses = run_flags.join(enabled(sources), "source", "left")
    # The join's shuffle also co-locates duplicate shows, so distinct() needs no second shuffle.
    shows = (
        listings.select("as_of", *SHOW_KEY)
        .join(run_flags.filter(ok).hint("shuffle_hash"), SOURCE_RUN_KEY, "semi")
        .distinct()
    )
    return statuses.select(*SOURCE_RUN_KEY, status.alias("status")).unionByName(
        shows, allowMissingColumns=True
    )


def _runs_with_status(run_facts: DataFrame) -> DataFrame:
    return run_facts.filter("status IS NOT NULL").select(*SOURCE_RUN_KEY)


def _diff_run_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the runs whose facts changed. Rows are weighted -1 before and +1 after, so unchanged rows cancel out."""
    signed_facts = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    sign = col("sign")
    status_signs = {"old_status": -1, "new_status": 1}
    status_aggs = (
        F.max(when(sign == value, col("status"))).alias(name)
        for name, value in status_signs.items()
    )
    return (
        signed_facts.groupBy("as_of", *SHOW_KEY)
        .agg(*status_aggs, F.sum(sign).alias("sign"))
        .groupBy(*SOURCE_RUN_KEY)
        .agg(
            *(F.max(name).alias(name) for name in status_signs),
            count_if(sign > 0).alias("n_added"),
            count_if(sign < 0).alias("n_retracted"),
        )
        .filter("old_status != new_status OR n_added + n_retracted > 0")
    )
