"""Data quality audits for sources, registry entries and schedules."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    lead,
    least,
    lit,
    max_by,
    shiftright,
    sort_array,
    try_multiply,
    when,
    year,
)

from gigboard.layouts import BUILT_IN
from gigboard.operators.grid import (
    CELL_KEY,
    CITY_RUN_KEY,
    MAX_ROWS,
    SLOT_KEY,
    upcoming_filter,
)
from gigboard.operators.runs import (
    SHOW_KEY,
    SOURCE_RUN_KEY,
    repartition_by_page,
    count_records,
    enabled,
    expected_runs,
    failed_runs,
    filter_valid_listings,
    filter_to_ok_runs,
    run_ok_flags,
    join_registry,
    deduplicate_listings,
)
from gigboard.workspace import task_count


def source_outages(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed or missing runs of an enabled source, with its recovery time."""
    source_window = Window.partitionBy("source").orderBy("as_of")
    return (
        expected_runs(listings, sources)
        .join(run_ok_flags(listings), SOURCE_RUN_KEY, "left")
        .withColumns(
            {
                "n_ok_before": count_if("ok").over(source_window),
                "next_as_of": lead("as_of").over(source_window),
            }
        )
        .filter("ok IS NOT TRUE")
        .groupBy("source", "n_ok_before")
        .agg(
            F.min("as_of").alias("first_run"),
            F.max("as_of").alias("last_run"),
            count("*").cast("int").alias("n_runs"),
            count("ok").cast("int").alias("n_failed"),
            max_by("next_as_of", "as_of").alias("recovered_at"),
        )
        .drop("n_ok_before")
    )


def source_volume_drops(
    listings: DataFrame, lookback: int = 7, min_runs: int = 3, min_ratio: float = 0.5
) -> DataFrame:
    """Compare each successful run's row count with the source's rolling median to detect silent data loss.

    `dropped` flags a run below `min_ratio` times that `baseline`, which is null with fewer than `min_runs` prior runs.
    """
    lookback_window = (
        Window.partitionBy("source").orderBy("as_of").rowsBetween(-lookback, -1)
    )
    sizes = col("sizes")
    n_runs = array_size("sizes")
    median = (
        get(sizes, shiftright(n_runs - 1, 1)) + get(sizes, shiftright(n_runs, 1))
    ) / 2
    return (
        count_records(filter_valid_listings(listings), *SOURCE_RUN_KEY)
        .join(failed_runs(listings), SOURCE_RUN_KEY, "left_anti")
        .withColumn("sizes", sort_array(collect_list("n_rows").over(lookback_window)))
        .select(
            *SOURCE_RUN_KEY,
            "n_rows",
            when(n_runs >= min_runs, median).alias("baseline")
        )
        .withColumn(
            "dropped", (col("n_rows") < col("baseline") * min_ratio).eqNullSafe(True)
        )
    )


def wrong_year_audit(listings: DataFrame, min_days_past: int = 180) -> DataFrame:
    """Find shows dated long before their run in the same year, most likely next year's shows listed without a year."""
    run_date = col("as_of").cast("date")
    is_suspect = (year("date") == year(run_date)) & (
        datediff(run_date, "date") > min_days_past
    )
    suspect_listings = (
        filter_valid_listings(listings)
        .filter(is_suspect)
        .select(*SHOW_KEY, "as_of")
        .distinct()
    )
    return suspect_listings.groupBy(*SHOW_KEY).agg(
        add_months("date", 12).alias("likely_date"),
        count("*").cast("int").alias("n_runs"),
        F.min("as_of").alias("first_run"),
        F.max("as_of").alias("last_run"),
    )


def registry_audit(
    sources: DataFrame,
    snapshots: DataFrame,
    listings: DataFrame,
    layouts: Collection[str] = tuple(BUILT_IN),
) -> DataFrame:
    """Return `(finding, subject, last_run)` for each conflict within the registry or with the archive or listings."""
    enabled_sources = enabled(sources)
    fetched_feeds, listed_sources = (
        df.groupBy(key).agg(F.max("as_of").alias("last_run"))
        for df, key in ((snapshots, "feed"), (listings, "source"))
    )

    def find_duplicates_in_city(column: str) -> DataFrame:
        duplicate_keys = (
            enabled_sources.groupBy("city", column).count().filter("count > 1")
        )
        return enabled_sources.join(duplicate_keys, ["city", column], "left_semi")

    invalid_sources = {
        "unknown_layout": enabled_sources.filter(~col("layout").isin(*layouts)),
        "never_fetched": enabled_sources.join(fetched_feeds, "feed", "left_anti"),
        "ordinal_clash": find_duplicates_in_city("ordinal"),
        "venue_clash": find_duplicates_in_city("venue"),
    }
    null_timestamp = lit(None).cast("timestamp_ntz")
    findings = [
        *(
            df.select(lit(name), "source", null_timestamp)
            for name, df in invalid_sources.items()
        ),
        fetched_feeds.join(sources, "feed", "left_anti").select(
            lit("unregistered_feed"), "feed", "last_run"
        ),
        listed_sources.join(sources, "source", "left_anti").select(
            lit("unregistered_source"), "source", "last_run"
        ),
    ]
    return reduce(DataFrame.union, findings).toDF("finding", "subject", "last_run")


def grid_size_audit(
    listings: DataFrame, sources: DataFrame, limit: int = MAX_ROWS
) -> DataFrame:
    """Report each schedule's untruncated row count and the last date shown within `limit` rows.

    Row counts are computed by multiplication, without expanding the cross product. If the total overflows a long,
    `n_rows` and `n_hidden` are null; the other columns remain exact.
    """

    def try_product(counts: Column) -> Column:
        return aggregate(
            counts, lit(1).cast("long"), lambda acc, x: try_multiply(acc, x)
        )

    shows = repartition_by_page(
        upcoming_filter(filter_to_ok_runs(listings)), task_count(listings)
    )
    cell_counts = deduplicate_listings(shows, *CELL_KEY).groupBy(*CELL_KEY).count()
    conflict_counts = collect_list(when(col("count") > 1, col("count")))
    slot_sizes = (
        join_registry(cell_counts, sources, "city")
        .groupBy(*SLOT_KEY)
        .agg(try_product(conflict_counts).alias("size"))
    )
    daily_totals = slot_sizes.groupBy(*CITY_RUN_KEY, "date").agg(
        count("*").alias("slots"),
        count_if(~col("size").eqNullSafe(1)).alias("clashes"),
        F.sum(col("size").cast("decimal(19, 0)")).alias("size"),
        bool_or(col("size").isNull()).alias("overflows"),
    )
    n_rows = when(~bool_or("overflows"), F.sum("size").try_cast("long"))
    running_total = F.sum("size").over(
        Window.partitionBy(*CITY_RUN_KEY).orderBy("date")
    )
    return (
        daily_totals.withColumn("full", col("overflows") | (running_total >= limit))
        .groupBy(*CITY_RUN_KEY)
        .agg(
            F.sum("slots").alias("n_slots"),
            F.sum("clashes").alias("n_clashes"),
            n_rows.alias("n_rows"),
            (n_rows - least(n_rows, lit(limit))).alias("n_hidden"),
            F.max("date").alias("last_date"),
            coalesce(F.min(when(col("full"), col("date"))), F.max("date")).alias(
                "last_shown"
            ),
        )
    )
