"""Roll out new extractors to the nightly run and report their impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, col, struct, when

from gigboard import schemas
from gigboard.functions.arrays import collect_sorted_list
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.operators.grid import CITY_RUN_KEY, build_schedules, nonempty_sources
from gigboard.operators.runs import join_registry
from gigboard.plans.nightly import run_nightly
from gigboard.sources.grid_files import with_published_text
from gigboard.sources.tables import read_table


def roll_out_layouts(
    spark: SparkSession,
    archive: str,
    registry: str,
    out: str,
    new_layouts: Layouts,
    deployed: Layouts = BUILT_IN,
) -> DataFrame:
    """Publish the latest run with `new_layouts` added, and return one row per published city.

    Sources that use a new layout are listed in `added` if they got a schedule column, or in `rejected` if they failed
    or had no shows. `old_rows` and `new_rows` are the schedule's row counts without and with the new layouts, and
    `csv_text` is read back from the city's file. Pages are parsed only once for both schedules.
    """
    if conflicts := sorted(set(new_layouts) & set(deployed)):
        raise ValueError(
            f"Layouts are already deployed as {', '.join(conflicts)}. Give the new ones names of their own."
        )
    nightly = run_nightly(
        spark, archive, registry, out, layouts={**deployed, **new_layouts}
    )
    sources = read_table(spark, registry, schemas.SOURCES)
    is_new = col("layout").isin(*new_layouts)
    is_ok = col("status") == "ok"
    baseline = build_schedules(
        nightly.listings, nonempty_sources(nightly.listings.filter(~is_new), sources)
    )

    def collect_new_sources(condition: Column) -> Column:
        return collect_sorted_list(
            when(is_new & condition, struct("ordinal", "source"))
        )["source"]

    city_summary = (
        join_registry(nightly.report, sources, "layout", "ordinal")
        .groupBy(*CITY_RUN_KEY)
        .agg(
            bool_or(is_ok).alias("published"),
            collect_new_sources(is_ok).alias("added"),
            collect_new_sources(~is_ok).alias("rejected"),
        )
        .filter("published")
        .drop("published")
        .join(
            baseline.select("city", array_size("rows").alias("old_rows")),
            "city",
            "left",
        )
        .join(
            nightly.grid.groupBy("city").agg(F.max("row_no").alias("new_rows")),
            "city",
            "left",
        )
        .fillna(0, ["old_rows", "new_rows"])
    )
    return with_published_text(city_summary, f"{out}/csv")
