"""Jobs that publish schedules as CSV and render published schedules as HTML."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, inline, posexplode, struct

from gigboard import schemas
from gigboard.operators.display import (
    TABLE_CLASSES,
    date_rowspan,
    render_day_fragments,
    add_day_labels,
    render_schedule_html,
)
from gigboard.operators.grid import (
    CELL_KEY,
    MAX_ROWS,
    build_schedules,
    latest_schedule_columns,
    nonempty_sources,
)
from gigboard.operators.runs import (
    SOURCE_RUN_KEY,
    repartition_by_page,
    deduplicate_listings,
)
from gigboard.sources.files import city_file_name, make_folder, write_text_files
from gigboard.sources.grid_files import (
    grid_csv_sink,
    grid_scan_or_empty,
    latest_files_per_city,
    with_published_text,
)
from gigboard.sources.tables import read_table
from gigboard.workspace import materialize, repartition_to_cores, task_count


def publish_latest_grids(
    spark: SparkSession, listings: str, registry: str, out: str, limit: int = MAX_ROWS
) -> DataFrame:
    """Build each city's latest schedule from stored listings and write it to `out`, one CSV file per city.

    Returns `(city, as_of, n_rows, csv_text)`, with the text read back from the file.
    """
    make_folder(spark, out)
    records = read_table(spark, listings, schemas.LISTINGS)
    sources = read_table(spark, registry, schemas.SOURCES)
    columns = materialize(latest_schedule_columns(nonempty_sources(records, sources)))
    shows = deduplicate_listings(
        repartition_by_page(
            records.join(columns, SOURCE_RUN_KEY, "left_semi"), task_count(records)
        ),
        *CELL_KEY,
        "title",
    )
    schedules = materialize(build_schedules(shows, columns, limit))
    grid_csv_sink(schedules, out)
    return with_published_text(
        schedules.select("city", "as_of", array_size("rows").alias("n_rows")), out
    )


def render_html_file(classes: Sequence[str] = TABLE_CLASSES) -> Column:
    """Render a city's schedule as an HTML page and return it as a `(name, text)` struct."""
    page = render_schedule_html(col("city"), col("venues"), col("rows"), classes)
    return struct(city_file_name(col("city"), "html").alias("name"), page.alias("text"))


def render_schedule_pages(
    files: DataFrame, out: str, classes: Sequence[str] = TABLE_CLASSES
) -> DataFrame:
    """Write one page per city to `out` from its latest published file, and return the rendered rows.

    `files` is a table of published files or the result of `read_grid_folder`. An invalid file renders an empty table.
    """
    make_folder(files.sparkSession, out)
    schedules = materialize(grid_scan_or_empty(latest_files_per_city(files)))
    write_text_files(schedules.select(inline(array(render_html_file(classes)))), out)
    display_rows = posexplode(add_day_labels(date_rowspan(col("rows")))).alias(
        "row_at", "row"
    )
    return schedules.select("city", "file_id", "venues", display_rows).select(
        "city",
        "file_id",
        (col("row_at") + 1).alias("row_no"),
        "row.date",
        "row.day_label",
        "row.rowspan",
        "row.start_time",
        "venues",
        "row.cells",
    )


def export_day_fragments(
    files: DataFrame, out: str, classes: Sequence[str] = TABLE_CLASSES
) -> DataFrame:
    """Write an HTML table per valid file and day to `out/fragments`, one per line, and return them."""
    schedules = grid_scan_or_empty(
        repartition_to_cores(files.select("file_id", "csv_text"))
    ).drop("status")
    fragments = materialize(render_day_fragments(schedules, classes))
    fragments.select("html").write.mode("overwrite").text(f"{out}/fragments")
    return fragments
