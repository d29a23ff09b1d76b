"""Read and write published schedule files with arbitrary venue columns.

A schedule is one row with `venues`, an array of names, and `rows`, an `array<struct<date, start_time, cells>>`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from gigboard import schemas
from gigboard.functions.arrays import drop_first, has_null, once
from gigboard.functions.csv_text import format_csv_line, csv_records, ends_inside_quotes
from gigboard.functions.dates import iso_date
from gigboard.sources.files import (
    city_file_name,
    parse_city_from_file_name,
    exists,
    read_text_files,
    write_text_files,
)
from gigboard.sources.store import empty_table
from gigboard.sources.tables import read_table

# The CSV key columns, and the placeholder for a cell with no show.
DATE_FIELD, TIME_FIELD = "date", "start_time"
BLANK = " "


def render_grid_csv(venues: Column, rows: Column) -> Column:
    """Render a schedule as CSV text, with the key columns followed by one column per venue."""
    header = format_csv_line(concat(lit([DATE_FIELD, TIME_FIELD]), venues))
    lines = transform(
        rows,
        lambda row: format_csv_line(
            concat(array(row["date"].cast("string"), row["start_time"]), row["cells"])
        ),
    )
    return concat(header, array_join(lines, ""))


def render_csv_file() -> Column:
    """Render a city's schedule as a `(name, text)` struct for its CSV file."""
    name = city_file_name(col("city"), "csv")
    text = render_grid_csv(col("venues"), col("rows"))
    return struct(name.alias("name"), text.alias("text"))


def grid_csv_sink(schedules: DataFrame, folder: str) -> None:
    """Overwrite each city's CSV file with its schedule. Files for cities not in `schedules` are left unchanged."""
    write_text_files(schedules.select(inline(array(render_csv_file()))), folder)


def fill_missing_schedules(cities: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return a schedule for every city, defaulting to empty `venues` and `rows` (a header-only CSV)."""
    coalesced_columns = {name: coalesce(name, array()) for name in ("venues", "rows")}
    return (
        cities.select("city")
        .join(schedules, "city", "left")
        .withColumns(coalesced_columns)
    )


def with_published_text(cities: DataFrame, folder: str) -> DataFrame:
    """Add a `csv_text` column with the contents of each city's file in `folder`."""
    files = read_grid_folder(cities.sparkSession, folder).select("file_id", "csv_text")
    keyed_cities = cities.withColumn(
        "file_id", xxhash64(city_file_name(col("city"), "csv"))
    )
    return keyed_cities.join(files, "file_id").drop("file_id")


def read_grid_folder(
    spark: SparkSession, folder: str, keep_empty: bool = False
) -> DataFrame:
    """Read a folder of CSV files, each with its own header, as one row per file. A missing folder yields no rows."""
    if not exists(spark, folder):
        return empty_table(spark, schemas.GRID_FILES)
    return read_text_files(spark, folder, "*.csv", keep_empty).select(
        xxhash64("name").alias("file_id"),
        parse_city_from_file_name(col("name")).alias("city"),
        col("modified_at").alias("published_at"),
        col("text").alias("csv_text"),
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read published files from a Parquet table if `path` ends in `.parquet`, otherwise from a folder of CSV files."""
    is_table = path.rstrip("/").endswith(".parquet")
    return (
        read_table(spark, path, schemas.GRID_FILES)
        if is_table
        else read_grid_folder(spark, path, keep_empty=True)
    )


def latest_files_per_city(files: DataFrame) -> DataFrame:
    """Return the most recently published file for each city, even if it is malformed."""
    city_window = Window.partitionBy("city").orderBy(
        desc("published_at"), desc("file_id")
    )
    return (
        files.withColumn("_rank", row_number().over(city_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def parse_grid_files(files: DataFrame) -> DataFrame:
    """Parse `csv_text`, replacing it with `status`, `venues` and `rows`.

    `status` is `missing`, `broken` (unterminated quote), `no_keys`, `bad_date` or `ok`. Only the last two have
    rows, in which invalid dates are null.
    """
    text = col("csv_text")
    records = col("_records")
    header = col("_header")
    date_index = col("_date_at")
    time_index = col("_time_at")
    venue_indices = col("_venues_at")

    def get_field(record: Column, index: Column) -> Column:
        return coalesce(get(record, index), lit(""))

    def parse_record(record: Column) -> Column:
        return struct(
            iso_date(get_field(record, date_index)).alias("date"),
            get_field(record, time_index).alias("start_time"),
            transform(venue_indices, lambda index: get_field(record, index)).alias(
                "cells"
            ),
        )

    non_key_indices = array_compact(
        transform(header, lambda _, i: when((i != date_index) & (i != time_index), i))
    )
    error_status = (
        when(text.isNull(), "missing")
        .when(ends_inside_quotes(text), "broken")
        .when(header.isNull() | (date_index < 0) | (time_index < 0), "no_keys")
    )
    return (
        files.withColumn("_records", once(csv_records(text)))
        .withColumn("_header", get(records, 0))
        .withColumn("_date_at", (array_position(header, DATE_FIELD) - 1).cast("int"))
        .withColumn("_time_at", (array_position(header, TIME_FIELD) - 1).cast("int"))
        .withColumn("_venues_at", once(non_key_indices))
        .withColumn("_fault", once(error_status))
        .withColumn(
            "rows",
            once(
                when(
                    col("_fault").isNull(), transform(drop_first(records), parse_record)
                )
            ),
        )
        .select(
            *(name for name in files.columns if name != "csv_text"),
            coalesce(
                "_fault", when(has_null(col("rows.date")), "bad_date"), lit("ok")
            ).alias("status"),
            transform(venue_indices, lambda index: header[index]).alias("venues"),
            "rows",
        )
    )


def grid_scan_or_empty(files: DataFrame) -> DataFrame:
    """Apply `parse_grid_files`, returning empty `venues` and `rows` for files whose status is not `ok`."""
    is_valid = col("status") == "ok"
    return parse_grid_files(files).withColumns(
        {
            name: when(is_valid, col(name)).otherwise(array())
            for name in ("venues", "rows")
        }
    )


def grid_file_summary(files: DataFrame) -> DataFrame:
    """Return the status, row and venue counts, and date range of each file."""
    return grid_scan_or_empty(files).select(
        "file_id",
        "status",
        array_size("rows").alias("n_rows"),
        array_size("venues").alias("n_venues"),
        array_min("rows.date").alias("first_date"),
        array_max("rows.date").alias("last_date"),
    )


def grid_csv_scan(files: DataFrame) -> DataFrame:
    """Return one row per non-blank cell of every parseable file that has the key columns."""
    rows = parse_grid_files(files).select(
        "file_id", "venues", posexplode("rows").alias("row_at", "row")
    )
    cells = rows.select("*", posexplode("row.cells").alias("cell_at", "title"))
    return cells.filter(~col("title").isin("", BLANK)).select(
        "file_id",
        (col("row_at") + 1).alias("row_no"),
        (col("cell_at") + 1).alias("column_no"),
        get("venues", "cell_at").alias("venue"),
        "row.date",
        "row.start_time",
        "title",
    )
