"""Cleaning of records whose date, time and title are still raw page text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct, transform, when

from gigboard.functions.arrays import has_null, once, default_if_empty
from gigboard.functions.dates import (
    make_date_with_default_year,
    date_parts,
    parse_listing_date,
    infer_year,
)
from gigboard.functions.text import strip_text
from gigboard.functions.times import clock_minute, extract_start_times, time_label
from gigboard.operators.runs import SOURCE_RUN_KEY
from gigboard.workspace import prepare_for_skew_join, materialize


def explode_times(
    records: DataFrame, times: Column, output_col: str = "token"
) -> DataFrame:
    """Explode each record into one row per time, numbered as `time_no`. Records without times are dropped."""
    return records.select("*", posexplode(times).alias("time_no", output_col))


def clean_raw_shows(records: DataFrame) -> DataFrame:
    """Return one row per set for valid records, and one row with an `error` for each invalid one. None are dropped.

    `error` is the first of `date`, `time` and `title` that could not be parsed. The raw values are preserved in
    `date_text`, `time_text` and `title_text`.
    """
    time_text = col("time_text")
    times = default_if_empty(extract_start_times(time_text, "loose"), array(time_text))
    error = (
        when(col("date").isNull(), "date")
        .when(has_null(col("minutes")), "time")
        .when(col("title_text").isNull(), "title")
    )
    validated = (
        records.withColumnRenamed("title", "title_text")
        .withColumn("date", once(parse_listing_date(col("date_text"), col("as_of"))))
        .withColumn("minutes", once(transform(times, clock_minute)))
        .withColumn("error", error)
    )
    is_valid = col("error").isNull()
    sets = explode_times(
        validated,
        when(is_valid, col("minutes")).otherwise(array(lit(None))),
        "start_minute",
    )
    return sets.drop("minutes").withColumns(
        {
            "date": when(is_valid, col("date")),
            "start_time": time_label(col("start_minute")),
            "title": when(is_valid, strip_text(col("title_text"))),
        }
    )


def year_rollover(records: DataFrame) -> DataFrame:
    """Infer dates for records without a year, rolling over to the next year from the first January record onward.

    `page_date` uses the first January record on the same page, and `run_date` the first across the source's run.
    That record is found with a min aggregate instead of a running window, so no source is sorted in a single task.
    """
    page_key = [*SOURCE_RUN_KEY, "snapshot_id"]
    yearless = materialize(
        records.withColumn("parts", once(date_parts(col("date_text"))))
        .filter("parts IS NOT NULL AND parts.year IS NULL")
        .select(
            *page_key,
            "record_id",
            "parts",
            struct("snapshot_id", "pos", "record_id").alias("place")
        )
    )
    page_rollovers = (
        yearless.filter("parts.month = 1")
        .groupBy(*page_key)
        .agg(F.min("place").alias("page_january"))
    )
    run_rollovers = page_rollovers.groupBy(*SOURCE_RUN_KEY).agg(
        F.min("page_january").alias("run_january")
    )

    def infer_date(rollover_col: str) -> Column:
        return make_date_with_default_year(
            col("parts"), infer_year(col("as_of"), col("place") >= col(rollover_col))
        )

    return (
        yearless.join(prepare_for_skew_join(page_rollovers), page_key, "left")
        .join(prepare_for_skew_join(run_rollovers), SOURCE_RUN_KEY, "left")
        .select(
            "record_id",
            "parts.month",
            "parts.day",
            infer_date("page_january").alias("page_date"),
            infer_date("run_january").alias("run_date"),
        )
    )
