"""Data quality jobs that clean records, quarantine invalid ones and report source status."""

from pyspark.sql import DataFrame

from gigboard.operators.raw_shows import clean_raw_shows
from gigboard.operators.runs import OnError, quarantine_sources, source_run_report
from gigboard.sources.store import save
from gigboard.workspace import materialize

_RECORD_COLUMNS = ["record_id", "time_no", "source", "as_of"]


def run_cleaning(raw_shows: DataFrame, out: str) -> DataFrame:
    """Write cleaned records to `out/shows` and rejected ones, with their raw text, to `out/quarantine`. Return both."""
    records = raw_shows.select(
        "record_id", "source", "as_of", "date_text", "time_text", "title"
    ).distinct()
    cleaned = materialize(clean_raw_shows(records))
    shows = cleaned.filter("error IS NULL").select(
        *_RECORD_COLUMNS, "date", "start_minute", "start_time", "title"
    )
    rejected = cleaned.filter("error IS NOT NULL").select(
        *_RECORD_COLUMNS, "error", "date_text", "time_text", "title_text"
    )
    return save(shows, f"{out}/shows").unionByName(
        save(rejected, f"{out}/quarantine").select(*_RECORD_COLUMNS, "error"),
        allowMissingColumns=True,
    )


def run_quarantine(
    listings: DataFrame, out: str, on_error: OnError = "source"
) -> DataFrame:
    """Write listings to `out/listings`, partitioned by `verdict`, and return them.

    `verdict=kept` holds the valid rows; `verdict=bad` and `verdict=discarded` hold the quarantined ones.
    """
    classified = quarantine_sources(listings, on_error)
    classified.write.mode("overwrite").partitionBy("verdict").parquet(f"{out}/listings")
    return listings.sparkSession.read.schema(classified.schema).parquet(
        f"{out}/listings"
    )


def run_source_report(listings: DataFrame, sources: DataFrame, out: str) -> DataFrame:
    """Write the status of every enabled source in every run to `out/report`, and return it."""
    return save(source_run_report(listings, sources), f"{out}/report")
