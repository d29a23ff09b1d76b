"""Reports for listeners and editors."""

from pyspark.sql import DataFrame, SparkSession

from gigboard.reports import changes, mirrors, networks, nights, programme, summaries
from gigboard.sources.tables import DataFolder
from gigboard.workspace import scratch_folder


def who_plays_tonight(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's line-up for the night of each run."""
    data = DataFolder(spark, folder)
    return nights.who_plays_tonight(data.listings, data.sources)


def night_order_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first slots of each schedule, ordered chronologically by night."""
    data = DataFolder(spark, folder)
    return nights.night_order_slots(data.listings, data.sources)


def next_set_options(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sets at other venues that a listener can attend after each set."""
    data = DataFolder(spark, folder)
    return nights.next_set_options(data.listings, data.sources)


def night_itinerary(spark: SparkSession, folder: str) -> DataFrame:
    """Build a multi-venue itinerary for each city and night."""
    data = DataFolder(spark, folder)
    return nights.night_itinerary(data.listings, data.sources)


def schedule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slots added, removed or retitled in each successful run."""
    return changes.schedule_changes(DataFolder(spark, folder).listings)


def final_programme(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's final programme for each date, with its lead time."""
    return changes.final_programme(DataFolder(spark, folder).listings)


def residencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find acts that play the same venue on three or more consecutive nights."""
    data = DataFolder(spark, folder)
    return programme.residencies(data.listings, data.sources)


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find acts listed at two venues in the same city at the same time."""
    data = DataFolder(spark, folder)
    return programme.double_bookings(data.listings, data.sources)


def programme_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate shows by city, weekday and hour, with all subtotals."""
    data = DataFolder(spark, folder)
    return programme.programme_rollup(data.listings, data.sources)


def top_performers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most active performers in each city."""
    data = DataFolder(spark, folder)
    return programme.top_performers(data.listings, data.sources)


def title_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the spelling variants of each act within a city under its canonical spelling."""
    data = DataFolder(spark, folder)
    return networks.title_variant_groups(data.listings, data.sources)


def performer_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of performers linked by shared bills."""
    return networks.performer_circles(DataFolder(spark, folder).listings)


def mirror_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of sources that publish largely the same programme."""
    return mirrors.mirror_sources(DataFolder(spark, folder).listings)


def approx_distinct_acts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct acts per city and month from stored sketches."""
    data = DataFolder(spark, folder)
    out = scratch_folder(spark, "sketches")
    summaries.store_act_sketches(data.listings, data.sources, out)
    return summaries.approx_distinct_acts(spark, out)


def approx_lead_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of listing lead time, per layout and overall."""
    data = DataFolder(spark, folder)
    return summaries.lead_quantiles(data.listings, data.sources)


def frequent_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent titles in the archive."""
    return summaries.frequent_titles(DataFolder(spark, folder).listings)
