"""Programme reports: residencies, double bookings, peak hours and top performers."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    row_number,
    sort_array,
    unix_date,
    weekday,
    when,
)

from gigboard.functions.text import performers
from gigboard.operators.runs import (
    SHOW_KEY,
    current_calendars,
    filter_valid_listings,
    normalize_titles_to_acts,
    join_registry,
)


def residencies(
    listings: DataFrame, sources: DataFrame, min_nights: int = 3
) -> DataFrame:
    """Find acts that a club's current calendar lists on at least `min_nights` consecutive dates."""
    nights = (
        normalize_titles_to_acts(current_calendars(listings, sources))
        .groupBy("source", "act", "date")
        .agg(count_distinct("start_minute").alias("sets"))
    )
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    island_id = unix_date("date") - row_number().over(
        Window.partitionBy("source", "act").orderBy("date")
    )
    return (
        nights.withColumn("stretch", island_id)
        .groupBy("source", "act", "stretch")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("n_nights"),
            F.sum("sets").cast("int").alias("n_sets"),
        )
        .filter(col("n_nights") >= min_nights)
        .drop("stretch")
    )


def double_bookings(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """Find acts that current calendars list at differently named venues in the same city at the same time."""
    return (
        normalize_titles_to_acts(current_calendars(listings, sources))
        .groupBy("city", "act", "date", "start_minute")
        .agg(sort_array(collect_set("venue")).alias("venues"))
        .filter(array_size("venues") > 1)
    )


def programme_rollup(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """Return exact counts of shows, sources and dates by city, weekday (1 is Monday) and hour, with all subtotals.

    A cube with two distinct counts would expand every row 24 times. Instead, rows are pre-aggregated by source and
    by date, and only those much smaller aggregates are cubed.
    """
    dimensions = ["city", "weekday", "hour"]
    dimension_subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    hour = floor(col("start_minute") / 60).cast("int").alias("hour")
    hourly_counts = (
        filter_valid_listings(listings)
        .select(*SHOW_KEY)
        .distinct()
        .groupBy("source", "date", hour)
        .count()
    )
    totals = (
        join_registry(hourly_counts, sources, "city")
        .withColumn("weekday", weekday("date") + 1)
        .groupingSets(
            [[*dimensions, "source"], [*dimensions, "date"]],
            *dimensions,
            "source",
            "date"
        )
        .agg(F.sum("count").alias("count"))
        .groupingSets(
            [[*subset, "source", "date"] for subset in dimension_subsets],
            *dimensions,
            "source",
            "date"
        )
        .agg(F.sum("count").alias("shows"))
    )
    return totals.groupBy(*dimensions).agg(
        F.sum(when(col("source").isNotNull(), col("shows"))).alias("n_shows"),
        count("source").alias("n_sources"),
        count("date").alias("n_dates"),
    )


def top_performers(
    listings: DataFrame, sources: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each city's `top_n` performers by gig count, where a gig is one club on one date."""
    acts = normalize_titles_to_acts(
        filter_valid_listings(listings).select("source", "date", "title").distinct()
    )
    gigs_per_club = (
        acts.select(
            "source", "date", explode(performers(col("act"))).alias("performer")
        )
        .groupBy("source", "performer")
        .agg(count_distinct("date").alias("gigs"))
    )
    rank = row_number().over(
        Window.partitionBy("city").orderBy(desc("n_gigs"), "performer")
    )
    return (
        join_registry(gigs_per_club, sources, "city")
        .groupBy("city", "performer")
        .agg(F.sum("gigs").alias("n_gigs"), count("*").cast("int").alias("n_sources"))
        .select("city", rank.alias("place"), "performer", "n_gigs", "n_sources")
        .filter(col("place") <= top_n)
    )
