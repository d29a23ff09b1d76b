"""City schedules: upcoming listings pivoted by venue on date and start time, then sorted and limited.

A *slot* is a city, run, date and start time, and a *cell* is one venue's listings in a slot. The pivot is
equivalent to a full outer join of all venues, implemented as one aggregation regardless of their number. As in
that join, a slot whose cells have 2 and 3 listings yields 6 rows.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    posexplode_outer,
    product,
    row_number,
    struct,
    transform,
    when,
    zip_with,
)

from gigboard.functions.arrays import integers, once, collect_sorted_list
from gigboard.functions.cells import nth_combination, pad_columns, array_product
from gigboard.functions.dates import is_upcoming
from gigboard.functions.text import strip_text
from gigboard.functions.times import clock_minute, minutes_since_night_start
from gigboard.operators.runs import (
    SOURCE_RUN_KEY,
    repartition_by_page,
    filter_valid_listings,
    is_valid_listing,
    join_registry,
    deduplicate_listings,
)
from gigboard.sources.grid_files import BLANK
from gigboard.workspace import task_count

# Maximum number of rows in a published schedule.
MAX_ROWS = 350

CITY_RUN_KEY = ["city", "as_of"]
SLOT_KEY = [*CITY_RUN_KEY, "date", "start_time"]
CELL_KEY = [*SOURCE_RUN_KEY, "date", "start_time"]

SlotOrder = Literal["label", "night"]


def venue_filter(listings: DataFrame, venue: str) -> DataFrame:
    """Filter listings to one venue. The match is case-sensitive and ignores surrounding whitespace."""
    return listings.filter(
        col("venue").contains(venue) & (strip_text(col("venue")) == venue)
    )


def venue_table(
    listings: DataFrame, venue: str, column: str | None = None
) -> DataFrame:
    """Return one venue's valid listings, with the title column renamed to `column` (default: the venue name)."""
    shows = deduplicate_listings(
        venue_filter(filter_valid_listings(listings), venue),
        "as_of",
        "date",
        "start_time",
        "title",
    )
    return shows.toDF("as_of", "date", "start_time", column or venue)


def upcoming_filter(df: DataFrame) -> DataFrame:
    """Keep the rows whose `date` is still upcoming at their `as_of`."""
    return df.filter(is_upcoming(col("date"), col("as_of")))


def upcoming_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the valid, upcoming listings, deduplicated."""
    return deduplicate_listings(
        repartition_by_page(
            upcoming_filter(filter_valid_listings(listings)), task_count(listings)
        ),
        *columns
    )


def slot_sort_keys(order: SlotOrder = "label") -> list[Column]:
    """Return sort keys: date, then start time as text (`label`) or chronologically through the night (`night`)."""
    time_keys = {
        "label": [],
        "night": [minutes_since_night_start(clock_minute(col("start_time")))],
    }[order]
    return [col("date"), *time_keys, col("start_time")]


def sort_schedule(
    slots: DataFrame, order: SlotOrder = "label", n_tasks: int | None = None
) -> DataFrame:
    """Number the slots of each city and run as `slot_no`. Each window is bounded by days times minutes per day.

    The sort uses `n_tasks` partitions, defaulting to the session's shuffle partitions.
    """
    slots = slots.repartition(n_tasks, *CITY_RUN_KEY) if n_tasks else slots
    return slots.withColumn(
        "slot_no",
        row_number().over(
            Window.partitionBy(*CITY_RUN_KEY).orderBy(*slot_sort_keys(order))
        ),
    )


def first_slots(
    slots: DataFrame, limit: int = MAX_ROWS, order: SlotOrder = "label"
) -> DataFrame:
    """Return the first `limit` slots of each city and run. Spark also applies the limit before the shuffle."""
    return sort_schedule(slots, order).filter(col("slot_no") <= limit)


def fill_blanks(cells: Column) -> Column:
    """Replace nulls in an array of cells with `BLANK`."""
    return transform(cells, lambda cell: coalesce(cell, lit(BLANK)))


def assign_column_numbers(
    schedule_sources: DataFrame, schedule_key: Sequence[str]
) -> DataFrame:
    """Number the sources of each schedule as `column_no`, in registry order."""
    window = Window.partitionBy(*schedule_key).orderBy("ordinal", "source")
    return schedule_sources.withColumn("column_no", row_number().over(window))


def nonempty_sources(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each schedule's columns: the enabled sources whose run is ok, numbered per city and run.

    A source with only past shows keeps its column, flagged as `all_blank`.
    """
    return build_schedule_columns(summarise_runs(listings), sources)


def summarise_runs(listings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per source and run for `build_schedule_columns`, computing `extra_aggs` in the same pass."""
    return listings.groupBy(*SOURCE_RUN_KEY).agg(
        bool_and(is_valid_listing()).alias("ok"),
        F.max("date").alias("last_date"),
        *extra_aggs
    )


def build_schedule_columns(runs: DataFrame, sources: DataFrame) -> DataFrame:
    """Build `nonempty_sources` rows from the output of `summarise_runs`."""
    schedule_columns = assign_column_numbers(
        join_registry(runs.filter("ok"), sources, "city", "venue", "ordinal"),
        CITY_RUN_KEY,
    )
    all_blank = ~is_upcoming(col("last_date"), col("as_of"))
    return schedule_columns.select(
        *CITY_RUN_KEY, "column_no", "source", "venue", all_blank.alias("all_blank")
    )


def latest_schedule_columns(schedule_columns: DataFrame) -> DataFrame:
    """Filter `nonempty_sources` rows to the latest run present for each city."""
    return schedule_columns.join(
        schedule_columns.groupBy("city").agg(F.max("as_of").alias("as_of")),
        CITY_RUN_KEY,
        "left_semi",
    )


def build_schedules(
    listings: DataFrame,
    schedule_columns: DataFrame,
    limit: int = MAX_ROWS,
    order: SlotOrder = "label",
    has_copies: bool = False,
) -> DataFrame:
    """Return `(city, as_of, venues, rows)` with the first `limit` upcoming rows of each schedule.

    `schedule_columns` comes from `nonempty_sources`, and `listings` must be deduplicated unless `has_copies` is set.
    The result equals sorting and limiting the full join, but each step keeps at most `limit` titles per cell, slots
    per schedule or combinations per schedule, since nothing beyond those can reach the first `limit` rows.
    """
    shows = upcoming_filter(listings).select(
        *CELL_KEY, "title", *(["snapshot_id", "pos"] if has_copies else [])
    )
    shows = shows.join(
        schedule_columns.select(*SOURCE_RUN_KEY, "city", "column_no"), SOURCE_RUN_KEY
    )
    cell_key = [*SLOT_KEY, "column_no"]
    if has_copies:
        # With the source in the key, both deduplication and the per-cell aggregation reuse the join's partitioning.
        cell_key.append("source")
        shows = deduplicate_listings(shows, *cell_key, "title")
    combinations = _top_combinations(
        first_slots(_top_titles_per_cell(shows, cell_key, limit), limit, order), limit
    )

    def to_rows(combination: Column) -> Column:
        cells = pad_columns(combination["filled"], array_size("venues"), BLANK)
        row = struct(
            combination["date"].alias("date"),
            combination["start_time"].alias("start_time"),
            cells.alias("cells"),
        )
        return array_repeat(row, combination["copies"])

    rows = coalesce(
        F.slice(flatten(transform("combinations", to_rows)), 1, limit), array()
    )
    return (
        _venue_headers(schedule_columns)
        .join(combinations, CITY_RUN_KEY, "left")
        .select(*CITY_RUN_KEY, "venues", rows.alias("rows"))
    )


def flatten_schedules(schedules: DataFrame) -> DataFrame:
    """Flatten schedules into a table with the columns of `schemas.GRID`."""
    rows = schedules.select(
        *CITY_RUN_KEY, "venues", posexplode_outer("rows").alias("row_at", "row")
    )
    return rows.filter("row_at IS NOT NULL").select(
        *CITY_RUN_KEY,
        (col("row_at") + 1).alias("row_no"),
        "row.date",
        "row.start_time",
        "venues",
        "row.cells"
    )


def restore_schedules(grids: DataFrame, schedule_columns: DataFrame) -> DataFrame:
    """Rebuild the `build_schedules` output for `schedule_columns` from stored `flatten_schedules` rows."""
    headers = _venue_headers(schedule_columns)
    numbered_row = struct("row_no", struct("date", "start_time", "cells").alias("row"))
    nested_rows = (
        grids.join(headers, CITY_RUN_KEY, "semi")
        .groupBy(*CITY_RUN_KEY)
        .agg(collect_sorted_list(numbered_row)["row"].alias("rows"))
    )
    return headers.join(nested_rows, CITY_RUN_KEY, "left").withColumn(
        "rows", coalesce("rows", array())
    )


def cell_aggregates(*multi_title_fields: str | Column) -> list[Column]:
    """Return aggregate expressions over a slot's cells, whose titles are in `listed`.

    Most cells have one title, which is the same in every combination; these are collected into `single`. Cells
    with several titles are collected into `clashing`, with their `column_no` and `multi_title_fields`.
    """
    has_multiple_titles = array_size("listed") > 1
    return [
        collect_list(
            when(
                ~has_multiple_titles,
                struct("column_no", col("listed")[0].alias("title")),
            )
        ).alias("single"),
        collect_sorted_list(
            when(has_multiple_titles, struct("column_no", *multi_title_fields))
        ).alias("clashing"),
    ]


def _venue_headers(schedule_columns: DataFrame) -> DataFrame:
    return schedule_columns.groupBy(*CITY_RUN_KEY).agg(
        collect_sorted_list(struct("column_no", "venue"))["venue"].alias("venues")
    )


def _top_titles_per_cell(
    shows: DataFrame, cell_key: Sequence[str], limit: int
) -> DataFrame:
    """Per slot, collect each cell's first `limit` titles and count distinct combinations (up to `limit`) as `size`."""
    n_combinations = least(product(array_size("titles")), lit(limit)).cast("int")
    return (
        shows.withColumn(
            "rank", row_number().over(Window.partitionBy(*cell_key).orderBy("title"))
        )
        .filter(col("rank") <= limit)
        .groupBy(*cell_key)
        .agg(collect_sorted_list("title").alias("listed"))
        .withColumn("titles", array_distinct("listed"))
        .groupBy(*SLOT_KEY)
        .agg(*cell_aggregates("titles", "listed"), n_combinations.alias("size"))
    )


def _top_combinations(slots: DataFrame, limit: int) -> DataFrame:
    """Collect the first `limit` `combinations` of each schedule, in order.

    Combinations are built from distinct titles, which keeps them sorted. A title listed twice doubles `copies`.
    """
    running_window = (
        Window.partitionBy(*CITY_RUN_KEY)
        .orderBy("slot_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining = limit - F.sum("size").over(running_window) + col("size")
    title_counts = zip_with(
        "clashing",
        "picked",
        lambda cell, selected: array_size(
            F.filter(cell["listed"], lambda t: t == selected["title"])
        ),
    )
    n_copies = (
        least(array_product(title_counts), lit(limit)).cast("int").alias("copies")
    )
    filled_cells = concat("single", "picked").alias("filled")
    return (
        slots.withColumn("wanted", least("size", remaining))
        .withColumn("number", explode(integers(lit(0), col("wanted") - 1)))
        .withColumn("picked", once(nth_combination(col("clashing"), col("number"))))
        .groupBy(*CITY_RUN_KEY)
        .agg(
            collect_sorted_list(
                struct(
                    "slot_no", "number", "date", "start_time", filled_cells, n_copies
                )
            ).alias("combinations")
        )
    )
