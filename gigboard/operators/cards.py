"""Cleaning of event cards, which list several days and set times in one record."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    explode,
    last,
    posexplode,
    struct,
    when,
)

from gigboard.functions.arrays import last_element
from gigboard.functions.ranges import announced_groups
from gigboard.operators.ranking import range_partition
from gigboard.operators.raw_shows import explode_times


def last_match_or_previous(
    cards: DataFrame, fields: Mapping[str, str], n_partitions: int | None = None
) -> DataFrame:
    """Take the last non-null element of each array column, forward-filling from the previous card if there is none.

    `fields` maps output columns to array columns, and `inherited` flags cards with any forward-filled value.
    Cards are range-partitioned and each partition is seeded with the last values from the page's earlier
    partitions, so a page of any length is spread over many tasks.
    """
    order_by = ["snapshot_id", "pos", "card_id"]
    section_key = ["snapshot_id", "section"]
    last_values = (
        last_element(array_compact(array_col)).alias(name)
        for name, array_col in fields.items()
    )
    partitioned = range_partition(
        cards.select(*order_by, *last_values), order_by, n_partitions
    )

    def last_in_section(name: str) -> Column:
        return F.max(when(col(name).isNotNull(), struct("pos", "card_id", name)))[
            name
        ].alias(name)

    seed_window = (
        Window.partitionBy("snapshot_id")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        partitioned.groupBy(*section_key)
        .agg(*map(last_in_section, fields))
        .select(
            *section_key,
            *(
                last(name, ignorenulls=True).over(seed_window).alias(f"seed_{name}")
                for name in fields
            ),
        )
        .dropna(how="all", subset=[f"seed_{name}" for name in fields])
    )

    fill_window = (
        Window.partitionBy(*section_key)
        .orderBy("pos", "card_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = {
        name: coalesce(last(name, ignorenulls=True).over(fill_window), f"seed_{name}")
        for name in fields
    }
    inherited_flags = array(
        *(col(name).isNull() & value.isNotNull() for name, value in filled.items())
    )
    return partitioned.join(seeds, section_key, "left").select(
        "card_id",
        *(value.alias(name) for name, value in filled.items()),
        array_contains(inherited_flags, True).alias("inherited"),
    )


def explode_card_lines(cards: DataFrame) -> DataFrame:
    """Return `(card_id, line_no, line)` for every non-null date line."""
    return cards.select(
        "card_id", posexplode("date_lines").alias("line_no", "line")
    ).filter("line IS NOT NULL")


def explode_day_ranges(lines: DataFrame) -> DataFrame:
    """Explode `line` into one row per day range, with `group_no`, `month`, `days` and `times`."""
    groups = lines.select(
        "*", posexplode(announced_groups(col("line"))).alias("group_no", "group")
    )
    return groups.select("*", "group.*").drop("line", "group")


def explode_days_and_times(groups: DataFrame) -> DataFrame:
    """Explode the `days` and `times` arrays into one row per `day` and time `token`."""
    return explode_times(groups.withColumn("day", explode("days")), col("times")).drop(
        "days", "times"
    )


def expand_day_ranges(cards: DataFrame) -> DataFrame:
    """Return one row per day and set time in each card's date lines."""
    return explode_days_and_times(explode_day_ranges(explode_card_lines(cards))).select(
        "card_id", "line_no", "group_no", "day", "time_no", "month", "token"
    )
