"""Reading announcements like `Dec 9–10 at 7:30pm & 9:30pm; Dec 12 at 7pm`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    array_size,
    concat,
    forall,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gigboard.functions.arrays import let, integers, last_element, non_empty
from gigboard.functions.dates import SHORT_MONTHS, month_number
from gigboard.functions.times import extract_time_tokens

_DAY_RANGE_PATTERN = rf"(?:{'|'.join(SHORT_MONTHS)}) \d{{1,2}}(?:[–-]\d{{1,2}})?"


def extract_date_ranges(line: Column) -> Column:
    """Extract every date or range like `Dec 9` or `Dec 9–10` as `array<struct<month, first_day, last_day>>`."""

    def to_struct(parts: Column) -> Column:
        return struct(
            month_number(parts[0]).alias("month"),
            parts[1].cast("int").alias("first_day"),
            last_element(parts).cast("int").alias("last_day"),
        )

    tokens = regexp_extract_all(line, lit(_DAY_RANGE_PATTERN), 0)
    return transform(transform(tokens, lambda token: split(token, "[ –-]")), to_struct)


def expand_day_range(day_range: Column) -> Column:
    """Expand a range from `extract_date_ranges` into its days. A reversed range gives an empty array."""
    return integers(day_range["first_day"], day_range["last_day"])


def extract_times_per_range(line: Column) -> Column:
    """Extract the times between each day range and the next. The first range also gets any times that precede it."""

    def merge_leading_times(lists: Column) -> Column:
        range_times = F.slice(lists, 2, array_size(lists))
        return transform(
            range_times,
            lambda times, i: when(i == 0, concat(lists[0], times)).otherwise(times),
        )

    return let(
        transform(
            split(line, _DAY_RANGE_PATTERN),
            lambda text: extract_time_tokens(text, "tight"),
        ),
        merge_leading_times,
    )


def fill_missing_times(time_lists: Column) -> Column:
    """Replace every time list with the last one if any is empty, as in `Dec 9 & Dec 12 | 7pm`."""

    def fill_from_last(lists: Column) -> Column:
        repeated_last = array_repeat(last_element(lists), array_size(lists))
        return when(forall(lists, non_empty), lists).otherwise(repeated_last)

    return let(time_lists, fill_from_last)


def zip_ranges_with_times(day_ranges: Column, time_lists: Column) -> Column:
    """Zip day ranges and time lists by position into `array<struct<month, days, times>>`, dropping unpaired entries."""

    def build_group(day_range: Column, times: Column) -> Column:
        group = struct(
            day_range["month"].alias("month"),
            expand_day_range(day_range).alias("days"),
            times.alias("times"),
        )
        return when(day_range.isNotNull() & times.isNotNull(), group)

    return array_compact(zip_with(day_ranges, time_lists, build_group))


def announced_groups(line: Column) -> Column:
    """Parse an announcement line into `array<struct<month, days, times>>`. Days and times are not validated."""
    return zip_ranges_with_times(
        extract_date_ranges(line), fill_missing_times(extract_times_per_range(line))
    )
