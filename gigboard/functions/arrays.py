"""Helpers for order-dependent logic on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    collect_list,
    exists,
    explode,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    transform,
    try_element_at,
    when,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas: without this, an expression referenced in a
    lambda is re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into later filters and lambdas."""
    return explode(array(value))


def collect_sorted_list(value: Column | str) -> Column:
    """Aggregate a group's non-null values into an array in ascending order."""
    return sort_array(collect_list(value))


def last_element(values: Column) -> Column:
    """Return the last element, or null for an empty or null array."""
    return try_element_at(values, lit(-1))


def drop_first(values: Column) -> Column:
    """Return all elements except the first."""
    return F.filter(values, lambda _, i: i > 0)


def non_empty(values: Column) -> Column:
    """Return whether an array has at least one element."""
    return array_size(values) > 0


def default_if_empty(values: Column, fallback: Column) -> Column:
    """Return the array if it has elements, otherwise `fallback`."""
    return let(values, lambda items: when(non_empty(items), items).otherwise(fallback))


def has_null(values: Column) -> Column:
    """Return whether an array is null or contains a null."""
    return coalesce(exists(values, lambda value: value.isNull()), lit(True))


def integers(first: Column, last: Column) -> Column:
    """Return the integers from `first` to `last` inclusive; empty, rather than descending, if `first > last`."""
    return when(first <= last, sequence(first, last)).otherwise(array())


def first_true_index(flags: Column) -> Column:
    """Return the zero-based index of the first true flag, or the array's length if there is none."""
    return array_position(array_append(flags, True), True) - 1


def split_before(
    values: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into segments, starting a new one wherever `is_boundary(element, previous)` is true."""

    def split(items: Column) -> Column:
        def build_segments(starts: Column) -> Column:
            def build_segment(start: Column, i: Column) -> Column:
                end = coalesce(get(starts, i + 1), array_size(items))
                return transform(
                    sequence(start, end - 1), lambda position: items[position]
                )

            return transform(starts, build_segment)

        starts = transform(
            items,
            lambda item, i: when((i == 0) | is_boundary(item, get(items, i - 1)), i),
        )
        return let(array_compact(starts), build_segments)

    return let(values, split)


def fill_forward(values: Column) -> Column:
    """Replace each null with the last non-null value before it, in linear time."""
    segments = split_before(values, lambda value, _: value.isNotNull())
    return flatten(
        transform(
            segments, lambda segment: array_repeat(segment[0], array_size(segment))
        )
    )
