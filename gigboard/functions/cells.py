"""Build the grid cells of one time slot.

Each combination of conflicting titles is computed directly from its index in the Cartesian product, so unused
combinations are never materialized and any index range can be assigned to any task.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    array_size,
    coalesce,
    concat,
    flatten,
    floor,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from gigboard.functions.arrays import let, last_element


def array_product(counts: Column) -> Column:
    """Return the product of an array as a double, which is exact up to 2^53 and avoids integer overflow beyond that."""
    return aggregate(counts, lit(1.0), lambda acc, count: acc * count)


def nth_combination(cells: Column, index: Column) -> Column:
    """Select one of each cell's `titles`, as `array<struct<column_no, title>>`. The last cell varies fastest with `index`."""

    def select_title(cell: Column, i: Column) -> Column:
        stride = array_product(
            transform(
                cells,
                lambda other, j: when(j > i, array_size(other["titles"])).otherwise(1),
            )
        )
        position = floor(index / stride) % array_size(cell["titles"])
        return struct(
            cell["column_no"].alias("column_no"),
            cell["titles"][position].alias("title"),
        )

    return transform(cells, select_title)


def pad_columns(
    sparse_cells: Column, n_columns: Column, fill_value: str | None = None
) -> Column:
    """Expand a non-empty `array<struct<column_no, title>>` to one title per column, padding with `fill_value`."""
    filler = lit(fill_value).cast("string")

    def pad(cells: Column) -> Column:
        def pad_left(cell: Column, i: Column) -> Column:
            gap = (
                cell["column_no"] - coalesce(get(cells, i - 1)["column_no"], lit(0)) - 1
            )
            return array_append(array_repeat(filler, gap), cell["title"])

        right_padding = array_repeat(
            filler, n_columns - last_element(cells)["column_no"]
        )
        return concat(flatten(transform(cells, pad_left)), right_padding)

    return let(sort_array(sparse_cells), pad)
