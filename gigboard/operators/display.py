"""Schedule formatting for display: day labels, row spans and HTML rendering.

A schedule is no larger than one published file, so its rows stay in one array and nothing here shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from gigboard.functions.arrays import non_empty, split_before
from gigboard.functions.dates import day_label
from gigboard.functions.html_text import (
    document,
    render_element,
    escape,
    render_rowspan_header,
    render_text_cells,
)
from gigboard.sources.grid_files import DATE_FIELD, TIME_FIELD

# CSS classes for the table on the schedule page.
TABLE_CLASSES = ("table-bordered", "table-striped", "table-hover")


def add_day_labels(rows: Column) -> Column:
    """Add a `day_label` to each row of a schedule."""
    return transform(
        rows, lambda row: row.withField("day_label", day_label(row["date"]))
    )


def date_rowspan(rows: Column) -> Column:
    """Add `rowspan`: the group size on the first of each group of consecutive rows with the same date, else 0."""
    return flatten(transform(_split_by_date(rows), _add_rowspan))


def render_schedule_html(
    city: Column, venues: Column, rows: Column, classes: Sequence[str] = TABLE_CLASSES
) -> Column:
    """Render a schedule as an HTML page. The table is empty if there are no venues and no rows."""
    header_row = render_element(
        "tr", render_text_cells("th", concat(lit([DATE_FIELD, TIME_FIELD]), venues))
    )
    thead = render_element(
        "thead", when(non_empty(venues) | non_empty(rows), header_row).otherwise("")
    )
    table = render_element(
        "table",
        thead,
        render_element("tbody", _render_table_rows(date_rowspan(rows), "\n")),
        classes=classes,
    )
    return document(city, concat(render_element("h1", escape(city)), table))


def render_day_fragments(
    schedules: DataFrame, classes: Sequence[str] = TABLE_CLASSES
) -> DataFrame:
    """Replace `venues` and `rows` with one row per date, whose `html` is a single-line table of that date's rows."""
    indexed_rows = transform(
        "rows", lambda row, i: struct(row["date"], i, row.alias("row"))
    )
    days = schedules.withColumn(
        "day", explode(_split_by_date(sort_array(indexed_rows)["row"]))
    )
    date = col("day")[0]["date"]
    return days.select(
        *(name for name in schedules.columns if name not in ("venues", "rows")),
        date.alias("date"),
        day_label(date).alias("day_label"),
        array_size("day").alias("n_rows"),
        array_size("venues").alias("n_venues"),
        render_element(
            "table", _render_table_rows(_add_rowspan(col("day")), ""), classes=classes
        ).alias("html"),
    )


def _split_by_date(rows: Column) -> Column:
    return split_before(rows, lambda row, previous: row["date"] != previous["date"])


def _add_rowspan(rows: Column) -> Column:
    return transform(
        rows,
        lambda row, i: row.withField(
            "rowspan", when(i == 0, array_size(rows)).otherwise(0)
        ),
    )


def _render_table_rows(rows: Column, separator: str) -> Column:
    def render_row(row: Column) -> Column:
        day_header = render_rowspan_header(day_label(row["date"]), row["rowspan"])
        return render_element(
            "tr",
            day_header,
            render_element("th", escape(row["start_time"])),
            render_text_cells("td", row["cells"]),
        )

    return array_join(transform(rows, render_row), separator)
