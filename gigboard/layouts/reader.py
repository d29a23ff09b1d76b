"""Applying layouts to pages: what all designs have in common."""

from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    flatten,
    lit,
    struct,
    transform,
    when,
)

from gigboard.functions.arrays import let, first_true_index, has_null, once
from gigboard.functions.dates import make_date_with_default_year, date_parts, infer_year
from gigboard.functions.times import clock_minute
from gigboard.layouts.base import Dates, Layout, Layouts
from gigboard.markup import Selector, select_markup
from gigboard.session import apply_defaults
from gigboard.sources.snapshots import is_within_page_limit

_FETCH_COLUMNS = ["feed", "layout", "as_of", "snapshot_id", "url", "role"]


class PageReader:
    """Reads pages of any mix of layouts in a single pass, without a shuffle.

    A page's shows stay in one array throughout, so one fault fails the page without any regrouping.
    """

    def __init__(self, layouts: Layouts):
        self._layouts = layouts
        self._selectors: dict[str, Selector] = {}
        content_column = self._add_selectors(
            {name: layout.markup for name, layout in layouts.items()}
        )
        links_column = self._add_selectors(
            {name: layout.links for name, layout in layouts.items()}
        )

        holds_shows = col("holds") == "shows"
        holds_links = col("holds") == "links"
        self._holds = self._what_page_holds()
        self._choice = coalesce(
            when(
                holds_shows,
                _select_by_layout(
                    {name: lit(column) for name, column in content_column.items()}
                ),
            ),
            when(
                holds_links,
                _select_by_layout(
                    {name: lit(column) for name, column in links_column.items()}
                ),
            ),
        ).cast("string")
        days = {
            name: layout.days(col(content_column.get(name, "text")))
            for name, layout in layouts.items()
        }
        links = {name: col(column) for name, column in links_column.items()}
        self._content = [
            once(when(holds_shows, _select_by_layout(days))).alias("days"),
            _select_by_layout(links).cast("array<string>").alias("links"),
            self._layout_is(lambda layout: layout.dates is Dates.WITH_YEAR).alias(
                "needs_year"
            ),
            self._layout_is(
                lambda layout: layout.dates is Dates.ROLLING_OVER_AT_JANUARY
            ).alias("rolls_over"),
            self._layout_is(lambda layout: layout.checks_empty_days).alias(
                "checks_empty_days"
            ),
        ]
        self._dated_days = _dated_days()
        self._shows = _shows()
        self._error = _error()

    def read(self, pages: DataFrame) -> DataFrame:
        """Replace the body of each fetch, which has a `layout`, by its `shows`, its `links` or an `error`."""
        has_selector = col("choice").isNotNull()
        pages = pages.withColumn("holds", self._holds).withColumn(
            "choice", self._choice
        )
        pages = pages.select(
            *_FETCH_COLUMNS,
            "holds",
            "choice",
            col("body").isNotNull().alias("fetched"),
            when(has_selector, col("body")).alias("markup"),
            when(~has_selector & col("holds").isNotNull(), col("body")).alias("text"),
        )
        if self._selectors:
            pages = select_markup(
                pages, self._selectors, body="markup", choice=col("choice")
            )
        return (
            pages.select(*_FETCH_COLUMNS, "holds", "fetched", *self._content)
            .withColumn("days", once(self._dated_days))
            .withColumn("shows", once(self._shows))
            .withColumn("error", self._error)
            .select(
                *_FETCH_COLUMNS,
                when(col("error").isNull(), col("shows")).alias("shows"),
                "links",
                "error",
            )
        )

    def _add_selectors(
        self, selectors: Mapping[str, Selector | None]
    ) -> dict[str, str]:
        """Give each layout's selector a column, and return the columns by layout."""
        columns = {}
        for name, selector in selectors.items():
            if selector:
                columns[name] = f"lifted_{len(self._selectors)}"
                self._selectors[columns[name]] = selector
        return columns

    def _layout_is(self, condition: Callable[[Layout], object]) -> Column:
        names = [name for name, layout in self._layouts.items() if condition(layout)]
        return col("layout").isin(*names) if names else lit(False)

    def _what_page_holds(self) -> Column:
        """`shows`, `links`, or null for a page that its layout does not read."""
        within_limit = {
            name: is_within_page_limit(layout.max_page).eqNullSafe(True)
            for name, layout in self._layouts.items()
            if layout.max_page
        }
        counted_listing = (col("role") == "listing") & coalesce(
            _select_by_layout(within_limit), lit(True)
        )
        linked = self._layout_is(lambda layout: layout.links)
        return (
            when(counted_listing & linked, "links")
            .when(counted_listing, "shows")
            .when((col("role") == "detail") & linked, "shows")
        )


def apply_layouts(pages: DataFrame, layouts: Layouts) -> DataFrame:
    """`PageReader.read`. Building a reader's expressions takes seconds, so an application's batches share one."""
    return _get_cached_reader(
        apply_defaults(pages.sparkSession).sparkContext, tuple(layouts.items())
    ).read(pages)


@lru_cache(maxsize=32)
def _get_cached_reader(
    application: SparkContext, layouts: tuple[tuple[str, Layout], ...]
) -> PageReader:
    return PageReader(dict(layouts))


def _select_by_layout(values: Mapping[str, Column]) -> Column:
    """The value that belongs to each row's layout, else null."""
    return coalesce(
        *(when(col("layout") == name, value) for name, value in values.items()),
        lit(None),
    )


def _dated_days() -> Column:
    """`days`, each with its `date`; null if its text is not a real day in the layout's style."""
    days = col("days")

    def complete(written: Column, first_january: Column) -> Column:
        def dated(parts: Column, position: Column) -> Column:
            year = infer_year(
                col("as_of"), col("rolls_over") & (position >= first_january)
            )
            date = when(
                parts["year"].isNotNull() == col("needs_year"),
                make_date_with_default_year(parts, year),
            )
            return days[position].withField("date", date)

        return transform(written, dated)

    def find_january(written: Column) -> Column:
        first_january = first_true_index(
            transform(written, lambda parts: parts["month"] == 1)
        )
        return let(first_january, lambda position: complete(written, position))

    return let(transform(days["date_text"], date_parts), find_january)


def _shows() -> Column:
    """`array<struct<date, start_minute, title, club>>`, one per set."""

    def of_day(day: Column) -> Column:
        def of_event(event: Column) -> Column:
            def of_time(text: Column) -> Column:
                return struct(
                    day["date"].alias("date"),
                    clock_minute(text).alias("start_minute"),
                    event["title"].alias("title"),
                    event["club"].alias("club"),
                )

            return transform(event["times"], of_time)

        return flatten(transform(day["events"], of_event))

    return flatten(transform("days", of_day))


def _error() -> Column:
    def lacks_field(day: Column) -> Column:
        incomplete = exists(
            day["events"],
            lambda event: event["title"].isNull() | has_null(event["times"]),
        )
        return day["date_text"].isNull() | day["events"].isNull() | incomplete

    bad_empty_day = col("checks_empty_days") & has_null(col("days.date"))
    in_shows = (
        when(col("days").isNull() | exists("days", lacks_field), "missing field")
        .when(has_null(col("shows.date")) | bad_empty_day, "bad date")
        .when(has_null(col("shows.start_minute")), "bad time")
    )
    return (
        when(col("holds").isNotNull() & ~col("fetched"), "fetch failed")
        .when((col("holds") == "links") & col("links").isNull(), "missing field")
        .when(col("holds") == "shows", in_shows)
    )
