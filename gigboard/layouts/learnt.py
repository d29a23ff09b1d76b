"""Evaluation of learnt rules: selecting elements, extracting values, and combining three fields into shows.

Rule learning scores candidates with the same expressions that `build_learnt_layout` uses to apply the best rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    coalesce,
    concat,
    flatten,
    lit,
    month,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    transform,
    when,
    year,
    zip_with,
)

from gigboard.functions.arrays import let, fill_forward, non_empty
from gigboard.functions.dates import (
    SHORT_MONTHS,
    make_date_with_default_year,
    date_parts,
)
from gigboard.functions.text import strip_text
from gigboard.functions.times import clock_minute, extract_start_times, time_label
from gigboard.layouts.base import Layout, day, event
from gigboard.markup import (
    Attribute,
    Attributes,
    Children,
    Each,
    Fields,
    Lineage,
    Match,
    Selector,
    Tag,
    Text,
)

# Maps each text reader to the field it extracts.
READER_FIELDS = {
    "whole text": "title",
    "first date": "date",
    "all times": "time",
    "first time": "time",
}


@dataclass(frozen=True)
class FieldRule:
    """Extraction rule matching elements by exact tag, class attribute and `stable_element_id`.

    Reads the element's text, or `attribute` if set. `parent_tag` adds a parent match, and `child_no` a child index.
    """

    tag: str
    reader: str
    classes: str | None = None
    element_id: str | None = None
    parent_tag: str | None = None
    parent_classes: str | None = None
    child_no: int | None = None
    attribute: str | None = None

    def selector(self) -> Selector:
        value_selector = Attribute(self.attribute) if self.attribute else Text()
        element = Fields(
            tag=Tag(),
            attributes=Attributes(),
            lineage=Lineage(),
            written=value_selector,
        )
        if self.parent_tag is None:
            return Each(Match(self.tag), element)
        return Each(
            Match(self.parent_tag),
            Fields(classes=Attribute("class"), children=Children(element)),
        )

    def readings(self, selected: Column) -> Column:
        """Return `array<struct<lineage, values>>` for the matching elements that yield at least one value."""

        def select_children(parent: Column) -> Column:
            return (
                parent["children"]
                if self.child_no is None
                else F.slice(parent["children"], self.child_no + 1, 1)
            )

        def matches(element: Column) -> Column:
            same_class = element["attributes"]["class"].eqNullSafe(self.classes)
            same_id = stable_element_id(element["attributes"]).eqNullSafe(
                self.element_id
            )
            return (element["tag"] == self.tag) & same_class & same_id

        def extract(element: Column) -> Column:
            values = extract_values(element["written"], self.reader)
            return struct(element["lineage"].alias("lineage"), values.alias("values"))

        if self.parent_tag is not None:
            parents = F.filter(
                selected,
                lambda parent: parent["classes"].eqNullSafe(self.parent_classes),
            )
            selected = flatten(transform(parents, select_children))
        return F.filter(
            transform(F.filter(selected, matches), extract),
            lambda reading: non_empty(reading["values"]),
        )


def build_learnt_layout(title: FieldRule, date: FieldRule, time: FieldRule) -> Layout:
    """Build a layout from three field rules. A page fails if no title is found, or a title has no date or time."""
    rules = {"title": title, "date": date, "time": time}

    def parse_days(page: Column) -> Column:
        shows = assemble_shows(
            *(rule.readings(page[field]) for field, rule in rules.items())
        )
        days = transform(
            shows,
            lambda show: day(show["date"], array(event(show["times"], show["title"]))),
        )
        return let(days, lambda parsed_days: when(non_empty(parsed_days), parsed_days))

    return Layout(
        days=parse_days,
        markup=Fields(**{field: rule.selector() for field, rule in rules.items()}),
    )


def stable_element_id(attributes: Column) -> Column:
    """Return the element's id, or null if it contains a digit, which marks it as record-specific, not structural."""
    return when(~attributes["id"].rlike(r"\d"), attributes["id"])


def extract_values(text: Column, reader: str) -> Column:
    """Extract a trimmed title, ISO date or time labels with a `READER_FIELDS` reader. Requires an `as_of` column."""
    if reader == "whole text":
        return array_remove(array_compact(array(strip_text(text))), "")
    if reader == "first date":
        return array_compact(array(_parse_first_date(text).cast("string")))
    minutes = array_distinct(
        array_compact(transform(extract_start_times(text, "loose"), clock_minute))
    )
    return transform(
        {"all times": minutes, "first time": F.slice(minutes, 1, 1)}[reader], time_label
    )


def assemble_shows(titles: Column, dates: Column, times: Column) -> Column:
    """Combine a page's `(lineage, values)` readings of each field into `array<struct<title, date, times>>`."""

    def build_show(date_match: Column, time_match: Column) -> Column:
        return struct(
            date_match["title"].alias("title"),
            date_match["values"][0].alias("date"),
            time_match["values"].alias("times"),
        )

    return let(
        titles,
        lambda t: zip_with(
            _match_nearest_readings(t, dates),
            _match_nearest_readings(t, times),
            build_show,
        ),
    )


def _match_nearest_readings(titles: Column, readings: Column) -> Column:
    """Pair each `title`, in document order, with the `values` of the reading that has the deepest common ancestor.

    Only the previous and next readings are candidates. Ties go to the previous one, e.g. a heading above a day's shows.
    """

    def to_entries(items: Column, is_title: bool) -> Column:
        return transform(
            items, lambda item: struct(item["lineage"][0], lit(is_title), item)
        )

    def pick_nearest(entry: Column, neighbours: Column) -> Column:
        def shared_depth(reading: Column) -> Column:
            return coalesce(
                array_size(
                    array_intersect(entry["own"]["lineage"], reading["lineage"])
                ),
                lit(-1),
            )

        nearest = when(
            shared_depth(neighbours[1]) > shared_depth(neighbours[0]), neighbours[1]
        ).otherwise(neighbours[0])
        matched = struct(
            entry["own"]["values"][0].alias("title"), nearest["values"].alias("values")
        )
        return when(entry["is_title"], matched)

    def match_titles(merged: Column) -> Column:
        candidates = transform(
            merged, lambda entry: when(~entry["is_title"], entry["own"])
        )
        preceding = fill_forward(candidates)
        following = reverse(fill_forward(reverse(candidates)))
        neighbours = zip_with(preceding, following, lambda a, b: array(a, b))
        return array_compact(zip_with(merged, neighbours, pick_nearest))

    schema = "array<struct<element int, is_title boolean, own struct<lineage array<int>, values array<string>>>>"
    return let(
        sort_array(
            concat(
                to_entries(readings, False).cast(schema),
                to_entries(titles, True).cast(schema),
            )
        ),
        match_titles,
    )


def _parse_first_date(text: Column) -> Column:
    """Parse the text as a date, or find its first date. Yearless dates over six months before `as_of` use next year."""
    month_day = regexp_replace(
        text, rf"(?s)\A.*?({'|'.join(SHORT_MONTHS)})\s*(\d{{1,2}}).*\z", "$1 $2"
    )

    def build_date(parts: Column) -> Column:
        is_next_year = parts["month"] < month("as_of") - 6
        return make_date_with_default_year(
            parts, year("as_of") + is_next_year.cast("int")
        )

    return let(coalesce(date_parts(text), date_parts(month_day)), build_date)
