"""Extraction of records from pages using caller-supplied rules.

Each operator replaces the `body` column and passes the other columns through, so select the ones you need first.
`choose` filters the pages after parsing and before exploding, for filters that require a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, posexplode, struct

from gigboard.markup import (
    Ancestor,
    Attribute,
    Children,
    Each,
    Fields,
    First,
    Match,
    Selector,
    Tag,
    Text,
    select_markup,
)

PageFilter = Callable[[DataFrame], DataFrame] | None


@dataclass(frozen=True)
class ElementRule:
    """Selects the elements matching `match`, optionally only inside the first `within` container."""

    match: Match
    within: Match | None = None


def path(*steps: Match) -> Selector:
    """Build a selector that descends into the first match of each step and returns the final element's text."""
    return First(steps[0], path(*steps[1:])) if steps else Text()


def page_records(
    pages: DataFrame,
    selector: Selector,
    pos_col: str = "pos",
    body: str = "body",
    choose: PageFilter = None,
) -> DataFrame:
    """Return one row per element of a selector that yields an array of `Fields`, numbered from 0 per page."""
    return _explode_structs(
        _parse_pages(pages, {"_records": selector}, body, choose), "_records", pos_col
    )


def page_elements(
    pages: DataFrame,
    rules: Mapping[str, ElementRule],
    body: str = "body",
    choose: PageFilter = None,
) -> DataFrame:
    """Return `rule`, `pos`, `tag` and `text` for every element each named rule matches. Each page is parsed once."""
    selectors = {}
    for i, rule in enumerate(rules.values()):
        selector = Each(rule.match, Fields(tag=Tag(), text=Text()))
        selectors[f"_rule_{i}"] = (
            First(rule.within, selector) if rule.within else selector
        )
    rule_structs = [
        struct(lit(name).alias("rule"), col(key).alias("_found"))
        for name, key in zip(rules, selectors)
    ]
    matches = (
        _parse_pages(pages, selectors, body, choose)
        .select("*", inline(array(*rule_structs)))
        .drop(*selectors)
    )
    return _explode_structs(matches, "_found", "pos")


def page_fields(
    pages: DataFrame,
    record: Match,
    fields: Mapping[str, Sequence[Match]],
    body: str = "body",
) -> DataFrame:
    """Return one row per `record` element, with the text at each field's path, or null if the path has no match."""
    field_selectors = Fields(**{name: path(*steps) for name, steps in fields.items()})
    return page_records(pages, Each(record, field_selectors), body=body)


def page_attributes(
    pages: DataFrame, match: Match, attribute: str, body: str = "body"
) -> DataFrame:
    """Return one row per matching element, with the attribute's `value` and the element's `text`."""
    return page_records(
        pages, Each(match, Fields(value=Attribute(attribute), text=Text())), body=body
    )


def page_positional(
    pages: DataFrame,
    block: Match,
    start: int = 1,
    stop: int | None = None,
    body: str = "body",
) -> DataFrame:
    """Return each block's children at positions `[start, stop)`, with its first child's text as `first_text`."""
    selector = Each(block, Fields(_children=Children(Fields(tag=Tag(), text=Text()))))
    blocks = page_records(pages, selector, "block_pos", body).withColumn(
        "first_text", get("_children", 0)["text"]
    )
    children = _explode_structs(blocks, "_children", "pos").filter(col("pos") >= start)
    return children if stop is None else children.filter(col("pos") < stop)


def page_nested_records(
    pages: DataFrame,
    group: Match,
    group_fields: Mapping[str, Selector],
    record: Match,
    record_fields: Mapping[str, Selector],
    body: str = "body",
    choose: PageFilter = None,
) -> DataFrame:
    """Return one row per record nested in a group, with both the group's and the record's fields."""
    selector = Each(
        group, Fields(**group_fields, _members=Each(record, Fields(**record_fields)))
    )
    return _explode_structs(
        page_records(pages, selector, "group_pos", body, choose), "_members", "pos"
    )


def page_ancestor_fields(
    pages: DataFrame,
    anchor: Match,
    levels: int,
    fields: Mapping[str, Match],
    body: str = "body",
    choose: PageFilter = None,
) -> DataFrame:
    """Return one row per anchor, with its `href` and the texts of each field's matches under its ancestor.

    The fields are null for an anchor with fewer than `levels` ancestors.
    """
    card_selector = Ancestor(
        levels, Fields(**{name: Each(match) for name, match in fields.items()})
    )
    anchors = page_records(
        pages,
        Each(anchor, Fields(href=Attribute("href"), _card=card_selector)),
        body=body,
        choose=choose,
    )
    return anchors.select("*", "_card.*").drop("_card")


def _parse_pages(
    pages: DataFrame, selectors: Mapping[str, Selector], body: str, choose: PageFilter
) -> DataFrame:
    parsed = select_markup(pages, selectors, body)
    return choose(parsed) if choose else parsed


def _explode_structs(df: DataFrame, array_col: str, pos_col: str) -> DataFrame:
    exploded = df.select("*", posexplode(array_col).alias(pos_col, "_item"))
    return exploded.select("*", "_item.*").drop(array_col, "_item")
