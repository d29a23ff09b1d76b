"""Tests for HTML parsing and selectors. The malformed pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex, when

from gigboard.markup import (
    Ancestor,
    Attribute,
    Attributes,
    Children,
    Each,
    Fields,
    Last,
    Match,
    Tag,
    Text,
    select_markup,
)
from gigboard.markup.outline import PAGE, Outline
from gigboard.operators import pages
from tests.helpers import assert_same_rows, rows_of
from tests.plain.tree import parse

FRAGMENTS = [
    *"<div> </div> <P> </p> <b> </B> <li> </ul> <br> </br> <br/> <div/> &amp; &#8217; &eacute; é".split(),
    "<a HREF='/x?a=1&amp;b=2' hidden>",
    '<a href="a>b" href=last>',
    '<td class = " a  b ">',
    "</a >",
    '<img src="x">',
    "<!-- <p>hidden</p> -->",
    '<script>if (a<b) x = "</p>";</script>',
    "<STYLE>p > b {}</STYLE>",
    "<!DOCTYPE html>",
    "1 < 2 ",
    " text\n",
]


def read(selector, body):
    return selector.read(Outline(body), PAGE)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_outline_matches_standard_parser(body):
    fields = Fields(
        tag=Tag(),
        text=Text(),
        attributes=Attributes(),
        parent=Ancestor(1, Tag()),
        children=Children(Tag()),
    )
    expected = [
        (
            node.tag,
            node.text,
            list(node.attributes.items()),
            node.parent.tag,
            [child.tag for child in node.children],
        )
        for node in parse(body).descendants()
    ]
    assert read(Each(Match(), fields), body) == expected


@pytest.mark.parametrize(
    ("match", "texts"),
    [
        (Match("p", has_class="row"), ["1", "2"]),
        (Match("p", equals={"CLASS": "row"}), ["1"]),
        (Match("P", contains={"class": "row"}), ["1", "2", "3"]),
        (Match("p", "b"), ["1", "2", "3", "4", "5"]),
    ],
)
def test_match_filters_by_tag_class_and_attribute(match, texts):
    body = '<p class=row>1</p><p class="wide row">2</p><p class="arrow">3</p><b class="row">4</b><p class="ROW">5</p>'
    assert read(Each(match), body) == texts


@pytest.mark.parametrize(
    "ending", ["<div cla", '<a href="x', "<!-- <p>b", "<script><p>b", "</"]
)
def test_truncated_page_preserves_preceding_content(ending):
    assert read(Each(Match("p")), f"<p>a{ending}") == ["a"]


def test_pathological_pages_parse_in_linear_time_without_recursion():
    assert read(Last(Match("b")), "<b>" * 200_000 + "</i>" * 200_000 + "x") == "x"
    assert read(Each(Match("a")), "<a x " * 200_000) == []
    assert read(Text(), "&#" + "9" * 10_000 + ";") == "\N{REPLACEMENT CHARACTER}"


def test_select_markup_handles_invalid_utf8_and_null_bodies(spark):
    bodies_df = spark.range(2).select(
        "id", when(col("id") == 0, unhex(lit("3C703EFF")).cast("string")).alias("body")
    )
    assert rows_of(select_markup(bodies_df, {"found": Each(Match("p"))})) == [
        (0, ("\N{REPLACEMENT CHARACTER}",)),
        (1, None),
    ]


def test_prefilter_skips_only_pages_that_cannot_match():
    selector = Each(Match("p", has_class="a_b"))
    assert selector.needs('<p class="a&#95;b">') and not selector.needs(
        '<p class="a-b">'
    )


def test_attribute_distinguishes_missing_from_empty():
    assert read(
        Each(Match("a"), Attribute("href")), "<a></a><a href></a><a href=' x '></a>"
    ) == [None, "", " x "]


def test_page_operators_accept_custom_match_rules(spark):
    page_df = spark.createDataFrame(
        [(1, "<ol><li>a</li>x<li><i><a>b</a></i></li><li></li><li>d</li></ol>")],
        "id int, html string",
    )
    positional_df = pages.page_positional(
        page_df, Match("ol"), start=1, stop=3, body="html"
    )
    assert_same_rows(
        positional_df.select("pos", "text", "first_text"), [(1, "b", "a"), (2, "", "a")]
    )

    fields_df = pages.page_fields(
        page_df, Match("li"), {"link": [Match("i"), Match("a")], "own": []}, body="html"
    )
    assert_same_rows(
        fields_df,
        [(1, 0, None, "a"), (1, 1, "b", "b"), (1, 2, None, ""), (1, 3, None, "d")],
    )

    for levels, expected_items in ((3, ["a", "b", "", "d"]), (1, []), (4, None)):
        result_df = pages.page_ancestor_fields(
            page_df, Match("a"), levels, {"items": Match("li")}, body="html"
        )
        assert_same_rows(result_df, [(1, 0, None, expected_items)])
