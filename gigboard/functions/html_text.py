"""Render HTML tables from columns. Listing text is always escaped."""

import html
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit, replace, transform, when

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "&#10;", "\r": "&#13;"}


def escape(text: Column) -> Column:
    """Escape text for use as element content, encoding line breaks to keep it on one line."""
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_element(tag: str, *content: Column, classes: Sequence[str] = ()) -> Column:
    """Wrap content in an HTML element. The content must already be markup and is not escaped."""
    attribute = f' class="{html.escape(" ".join(classes))}"' if classes else ""
    return concat(lit(f"<{tag}{attribute}>"), *content, lit(f"</{tag}>"))


def render_text_cells(tag: str, texts: Column) -> Column:
    """Escape each string in an array and render it as its own element."""
    return array_join(
        transform(texts, lambda text: render_element(tag, escape(text))), ""
    )


def render_rowspan_header(text: Column, rowspan: Column) -> Column:
    """Render a `th` spanning `rowspan` rows, or an empty string for the covered rows, whose `rowspan` is 0."""
    header = concat(
        lit('<th rowspan="'),
        rowspan.cast("string"),
        lit('">'),
        escape(text),
        lit("</th>"),
    )
    return when(rowspan > 0, header).otherwise("")


def document(title: Column, body: Column) -> Column:
    """Render a complete UTF-8 HTML document."""
    head = render_element(
        "head", lit('<meta charset="utf-8">'), render_element("title", escape(title))
    )
    return concat(
        lit("<!DOCTYPE html>\n"),
        render_element("html", head, render_element("body", body)),
        lit("\n"),
    )
