"""Extract raw strings from HTML, the only extraction step with no built-in Spark expression."""

from gigboard.markup.cells import Cells, TextsAt
from gigboard.markup.outline import Match
from gigboard.markup.selectors import (
    Ancestor,
    Attribute,
    Attributes,
    Children,
    Each,
    Fields,
    First,
    Last,
    Lineage,
    Nth,
    Selector,
    Tag,
    Text,
)
from gigboard.markup.stage import is_html, select_markup

__all__ = [
    "Ancestor",
    "Attribute",
    "Attributes",
    "Cells",
    "Children",
    "Each",
    "Fields",
    "First",
    "Last",
    "Lineage",
    "Match",
    "Nth",
    "Selector",
    "Tag",
    "Text",
    "TextsAt",
    "is_html",
    "select_markup",
]
