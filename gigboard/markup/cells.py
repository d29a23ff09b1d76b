"""Flatten an HTML, JSON or plain-text page into a list of its strings.

A *cell* is `(places, lineage, text)`. `places` lists the paths that locate it, from least to most specific, so the same
field has a path in common across all records. `lineage` lists the ids of its ancestor containers, outermost first, so
cells from the same record share the longest common prefix.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from gigboard.markup.outline import PAGE, Outline
from gigboard.markup.selectors import Selector

Cell = tuple[list[str], tuple[int, ...], str]
# An element's tag and its path step.
_ElementKind = tuple[str, str]

# Lineage is truncated at this depth. Cells in deeper containers are still extracted.
MAX_DEPTH = 64
# Matches the path of an attribute or a JSON key, neither of which is visible text.
UNSEEN_PLACE = r"\A[^$].*@[^/.]*\z|~\z"

# Inline HTML elements that format part of a sentence.
_INLINE_TAGS = frozenset(
    "a abbr b cite em font i mark q s small span strong sub sup time u".split()
)
# Some cards put a series heading above the act's heading, so the last heading of each level gets an extra path.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_STYLING_ATTRIBUTES = frozenset(("class", "id", "style", "src"))
# A numeric or date-like JSON key is data rather than part of the schema.
_DATA_KEY = re.compile(r"\A\d+\Z|\d[-/]\d| \d")
_ANCESTORS_NAMED = 3
# Markup repeats across pages, so parsed results are cached. The cache is reset after this many input characters.
_MEMORY_SPAN = 1_000_000


class Cells(Selector):
    """Select all cells of the page in document order. Malformed JSON yields no cells."""

    def __init__(self):
        self._markup = _MarkupCache()

    def data_type(self) -> DataType:
        fields = {
            "places": ArrayType(StringType()),
            "lineage": ArrayType(IntegerType()),
            "text": StringType(),
        }
        return ArrayType(StructType([StructField(*field) for field in fields.items()]))

    def read(self, page: Outline, element: int) -> list[Cell]:
        first_char = page.body.lstrip()[:1]
        if first_char == "<":
            if self._markup.n_read > _MEMORY_SPAN:
                self._markup = _MarkupCache()
            return list(_extract_html_cells(page, self._markup))
        if first_char in ("{", "["):
            return list(_extract_json_cells(page.body))
        return [(["line"], (), line) for line in page.body.split("\n") if line.strip()]


@dataclass(frozen=True)
class TextsAt(Selector):
    """Select the text of every cell at the path `place`, or null if there are none."""

    place: str

    def data_type(self) -> DataType:
        return ArrayType(StringType())

    def read(self, page: Outline, element: int) -> list[str] | None:
        return [
            text
            for paths, _, text in Cells().read(page, element)
            if self.place in paths
        ] or None


class _MarkupCache:
    """Cache of parsed start tags and sibling paths, shared across records and pages."""

    def __init__(self):
        self.n_read = 0
        self._start_tags = {}
        self._siblings = {}

    def elements(
        self, page: Outline
    ) -> tuple[dict[int, _ElementKind], dict[int, tuple[tuple[str, str], ...]]]:
        """Return each element's `(tag, path step)` and the attributes to emit as cells."""
        self.n_read += len(page.body)
        kinds = {PAGE: ("", "")}
        cell_attributes = {PAGE: ()}
        for element, start_tag in page.start_tags():
            if (cached := self._start_tags.get(start_tag)) is None:
                tag, attributes = start_tag[0], page.attributes(element)
                values = [
                    item
                    for item in attributes.items()
                    if item[0] not in _STYLING_ATTRIBUTES and item[1].strip()
                ]
                cached = self._start_tags[start_tag] = (
                    tag,
                    _format_path_step(tag, attributes),
                ), tuple(values)
            kinds[element], cell_attributes[element] = cached
        return kinds, cell_attributes

    def siblings(
        self, tags: tuple[str, ...], step: str, kinds: tuple[_ElementKind, ...]
    ) -> list[tuple[tuple, list[str]]]:
        """Return, for each child of an element, the last few tags from the root to that child, and its paths."""
        if (entries := self._siblings.get(key := (tags, step, kinds))) is None:
            entries = []
            counts = Counter()
            parent_path = "/".join(tags)
            last_index = {tag: index for index, (tag, _) in enumerate(kinds)}
            for index, (tag, child_step) in enumerate(kinds):
                paths = [
                    f"{parent_path}/{child_step}",
                    f"{parent_path}/{tag}[{counts[tag]}]",
                    f"{step}>{child_step}[{counts[tag, child_step]}]",
                ]
                if tag in _HEADINGS and index == last_index[tag]:
                    paths.append(f"{parent_path}/{tag}[-1]")
                counts[tag] += 1
                counts[tag, child_step] += 1
                entries.append(((*tags, tag)[-_ANCESTORS_NAMED:], paths))
            self._siblings[key] = entries
        return entries


def _extract_html_cells(page: Outline, markup: _MarkupCache) -> Iterator[Cell]:
    """Yield a cell per attribute and phrase, with paths such as `ul/li/p.act`, `ul/li/p[1]` and `li.gig>p[0]`."""
    kinds, cell_attributes = markup.elements(page)
    child_nodes, children, phrases = _find_phrases(page, kinds)
    stack = [(PAGE, (), [""], (), False)]
    while stack:
        node, tags, paths, lineage, within_phrase = stack.pop()
        if isinstance(node, str):
            yield paths, lineage, node
            continue
        if not within_phrase and node in phrases:
            # Add the wrapper's path so a linked title keeps it even when an adjacent badge splits the phrase in two.
            wrapper_paths = [
                f"{'/'.join(tags)}/{kinds[wrapper][1]}" for wrapper in phrases[node]
            ]
            yield paths + wrapper_paths if wrapper_paths else paths, lineage, page.text(
                node
            )
            within_phrase = True

        lineage = (
            lineage if node == PAGE or len(lineage) == MAX_DEPTH else lineage + (node,)
        )
        for name, value in cell_attributes[node]:
            yield [f"{path}@{name}" for path in paths], lineage, value
        if within_phrase and not children[node]:
            continue

        siblings = reversed(
            markup.siblings(
                tags, kinds[node][1], tuple([kinds[child] for child in children[node]])
            )
        )
        for child in reversed(child_nodes[node]):
            if not isinstance(child, str):
                child_tags, child_paths = next(siblings)
                if within_phrase:
                    child_paths = [f"{path}/{child_tags[-1]}" for path in paths]
                if child_tags[-1] != "head":
                    stack.append(
                        (child, child_tags, child_paths, lineage, within_phrase)
                    )
            elif not within_phrase:
                stack.append(
                    (child, (), [f"{path}/text()" for path in paths], lineage, False)
                )


def _find_phrases(
    page: Outline, kinds: dict[int, _ElementKind]
) -> tuple[dict[int, list[int | str]], dict[int, list[int]], dict[int, list[int]]]:
    """Return the child nodes and child elements of every element, and the phrases.

    A phrase is an element whose text is extracted as one cell. Each maps to the child that wraps its text, if any.
    """
    child_nodes = {}
    children = {}
    non_empty = set()
    inline = set()
    phrases = {}
    for element in sorted(kinds, reverse=True):
        nodes = child_nodes[element] = page.parts(element)
        elements = children[element] = [
            node for node in nodes if not isinstance(node, str)
        ]
        has_text = len(nodes) > len(elements)
        children_with_text = elements and [
            child for child in elements if child in non_empty
        ]
        if (has_text or children_with_text) and element != PAGE:
            non_empty.add(element)
            if inline.issuperset(children_with_text):
                if kinds[element][0] in _INLINE_TAGS:
                    inline.add(element)
                if has_text or (
                    len(children_with_text) == 1 and children_with_text[0] in phrases
                ):
                    phrases[element] = [] if has_text else children_with_text
    return child_nodes, children, phrases


def _format_path_step(tag: str, attributes: dict[str, str]) -> str:
    """Format an element as `tag.class#id`. An id containing a digit is treated as record-specific and omitted."""
    element_id = attributes.get("id", "")
    classes = "".join(f".{token}" for token in attributes.get("class", "").split())
    return (
        tag
        + classes
        + (f"#{element_id}" if element_id and not re.search(r"\d", element_id) else "")
    )


def _extract_json_cells(body: str) -> Iterator[Cell]:
    """Yield a cell per string, with paths such as `$.days[].sets[]` and `$.days[].sets[0]`."""
    try:
        stack, container_ids = [
            (json.loads(body, parse_int=float), "$", "$", ())
        ], count()
    except (ValueError, RecursionError):
        return
    while stack:
        value, path, exact_path, lineage = stack.pop()
        if isinstance(value, str) and value.strip():
            yield list(
                dict.fromkeys(map(_replace_surrogates, (path, exact_path)))
            ), lineage, _replace_surrogates(value)
        elif isinstance(value, list | dict):
            children = []
            lineage = (*lineage, next(container_ids))[:MAX_DEPTH]
            for key, child in (
                enumerate(value) if isinstance(value, list) else value.items()
            ):
                if isinstance(key, int):
                    children.append((child, f"{path}[]", f"{path}[{key}]", lineage))
                elif _DATA_KEY.search(key):
                    children += [
                        (key, f"{path}~", f"{path}~", lineage),
                        (child, f"{path}.*", f"{path}.{key}", lineage),
                    ]
                else:
                    children.append((child, f"{path}.{key}", f"{path}.{key}", lineage))
            stack += reversed(children)


def _replace_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text.encode("utf-8", "replace").decode()
