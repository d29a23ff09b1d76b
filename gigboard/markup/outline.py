"""Parse an HTML page into elements, represented as intervals over its sequence of tags.

An end tag closes the nearest open element with the same name and every element opened after it. Unmatched end tags
are ignored. Nothing else closes an element before the end of the page, and no implicit elements are inserted.
"""

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping

PAGE = -1

_MAX_VERDICTS = 4_096

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Splitting on this pattern yields (text, tag name, script or style, attributes) for every markup token.
_MARKUP = re.compile(
    r"""<(?: ( (script|style)(?=[\s/>]) | /?[a-z][^\s/>]*+ )
             ( (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >
             (?(2) .*? (?=</\2[\s/>]|\Z) )
           | !--.*?(?:-->|\Z)
           | /?[a-z].*+
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# A long numeric character reference. Its first eight significant digits show whether it is outside the Unicode range.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _unescape(text: str) -> str:
    # `html.unescape` raises on a numeric character reference with thousands of digits.
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(written: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(written)
    }


class Match:
    """Filter for elements that have one of `tags` (any tag if none are given) and satisfy every condition.

    `has_class` is a required class token, `equals` maps attributes to their exact value, and `contains`
    maps attributes to a required substring.
    """

    def __init__(
        self,
        *tags: str,
        has_class: str | None = None,
        equals: Mapping[str, str] | None = None,
        contains: Mapping[str, str] | None = None,
    ):
        self.tags = frozenset(tag.lower() for tag in tags)
        self.has_class = has_class
        self.equals = {name.lower(): value for name, value in (equals or {}).items()}
        self.contains = {
            name.lower(): substring for name, substring in (contains or {}).items()
        }
        self._verdicts: dict[str, bool] = {}

    def may_occur(self, body: str) -> bool:
        """Return False only if the page cannot contain a match. This prefilter is much faster than parsing."""
        required_values = [
            self.has_class or "",
            *self.equals.values(),
            *self.contains.values(),
        ]
        return all(
            value in body or value in _unescape(body) for value in required_values
        )

    def accepts(self, written: str) -> bool:
        """Return whether a raw attribute string meets the conditions. Results are cached because markup repeats."""
        is_match = self._verdicts.get(written)
        if is_match is None:
            if len(self._verdicts) == _MAX_VERDICTS:
                self._verdicts.clear()
            attributes = _parse_attributes(written)
            is_match = self._verdicts[written] = (
                (
                    self.has_class is None
                    or self.has_class in attributes.get("class", "").split()
                )
                and all(
                    attributes.get(name) == value for name, value in self.equals.items()
                )
                and all(
                    name in attributes and substring in attributes[name]
                    for name, substring in self.contains.items()
                )
            )
        return is_match


class Outline:
    """A parsed page. Elements are identified by the index of their start tag, and `PAGE` is the document root."""

    def __init__(self, body: str):
        self.body, tokens = body, _MARKUP.split(body)
        self._texts = tokens[0::4]
        self._names = tokens[1::4]
        self._written = tokens[3::4]
        self._matches: dict[Match, list[int]] = {}
        # Both lists have an extra trailing entry for `PAGE` (index -1).
        self.parents = parents = [PAGE] * len(self._texts)
        self._ends = ends = [len(self._names)] * len(self._texts)
        self._by_tag = by_tag = defaultdict(list)

        innermost, open_by_tag = PAGE, defaultdict(list)
        for index, name in enumerate(self._names):
            if name is None:
                continue
            name = name.lower()
            if name[0] != "/":
                parents[index] = innermost
                by_tag[name].append(index)
                if name in _VOID_TAGS:
                    ends[index] = index
                else:
                    open_by_tag[name].append(innermost := index)
            elif candidates := open_by_tag.get(name[1:]):
                closing = candidates.pop()
                while innermost != closing:
                    open_by_tag[self.tag(innermost)].pop()
                    ends[innermost], innermost = index, parents[innermost]
                ends[closing], innermost = index, parents[closing]

    def tag(self, element: int) -> str | None:
        return self._names[element].lower() if element != PAGE else None

    def text(self, element: int) -> str:
        """Return all text inside the element, untrimmed, with entities decoded."""
        fragments = self._texts[element + 1 : self._ends[element] + 1]
        text = "".join(fragments)
        return "".join(map(_unescape, fragments)) if "&" in text else text

    def attributes(self, element: int) -> dict[str, str]:
        """Return the element's attributes. Missing values are empty strings, and duplicates keep the last value."""
        return _parse_attributes(self._written[element]) if element != PAGE else {}

    def start_tags(self) -> Iterator[tuple[int, tuple[str, str]]]:
        """Iterate over all elements with their tag and raw attribute string, in no particular order."""
        raw_attributes = self._written
        return (
            (element, (tag, raw_attributes[element]))
            for tag, elements in self._by_tag.items()
            for element in elements
        )

    def find(self, match: Match, within: int) -> list[int]:
        """Return the matching descendants of `within`, in document order."""
        matches = self._matches.get(match)
        if matches is None:
            candidates = (
                element
                for tag in match.tags or self._by_tag
                for element in self._by_tag.get(tag, ())
            )
            matches = self._matches[match] = sorted(
                e for e in candidates if match.accepts(self._written[e])
            )
        return matches[
            bisect_right(matches, within) : bisect_left(matches, self._ends[within])
        ]

    def children(self, element: int) -> list[int]:
        """Return the direct child elements of `element`."""
        child_elements, index = [], element + 1
        while index < self._ends[element]:
            if (self._names[index] or "/")[0] != "/":
                child_elements.append(index)
                index = self._ends[index]
            index += 1
        return child_elements

    def parts(self, element: int) -> list[int | str]:
        """Return the direct child elements and decoded text nodes of `element` in order, skipping blank text."""
        nodes = []
        index = element + 1
        end = self._ends[element]
        while index <= end:
            if (
                self._texts[index].strip()
                and (text := _unescape(self._texts[index])).strip()
            ):
                nodes.append(text)
            if index < end and (self._names[index] or "/")[0] != "/":
                nodes.append(index)
                index = self._ends[index]
            index += 1
        return nodes
