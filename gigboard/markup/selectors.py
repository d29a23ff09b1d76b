"""Selectors say, as plain nested data, which raw strings to lift from a page and in what shape.

`First(Match("ul"), Each(Match("a"), Fields(href=Attribute("href"), text=Text())))` yields an
`array<struct<href, text>>` of the links in the first list. Whatever is missing yields null.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from gigboard.markup.outline import PAGE, Match, Outline


class Selector(ABC):
    """Reads one value, of a type known in advance, starting from an element."""

    def data_type(self) -> DataType:
        return StringType()

    def needs(self, body: str) -> bool:
        """False only if reading this page would give the same as reading an empty one."""
        return True

    @abstractmethod
    def read(self, page: Outline, element: int) -> object: ...


class Text(Selector):
    """The element's text."""

    def read(self, page: Outline, element: int) -> str:
        return page.text(element)


class Tag(Selector):
    """The element's lower-case name."""

    def read(self, page: Outline, element: int) -> str | None:
        return page.tag(element)


@dataclass(frozen=True)
class Attribute(Selector):
    """The value of one attribute."""

    name: str

    def read(self, page: Outline, element: int) -> str | None:
        return page.attributes(element).get(self.name.lower())


class Attributes(Selector):
    """A map of all the element's attributes."""

    def data_type(self) -> DataType:
        return MapType(StringType(), StringType())

    def read(self, page: Outline, element: int) -> list[tuple[str, str]]:
        return list(page.attributes(element).items())


class Lineage(Selector):
    """The element and its ancestors, innermost first, as numbers that rise in document order."""

    def data_type(self) -> DataType:
        return ArrayType(IntegerType())

    def read(self, page: Outline, element: int) -> list[int]:
        lineage = []
        while element != PAGE:
            lineage.append(element)
            element = page.parents[element]
        return lineage


class Fields(Selector):
    """A struct of several values read from the same element."""

    def __init__(self, /, **fields: Selector):
        self.fields = fields

    def data_type(self) -> DataType:
        return StructType(
            [
                StructField(name, field.data_type())
                for name, field in self.fields.items()
            ]
        )

    def read(self, page: Outline, element: int) -> tuple:
        return tuple([field.read(page, element) for field in self.fields.values()])


@dataclass(frozen=True)
class Each(Selector):
    """An array with `value` of every match inside the element."""

    match: Match
    value: Selector = Text()

    def data_type(self) -> DataType:
        return ArrayType(self.value.data_type())

    def needs(self, body: str) -> bool:
        return self.match.may_occur(body)

    def read(self, page: Outline, element: int) -> list:
        return [
            self.value.read(page, found) for found in page.find(self.match, element)
        ]


@dataclass(frozen=True)
class Children(Selector):
    """An array with `value` of every direct child element."""

    value: Selector = Text()

    def data_type(self) -> DataType:
        return ArrayType(self.value.data_type())

    def read(self, page: Outline, element: int) -> list:
        return [self.value.read(page, child) for child in page.children(element)]


@dataclass(frozen=True)
class Nth(Selector):
    """`value` of one match inside the element, counting from 0, or from the end if negative."""

    index: int
    match: Match
    value: Selector = Text()

    def data_type(self) -> DataType:
        return self.value.data_type()

    def needs(self, body: str) -> bool:
        return self.match.may_occur(body)

    def read(self, page: Outline, element: int) -> object:
        found = page.find(self.match, element)
        return (
            self.value.read(page, found[self.index])
            if -len(found) <= self.index < len(found)
            else None
        )


class First(Nth):
    """`value` of the first match inside the element."""

    def __init__(self, match: Match, value: Selector = Text()):
        super().__init__(0, match, value)


class Last(Nth):
    """`value` of the last match inside the element."""

    def __init__(self, match: Match, value: Selector = Text()):
        super().__init__(-1, match, value)


@dataclass(frozen=True)
class Ancestor(Selector):
    """`value` of the element `levels` above, the parent being the first."""

    levels: int
    value: Selector

    def data_type(self) -> DataType:
        return self.value.data_type()

    def read(self, page: Outline, element: int) -> object:
        for _ in range(self.levels):
            element = page.parents[element]
        return self.value.read(page, element) if element != PAGE else None
