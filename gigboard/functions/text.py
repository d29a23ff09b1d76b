"""Clean titles and extract acts and performers from them."""

import unicodedata
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    trim,
)

# Unicode whitespace, including no-break spaces, as a regex pattern and as a string of characters.
SPACE = r"\p{IsWhite_Space}"
SPACE_CHARACTERS = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character).startswith("Z")
)

# Normalized titles that occupy a time slot without naming a performer.
PLACEHOLDER_TITLES = (
    "tba",
    "n/a",
    "open stage",
    "house band",
    "private hire",
    "student night",
)

# Separators between the names in a line-up, and ensemble suffixes that may follow a bandleader's name.
LINE_UP_SEPARATOR = r", | & | and | with | feat\. "
BAND_WORDS = ("duo", "trio", "quartet", "quintet", "sextet", "band", "orchestra")

_TRIM_CHARACTERS = {"all": SPACE_CHARACTERS, "newlines": "\n", "none": ""}


def strip_text(
    text: Column, mode: Literal["all", "newlines", "none"] = "all"
) -> Column:
    """Trim all whitespace, only line feeds, or nothing from both ends, depending on `mode`."""
    return btrim(text, lit(_TRIM_CHARACTERS[mode]))


def title_after_hyphen(name: Column) -> Column:
    """Extract the title from a name like `8 PM - Some Trio`, trimming line feeds. Return null if there is no hyphen."""
    return strip_text(get(split(name, "-", 2), 1), "newlines")


def normalize_title(title: Column) -> Column:
    """Trim and lowercase a title, collapsing consecutive whitespace into a single space."""
    return trim(regexp_replace(lower(title), f"{SPACE}+", " "))


def is_act(normalized_title: Column) -> Column:
    """Return whether a normalized title names an act, i.e. is neither empty nor a placeholder."""
    return ~normalized_title.isin("", *PLACEHOLDER_TITLES)


def performers(act: Column) -> Column:
    """Extract the distinct two-word names from an act, such as both names in `ann lee trio with bo park`."""
    band_suffix_pattern = rf" (?:{'|'.join(BAND_WORDS)})\z"
    names = transform(
        split(act, LINE_UP_SEPARATOR),
        lambda part: regexp_replace(trim(part), band_suffix_pattern, ""),
    )
    return array_distinct(F.filter(names, lambda name: name.rlike(r"\A[^ ]+ [^ ]+\z")))
