"""Parse the JSON feed of a ticketing service."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    lit,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)

from gigboard.functions.arrays import let

_EVENT_SCHEMA = "struct<name: string, start_at: string, sold_out: boolean>"


def feed_events(body: Column) -> Column:
    """Parse a feed into `array<struct<name, start_at, sold_out>>`; null unless it is a JSON object with an events array."""
    return transform(parse_feed_elements(body), decode_event)


def decode_event(element: Column) -> Column:
    """Decode one element into a struct, or null if it is not an object. A non-string name is returned as JSON text."""
    return try_variant_get(element, "$", _EVENT_SCHEMA)


def has_string_name(element: Column) -> Column:
    """Return whether an element's name is a JSON string."""
    return schema_of_variant(try_variant_get(element, "$.name", "variant")) == "STRING"


def parse_feed_elements(body: Column) -> Column:
    """Parse the events array as variants, so that one invalid element does not affect the others.

    `from_json` ignores anything after the first value. Wrapping the body in an envelope forces it to
    parse the whole input, so that a feed with trailing text is also treated as malformed.
    """
    envelope = from_json(
        concat(lit('{"values":['), body, lit('],"complete":true}')),
        "values array<struct<events: array<variant>>>, complete boolean",
        {"allowSingleQuotes": "false"},
    )
    return let(
        envelope,
        lambda parsed: when(
            parsed["complete"] & (array_size(parsed["values"]) == 1),
            parsed["values"][0]["events"],
        ),
    )
