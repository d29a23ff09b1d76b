"""Parse and format CSV text stored in a column.

Every city's file has its own header, while Spark's CSV source uses one schema per read or write and so can
handle only one city at a time. These expressions handle all cities in one job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# All quantifiers are possessive: matching takes linear time and constant stack on files of any size.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# A quote opens a quoted section only at the start of a field; anywhere else it is a literal character.
_QUOTE_TOKEN_PATTERN = rf'(?<![^,\n]){_QUOTED_PATTERN}|(?<=[^,\n])"'
_VALID_FILE_PATTERN = rf'\A(?:[^"]++|{_QUOTE_TOKEN_PATTERN})*+\z'
_RECORD_PATTERN = rf'\G((?:[^"\r\n]++|{_QUOTE_TOKEN_PATTERN}|\r(?!\n))*+)\r?\n'
_FIELD_PATTERN = f"((?:{_QUOTED_PATTERN})?+[^,]*+),"


def ends_inside_quotes(text: Column) -> Column:
    """Return whether a file is truncated inside a quoted field."""
    return ~text.rlike(_VALID_FILE_PATTERN)


def csv_records(text: Column) -> Column:
    """A file's records as `array<array<string>>`. They end in LF or CRLF, and empty lines are none."""

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    def parse_fields(record: Column) -> Column:
        raw_fields = regexp_extract_all(
            concat(record, lit(",")), lit(_FIELD_PATTERN), 1
        )
        return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
            split(record, ",")
        )

    records = regexp_extract_all(concat(text, lit("\n")), lit(_RECORD_PATTERN), 1)
    return transform(array_remove(records, ""), parse_fields)


def format_csv_line(fields: Column) -> Column:
    """Format one CSV record with a trailing line feed. Fields are quoted only when required, and never trimmed."""

    def quote(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[,"\r\n]'), quoted).otherwise(field)

    return concat(array_join(transform(fields, quote), ",", ""), lit("\n"))
