"""Column expressions for extracting and normalizing clock times in free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    concat,
    flatten,
    floor,
    get,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gigboard.functions.arrays import let, last_element, non_empty
from gigboard.functions.text import SPACE

MINUTES_PER_DAY = 1440
NIGHT_START_MINUTE = 6 * 60

# The five time formats that sites use, as (regex pattern, whether to lowercase the text before matching).
TIME_DIALECTS = {
    "upper": (rf"(?<!\d)\d++(?::\d\d)?{SPACE}*+[AP]M", False),
    "tight": (r"(?<!\d)\d++(?::\d\d)?[ap]m", False),
    "short": (r"\d{1,2}(?::\d\d)?[ap]", False),
    "loose": (rf"(?<!\d)\d++(?::\d\d)?{SPACE}*+[ap]m", True),
    "colon": (rf"(?<!\d)\d++:\d\d{SPACE}[ap]m", True),
}

_CLOCK_TIME_PATTERN = (
    rf"\A{SPACE}*+(1[0-2]|0?[1-9])(?::([0-5]\d))?{SPACE}*+[AaPp][Mm]?{SPACE}*+\z"
)


def extract_time_tokens(text: Column, dialect: str) -> Column:
    """Extract all time tokens of the given dialect, in order. Tokens are not validated, so `13pm` matches."""
    pattern, lowercase = TIME_DIALECTS[dialect]
    return regexp_extract_all(lower(text) if lowercase else text, lit(pattern), 0)


def extract_start_times(text: Column, dialect: str) -> Column:
    """Extract start times. Text containing a hyphen is treated as a range, so only its first time is returned."""
    tokens = extract_time_tokens(text, dialect)
    return when(text.contains("-"), F.slice(tokens, 1, 1)).otherwise(tokens)


def trailing_time(text: Column) -> Column:
    """The last two space-separated words, which hold the time in `Thursday at 7:30 PM`."""
    return substring_index(text, " ", -2)


def split_time_title(line: Column) -> Column:
    """Split a line like `7p Some Trio` into `struct<time, title>`: the last `short` token and the text after it."""
    time = last_element(extract_time_tokens(line, "short"))
    title = last_element(split(line, TIME_DIALECTS["short"][0]))
    return let(
        time,
        lambda t: struct(t.alias("time"), when(t.isNotNull(), title).alias("title")),
    )


def distinct_times(tokens: Column) -> Column:
    """Deduplicate time tokens. They are compared as strings, so `7pm` and `7:00 pm` are both kept."""
    return array_distinct(tokens)


def first_timed_paragraph(paragraphs: Column) -> Column:
    """Return `struct<pos, times>` for the first paragraph containing times like `7:00 pm`, or null if none does."""
    paragraph_times = transform(
        paragraphs,
        lambda text, pos: struct(
            pos.alias("pos"),
            distinct_times(extract_time_tokens(text, "colon")).alias("times"),
        ),
    )
    return get(
        F.filter(paragraph_times, lambda paragraph: non_empty(paragraph["times"])), 0
    )


def flatten_times(paragraphs: Column) -> Column:
    """Extract all time tokens from an array of paragraphs, preserving order and duplicates."""
    return flatten(
        transform(
            array_compact(paragraphs), lambda text: extract_time_tokens(text, "loose")
        )
    )


def clock_minute(text: Column) -> Column:
    """Parse a time like `7p`, `7 PM` or `07:30pm` into minutes since midnight. Returns null for any other text."""
    hour = regexp_extract(text, _CLOCK_TIME_PATTERN, 1).try_cast("int")
    minute = lpad(regexp_extract(text, _CLOCK_TIME_PATTERN, 2), 2, "0").try_cast("int")
    is_pm = (text.contains("p") | text.contains("P")).cast("int")
    return when(text.rlike(_CLOCK_TIME_PATTERN), (hour % 12 + is_pm * 12) * 60 + minute)


def time_label(minute: Column) -> Column:
    """Format minutes since midnight as a 12-hour time, e.g. `07:30 PM`."""

    def zero_pad(number: Column) -> Column:
        return lpad(number.cast("string"), 2, "0")

    hour = (floor(minute / 60) + 11) % 12 + 1
    meridiem = when(minute < 720, " AM").otherwise(" PM")
    return concat(zero_pad(hour), lit(":"), zero_pad(minute % 60), meridiem)


def normalize_time(text: Column) -> Column:
    """Parse a clock time into `struct<start_minute, start_time>`. Both fields are null for invalid input."""
    return let(
        clock_minute(text),
        lambda minute: struct(
            minute.alias("start_minute"), time_label(minute).alias("start_time")
        ),
    )


def minutes_since_night_start(minute: Column) -> Column:
    """Return minutes since 06:00 AM, a sort key that orders sets after midnight last."""
    return pmod(minute.cast("long") - NIGHT_START_MINUTE, MINUTES_PER_DAY).cast("int")


def minute_of_day(wall_clock: Column) -> Column:
    """Return minutes since midnight for a timezone-naive timestamp."""
    return F.hour(wall_clock) * 60 + F.minute(wall_clock)
