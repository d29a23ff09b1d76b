"""Tests for column expressions against hand-computed results. All malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, concat, explode, lit, repeat

from gigboard.functions import (
    arrays,
    calendar_text,
    csv_text,
    dates,
    feeds,
    ranges,
    text,
    times,
)
from gigboard.functions.html_text import escape
from gigboard.sources.tables import wall_clock
from tests.helpers import RUN, label, rows_of


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_outputs(function, cases, input_type="string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        input_col = explode(array(*(lit(value).cast(input_type) for value, _ in cases)))
        result_df = (
            spark.range(1)
            .select(input_col.alias("value"))
            .select(function(col("value")).alias("result"))
        )
        assert rows_of(result_df.collect()) == rows_of(
            [(expected,) for _, expected in cases]
        )

    return assert_outputs


def test_normalize_time_formats(check):
    valid = dict.fromkeys(
        ["7p", "7pm", "7 PM", "7:00PM", "07:00\xa0pM", "\n7 P "], (1140, "07:00 PM")
    )
    invalid = dict.fromkeys(
        ["13pm", "0am", "7:75 PM", "7:5pm", "007pm", "7 p.m.", "٧pm", "TBA", "", None],
        (None, None),
    )
    check(
        times.normalize_time,
        valid | invalid | {"12:00 AM": (0, "12:00 AM"), "12pm": (720, "12:00 PM")},
    )


def test_time_label_round_trip(spark):
    labels_df = spark.range(1440).select(times.time_label(col("id")).alias("label"))
    result_df = labels_df.select(
        times.normalize_time(col("label")).alias("time")
    ).select("time.*")
    assert rows_of(result_df) == [(minute, label(minute)) for minute in range(1440)]


@pytest.mark.parametrize(
    ("dialect", "tokens"),
    [
        ("upper", ["7:30 PM", "9PM"]),
        ("tight", ["113pm"]),
        ("short", ["13p", "11:30p"]),
        ("loose", ["7:30 pm", "9pm", "113pm"]),
        ("colon", ["7:30 pm"]),
    ],
)
def test_extract_time_tokens_by_dialect(check, dialect, tokens):
    check(
        lambda value: times.extract_time_tokens(value, dialect),
        {"7:30 PM, 9PM, 113pm or 11:30p": tokens, "": [], None: None},
    )


def test_long_runs_of_digits_and_spaces_take_linear_time(spark):
    long_text = concat(
        repeat(col("id").cast("string"), 10**6), repeat(lit(" "), 10**6), lit("at 7pm")
    )
    result_df = spark.range(1).select(
        times.extract_time_tokens(long_text, "loose"),
        times.clock_minute(long_text),
        dates.date_parts(long_text),
    )
    assert rows_of(result_df) == [(("7pm",), None, None)]


def test_extract_start_times_treats_any_hyphen_as_range(check):
    cases = {
        "7PM and 9PM": ["7PM", "9PM"],
        "7PM and 9PM, all-ages": ["7PM"],
        "11PM–2AM": ["11PM", "2AM"],
        "-": [],
    }
    check(lambda value: times.extract_start_times(value, "upper"), cases)


def test_extracts_time_and_title_from_line(check):
    check(
        times.split_time_title,
        {
            "7p Early 9p Late": ("9p", " Late"),
            "at 7p": ("7p", ""),
            "7P Loud": (None, None),
        },
    )
    check(
        times.trailing_time,
        {"Thursday at 7:30 PM": "7:30 PM", "7pm": "7pm", "at 7  PM": " PM"},
    )


def test_extracts_times_from_paragraphs(check):
    paragraphs = [
        None,
        "From 6pm",
        "Sets 7:00 PM, 9:00 PM and 7:00 pm",
        "Closes 11:00 PM",
    ]
    check(
        times.first_timed_paragraph,
        [(paragraphs, (2, ["7:00 pm", "9:00 pm"])), (["6pm"], None)],
        "array<string>",
    )
    check(
        times.flatten_times,
        [(paragraphs, ["6pm", "7:00 pm", "9:00 pm", "7:00 pm", "11:00 pm"])],
        "array<string>",
    )


def test_parse_listing_date_formats(check):
    equivalent_dates = [
        "Dec. 8, 2021",
        "2021-12-8",
        "12/08/2021",
        " WEDNESDAY,\xa0December 8, 2021\n",
        "wed dec 8",
        "12.8",
        "12/8",
    ]
    invalid = [
        "Feb 29",
        "2021-13-01",
        "0/8",
        "12/0",
        "Dec 8th",
        "8 December 2021",
        "12.8.2021",
        "12/8/21",
        "Decem 8",
    ]
    cases = dict.fromkeys(equivalent_dates, date(2021, 12, 8)) | dict.fromkeys(
        [*invalid, "0000-1-1", ";;;1", "", None]
    )
    cases |= {"Sept. 2, 2022": date(2022, 9, 2), "Feb 29 2024": date(2024, 2, 29)}
    check(lambda value: dates.parse_listing_date(value, wall_clock(RUN)), cases)


def test_date_parsing_and_formatting(check):
    check(
        dates.first_date_time,
        {
            "Fri Dec 31 8:00 PM (Doors 6:00 PM)": ("Dec 31", "8:00 PM"),
            "soon": (None, None),
        },
    )
    check(
        lambda value: dates.clean_date_text(value, 3, dots=True),
        {"Wed 12.8": " 12/8", "Wed Dec. 8": " Dec. 8"},
    )
    check(
        dates.iso_date,
        {"2023-06-28": date(2023, 6, 28)}
        | dict.fromkeys(["2023-6-28", "2023-06-31", "2023-06-28\n"]),
    )
    check(dates.day_label, {"2023-06-28": "Wednesday 06/28/23"}, "date")


def test_wall_clock_ignores_offsets_and_daylight_saving(check):
    cases = {
        "2021-12-08T22:00:59-05:00": datetime(2021, 12, 8, 22),
        "2023-03-12T02:30:00Z": datetime(2023, 3, 12, 2, 30),
    }
    invalid = [
        "2021-02-30T20:00:00",
        "2021-12-08T24:00:00",
        "2021-12-08T20:00:60",
        "2021-12-08 20:00:00",
        "2021-12-08T20:00",
    ]
    check(dates.iso_wall_clock, cases | dict.fromkeys(invalid))


def test_is_upcoming_includes_previous_day_only_at_midnight(check):
    cases = {
        "2021-12-08 00:00:00": True,
        "2021-12-08 00:00:00.25": False,
        "2021-12-08 03:00:00": False,
    }
    check(
        lambda as_of: dates.is_upcoming(lit(date(2021, 12, 7)), as_of),
        cases,
        "timestamp_ntz",
    )


def test_parses_announcements_into_date_and_time_groups(check):
    cases = {
        "Dec 9–10 at 7:30pm & 9:30pm; Dec 12 at 7pm": [
            (12, [9, 10], ["7:30pm", "9:30pm"]),
            (12, [12], ["7pm"]),
        ],
        "Dec 9 & Dec 12 | 7pm": [(12, [9], ["7pm"]), (12, [12], ["7pm"])],
        "Dec 9 at 7pm; Dec 12 sold out": [(12, [9], []), (12, [12], [])],
        "6pm on Dec 9-10 8pm": [(12, [9, 10], ["6pm", "8pm"])],
        "Dec 30–2 at 7pm": [(12, [], ["7pm"])],
        "Dec 30–Jan 2 at 7pm": [(12, [30], ["7pm"]), (1, [2], ["7pm"])],
        "dec 9 at 7pm": [],
        None: None,
    }
    check(ranges.announced_groups, cases)


def test_title_cleaning(check):
    check(
        text.strip_text,
        {"\xa0\t A  b\u3000\n": "A  b", "\u200bA": "\u200bA", " ": "", None: None},
    )
    check(lambda value: text.strip_text(value, "newlines"), {"\n A\r\n\n": " A\r"})
    check(lambda value: text.strip_text(value, "none"), {"\n A ": "\n A "})
    check(
        text.title_after_hyphen,
        {"10 PM - Sage All-Stars\n": " Sage All-Stars", "A-": "", "No – hyphen": None},
    )
    check(
        lambda value: text.is_act(text.normalize_title(value)),
        {" Open\xa0 STAGE\n": False, "\n": False, "TBA Trio": True},
    )


def test_performers(check):
    cases = {
        "ann lee trio feat. bo park, cy oh & ann lee": ["ann lee", "bo park", "cy oh"],
        "big band": [],
        "the very big band with di fox duo": ["di fox"],
    }
    check(text.performers, cases)


def test_calendar_stops_at_blank_line_or_next_month(check):
    cases = {
        "Menu\n\nMay 2024\n1\n7p A\n\n2": ["Menu", "", "May 2024", "1", "7p A"],
        "May 2024\n1\r\nJune 2024\n2": ["May 2024", "1\r"],
        "No days at all": ["No days at all"],
    }
    check(
        lambda body: calendar_text.take_until_footer(
            calendar_text.parse_calendar_lines(body)
        )["line"],
        cases,
    )


def test_feed_events_requires_valid_json_object_with_events_array(check):
    malformed = [
        '{"events": []} x',
        '{"events": []}]',
        '{"events": []},{}',
        '{"events": [], "a": {',
        "{'events': []}",
    ]
    cases = dict.fromkeys(
        [*malformed, '[{"events": []}]', '{"events": {}}', "{}", "null", "", None]
    )
    cases |= {
        ' {"events": []}\n': [],
        '{"events": [{"name": "\\u00e9", "x": 1}, null]}': [("é", None, None), None],
    }
    check(feeds.feed_events, cases)


def test_fill_forward(check):
    check(
        arrays.fill_forward,
        [([None, 1, None, None, 2, None], [None, 1, 1, 1, 2, 2]), ([], [])],
        "array<int>",
    )


def test_csv_records(check):
    cases = {
        'a,"b ""c"",\r\nd"\r\n\r\n\\,\n""': [["a", 'b "c",\r\nd'], ["\\", ""], [""]],
        '5" tall,x\ry': [['5" tall', "x\ry"]],
        "": [],
    }
    check(csv_text.csv_records, cases)
    check(
        csv_text.ends_inside_quotes,
        {'a,"b': True, 'a,"b""': True, 'a,"b"': False, 'a"b': False, "": False},
    )


def test_csv_round_trip(check):
    records = [
        [" ", "", " a ", "b,c", '"', "d\ne", "\r", "\\", "N/A", "🎺"],
        ['"x""y"' * 50_000, "z"],
    ]
    check(
        lambda fields: csv_text.csv_records(csv_text.format_csv_line(fields))[0],
        list(zip(records, records)),
        "array<string>",
    )


def test_escape(check):
    check(escape, {"A & <B>\n&amp;": "A &amp; &lt;B&gt;&#10;&amp;amp;"})
