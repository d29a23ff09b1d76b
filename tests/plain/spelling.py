"""Reference implementation of date and time parsing. Invalid input raises `ValueError`."""

import calendar
import re
from datetime import date

TIME_PATTERNS = {
    "upper": r"[0-9]+(?::[0-9][0-9])?\s*[AP]M",
    "tight": r"[0-9]+(?::[0-9][0-9])?[ap]m",
    "short": r"[0-9]{1,2}(?::[0-9][0-9])?[ap]",
    "loose": r"[0-9]+(?::[0-9][0-9])?\s*[ap]m",
    "colon": r"[0-9]+:[0-9][0-9]\s[ap]m",
}
MONTHS = {
    name.lower(): n
    for n in range(1, 13)
    for name in (calendar.month_name[n], calendar.month_abbr[n])
}
MONTHS["sept"] = 9
WEEKDAYS = {name.lower() for name in (*calendar.day_name, *calendar.day_abbr)}


def tokens(text, time_format):
    return re.findall(
        TIME_PATTERNS[time_format],
        text.lower() if time_format in ("loose", "colon") else text,
    )


def parse_minute_of_day(text):
    match = re.fullmatch(
        r"([0-9]{1,2})(?::([0-9]{2}))?\s*([ap])m?", text.strip().lower()
    )
    if not match or not 1 <= int(match[1]) <= 12 or int(match[2] or 0) > 59:
        raise ValueError(text)
    return (
        int(match[1]) % 12 * 60 + int(match[2] or 0) + (720 if match[3] == "p" else 0)
    )


def _parse_date_parts(text, *date_formats):
    words = text.lower().replace(",", " ").split()
    normalized = " ".join(words[1:] if words and words[0] in WEEKDAYS else words)
    field_patterns = {
        "Y": "(?P<y>[0-9]{4})",
        "M": "(?P<m>[0-9]{1,2})",
        "N": r"(?P<m>[a-z]+)\.?",
        "D": "(?P<d>[0-9]{1,2})",
    }
    for date_format in date_formats:
        if match := re.fullmatch(
            "".join(field_patterns.get(c, re.escape(c)) for c in date_format),
            normalized,
        ):
            return {
                name: MONTHS.get(value) or int(value)
                for name, value in match.groupdict().items()
            }
    raise ValueError(text)


def parse_full_date(text):
    parts = _parse_date_parts(text, "Y-M-D", "M/D/Y", "N D Y")
    return date(parts["y"], parts["m"], parts["d"])


def month_day(text):
    parts = _parse_date_parts(text, "M/D", "M.D", "N D")
    return parts["m"], parts["d"]


def parse_date_line(line):
    """Yield `(month, day, time token)` for each showtime in a card's date line."""
    date_matches = list(
        re.finditer(
            rf"({'|'.join(calendar.month_abbr[1:])}) ([0-9]{{1,2}})(?:[–-]([0-9]{{1,2}}))?",
            line,
        )
    )
    ends = [match.start() for match in date_matches[1:]] + [len(line)]
    times = [
        tokens(line[match.end() : end], "tight")
        for match, end in zip(date_matches, ends)
    ]
    if date_matches:
        times[0] = tokens(line[: date_matches[0].start()], "tight") + times[0]
    for match, match_times in zip(date_matches, times):
        for day in range(int(match[2]), int(match[3] or match[2]) + 1):
            for token in match_times if all(times) else times[-1]:
                yield MONTHS[match[1].lower()], day, token
