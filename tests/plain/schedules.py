"""Reference implementation of schedules: sort the full Cartesian product, and parse published files with `csv`."""

import csv
import io
import itertools
import re
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from types import SimpleNamespace

from tests.helpers import read_rows
from tests.plain.extraction import BUILT_IN, extract


def grids(folder, limit=350, readers=BUILT_IN):
    """Build schedule rows from the page archive for each city and run with at least one successful source."""
    registry = {source.source: source for source in read_rows(folder, "sources")}
    failed_runs = {(row[0], row[3]) for row in extract(folder, readers) if row[-1]}
    shows = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for source, _, _, as_of, _, day, _, start_time, title, _ in extract(
        folder, readers
    ):
        if (source, as_of) not in failed_runs:
            shows[registry[source].city, as_of][source][day, start_time].append(title)

    result = {}
    for (city, as_of), by_source in shows.items():
        columns = sorted(
            by_source, key=lambda source: (registry[source].ordinal, source)
        )
        rows = sorted(
            (*slot, cells)
            for slot in {slot for source in columns for slot in by_source[source]}
            if datetime.combine(slot[0], time()) >= as_of - timedelta(hours=24)
            for cells in itertools.product(
                *(by_source[source].get(slot, [" "]) for source in columns)
            )
        )
        venues = [registry[source].venue for source in columns]
        result[city, as_of] = [
            (city, as_of, n, *row[:2], venues, row[2])
            for n, row in enumerate(rows[:limit], 1)
        ]
    return result


def csv_text(records):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(',"\r\n')
            else field
        )

    return "".join(",".join(map(quote_field, record)) + "\n" for record in records)


def parse_schedule_file(text):
    """A file's `status`, `venues` and `rows` of `(date, start_time, cells)`."""
    if text is None:
        return SimpleNamespace(status="missing", venues=[], rows=[])
    try:
        header, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        ) or [[]]
    except csv.Error:
        return SimpleNamespace(status="broken", venues=[], rows=[])
    if not {"date", "start_time"} <= set(header):
        return SimpleNamespace(status="no_keys", venues=[], rows=[])

    key_indices = header.index("date"), header.index("start_time")
    venue_indices = [
        position for position in range(len(header)) if position not in key_indices
    ]
    padded = [record + [""] * len(header) for record in records]
    rows = [
        (
            _parse_iso_date(record[key_indices[0]]),
            record[key_indices[1]],
            [record[i] for i in venue_indices],
        )
        for record in padded
    ]
    status = "ok" if all(row[0] for row in rows) else "bad_date"
    return SimpleNamespace(
        status=status, venues=[header[i] for i in venue_indices], rows=rows
    )


def compute_rowspans(rows):
    lengths = [
        len(list(group)) for _, group in itertools.groupby(row[0] for row in rows)
    ]
    return [span for length in lengths for span in [length] + [0] * (length - 1)]


def _parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None
