"""Fuzzed copies of the sample tables, far dirtier than the originals. All corruption is synthetic test data."""

import random
import re
from datetime import date, timedelta

from tests.helpers import SCHEMAS, label, read_rows

EDGE_CASE_TITLES = [
    "",
    " ",
    "\xa0TBA\n",
    'a,"b"\r',
    "Ann Lee , Bo Park",
    "ann lee trio & ANN LEE",
    "<&>",
    "\\",
    "～",
    "🎺",
    "-",
]
FUZZ_TOKENS = [
    "-",
    "–",
    ",",
    ".",
    "/",
    ":",
    "0",
    "13",
    "31",
    "Jan 1",
    "Feb 29",
    "PM",
    "7p",
    "9pm",
    "\xa0",
    "\n",
    " ",
    "",
]


def fuzz_tables(folder: str, seed: int) -> dict[str, list[dict]]:
    """Return a folder's tables with mutated values, nulls and duplicate rows, within the schema constraints."""
    rng = random.Random(seed)

    def fuzz_text(text):
        if text is None or rng.random() < 0.03:
            return None
        tokens = re.findall(r"\w+|\W", text) or [""]
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randrange(2)] = [rng.choice(FUZZ_TOKENS)]
        return "".join(tokens)

    def fuzz_texts(texts):
        return texts and [fuzz_text(text) for text in texts]

    def fuzz_html(body):
        """Drop, duplicate or replace a tag, or fuzz a text node, anywhere after the page's header."""
        if not (body or "").startswith("<"):
            return fuzz_text(body)
        header, separator, content = body.rpartition("-->")
        tokens = re.findall("<[^<>]*>|[^<]+", content) or [""]
        index = rng.randrange(len(tokens))
        replacements = (
            [
                "",
                tokens[index] * 2,
                rng.choice(tokens),
            ]
            if tokens[index].startswith("<")
            else [fuzz_text(tokens[index]) or ""]
        )
        tokens[index] = rng.choice(replacements)
        return header + separator + "".join(tokens)

    def fuzz_csv(text):
        edits = [
            ("\n", "\r\n\n"),
            (", ,", ","),
            (", ", ",,x,"),
            ("date,", "date,date,"),
            ("-07-", "-7-"),
        ]
        return text and rng.choice(
            [text[: rng.randrange(len(text))], text.replace(*rng.choice(edits), 1)]
        )

    def one_of(*values):
        return lambda _: rng.choice(values)

    # Table name -> (key columns, {column: (mutation probability, mutation function)}).
    fuzz_specs = {
        "sources": (
            ["source"],
            {"ordinal": (0.3, one_of(1)), "venue": (0.1, one_of("date", "", " A\n"))},
        ),
        "snapshots": (
            ["snapshot_id"],
            {
                "body": (0.5, fuzz_html),
                "role": (0.02, one_of("listing", "detail", "other")),
                "page_no": (0.05, one_of(None, 0, 4)),
                "fetched_at": (
                    0.1,
                    lambda ts: ts.replace(minute=30, second=0, microsecond=0)
                    - timedelta(days=1),
                ),
            },
        ),
        "relaunch_pages": (["snapshot_id"], {"body": (0.5, fuzz_html)}),
        "listings": (
            ["snapshot_id", "pos"],
            {
                "title": (
                    0.15,
                    lambda title: rng.choice(
                        [
                            *EDGE_CASE_TITLES,
                            fuzz_text(title) or "",
                            fuzz_text(title) or "",
                        ]
                    ),
                ),
                "start_minute": (0.2, lambda _: rng.randrange(1440)),
                "start_time": (0.05, lambda _: label(rng.randrange(0, 1440, 60))),
                "date": (
                    0.02,
                    one_of(
                        date(2023, 5, 31),
                        date(2023, 11, 30),
                        date(2024, 2, 29),
                        date(1999, 1, 1),
                    ),
                ),
            },
        ),
        "raw_shows": (
            ["record_id"],
            {name: (0.6, fuzz_text) for name in ("date_text", "time_text", "title")}
            | {"paragraphs": (0.6, fuzz_texts)},
        ),
        "raw_cards": (
            ["card_id"],
            {"date_lines": (0.8, fuzz_texts), "pos": (0.2, one_of(0, -1, 10**6))},
        ),
        "grid_files": (["file_id"], {"csv_text": (0.7, fuzz_csv)}),
        "pages": (["page_id"], {"html": (0.9, fuzz_html)}),
    }

    tables = {}
    for table in SCHEMAS:
        key_columns, mutations = fuzz_specs[table]
        rows = list(
            {
                tuple(getattr(row, name) for name in key_columns): dict(vars(row))
                for row in read_rows(folder, table)
            }.values()
        )
        for row in rows:
            row.update(
                {
                    name: mutate(row[name])
                    for name, (rate, mutate) in mutations.items()
                    if rng.random() < rate
                }
            )
        if table not in ("sources", "grid_files", "pages"):
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        tables[table] = rows
    return tables
