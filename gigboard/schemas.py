"""Explicit schemas for the tables that jobs read and write. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXTS = ArrayType(StringType())
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DATE = DateType()
WALL_CLOCK = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Source registry: one row per club calendar. A feed is the fetched content; a source is a calendar parsed from it.
SOURCES = schema(
    source=TEXT,
    feed=TEXT,
    layout=TEXT,
    venue=TEXT,
    ordinal=INT,
    enabled=FLAG,
    city=TEXT,
)

# Page archive: one row per fetch. `as_of` identifies the run; a null body indicates a failed fetch.
SNAPSHOTS = schema(
    snapshot_id=LONG,
    feed=TEXT,
    url=TEXT,
    role=TEXT,
    page_no=INT,
    as_of=WALL_CLOCK,
    body=TEXT,
    fetched_at=WALL_CLOCK,
    archived_at=WALL_CLOCK,
)

# Stored performance records, one per set, keyed by `snapshot_id` and `pos`.
LISTINGS = schema(
    source=TEXT,
    venue=TEXT,
    as_of=WALL_CLOCK,
    snapshot_id=LONG,
    pos=INT,
    date=DATE,
    start_minute=INT,
    start_time=TEXT,
    title=TEXT,
    error=TEXT,
)

# Result of parsing one page with a layout: its shows, its links to detail pages, or an error.
READ_PAGES = schema(
    feed=TEXT,
    layout=TEXT,
    as_of=WALL_CLOCK,
    snapshot_id=LONG,
    url=TEXT,
    role=TEXT,
    shows=ArrayType(schema(date=DATE, start_minute=INT, title=TEXT, club=TEXT)),
    links=TEXTS,
    error=TEXT,
)

# Extraction output: one row per show, or one per source and failed page.
EXTRACTED = schema(
    source=TEXT,
    venue=TEXT,
    layout=TEXT,
    as_of=WALL_CLOCK,
    snapshot_id=LONG,
    pos=INT,
    date=DATE,
    start_minute=INT,
    start_time=TEXT,
    title=TEXT,
    failed=FLAG,
    error=TEXT,
)

# Raw records extracted from pages, before cleaning.
RAW_SHOWS = schema(
    record_id=LONG,
    source=TEXT,
    as_of=WALL_CLOCK,
    snapshot_id=LONG,
    pos=INT,
    date_text=TEXT,
    time_text=TEXT,
    title=TEXT,
    paragraphs=TEXTS,
)

# Event cards that cover multiple dates.
RAW_CARDS = schema(
    card_id=LONG,
    source=TEXT,
    as_of=WALL_CLOCK,
    snapshot_id=LONG,
    pos=INT,
    date_lines=TEXTS,
    headings=TEXTS,
)

# Schedule grids for any number of cities. `cells[i]` holds the show at `venues[i]`.
GRID = schema(
    city=TEXT,
    as_of=WALL_CLOCK,
    row_no=INT,
    date=DATE,
    start_time=TEXT,
    venues=TEXTS,
    cells=TEXTS,
)

# Published schedules, one whole CSV file per row.
GRID_FILES = schema(file_id=LONG, city=TEXT, published_at=WALL_CLOCK, csv_text=TEXT)

# Web pages from outside the archive.
WEB_PAGES = schema(page_id=LONG, url=TEXT, html=TEXT)
