"""Queries that clean raw records and cards, either end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    year,
)

from gigboard.functions import dates, ranges, text, times
from gigboard.functions.arrays import once
from gigboard.operators import cards, raw_shows
from gigboard.plans.cleaning import run_cleaning
from gigboard.sources.tables import DataFolder
from gigboard.workspace import scratch_folder


def clean_raw_shows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw record into one typed row per set, or a single error row if the record is invalid."""
    return run_cleaning(
        DataFolder(spark, folder).raw_shows, scratch_folder(spark, "cleaning")
    )


def time_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all time tokens from `time_text` using each of the five dialects."""
    by_dialect = [
        struct(
            lit(name).alias("dialect"),
            times.extract_time_tokens(col("time_text"), name).alias("tokens"),
        )
        for name in times.TIME_DIALECTS
    ]
    tokens_df = _records(spark, folder, "time_text").select(
        "record_id", inline(array(*by_dialect))
    )
    return tokens_df.select(
        "record_id", "dialect", posexplode("tokens").alias("pos", "token")
    )


def range_start_only(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each record's start times: all listed times, or only the first for a time range."""
    start_times = times.extract_start_times(col("time_text"), "loose")
    return _records(spark, folder, "time_text").select(
        "record_id", start_times.alias("starts")
    )


def explode_times(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each record into one row per time token, keeping its date and title."""
    records = _records(spark, folder, "date_text", "time_text", "title")
    return raw_shows.explode_times(
        records, times.extract_time_tokens(col("time_text"), "loose")
    ).drop("time_text")


def normalize_time(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize `time_text` to a minute of day and a label, and add the label of its trailing time."""
    time_text = col("time_text")
    return (
        _records(spark, folder, "time_text")
        .withColumn("whole", once(times.normalize_time(time_text)))
        .withColumn(
            "trailing_time",
            times.normalize_time(times.trailing_time(time_text))["start_time"],
        )
        .select("record_id", "whole.*", "trailing_time")
    )


def trailing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the last two words of `time_text`, which is where box-office sites put the time."""
    last_words = times.trailing_time(col("time_text"))
    return _records(spark, folder, "time_text").select(
        "record_id", last_words.alias("last_words")
    )


def parse_listing_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse `date_text` into a date and flag whether it included a year."""
    return (
        _records(spark, folder, "as_of", "date_text")
        .withColumn("parts", once(dates.date_parts(col("date_text"))))
        .withColumn(
            "date", dates.make_date_with_default_year(col("parts"), year("as_of"))
        )
        .withColumn(
            "has_year", when(col("date").isNotNull(), col("parts.year").isNotNull())
        )
        .select("record_id", "date", "has_year")
    )


def complete_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records whose date has no year, defaulting it to the year of the run."""
    return (
        _records(spark, folder, "as_of", "date_text")
        .withColumn("parts", once(dates.date_parts(col("date_text"))))
        .filter("parts IS NOT NULL AND parts.year IS NULL")
        .select(
            "record_id",
            dates.make_date_with_default_year(col("parts"), year("as_of")).alias(
                "date"
            ),
        )
    )


def clean_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Strip any leading three-letter weekday from `date_text` and normalize dates like `12.8` to `12/8`."""
    date_text = col("date_text")
    has_weekday = date_text.rlike(
        rf"\A(?:{'|'.join(name[:3] for name in dates.WEEKDAYS)}) "
    )
    cleaned = when(
        has_weekday, dates.clean_date_text(date_text, drop_prefix=4, dots=True)
    ).otherwise(dates.clean_date_text(date_text, dots=True))
    return _records(spark, folder, "date_text").select(
        "record_id", cleaned.alias("date_text")
    )


def first_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first month-day and the first time from each record's concatenated date and time text."""
    first = dates.first_date_time(concat_ws(" ", "date_text", "time_text"))
    return (
        _records(spark, folder, "date_text", "time_text")
        .withColumn("first", first)
        .select("record_id", "first.*")
    )


def year_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Infer missing years from the order of dates, both per page and across a source's pages."""
    return raw_shows.year_rollover(
        _records(spark, folder, "source", "as_of", "snapshot_id", "pos", "date_text")
    )


def paragraph_time_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each show's set times from the first paragraph that contains a time, and from all paragraphs."""
    paragraphs = col("paragraphs")
    all_times = coalesce(times.distinct_times(times.flatten_times(paragraphs)), array())
    return (
        _records(spark, folder, "paragraphs")
        .withColumn("first", once(times.first_timed_paragraph(paragraphs)))
        .select(
            "record_id",
            col("first.pos").alias("first_pos"),
            sort_array("first.times").alias("first_times"),
            sort_array(all_times).alias("all_times"),
        )
    )


def first_timed_paragraph(spark: SparkSession, folder: str) -> DataFrame:
    """Return each show's first paragraph that contains a time, dropping shows that have none."""
    return (
        _records(spark, folder, "paragraphs")
        .withColumn("first", once(times.first_timed_paragraph(col("paragraphs"))))
        .filter("first IS NOT NULL")
        .select(
            "record_id",
            "first.pos",
            get("paragraphs", col("first.pos")).alias("paragraph"),
        )
    )


def flatten_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per time token in each show's description, in document order."""
    records = _records(spark, folder, "paragraphs")
    return raw_shows.explode_times(
        records, times.flatten_times(col("paragraphs"))
    ).drop("paragraphs")


def distinct_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per distinct time token in each show's description."""
    tokens = times.distinct_times(times.flatten_times(col("paragraphs")))
    return _records(spark, folder, "paragraphs").select(
        "record_id", explode(tokens).alias("token")
    )


def clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each of the three site-specific cleaning rules to every title."""
    title = col("title")
    return _records(spark, folder, "title").select(
        "record_id",
        text.strip_text(title).alias("trimmed"),
        text.strip_text(title, "newlines").alias("newline_trimmed"),
        text.title_after_hyphen(title).alias("after_hyphen"),
    )


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the three text columns of each record."""
    columns = ["date_text", "time_text", "title"]
    return _records(spark, folder, *columns).withColumns(
        {name: text.strip_text(col(name)) for name in columns}
    )


def title_after_hyphen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that have a prefix like `8 PM -`, with the prefix removed."""
    prefixed = _records(spark, folder, "title").filter(col("title").contains("-"))
    return prefixed.withColumn("title", text.title_after_hyphen(col("title")))


def last_match_or_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's date line and title, forward-filling missing values from the previous card."""
    cards_df = _read_cards(
        spark, folder, "snapshot_id", "pos", "date_lines", "headings"
    )
    return cards.last_match_or_previous(
        cards_df, {"date_line": "date_lines", "title": "headings"}
    )


def expand_day_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each card's day ranges into individual days and set times."""
    return cards.expand_day_ranges(_read_cards(spark, folder, "date_lines"))


def date_range_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw day ranges from each date line."""
    return _read_day_ranges(spark, folder).select(
        "card_id", "line_no", "group_no", "range.*"
    )


def expand_day_range(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each range into the days it covers. A reversed range yields no days."""
    days = ranges.expand_day_range(col("range"))
    return _read_day_ranges(spark, folder).select(
        "card_id", "line_no", "group_no", "range.month", days.alias("days")
    )


def segment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the times listed next to each day range."""
    time_lists = ranges.extract_times_per_range(col("line"))
    return _read_card_lines(spark, folder).select(
        "card_id", "line_no", posexplode(time_lists).alias("group_no", "times")
    )


def share_missing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the times for each range, falling back to the line's last times when some ranges have none."""
    time_lists = ranges.fill_missing_times(ranges.extract_times_per_range(col("line")))
    return _read_card_lines(spark, folder).select(
        "card_id", "line_no", posexplode(time_lists).alias("group_no", "times")
    )


def pair_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per range with its days and times."""
    return cards.explode_day_ranges(_read_card_lines(spark, folder))


def days_times_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per card, day and set time. `start_minute` is null for an invalid time."""
    sets_df = cards.explode_days_and_times(pair_groups(spark, folder))
    return sets_df.select(
        "card_id",
        "month",
        "day",
        times.clock_minute(col("token")).alias("start_minute"),
    )


def _records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return DataFolder(spark, folder).raw_shows.select("record_id", *columns).distinct()


def _read_cards(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return DataFolder(spark, folder).raw_cards.select("card_id", *columns).distinct()


def _read_card_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cards.explode_card_lines(_read_cards(spark, folder, "date_lines"))


def _read_day_ranges(spark: SparkSession, folder: str) -> DataFrame:
    exploded_ranges = posexplode(ranges.extract_date_ranges(col("line"))).alias(
        "group_no", "range"
    )
    return _read_card_lines(spark, folder).select("card_id", "line_no", exploded_ranges)
