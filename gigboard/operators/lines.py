"""Line-level parsing of text calendars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from gigboard.functions.arrays import once
from gigboard.functions.calendar_text import parse_calendar_lines, find_footer_index


def calendar_line_table(pages: DataFrame) -> DataFrame:
    """Return one row per page line, with its `kind`, its effective date, and `in_calendar` (true before the footer)."""
    lines = (
        pages.select(
            "snapshot_id", once(parse_calendar_lines(col("body"))).alias("lines")
        )
        .withColumn("footer", find_footer_index(col("lines")))
        .select("snapshot_id", "footer", posexplode("lines").alias("pos", "entry"))
    )
    return lines.select(
        "snapshot_id",
        "pos",
        "entry.*",
        (col("pos") < col("footer")).alias("in_calendar"),
    )
