"""Streaming metrics for crawl activity and source health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    trunc,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gigboard import schemas
from gigboard.operators.runs import is_valid_listing
from gigboard.schemas import INT, LONG, TEXT, WALL_CLOCK, schema
from gigboard.sources.store import BUCKETS, StoredTable
from gigboard.streaming.arrivals import Arrivals, deduplicate_stream

FETCH_WINDOWS = schema(
    window_start=WALL_CLOCK,
    role=TEXT,
    n_fetches=LONG,
    n_failed=LONG,
    n_late=LONG,
    body_bytes=LONG,
)
SOURCE_HEALTH = schema(
    source=TEXT,
    n_runs=INT,
    n_failed=INT,
    last_run=WALL_CLOCK,
    last_ok=WALL_CLOCK,
    failed_streak=INT,
)


def fetch_windows_table(spark: SparkSession, out: str) -> StoredTable:
    month = trunc(col("window_start").cast("date"), "month").cast("string")
    return StoredTable(spark, f"{out}/fetch_windows", FETCH_WINDOWS, "month", month)


def start_fetch_window_stream(
    spark: SparkSession,
    arrivals: Arrivals,
    out: str,
    length: str = "30 minutes",
    slide: str = "10 minutes",
) -> StreamingQuery:
    """Count fetches, failures, late arrivals (over 24 hours) and bytes per role in sliding windows on `fetched_at`."""
    fetches = arrivals.read(spark, schemas.SNAPSHOTS).select(
        "snapshot_id",
        "role",
        "fetched_at",
        octet_length("body").alias("size"),
        expr("archived_at > fetched_at + INTERVAL 24 HOURS").alias("late"),
    )
    counts = (
        deduplicate_stream(fetches, ["snapshot_id"])
        .groupBy(window("fetched_at", length, slide), "role")
        .agg(
            count("*").alias("n_fetches"),
            count_if(col("size").isNull()).alias("n_failed"),
            count_if("late").alias("n_late"),
            coalesce(F.sum("size"), lit(0)).alias("body_bytes"),
        )
        .withColumn("window_start", col("window.start"))
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        fetch_windows_table(batch_df.sparkSession, out).upsert(
            batch_df, ["window_start", "role"]
        )

    return arrivals.start_stateful(
        spark, counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )


def source_health_table(spark: SparkSession, out: str) -> StoredTable:
    return StoredTable.by_source(spark, f"{out}/source_health", SOURCE_HEALTH, BUCKETS)


def start_source_health_stream(
    spark: SparkSession, arrivals: Arrivals, out: str
) -> StreamingQuery:
    """Track each source's last successful run and the number of failed runs since.

    The state per source is its set of runs and its set of failed runs. Set union is order-independent, so a late
    invalid row still marks its run as failed. Sets are partially aggregated before the shuffle, so a hot source
    does not cause skew.
    """
    runs = (
        arrivals.read(spark, schemas.LISTINGS)
        .groupBy("source")
        .agg(
            collect_set("as_of").alias("runs"),
            collect_set(when(~is_valid_listing(), col("as_of"))).alias("failed"),
        )
        .withColumn("last_ok", array_max(array_except("runs", "failed")))
    )
    failed_since_last_ok = F.filter(
        "failed", lambda run: col("last_ok").isNull() | (run > col("last_ok"))
    )
    health = runs.select(
        "source",
        array_size("runs").alias("n_runs"),
        array_size("failed").alias("n_failed"),
        array_max("runs").alias("last_run"),
        "last_ok",
        array_size(failed_since_last_ok).alias("failed_streak"),
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        source_health_table(batch_df.sparkSession, out).upsert(batch_df, ["source"])

    return arrivals.start_stateful(
        spark, health.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )
