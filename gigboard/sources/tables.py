"""Readers for the Parquet input tables, each with an explicit schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, replace
from pyspark.sql.types import StructType

from gigboard import schemas
from gigboard.session import apply_defaults
from gigboard.sources.files import exists, list_file_names

# There are only a few runs per day regardless of the number of clubs, so they are safe to collect to the driver.
# This limit allows 13 runs a day for 20 years.
MAX_RUNS = 100_000


def read_table(
    spark: SparkSession, path: str, schema: StructType, run: datetime | None = None
) -> DataFrame:
    """Read a table, optionally filtered to one run. If the run has its own partition, no others are listed."""
    if run is None:
        return (
            apply_defaults(spark)
            .read.schema(schema)
            .parquet(path)
            .select(*schema.names)
        )
    run_dir = f"{path}/run={format_run_key(run)}"
    return read_table(
        spark, run_dir if exists(spark, run_dir) else path, schema
    ).filter(col("as_of") == wall_clock(run))


def resolve_run(
    spark: SparkSession, archive_path: str, run: datetime | None = None
) -> datetime | None:
    """Return `run`, which must exist in the archive, or default to the latest run (None if the archive is empty)."""
    if run is None:
        partitions = list_file_names(spark, archive_path, "run=*")
        snapshots = read_table(
            spark,
            f"{archive_path}/{max(partitions)}" if partitions else archive_path,
            schemas.SNAPSHOTS,
        )
        return snapshots.agg(F.max("as_of")).first()[0]
    if read_table(spark, archive_path, schemas.SNAPSHOTS, run).isEmpty():
        raise ValueError(
            f"{archive_path} has no run {run}. Its newest is {resolve_run(spark, archive_path)}."
        )
    return run


def validate_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise ValueError if the table is missing schema columns, which Spark would silently read as nulls."""
    actual_columns = spark.read.parquet(path).columns
    if missing := [name for name in schema.names if name not in actual_columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")


def wall_clock(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal. A plain `lit` would shift it by the system and session time zones."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def run_key(as_of: Column) -> Column:
    """Return the partition key for a run timestamp, e.g. `20240102T030002`."""
    # Evaluated for every stored row. `replace` works on bytes, whereas `translate` does a map lookup per character.
    digits = replace(replace(as_of.cast("string"), lit("-")), lit(":"))
    return replace(digits, lit(" "), lit("T"))


def format_run_key(run: datetime) -> str:
    """Format a Python datetime as the partition key that `run_key` would produce."""
    return f"{run:%Y%m%dT%H%M%S.%f}".rstrip("0").rstrip(".")


def collect_per_run(df: DataFrame, agg_expr: Column) -> list[Row]:
    """Collect `as_of`, one aggregate and the partition `key` for every run in a table, oldest first."""
    per_run = df.groupBy("as_of").agg(agg_expr).withColumn("key", run_key(col("as_of")))
    runs = per_run.orderBy("as_of").limit(MAX_RUNS + 1).collect()
    if len(runs) > MAX_RUNS:
        raise ValueError(
            f"as_of has over {MAX_RUNS} values. It must name a run, not a single fetch."
        )
    return runs


def list_runs(df: DataFrame) -> list[datetime]:
    """Return the distinct run timestamps in a table, oldest first."""
    return [run.as_of for run in collect_per_run(df, count("*"))]


def list_run_keys(df: DataFrame) -> list[str]:
    """Return the partition keys of the runs in a table, oldest first."""
    return [run.key for run in collect_per_run(df, count("*"))]


class DataFolder:
    """A directory containing the input tables as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def sources(self) -> DataFrame:
        return read_table(self.spark, self.path("sources"), schemas.SOURCES)

    @property
    def snapshots(self) -> DataFrame:
        return read_table(self.spark, self.path("snapshots"), schemas.SNAPSHOTS)

    @property
    def listings(self) -> DataFrame:
        return read_table(self.spark, self.path("listings"), schemas.LISTINGS)

    @property
    def raw_shows(self) -> DataFrame:
        return read_table(self.spark, self.path("raw_shows"), schemas.RAW_SHOWS)

    @property
    def raw_cards(self) -> DataFrame:
        return read_table(self.spark, self.path("raw_cards"), schemas.RAW_CARDS)

    @property
    def grid_files(self) -> DataFrame:
        return read_table(self.spark, self.path("grid_files"), schemas.GRID_FILES)

    @property
    def pages(self) -> DataFrame:
        return read_table(self.spark, self.path("pages"), schemas.WEB_PAGES)
