"""Page archive storage, and joins that avoid shuffling page bodies.

An archive is partitioned by run and bucketed by feed and url. A join on the bucket key shuffles only the other side,
however large it is, so page bodies are never shuffled. Large feeds are also spread evenly across the buckets.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, lit, row_number

from gigboard import schemas
from gigboard.functions.bloom import BloomFilter
from gigboard.session import apply_defaults, temporary_settings
from gigboard.sources.files import make_folder, read_json_metadata, write_note
from gigboard.sources.store import StoredTable, write_options
from gigboard.sources.tables import read_table, run_key, format_run_key, wall_clock
from gigboard.workspace import prepare_for_skew_join

BUCKET_KEY = ["feed", "url"]

_METADATA_FILE = "_archive.json"
_BUCKETED = "bucketed"


@dataclass(frozen=True, eq=False)
class BucketedArchive(StoredTable):
    """Bucketed page archive. Spark gets bucket specs only from the catalog, so I/O uses short-lived external tables."""

    buckets: int

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given runs (default: all), tagged for `is_bucketed`. A single-run read lists only that folder."""
        folders = self._stored_folders(partitions)
        if not folders:
            return super().read([])
        with self._declared(
            folders[0] if len(folders) == 1 else self.path
        ) as table_name:
            fetches = self.spark.table(table_name)
        if partitions is not None and len(folders) > 1:
            fetches = fetches.filter(col(self.partition).isin(*partitions))
        return fetches.select(*self.schema.names).withMetadata("url", {_BUCKETED: True})

    def _write(self, df: DataFrame, partitions: Collection[str], mode: str) -> None:
        if partitions:
            keyed_df = df.select(*self.schema.names, self.key.alias(self.partition))
            with self._declared(self.path) as table_name:
                keyed_df.repartition(self.buckets, *BUCKET_KEY).write.mode(
                    mode
                ).insertInto(table_name)

    def _write_no_rows(self, folder: str) -> None:
        """Clear a partition via the catalog. A plain write leaves a file with no bucket ID, which Spark cannot read."""
        with self._declared(folder) as table_name:
            self.read([]).write.mode("overwrite").insertInto(table_name)

    @contextmanager
    def _declared(self, folder: str) -> Iterator[str]:
        """Yield the name of an external table over the archive or one run. Dropping it on exit keeps the files."""
        table_name = f"gigboard_archive_{uuid.uuid4().hex}"
        partition_clause = (
            f"PARTITIONED BY ({self.partition} STRING)" if folder == self.path else ""
        )
        options = ", ".join(
            f"'{name}' '{value}'" for name, value in write_options().items()
        )
        # Partitions are discovered from the file system, so disable partition management in the catalog.
        with temporary_settings(
            self.spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
        ):
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet OPTIONS ({options})
                {partition_clause} CLUSTERED BY ({", ".join(BUCKET_KEY)}) INTO {self.buckets} BUCKETS LOCATION :folder""",
                {"folder": make_folder(self.spark, folder)},
            )
            try:
                yield table_name
            finally:
                self.spark.sql(f"DROP TABLE {table_name}")


def create_archive(
    spark: SparkSession, path: str, num_buckets: int | None = None
) -> None:
    """Create an archive if none exists. `num_buckets` is fixed at creation (default: the shuffle partition count)."""
    if metadata := read_json_metadata(spark, f"{path}/{_METADATA_FILE}"):
        if num_buckets not in (None, metadata.get("buckets")):
            raise ValueError(f"{path} was not made with {num_buckets} buckets.")
    elif StoredTable.by_run(spark, path, schemas.SNAPSHOTS).partitions():
        # Existing run partitions were written externally and are not bucketed.
        write_note(spark, f"{path}/{_METADATA_FILE}", {"stored_by": "run"})
    else:
        num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_note(
            spark,
            f"{path}/{_METADATA_FILE}",
            {"stored_by": "run", "buckets": num_buckets},
        )


def open_archive_table(spark: SparkSession, path: str) -> StoredTable:
    """Open an archive for writing. Raise `ValueError` if `create_archive` has not initialized the folder."""
    table = _open_table_if_archive(spark, path)
    if table is None:
        raise ValueError(f"{path} is not an archive that deliveries were loaded into.")
    table.recover()
    return table


def read_archive(
    spark: SparkSession, path: str, run: datetime | None = None
) -> DataFrame:
    """Read the fetches of one run (default: all runs) from an archive or any other Parquet table of pages."""
    table = _open_table_if_archive(apply_defaults(spark), path)
    if not isinstance(table, BucketedArchive):
        return read_table(spark, path, schemas.SNAPSHOTS, run)
    return (
        table.read()
        if run is None
        else table.read([format_run_key(run)]).filter(col("as_of") == wall_clock(run))
    )


def is_bucketed(fetches: DataFrame) -> bool:
    """Return whether `fetches` comes from a bucketed archive. Used only to choose between equivalent query plans."""
    return _BUCKETED in fetches.schema["url"].metadata


def join_layout_routes(
    fetches: DataFrame, routes: DataFrame, layouts: Collection[str]
) -> DataFrame:
    """Return one row per fetch and `layout`, using the distinct `(feed, layout)` pairs in `routes`.

    A bucketed archive is joined on its bucket key. Any other table is Bloom-filtered during the scan, so false
    positives can pair a fetch with a layout that its feed does not have: drop those when joining to the sources after
    parsing. Such a table's bodies are shuffled only if there are too many routes for a selective filter.
    """
    if is_bucketed(fetches):
        page_keys = prepare_for_skew_join(fetches.select(*BUCKET_KEY).distinct())
        return fetches.join(
            page_keys.join(prepare_for_skew_join(routes), "feed").hint("shuffle_hash"),
            BUCKET_KEY,
        )
    route_filter = BloomFilter(routes)
    if not route_filter.is_selective:
        return fetches.join(prepare_for_skew_join(routes), "feed")
    return route_filter.sift(
        fetches.withColumn("layout", explode(lit(list(layouts)).cast("array<string>")))
    )


def join_page_columns(
    selected_df: DataFrame, fetches: DataFrame, *columns: str
) -> DataFrame:
    """Add wide `columns` from `fetches` to rows that identify a fetch by `snapshot_id`, `feed` and `url`.

    Filtering narrow rows first and calling this last keeps unneeded bodies out of every shuffle. A bucketed archive
    shuffles no bodies. For other tables the selected bodies are shuffled once by ID, which also deduplicates them.
    Note that `selected_df` is read twice.
    """
    if is_bucketed(fetches):
        pages = fetches.select(*BUCKET_KEY, col("snapshot_id").alias("_id"), *columns)
        # Spark would add an equality predicate to the join key, which would then no longer match the bucket key.
        id_matches = col("_id").between(col("snapshot_id"), col("snapshot_id"))
        return (
            pages.join(selected_df.hint("shuffle_hash"), BUCKET_KEY)
            .filter(id_matches)
            .select(*selected_df.columns, *columns)
        )
    candidates = BloomFilter(selected_df.select("snapshot_id")).sift(
        fetches.select("snapshot_id", *columns)
    )
    row_num = row_number().over(
        Window.partitionBy("snapshot_id").orderBy("snapshot_id")
    )
    pages = candidates.withColumn("_copy_no", row_num).filter("_copy_no = 1")
    # Force a sort-merge join: Spark decides whether to broadcast from on-disk size, and bodies are far larger in memory.
    return selected_df.join(pages.hint("merge"), "snapshot_id").select(
        *selected_df.columns, *columns
    )


def _open_table_if_archive(spark: SparkSession, path: str) -> StoredTable | None:
    metadata = read_json_metadata(spark, f"{path}/{_METADATA_FILE}")
    if "buckets" in metadata:
        return BucketedArchive(
            spark,
            path,
            schemas.SNAPSHOTS,
            "run",
            run_key(col("as_of")),
            metadata["buckets"],
        )
    return StoredTable.by_run(spark, path, schemas.SNAPSHOTS) if metadata else None
