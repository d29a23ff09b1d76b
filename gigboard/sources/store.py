"""Partitioned Parquet tables with incremental, partition-level updates."""

import secrets
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gigboard.sources.files import list_file_names, read_json_metadata, write_note
from gigboard.sources.tables import run_key
from gigboard.workspace import prepare_for_skew_join, materialize, stage

# Each task writes one file per partition. Above this limit, rebalancing first is cheaper than the extra small files.
_MAX_FILES_PER_TASK = 8

# Default number of hash buckets for tables partitioned by source.
BUCKETS = 16


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table stored in `path/<partition>=<key>/`, where `key` is the partition expression. Assumes a single writer."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    key: Column

    @classmethod
    def by_run(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> "StoredTable":
        return cls(spark, path, schema, "run", run_key(col("as_of")))

    @classmethod
    def by_source(
        cls, spark: SparkSession, path: str, schema: StructType, num_buckets: int
    ) -> "StoredTable":
        return cls.hashed(spark, path, schema, "source", num_buckets)

    @classmethod
    def hashed(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        num_buckets: int,
    ) -> "StoredTable":
        """Return a table hash-partitioned by `column`. The bucket count cannot change after the table is created."""
        partition_col = f"bucket_of_{num_buckets}"
        if any(
            not name.startswith(f"{partition_col}=")
            for name in list_file_names(spark, path, "bucket_of_*")
        ):
            raise ValueError(f"{path} was not made with {num_buckets} buckets.")
        return cls(
            spark,
            path,
            schema,
            partition_col,
            pmod(xxhash64(column), num_buckets).cast("string"),
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in the others. A new table yields no rows."""
        folders = self._stored_folders(partitions)
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def partitions(self) -> set[str]:
        """Return the keys of the existing partitions."""
        return {
            name.partition("=")[2]
            for name in list_file_names(self.spark, self.path, f"{self.partition}=*")
        }

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition keys of the rows in `df`, sorted."""
        return sorted(row[0] for row in df.select(self.key).distinct().collect())

    def append(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Append `df`. All of its rows must belong to the given partitions."""
        self._write(df, partitions, "append")

    def overwrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions with `df`, clearing any that receive no rows.

        Use this when `df` does not depend on the table, so that an interrupted write can simply be retried.
        """
        files_before_write = {
            folder: list_file_names(self.spark, folder)
            for folder in self._stored_folders(partitions)
        }
        self._write(df, partitions, "overwrite")
        for folder, file_names in files_before_write.items():
            if list_file_names(self.spark, folder) == file_names:
                self._write_no_rows(folder)

    def rewrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite partitions with rows derived from the table itself. Call `recover` before reading those rows.

        Spark's overwrite is not atomic across partitions, so an interruption could lose the only copy of some rows.
        The new data is therefore staged first, which lets `recover` complete the overwrite from the staged copy.
        """
        if self.partitions().isdisjoint(partitions):
            self.overwrite(df, partitions)
        else:
            df.select(*self.schema.names).write.mode("overwrite").parquet(
                self._pending_rows
            )
            write_note(
                self.spark, self._pending_note, {"partitions": sorted(partitions)}
            )
            self.recover()

    def upsert(self, df: DataFrame, key_columns: list[str]) -> None:
        """Upsert `df`, replacing all existing rows with the same key. `key_columns` must determine the partition."""
        self.recover()
        df = materialize(df.select(*self.schema.names))
        partitions = self.partitions_of(df)
        unchanged_df = self.read(partitions).join(
            prepare_for_skew_join(df.select(*key_columns).distinct()),
            key_columns,
            "left_anti",
        )
        self.rewrite(unchanged_df.unionByName(df), partitions)

    def replace(self, keys_df: DataFrame | None, df: DataFrame) -> DataFrame:
        """Delete the rows that match `keys_df` (all rows if it is None) and insert `df`.

        Unlike `upsert`, this also deletes matching rows that have no replacement. Other partitions are left unchanged.
        Returns the staged copy of `df` so that callers can reuse it without recomputation.
        """
        self.recover()
        df = stage(df.select(*self.schema.names), "replacement")
        if keys_df is None:
            self.overwrite(df, self.partitions().union(self.partitions_of(df)))
        else:
            partitions = self.partitions_of(
                self.read().join(keys_df, keys_df.columns, "semi").unionByName(df)
            )
            self.rewrite(
                self.read(partitions)
                .join(keys_df, keys_df.columns, "anti")
                .unionByName(df),
                partitions,
            )
        return df

    def recover(self) -> None:
        """Complete the last `rewrite` if it was interrupted."""
        partitions = read_json_metadata(self.spark, self._pending_note).get(
            "partitions"
        )
        if partitions:
            self.overwrite(
                self.spark.read.schema(self.schema).parquet(self._pending_rows),
                partitions,
            )
            write_note(self.spark, self._pending_note, {})

    @property
    def _pending_rows(self) -> str:
        return f"{self.path}/_pending/rows"

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending/note.json"

    def _stored_folders(self, partitions: Collection[str] | None) -> list[str]:
        keys = (
            self.partitions()
            if partitions is None
            else self.partitions().intersection(partitions)
        )
        return [f"{self.path}/{self.partition}={key}" for key in sorted(keys)]

    def _write(self, df: DataFrame, partitions: Collection[str], mode: str) -> None:
        if not partitions:
            return
        keyed_df = df.select(*self.schema.names, self.key.alias(self.partition))
        if len(partitions) > _MAX_FILES_PER_TASK:
            keyed_df = keyed_df.hint("rebalance", self.partition)
        write_partitions(keyed_df, self.path, mode, self.partition)

    def _write_no_rows(self, folder: str) -> None:
        empty_table(self.spark, self.schema).write.mode("overwrite").parquet(folder)


def write_options() -> dict[str, str | int]:
    """Return the options for a single write. Dynamic overwrite replaces only the partitions that receive rows."""
    # With Hadoop's default attempt ID, the commit would also include completed task output from a killed job.
    return {
        "partitionOverwriteMode": "dynamic",
        "mapreduce.job.application.attempt.id": secrets.randbits(30),
    }


def write_partitions(df: DataFrame, path: str, mode: str, *partition_cols: str) -> None:
    df.write.mode(mode).options(**write_options()).partitionBy(*partition_cols).parquet(
        path
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as an unpartitioned Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
