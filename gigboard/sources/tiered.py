"""Streaming tables that use size-tiered compaction, so the directory count does not grow with every micro-batch.

Each batch appends a *segment* to every run it touches. When a run has `FANOUT` segments in one size tier they are
merged, so only a few remain per tier and a row is rewritten once per tier it passes through. A manifest lists the
live segments: writing it commits a change, and readers list only those segments' directories.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from gigboard.sources.files import (
    list_file_names,
    read_json_metadata,
    stored_bytes,
    write_note,
)
from gigboard.sources.store import StoredTable, empty_table, write_partitions
from gigboard.sources.tables import run_key

FANOUT = 8
# All segments below this size belong to the lowest tier.
SMALL_BYTES = 4 << 20

_FILE_BYTES = 128 << 20


class Segment(NamedTuple):
    """The partition `run=<run>/segment=<number>`, or the run's compacted files if `number` is None."""

    run: str
    number: int | None
    size: int = 0


class TieredTable:
    """A size-tiered table with `feed` and `as_of` columns.

    `prune` drops superseded rows from any subset of a run being merged. Only one writer is supported at a time.
    Once a segment has been merged, a later segment may reuse and overwrite its directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        prune: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._prune = prune
        self._runs = StoredTable.by_run(spark, path, schema)

    def segments(self) -> list[Segment]:
        return [Segment(*fields) for fields in self._note()["segments"]]

    def read(self, runs: Collection[str] | None = None) -> DataFrame:
        """Read the given runs, or all runs by default. A new table reads as empty."""
        return self._read(
            [
                segment
                for segment in self.segments()
                if runs is None or segment.run in runs
            ]
        )

    def add(self, rows: DataFrame, runs: Collection[str], batch: int) -> None:
        """Append a batch whose rows all belong to `runs`. Idempotent: a retried batch adds no rows."""
        self.recover()
        last_batch = self._note()["batch"]
        if batch < last_batch:
            raise ValueError(
                f"{self.path} is at batch {last_batch}. Resume the stream from the progress that wrote it."
            )
        if batch > last_batch:
            self._commit(
                batch=batch, segments=self.segments() + self._write(rows, runs)
            )
        while to_merge := self._crowded_class():
            n_files = math.ceil(sum(segment.size for segment in to_merge) / _FILE_BYTES)
            merged = self._write(
                _cluster_by_run_and_feed(self._prune(self._read(to_merge)), n_files),
                [to_merge[0].run],
            )
            self._commit(
                segments=[
                    segment for segment in self.segments() if segment not in to_merge
                ]
                + merged
            )

    def compact(self) -> None:
        """Rewrite each segmented run as a single flat partition. Requires exclusive access to the table."""
        self.recover()
        if runs := sorted(
            {segment.run for segment in self.segments() if segment.number is not None}
        ):
            self._commit(compacting=runs)
            self._runs.rewrite(
                _cluster_by_run_and_feed(self._prune(self.read(runs))), runs
            )
            self.recover()

    def recover(self) -> None:
        """Complete any pending compaction. If it was interrupted before saving its rows, keep the segments."""
        if runs := self._note()["compacting"]:
            self._runs.recover()
            compacted = [
                run
                for run in runs
                if not list_file_names(
                    self.spark, f"{self.path}/run={run}", "segment=*"
                )
            ]
            remaining = [
                segment for segment in self.segments() if segment.run not in compacted
            ]
            self._commit(
                compacting=[],
                segments=remaining + [Segment(run, None) for run in compacted],
            )

    def _read(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._location, segments))

    def _write(self, rows: DataFrame, runs: Collection[str]) -> list[Segment]:
        """Write each run's rows to an unused segment and return the segments that received rows."""
        used_numbers = {
            segment.number for segment in self.segments() if segment.run in runs
        }
        number = next(
            number for number in itertools.count() if number not in used_numbers
        )
        segment_dirs = {run: self._location(Segment(run, number)) for run in runs}
        files_before = {
            run: list_file_names(self.spark, segment_dir)
            for run, segment_dir in segment_dirs.items()
        }
        keyed_df = rows.select(*self.schema.names).withColumns(
            {"run": run_key(col("as_of")), "segment": lit(number)}
        )
        write_partitions(keyed_df, self.path, "overwrite", "run", "segment")
        return [
            Segment(run, number, stored_bytes(self.spark, segment_dir))
            for run, segment_dir in segment_dirs.items()
            if list_file_names(self.spark, segment_dir) != files_before[run]
        ]

    def _crowded_class(self) -> list[Segment]:
        """Return the segments of the first (run, size tier) group with at least `FANOUT`, or an empty list."""
        tiers = defaultdict(list)
        for segment in self.segments():
            if segment.number is not None:
                tiers[
                    segment.run,
                    max(0, math.ceil(math.log(segment.size / SMALL_BYTES, FANOUT))),
                ].append(segment)
        return next(
            (tier for _, tier in sorted(tiers.items()) if len(tier) >= FANOUT), []
        )

    def _location(self, segment: Segment) -> str:
        subpath = "*.parquet" if segment.number is None else f"segment={segment.number}"
        return f"{self.path}/run={segment.run}/{subpath}"

    def _note(self) -> dict:
        """Read the latest manifest. Commits alternate between two files, so an interrupted write leaves one intact."""
        manifests = filter(
            None,
            (
                read_json_metadata(self.spark, f"{self.path}/_segments-{slot}.json")
                for slot in (0, 1)
            ),
        )
        initial = {"revision": 0, "batch": -1, "segments": [], "compacting": []}
        return max(
            manifests, key=lambda manifest: manifest["revision"], default=initial
        )

    def _commit(self, **changes: object) -> None:
        manifest = self._note() | changes
        manifest["revision"] += 1
        write_note(
            self.spark,
            f"{self.path}/_segments-{manifest['revision'] % 2}.json",
            manifest,
        )


def _cluster_by_run_and_feed(rows: DataFrame, *n_files: int) -> DataFrame:
    """Range-partition and sort by run and feed to enable data skipping. A very large feed spans multiple files."""
    partitioned_df = rows.repartitionByRange(
        *n_files, "as_of", "feed", xxhash64(*rows.columns)
    )
    return partitioned_df.sortWithinPartitions("as_of", "feed")
