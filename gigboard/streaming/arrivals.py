"""Shared streaming utilities: file source configuration, triggers and checkpointing."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gigboard.session import apply_defaults, temporary_settings
from gigboard.sources.files import stored_bytes
from gigboard.sources.tables import read_table

# Without a watermark, state is never evicted. RocksDB keeps it off-heap and checkpoints only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_FILE_SIZE_HEADROOM = 1.4


@dataclass(frozen=True)
class Arrivals:
    """Source, trigger and checkpoint configuration for one stream.

    Attributes:
        folder: Input directory to monitor for new files.
        progress: Checkpoint root on shared storage, unique to this stream and used to resume it.
        bytes_per_batch: Maximum bytes read per micro-batch. A larger file is processed in its own batch.
        interval: Trigger interval, e.g. `1 minute`. If None, the stream processes all available files and stops.
        state_partitions: Number of state store partitions, fixed at the first start. Defaults to the
            session's number of shuffle partitions.
    """

    folder: str
    progress: str
    bytes_per_batch: int = 100 * 2**30
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = (
            apply_defaults(spark)
            .readStream.schema(schema)
            .option("maxBytesPerTrigger", self.bytes_per_batch)
        )
        return reader.parquet(self.folder).select(*schema.names)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.progress}/checkpoint"
        ).start()

    def start_stateful(
        self, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with temporary_settings(spark, settings):
            return self.start(writer)


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `key_cols`, assuming rows with the same key are identical.

    Spark's stateful deduplication has no map-side combine, so all duplicates of a hot key would go to one task.
    To avoid this skew, each Arrow batch is deduplicated before the shuffle. Drop wide columns before calling this.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_cols)
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    work_dir: str,
    n_batches: int = 3,
) -> Arrivals:
    """Return a `Arrivals` that replays a stored table in about `n_batches` micro-batches, for backfills.

    The table is streamed in place if it has enough files. Otherwise its rows are copied to `work_dir`, unchanged
    and in order, with one file per core in each batch.
    """
    df = read_table(spark, path, schema)
    if len(df.inputFiles()) <= n_batches:
        path = f"{work_dir}/arrivals"
        n_files = n_batches * spark.sparkContext.defaultParallelism
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            path
        )
    return Arrivals(
        folder=path,
        progress=f"{work_dir}/progress",
        bytes_per_batch=math.ceil(
            stored_bytes(spark, path) / n_batches * _FILE_SIZE_HEADROOM
        ),
    )
