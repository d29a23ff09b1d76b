"""Whole-file I/O for published documents, standalone pages and the JSON metadata files that track job progress."""

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    split,
    substring_index,
    transform,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from gigboard.session import apply_defaults
from gigboard.sources.locations import open_location
from gigboard.workspace import materialize

_CITY_FILE_PREFIX = "schedule-"
# File systems limit the full file name to 255 bytes.
_MAX_CITY_BYTES = 230
_MAX_CONCURRENT_RENAMES = 16


def _hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `(FileSystem, Path)`, using the same configuration as the session's readers and writers."""
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_file_names(spark: SparkSession, folder: str, pattern: str = "*") -> set[str]:
    """Return the names in a folder that match a glob, or an empty set if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return set()
    statuses = file_system.listStatus(
        hadoop_path, _hadoop_fs_class(spark, "GlobFilter")(pattern)
    )
    return {status.getPath().getName() for status in statuses}


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_note(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small JSON metadata file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    """Read a small JSON metadata file. Return `{}` if it is missing or was truncated by an interrupted write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def read_text_files(
    spark: SparkSession, folder: str, pattern: str = "*", keep_empty: bool = False
) -> DataFrame:
    """Read the UTF-8 files in a folder as `(name, modified_at, text)` rows.

    Spark lists zero-byte files but never reads them. `keep_empty` adds them from the listing with a null `modified_at`.
    """
    binary_df = (
        apply_defaults(spark)
        .read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
    )
    text_df = binary_df.select(
        substring_index("path", "/", -1).alias("name"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        make_valid_utf8(col("content").cast("string")).alias("text"),
    )
    if not keep_empty:
        return text_df
    # Build a DataFrame from Spark's file index inside the JVM, so the paths are never transferred to Python.
    jvm = spark._jvm
    uris = jvm.scala.Predef.genericWrapArray(binary_df._jdf.inputFiles()).toSeq()
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    name = url_decode(replace(substring_index("value", "/", -1), lit("+"), lit("%2B")))
    return (
        uris_df.select(name.alias("name"))
        .join(text_df, "name", "left")
        .fillna({"text": ""})
    )


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it is missing and return its fully qualified path. Lets jobs fail fast on a bad output path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def write_text_files(files: DataFrame, folder: str) -> None:
    """Write each `(name, text)` row as a UTF-8 file on any file system Spark supports. Other files are left unchanged.

    Published files need stable names, which Spark's writers don't provide. Each file is written to a hidden temporary
    path and renamed into place, so readers never see a partial file and task retries are idempotent. If pyarrow can
    access the storage, both steps run on the executors. Otherwise they use Spark's text writer and the Hadoop
    FileSystem API, and a trailing newline is added to any text that lacks one.
    """
    qualified_path = make_folder(files.sparkSession, folder)
    write_fn = (
        _write_with_pyarrow
        if _is_pyarrow_accessible(qualified_path)
        else _write_with_hadoop
    )
    write_fn(files.select("name", "text"), qualified_path)


def _is_pyarrow_accessible(folder: str) -> bool:
    try:
        file_system, path = open_location(folder)
        return file_system.get_file_info(path).type == FileType.Directory
    except (OSError, ValueError, NotImplementedError):
        return False


def _write_with_pyarrow(files: DataFrame, folder: str) -> None:
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, output_dir = open_location(folder)
        for batch in batches:
            for name, text in zip(*batch.columns):
                temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, f"{output_dir}/{name}")
            yield batch.select(["name"])

    files.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def _write_with_hadoop(files: DataFrame, folder: str) -> None:
    """Stage each file as its own partition, then rename it into place. The driver receives only names, in batches."""
    spark = files.sparkSession
    staging_dir = f"{folder}/.drafts-{uuid.uuid4().hex}"
    file_system, staging_path = _resolve_hadoop_path(spark, staging_dir)
    path_cls = _hadoop_fs_class(spark, "Path")
    rename = _hadoop_fs_class(spark, "FileUtil").rename
    rename_enum = _hadoop_fs_class(spark, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE

    def commit_file(row: Row) -> None:
        (staged_file,) = file_system.listStatus(
            path_cls(f"{staging_dir}/draft={row.draft}")
        )
        rename(
            file_system,
            staged_file.getPath(),
            path_cls(f"{folder}/{row.name}"),
            rename_options,
        )

    stripped_text = regexp_replace("text", r"\n\z", "")
    keyed_df = materialize(
        files.withColumns({"draft": sha2("name", 256), "text": stripped_text})
    )
    try:
        keyed_df.select("draft", "text").write.option(
            "compression", "none"
        ).partitionBy("draft").text(staging_dir)
        name_rows = keyed_df.select("draft", "name").toLocalIterator()
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            while batch := list(islice(name_rows, 64 * _MAX_CONCURRENT_RENAMES)):
                list(pool.map(commit_file, batch))
    finally:
        file_system.delete(staging_path, True)


def city_file_name(city: Column, extension: str) -> Column:
    """A file name that is safe for any city name, like `schedule-Lemon+Falls.csv`.

    A name that would be too long when URL-encoded keeps its non-ASCII characters as they are. If even that is too
    long, its start is followed by a digest of all of it.
    """
    encoded = url_encode(city)
    characters = transform(
        split(city, ""), lambda c: when(F.ascii(c) < 160, url_encode(c)).otherwise(c)
    )
    partially_encoded = array_join(characters, "")
    stem = (
        when(octet_length(encoded) <= _MAX_CITY_BYTES, encoded)
        .when(octet_length(partially_encoded) <= _MAX_CITY_BYTES, partially_encoded)
        .otherwise(
            concat(
                array_join(F.slice(characters, 1, 40), ""), lit("~"), sha2(city, 256)
            )
        )
    )
    return concat(lit(_CITY_FILE_PREFIX), stem, lit(f".{extension}"))


def parse_city_from_file_name(file_name: Column) -> Column:
    """Invert `city_file_name`, except for hashed names. For any other file, return its name without the extension."""
    stem = regexp_replace(file_name, rf"\A{_CITY_FILE_PREFIX}|\.[^.]*\z", "")
    return coalesce(try_url_decode(stem), stem)
