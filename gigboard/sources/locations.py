"""Resolve Hadoop paths to pyarrow file systems for use in Python tasks."""

import re
import sys

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their pyarrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_location(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the pyarrow file system and the path within it for a path like `hdfs://host/a b` or `file:/a b`."""
    uri_match = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", qualified_path, re.DOTALL
    )
    if uri_match is None:
        raise ValueError(f"{qualified_path} names no file system.")
    scheme, authority, path = uri_match.groups("")
    file_system, base_path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, base_path.rstrip("/") + path
