"""Files and tables in the folder that all executors share."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from pageflow.session import shared_work_dir


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, with its folder."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def open_mapped(uri: str) -> pa.NativeFile:
    """Open a file for reading: memory-mapped where the folder is mounted, else streamed."""
    system, path = locate(uri)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return system.open_input_file(path)


def stored(table: DataFrame) -> DataFrame:
    """The table written to the shared folder and read again.

    Like a checkpoint, in a fraction of its space, since columns are compressed.
    """
    path = f"{shared_work_dir(table.sparkSession)}/tables/{uuid.uuid4().hex}"
    table.write.parquet(path, compression="zstd")
    return table.sparkSession.read.parquet(path)
