"""Filesystem access by URI (local paths, HDFS, S3, ...) through pyarrow."""

from __future__ import annotations

from pyarrow import fs as pafs


def filesystem(uri: str):
    """(filesystem, path) for a URI or a local path."""
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def exists(uri: str) -> bool:
    fsys, path = filesystem(uri)
    return fsys.get_file_info(path).type != pafs.FileType.NotFound


def has_data_files(uri: str) -> bool:
    """True when a table folder holds at least one data file (names not starting _ or .)."""
    fsys, path = filesystem(uri)
    if fsys.get_file_info(path).type != pafs.FileType.Directory:
        return False
    selector = pafs.FileSelector(path, recursive=True)
    for info in fsys.get_file_info(selector):
        base = info.base_name
        if info.type == pafs.FileType.File and not base.startswith(("_", ".")):
            return True
    return False


def make_dirs(uri: str) -> None:
    fsys, path = filesystem(uri)
    fsys.create_dir(path, recursive=True)


def join(uri: str, *parts: str) -> str:
    return "/".join([uri.rstrip("/"), *parts])
