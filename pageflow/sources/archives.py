"""Checking raw gzip dumps, so that a damaged one is named instead of stopping a job.

Spark's text source fails a whole scan at the first broken gzip stream.  Archives are therefore
unpacked once beforehand, each by one task and a few megabytes at a time.  Whatever an archive
holds, it gets one status row and the others are checked all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def check_archives(archives: DataFrame) -> DataFrame:
    """Status of every archive in ``archives`` (file_name, uri): file_name, status, n_lines.

    ``bad_gzip``: not one or more complete gzip members, or not readable.
    ``bad_utf8``: sound, but the unpacked bytes are not UTF-8.  n_lines
    counts the unpacked lines of an ``ok`` archive; the last one may lack its
    line feed.
    """
    n = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("file_name", "uri").repartition(n, "uri").mapInPandas(
        _checker(), "file_name string, status string, n_lines long")


def _checker():
    """The per-task check, self-contained so executors need only pandas and pyarrow."""

    def unpacked(stream):
        """Unpacked bytes in bounded pieces; an error unless every member is complete."""
        import zlib

        member = None
        while packed := stream.read(1 << 20):
            while packed:
                if member is None or member.eof:
                    member = zlib.decompressobj(wbits=31)
                yield member.decompress(packed, 1 << 22)
                packed = member.unused_data if member.eof else member.unconsumed_tail
        # A piece may end on the limit while the member still holds unpacked bytes.
        while member is not None and not member.eof:
            piece = member.decompress(b"", 1 << 22)
            if not piece:
                break
            yield piece
        if member is None or not member.eof:
            raise EOFError("cut short")

    def check(uri):
        import codecs

        from pyarrow import fs as pafs

        fsys, path = pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)
        decoder = codecs.getincrementaldecoder("utf-8")()
        n_lines, last, valid = 0, b"\n", True
        with fsys.open_input_stream(path, compression=None) as stream:
            for piece in unpacked(stream):
                n_lines += piece.count(b"\n")
                last = piece[-1:] or last
                if valid:
                    try:
                        decoder.decode(piece)
                    except UnicodeDecodeError:
                        valid = False
        if valid:
            try:
                decoder.decode(b"", final=True)
            except UnicodeDecodeError:
                valid = False
        return ("ok", n_lines + (last != b"\n")) if valid else ("bad_utf8", None)

    def run(batches):
        import zlib

        import pandas as pd

        for batch in batches:
            rows = []
            for name, uri in zip(batch["file_name"], batch["uri"]):
                try:
                    status, n_lines = check(uri)
                except (zlib.error, EOFError, OSError):
                    status, n_lines = "bad_gzip", None
                rows.append((name, status, n_lines))
            found = pd.DataFrame(rows, columns=["file_name", "status", "n_lines"])
            yield found.astype({"n_lines": "Int64"})

    return run
