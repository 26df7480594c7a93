"""Downloading dump files into the landing folder, as a Spark job.

Each task fetches a share of the pending files.  A download is streamed to
a staging name in the landing folder, its gzip stream is checked to the end,
and only then is it moved to its final name, so a partial or truncated file
is never seen as landed.  Failures of any kind (no reply, timeout, a status
other than 200, a broken gzip stream) are retried up to ``attempts`` times,
``wait_seconds`` apart.  Every file gives one status row; nothing is
raised, so one bad hour cannot stop the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pageflow.schemas import FETCH_RESULT


def fetch_files(manifest: DataFrame, landing_uri: str, *, attempts: int = 4, wait_seconds: float = 15.0,
                timeout_seconds: float = 120.0, parallelism: int | None = None,
                opener: Callable | None = None) -> DataFrame:
    """Download ``manifest`` rows (file_name, url) into ``landing_uri``.

    Returns file_name, url, ok, attempts, n_bytes, error per file.
    ``opener(url, timeout)`` may replace ``urllib.request.urlopen``; it must
    return a readable binary stream, optionally with a ``status``.  The
    result has side effects: evaluate it once (for example by writing it).
    """
    spark = manifest.sparkSession
    n = parallelism or spark.sparkContext.defaultParallelism
    todo = manifest.select("file_name", "url").dropDuplicates(["file_name"]).repartition(n)
    return todo.mapInPandas(_downloader(landing_uri, attempts, wait_seconds, timeout_seconds, opener),
                            FETCH_RESULT)


def _downloader(landing_uri, attempts, wait_seconds, timeout_seconds, opener):
    """The per-task download loop, self-contained so executors need only the standard library and pyarrow."""

    def run(batches):
        import time
        import urllib.request
        import uuid
        import zlib

        import pandas as pd
        from pyarrow import fs as pafs

        if "://" in landing_uri:
            fsys, folder = pafs.FileSystem.from_uri(landing_uri)
        else:
            fsys, folder = pafs.LocalFileSystem(), landing_uri
        folder = folder.rstrip("/")
        open_url = opener or (lambda url, timeout: urllib.request.urlopen(url, timeout=timeout))

        def attempt(name, url):
            staging = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
            reply = open_url(url, timeout_seconds)
            try:
                status = getattr(reply, "status", None)
                if status is not None and status != 200:
                    raise OSError(f"status {status}")
                check = zlib.decompressobj(wbits=31)
                size = 0
                with fsys.open_output_stream(staging, compression=None) as out:
                    while chunk := reply.read(1 << 20):
                        size += len(chunk)
                        out.write(chunk)
                        # A file may hold several gzip members, each checked to its end.
                        while chunk:
                            if check.eof:
                                check = zlib.decompressobj(wbits=31)
                            check.decompress(chunk)
                            chunk = check.unused_data
                if not check.eof:
                    raise OSError("truncated gzip stream")
                fsys.move(staging, f"{folder}/{name}")
            except Exception:
                if fsys.get_file_info(staging).type != pafs.FileType.NotFound:
                    fsys.delete_file(staging)
                raise
            finally:
                reply.close()
            return size

        for batch in batches:
            rows = []
            for name, url in zip(batch["file_name"], batch["url"]):
                error, size, tries = None, None, 0
                for tries in range(1, attempts + 1):
                    try:
                        size = attempt(name, url)
                        error = None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if tries < attempts and wait_seconds > 0:
                            time.sleep(wait_seconds)
                rows.append((name, url, error is None, tries, size, error))
            yield pd.DataFrame(rows, columns=["file_name", "url", "ok", "attempts", "n_bytes", "error"])

    return run

