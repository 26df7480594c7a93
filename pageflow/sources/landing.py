"""The landing and report folders as DataFrames.

``list_folder`` gives the same ``(path, length, modified_at)`` shape as a
stored folder listing, with paths relative to the store root, so jobs take
either.  ``scan_gzip_lines`` reads gzip dumps with Spark's text source, which
decompresses inside the scan; a gzip file cannot be split, so each file is
read by one task and ingest parallelism is the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.schemas import FOLDER_LISTING
from pageflow.sources.files import exists, join


def list_folder(spark: SparkSession, root: str, folders: tuple[str, ...] = ("landing", "reports")) -> DataFrame:
    """Files under ``root/<folder>``: path (``folder/name``), length, modified_at.

    Only metadata is read; the ``content`` column of the binary source is
    pruned, so file bodies are never loaded.
    """
    listings = []
    for folder in folders:
        base = join(root, folder)
        if not exists(base):
            continue
        files = (
            spark.read.format("binaryFile").load(base)
            .select(F.concat(F.lit(folder + "/"), F.regexp_extract("path", r"([^/]+)$", 1)).alias("path"),
                    F.col("length"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
        )
        listings.append(files)
    if not listings:
        return spark.createDataFrame([], FOLDER_LISTING)
    result = listings[0]
    for other in listings[1:]:
        result = result.unionByName(other)
    return result


def list_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Files of one folder whose names match ``glob``: file_name, length, modified_at."""
    if not exists(folder):
        return spark.createDataFrame([], "file_name string, length long, modified_at timestamp_ntz")
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "length",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def scan_gzip_lines(spark: SparkSession, source: list[str] | str, glob: str = "pageviews-*.gz") -> DataFrame:
    """Lines of the dump files in a folder (or a list of paths): file_name, line_no, line, landed_at.

    Only names matching ``glob`` are read, so partial downloads
    (``*.gz.tmp``) and other files are skipped.  Lines are split on LF only.
    line_no is unique within a file and increasing along a compressed file,
    not consecutive; landed_at is the file's modification time.
    """
    df = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(source)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def read_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """A blocklist text file of ``domain page`` lines: domain, page.

    The line is split at its first space; backslashes are literal, so a title
    matches the same way in dumps and in the blocklist.  A line without a space
    is a title with an empty domain, so that it is blocked too; empty lines are
    skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.where("value <> ''").select(
        F.when(F.col("value").contains(" "), F.substring_index("value", " ", 1)).otherwise("").alias("domain"),
        F.expr("substring(value, instr(value, ' ') + 1)").alias("page"))

