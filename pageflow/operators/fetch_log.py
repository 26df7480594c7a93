"""The download log: one outcome per file and failures by kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.functions.names import dump_date, dump_hour


def file_name_of(url: Column) -> Column:
    """Text after the url's last '/'."""
    return F.substring_index(url, "/", -1)


def clean_url(url: Column) -> Column:
    """The url with every run of '/' after the scheme's '://' cut to one."""
    scheme = F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://)", 1)
    rest = F.substring(url, F.length(scheme) + 1, F.length(url))
    return F.concat(scheme, F.regexp_replace(rest, "/{2,}", "/"))


def file_name_from_url(attempts: DataFrame) -> DataFrame:
    """Per distinct url: file_name, date, hour (when a valid dump name) and clean_url."""
    urls = attempts.select("url").distinct()
    name = file_name_of(F.col("url"))
    return urls.select("url", name.alias("file_name"), dump_date(name).alias("date"),
                       dump_hour(name).alias("hour"), clean_url(F.col("url")).alias("clean_url"))


def _succeeded() -> Column:
    return F.coalesce((F.col("status_code") == 200) & F.col("error").isNull(), F.lit(False))


def fetch_status(attempts: DataFrame) -> DataFrame:
    """One outcome per file: ok, attempts up to the first success, and the last counted attempt.

    A file's attempts are few (bounded by the retry policy), so ordering them
    per file in a window is cheap at any scale.
    """
    per_file = Window.partitionBy("file_name")
    ordered = per_file.orderBy("attempted_at", "attempt_id")
    seq = (
        attempts.withColumn("file_name", file_name_of(F.col("url")))
        .withColumn("seq", F.row_number().over(ordered))
        .withColumn("ok_seq", F.min(F.when(_succeeded(), F.col("seq"))).over(per_file))
        .where(F.col("ok_seq").isNull() | (F.col("seq") <= F.col("ok_seq")))
    )
    last = F.max_by(F.struct("status_code", "error"), F.col("seq"))
    return (
        seq.groupBy("file_name")
        .agg(F.max(F.col("ok_seq").isNotNull()).alias("ok"), F.count(F.lit(1)).alias("attempts"),
             last.alias("last"))
        .select("file_name", "ok", "attempts", F.col("last.status_code").alias("last_status"),
                F.col("last.error").alias("last_error"))
    )


def fetch_failures_by_kind(attempts: DataFrame) -> DataFrame:
    """Failed attempts per day and kind: n_attempts and distinct files.

    kind is the error text when there is one, else ``status_`` and the code.
    """
    failed = attempts.where(~_succeeded())
    kind = F.coalesce(F.col("error"), F.concat(F.lit("status_"), F.col("status_code").cast("string")))
    return (
        failed.select(F.to_date("attempted_at").alias("day"), kind.alias("kind"),
                      file_name_of(F.col("url")).alias("file_name"))
        .groupBy("day", "kind")
        .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("file_name").alias("n_files"))
    )
