"""Audits of the store against the dumps, reports and loads it came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.functions.names import dump_date, dump_file_name, dump_hour, is_dump_name
from pageflow.operators.blocklist import remove_blocked
from pageflow.operators.dumps import distinct_lines, parse_fields

REPORT_PATH_RE = r"^reports/([0-9]{8})_([0-9]|1[0-9]|2[0-3])\.csv\z"


def reconcile_loaded_hours(ledger: DataFrame, lines: DataFrame, blocklist: DataFrame,
                           facts: DataFrame) -> DataFrame:
    """Fact rows of each loaded hour against the good, unblocked lines of its dump.

    Repeats count: a row expected three times and stored once is missing
    twice.  Equal rows are counted on both sides in one aggregation, combined
    map-side, so no file's rows meet in one task.  Columns: file_name,
    n_expected, n_stored, n_missing, n_surplus.
    """
    files = ledger.select("file_name", "date", "hour").join(
        lines.select("file_name").distinct(), "file_name", "left_semi")
    row = ["file_name", "domain", "page", "page_view_count"]
    their_lines = lines.join(files.select("file_name"), "file_name", "left_semi")
    good = parse_fields(distinct_lines(their_lines)).where("good")
    expected = remove_blocked(good, blocklist).select(*row, F.lit(1).alias("expected"), F.lit(0).alias("stored"))
    stored = facts.join(files, ["date", "hour"]).select(*row, F.lit(0).alias("expected"), F.lit(1).alias("stored"))
    counted = expected.unionByName(stored).groupBy(*row).agg(
        F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    apart = F.col("expected") - F.col("stored")
    totals = counted.groupBy("file_name").agg(
        F.sum("expected").alias("n_expected"), F.sum("stored").alias("n_stored"),
        F.sum(F.greatest(apart, F.lit(0))).alias("n_missing"), F.sum(F.greatest(-apart, F.lit(0))).alias("n_surplus"))
    return files.join(totals, "file_name", "left").select("file_name", *(
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_expected", "n_stored", "n_missing", "n_surplus")))


def published_reports(listing: DataFrame) -> DataFrame:
    """Report files named for a real date and hour: path, date, hour, file_name (the hour's dump), modified_at."""
    part = lambda i: F.regexp_extract("path", REPORT_PATH_RE, i).cast("int")
    named = listing.where(F.col("path").rlike(REPORT_PATH_RE)).select(
        "path", part(1).alias("date"), part(2).alias("hour"), "modified_at")
    return named.withColumn("file_name", dump_file_name(F.col("date"), F.col("hour"))).where(
        is_dump_name(F.col("file_name")))


def report_files_inventory(listing: DataFrame, report_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per published report: path, date, hour, n_rows (its header apart) and whether its hour is loaded."""
    rows = report_lines.where("line_no > 1").select("path", "line_no").distinct().groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"))
    loaded = ledger.select("file_name").distinct().withColumn("loaded", F.lit(True))
    return (
        published_reports(listing).join(rows, "path", "left").join(loaded, "file_name", "left")
        .select("path", "date", "hour", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce("loaded", F.lit(False)).alias("loaded"))
    )


def store_versions_history(load_log: DataFrame) -> DataFrame:
    """Every committed load of an hour, in load order, with when its rows came and went.

    Columns: load_id, date, hour, version (from 1), kind, loaded_at,
    replaced_at (null for the load whose rows the hour holds now).
    """
    name = F.col("file_name")
    loads = load_log.where(F.col("committed_at").isNotNull() & is_dump_name(name))
    of_hour = Window.partitionBy("file_name").orderBy("load_id")
    return loads.select(
        "load_id", dump_date(name).alias("date"), dump_hour(name).alias("hour"),
        F.row_number().over(of_hour).alias("version"), "kind", F.col("committed_at").alias("loaded_at"),
        F.lead("committed_at").over(of_hour).alias("replaced_at"))


def last_load_times(load_log: DataFrame) -> DataFrame:
    """When each file was last loaded, by a clock that may have run slow: file_name, loaded_at.

    Loads ran in the order of their ids, so a load came no earlier than any
    time recorded up to it.  The log has one row per load.
    """
    so_far = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = load_log.withColumn("loaded_at", F.max("committed_at").over(so_far))
    return timed.where(F.col("committed_at").isNotNull()).groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))


def stale_reports(listing: DataFrame, load_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Hours of the ledger that were loaded after their report was written: date, hour."""
    later: Column = F.col("loaded_at") > F.col("modified_at")
    return (
        published_reports(listing).join(ledger.select("file_name"), "file_name", "left_semi")
        .join(last_load_times(load_log), "file_name").where(later).select("date", "hour")
    )
