"""Run requests: validation, hour ranges, file manifests and what is left to do.

A run request gives four bounds, ``start_date``, ``end_date`` (YYYYMMDD text)
and ``start_hour``, ``end_hour`` (0-23), all together or none at all.  With
none, the run covers the 24 hours before the hour the request was made in.
Ranges are half-open, ``[start, end)``; an equal or reversed range is empty.
Hour 0 is midnight, never "missing".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.functions.bounds import parse_yyyymmdd
from pageflow.functions.names import date_int, dump_file_name, report_name

DEFAULT_BASE_URL = "https://dumps.example.net/other/pageviews"

_BOUNDS = ("start_date", "end_date", "start_hour", "end_hour")


def _n_missing() -> Column:
    return sum((F.col(c).isNull().cast("int") for c in _BOUNDS), F.lit(0))


def _bad_hour(c: str) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 23))


def _bad_date(c: str) -> Column:
    return F.col(c).isNotNull() & parse_yyyymmdd(F.col(c)).isNull()


def invalid_reason() -> Column:
    """Why a request cannot run, the first rule that applies, or NULL."""
    missing = _n_missing()
    return (
        F.when((missing > 0) & (missing < 4), F.lit("missing_bounds"))
        .when(_bad_date("start_date") | _bad_date("end_date"), F.lit("bad_date"))
        .when(_bad_hour("start_hour") | _bad_hour("end_hour"), F.lit("bad_hour"))
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with their half-open range.

    Columns: request_id, requested_at, range_start, range_end, n_hours
    (0 for an empty range).
    """
    # Built from the date and the hour, which no session time zone touches.
    now_hour = F.timestamp_add("HOUR", F.hour("requested_at"),
                               F.to_date("requested_at").cast("timestamp_ntz"))
    default = _n_missing() == 4
    start = F.when(default, F.timestamp_add("HOUR", F.lit(-24), now_hour)).otherwise(
        F.timestamp_add("HOUR", F.col("start_hour"),
                        parse_yyyymmdd(F.col("start_date")).cast("timestamp_ntz")))
    end = F.when(default, now_hour).otherwise(
        F.timestamp_add("HOUR", F.col("end_hour"),
                        parse_yyyymmdd(F.col("end_date")).cast("timestamp_ntz")))
    resolved = (
        requests.where(invalid_reason().isNull())
        .select("request_id", "requested_at", start.alias("range_start"), end.alias("range_end"))
    )
    hours = F.timestamp_diff("HOUR", F.col("range_start"), F.col("range_end"))
    return resolved.withColumn("n_hours", F.greatest(hours, F.lit(0)))


def invalid_run_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot run, with the reason: request_id, reason."""
    return (
        requests.select("request_id", invalid_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def default_hour_range(requests: DataFrame) -> DataFrame:
    """The range of requests given without bounds: request_id, range_start, range_end."""
    defaults = requests.where(_n_missing() == 4)
    return resolve_requests(defaults).select("request_id", "range_start", "range_end")


def expand_hours(ranges: DataFrame, start: str = "range_start", n: str = "n_hours") -> DataFrame:
    """One row per hour of each range, adding hour_start, date and hour.

    A range's hours are generated inside its own row (``sequence`` plus
    ``explode``), so no shuffle is needed and an empty range gives no row.
    """
    offsets = F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(
        F.array().cast("array<int>"))
    hour_start = F.timestamp_add("HOUR", F.col("_offset"), F.col(start))
    return (
        ranges.withColumn("_offset", F.explode(offsets))
        .withColumn("hour_start", hour_start)
        .withColumn("date", date_int(F.col("hour_start")))
        .withColumn("hour", F.hour("hour_start"))
        .drop("_offset")
    )


def hour_spine(requests: DataFrame) -> DataFrame:
    """One row per hour of every valid request: request_id, hour_start, date, hour."""
    return expand_hours(resolve_requests(requests)).select("request_id", "hour_start", "date", "hour")


def dump_url(base_url: str, hour_start: Column, file_name: Column) -> Column:
    """``{base}/{YYYY}/{YYYY-MM}/{file}``, the base's trailing slashes removed."""
    base = base_url.rstrip("/")
    return F.concat(F.lit(base + "/"), F.date_format(hour_start, "yyyy"), F.lit("/"),
                    F.date_format(hour_start, "yyyy-MM"), F.lit("/"), file_name)


def source_manifest(requests: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """File name and download address of every requested hour: request_id, file_name, url."""
    spine = hour_spine(requests).withColumn("file_name", dump_file_name(F.col("date"), F.col("hour")))
    return spine.select("request_id", "file_name",
                        dump_url(base_url, F.col("hour_start"), F.col("file_name")).alias("url"))


def _spine_with_files(requests: DataFrame) -> DataFrame:
    return hour_spine(requests).withColumn("file_name", dump_file_name(F.col("date"), F.col("hour")))


def pending_files(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requested hours whose dump is not in the ledger: request_id, file_name, date, hour."""
    loaded = ledger.select("file_name")
    return (
        _spine_with_files(requests)
        .join(loaded, "file_name", "left_anti")
        .select("request_id", "file_name", "date", "hour")
    )


def loaded_files(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger files on the dates each request's range touches: request_id, file_name."""
    dates = hour_spine(requests).select("request_id", "date").distinct()
    return dates.join(ledger.select("date", "file_name"), "date").select("request_id", "file_name").distinct()


def existing_reports(listing: DataFrame) -> DataFrame:
    """Report names present in a folder listing (``reports/NAME.csv``): report_name."""
    return (
        listing.where(F.col("path").rlike(r"^reports/[^/]+\.csv$"))
        .select(F.regexp_extract("path", r"^reports/([^/]+)\.csv$", 1).alias("report_name"))
        .distinct()
    )


def _hour_status(requests: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    loaded = ledger.select("file_name").distinct().withColumn("in_ledger", F.lit(True))
    reported = existing_reports(listing).withColumn("reported", F.lit(True))
    return (
        _spine_with_files(requests)
        .withColumn("report_name", report_name(F.col("date"), F.col("hour")))
        .join(loaded, "file_name", "left")
        .join(reported, "report_name", "left")
        .withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False)))
        .withColumn("reported", F.coalesce("reported", F.lit(False)))
    )


def pending_reports(requests: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Per request, loaded hours still lacking a report ('report') and unloaded ones ('missing')."""
    status = (
        F.when(~F.col("in_ledger"), F.lit("missing"))
        .when(~F.col("reported"), F.lit("report"))
    )
    return (
        _hour_status(requests, ledger, listing)
        .select("request_id", "report_name", status.alias("status"))
        .where(F.col("status").isNotNull())
    )


def request_outcomes(requests: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Per valid request: n_hours, n_pending (to fetch) and n_to_report."""
    per_request = (
        _hour_status(requests, ledger, listing)
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("n_hours"),
             F.count_if(~F.col("in_ledger")).alias("n_pending"),
             F.count_if(F.col("in_ledger") & ~F.col("reported")).alias("n_to_report"))
    )
    return (
        resolve_requests(requests).select("request_id")
        .join(per_request, "request_id", "left")
        .select("request_id",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("n_hours", "n_pending", "n_to_report")])
    )
