"""The hourly job: range in, fresh data loaded and missing reports out.

``run_store`` validates the run bounds before any work, creates the tables,
optionally fetches the range's pending dumps into the landing folder, and
hands over to ``hourly_report_run``, which seeds the blocklist once, loads
the landed files of the range that the ledger lacks and publishes a report
for every loaded hour of the range that has none.  Range hours that are not
loaded are returned as missing instead of getting an empty report, and
rejected files are named rather than stopping the load of the good ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.names import dump_file_name
from pageflow.operators.ranking import DEFAULT_TOP_N
from pageflow.operators.requests import (
    dump_url,
    existing_reports,
    expand_hours,
    invalid_run_requests,
    resolve_requests,
)
from pageflow.plans.ingest import LoadResult, damaged_archives, ingest_new_dumps, new_landed_files
from pageflow.plans.reports import publish_reports, report_hours
from pageflow.plans.store import PageStore
from pageflow.schemas import DUMP_LINES
from pageflow.schemas import RUN_REQUESTS
from pageflow.sources.fetch import fetch_files
from pageflow.sources.landing import list_folder, read_blocklist, scan_gzip_lines


class InvalidRunBounds(ValueError):
    """The run configuration cannot run."""


def resolve_run_bounds(spark: SparkSession, start_date=None, end_date=None, start_hour=None,
                       end_hour=None, now: dt.datetime | None = None) -> tuple[dt.datetime, dt.datetime]:
    """The half-open range of one run configuration, by the same rules as run requests.

    All four bounds or none; dates are eight digits naming a real date and
    hours lie in 0-23.  With none, the 24 hours before the current hour.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (0, now, None if start_date is None else str(start_date),
           None if end_date is None else str(end_date), start_hour, end_hour)
    request = spark.createDataFrame([row], RUN_REQUESTS)
    problem = invalid_run_requests(request).first()
    if problem is not None:
        raise InvalidRunBounds(problem["reason"])
    resolved = resolve_requests(request).first()
    return resolved["range_start"], resolved["range_end"]


def range_hours(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per hour of ``[start, end)``: hour_start, date, hour."""
    n_hours = max(int((end - start).total_seconds() // 3600), 0)
    span = spark.createDataFrame([(start, n_hours)], "range_start timestamp_ntz, n_hours int")
    return expand_hours(span).select("hour_start", "date", "hour")


@dataclass
class RunResult:
    load: LoadResult
    reports: DataFrame  # report_name, position, page, domain, total_page_count
    report_files: DataFrame  # report_name, n_rows, written
    missing: DataFrame  # date, hour, file_name of range hours not loaded


def hourly_report_run(store: PageStore, start: dt.datetime, end: dt.datetime, lines: DataFrame,
                      listing: DataFrame, blocklist_source: DataFrame | None = None,
                      n: int = DEFAULT_TOP_N, ranking: str = "per_domain",
                      damaged: DataFrame | None = None) -> RunResult:
    """Load what is missing in ``[start, end)``, then publish what is unreported.

    ``lines`` are the landed dumps' lines and ``listing`` the landing and
    report folders (paths ``landing/NAME`` and ``reports/NAME.csv``).
    Downloads, if any, must land before both are read: Spark lists a folder
    when the DataFrame reading it is made.
    """
    spark = store.spark
    store.ensure_tables()
    if blocklist_source is not None:
        store.seed_blocklist(blocklist_source)
    hours = range_hours(spark, start, end)
    load_id = store.new_load_id()
    load = ingest_new_dumps(store, lines, listing, hours, load_id=load_id, damaged=damaged)
    existing = existing_reports(listing.unionByName(_store_reports(store)))
    to_report = report_hours(store, start, end, existing)
    report_load = load_id + "-report"
    reports = publish_reports(store, to_report, n, ranking, load_id=report_load, span=(start, end))
    report_files = store.spark.read.parquet(store.path("runs", report_load, "report_files"))
    missing = (
        hours.withColumn("file_name", dump_file_name(F.col("date"), F.col("hour")))
        .join(store.ledger().select("file_name"), "file_name", "left_anti")
        .select("date", "hour", "file_name")
    )
    missing = store.run_table(load_id, "missing_hours", missing)
    return RunResult(load, reports, report_files, missing)


def _store_reports(store: PageStore) -> DataFrame:
    return list_folder(store.spark, store.root, ("reports",))


def fetch_pending_dumps(store: PageStore, start: dt.datetime, end: dt.datetime, base_url: str, *,
                        attempts: int = 4, wait_seconds: float = 15.0, opener=None) -> DataFrame:
    """Download the dumps of ``[start, end)`` that the ledger lacks into the store's landing folder.

    The status table (file_name, url, ok, attempts, n_bytes, error) is
    written once to the run folder and returned from there.
    """
    hours = range_hours(store.spark, start, end).withColumn(
        "file_name", dump_file_name(F.col("date"), F.col("hour")))
    pending = hours.join(store.ledger().select("file_name"), "file_name", "left_anti")
    manifest = pending.select("file_name", dump_url(base_url, F.col("hour_start"), F.col("file_name")).alias("url"))
    status = fetch_files(manifest, store.path("landing"), attempts=attempts, wait_seconds=wait_seconds,
                         opener=opener)
    return store.run_table(store.new_load_id(), "fetch_status", status)


def run_store(spark: SparkSession, root: str, *, start_date=None, end_date=None, start_hour=None,
              end_hour=None, now: dt.datetime | None = None, blocklist_path: str | None = None,
              base_url: str | None = None, n: int = DEFAULT_TOP_N, ranking: str = "per_domain",
              wait_seconds: float = 15.0, opener=None) -> RunResult:
    """The hourly job on a store folder: ``root/landing`` in, ``root/reports`` out.

    Bounds follow the run-request rules; with none, the 24 hours before
    ``now``.  With ``base_url`` the range's pending dumps are fetched first.
    Raises ``InvalidRunBounds`` before any work when the bounds are bad.
    """
    start, end = resolve_run_bounds(spark, start_date, end_date, start_hour, end_hour, now)
    store = PageStore(spark, root)
    store.ensure_tables()
    if base_url is not None:
        fetch_pending_dumps(store, start, end, base_url, wait_seconds=wait_seconds, opener=opener)
    blocklist = read_blocklist(spark, blocklist_path) if blocklist_path else None
    listing = list_folder(spark, root, ("landing", "reports"))
    # Only the range's pending files are read: at most one per hour asked for.
    pending = new_landed_files(store, listing, range_hours(spark, start, end))
    damaged = damaged_archives(store, store.path("landing"), pending, store.new_load_id())
    sound = pending.join(damaged, "file_name", "left_anti").collect()
    paths = [store.path("landing", row["file_name"]) for row in sound]
    lines = scan_gzip_lines(spark, paths) if paths else spark.createDataFrame([], DUMP_LINES)
    return hourly_report_run(store, start, end, lines, listing, blocklist, n, ranking, damaged)
