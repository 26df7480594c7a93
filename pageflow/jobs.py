"""Ready-made jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(``dump_lines``, ``page_view_facts``, ``file_ledger``, ``blocklist``,
``run_requests``, ``fetch_attempts``, ``folder_listing``, one Parquet file
each) and returns a DataFrame.  Jobs that load, repair or publish first
import the existing fact table, ledger and blocklist into a new store under
the session's ``spark.checkpoint.dir`` and return what the store holds
afterwards.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pageflow.operators import approx, audit, blocklist, dumps, fetch_log, forecast, ranking, requests, traffic
from pageflow.plans import queue, repair
from pageflow.plans.ingest import ingest_new_dumps as ingest_files
from pageflow.plans.ingest import load_files
from pageflow.plans.reports import publish_reports, read_report_lines, report_hours
from pageflow.plans.run import hourly_report_run as run_hours
from pageflow.plans.store import PageStore
from pageflow.plans.summaries import DAILY_TOTALS, read_summary, refresh_summary
from pageflow.session import shared_work_dir
from pageflow.sources.tables import Tables

# The reporting span jobs cover unless told otherwise: 192 hours, across a
# leap day and a month end.
SPAN_START = dt.datetime(2024, 2, 26)
SPAN_END = dt.datetime(2024, 3, 5)
SLICE_START = dt.datetime(2024, 2, 27, 20)
SLICE_END = dt.datetime(2024, 2, 28, 14)
RELOAD_START = dt.datetime(2024, 2, 28, 0)
RELOAD_END = dt.datetime(2024, 2, 28, 12)
TOP_N = ranking.DEFAULT_TOP_N


def new_store(spark: SparkSession, label: str) -> PageStore:
    """An empty store in a new folder under ``spark.checkpoint.dir``."""
    root = f"{shared_work_dir(spark)}/pageflow-stores/{label}-{uuid.uuid4().hex[:12]}"
    store = PageStore(spark, root)
    store.ensure_tables()
    return store


def adopted_store(spark: SparkSession, tables: Tables, label: str, seed_blocklist: bool = True) -> PageStore:
    """A new store holding the existing fact table, ledger and (once) blocklist."""
    store = new_store(spark, label)
    store.adopt_in_place(f"{tables.folder.rstrip('/')}/page_view_facts.parquet", tables.file_ledger)
    if seed_blocklist:
        store.seed_blocklist(tables.blocklist)
    return store


# -- run requests --------------------------------------------------------

def hour_spine(spark, folder):
    return requests.hour_spine(Tables(spark, folder).run_requests)


def invalid_run_requests(spark, folder):
    return requests.invalid_run_requests(Tables(spark, folder).run_requests)


def default_hour_range(spark, folder):
    return requests.default_hour_range(Tables(spark, folder).run_requests)


def source_manifest(spark, folder, base_url: str = requests.DEFAULT_BASE_URL):
    return requests.source_manifest(Tables(spark, folder).run_requests, base_url)


def pending_files(spark, folder):
    t = Tables(spark, folder)
    return requests.pending_files(t.run_requests, t.file_ledger)


def loaded_files(spark, folder):
    t = Tables(spark, folder)
    return requests.loaded_files(t.run_requests, t.file_ledger)


def pending_reports(spark, folder):
    t = Tables(spark, folder)
    return requests.pending_reports(t.run_requests, t.file_ledger, t.folder_listing)


def request_outcomes(spark, folder):
    t = Tables(spark, folder)
    return requests.request_outcomes(t.run_requests, t.file_ledger, t.folder_listing)


# -- landed dumps --------------------------------------------------------

def list_landed_files(spark, folder):
    return dumps.list_landed_files(Tables(spark, folder).folder_listing)


def scan_dump_lines(spark, folder):
    t = Tables(spark, folder)
    return dumps.scan_dump_lines(t.dump_lines, t.folder_listing)


def parse_pageviews(spark, folder):
    return dumps.parse_pageviews(Tables(spark, folder).dump_lines)


def file_hour_stamp(spark, folder):
    return dumps.file_hour_stamp(Tables(spark, folder).dump_lines)


def stamp_hour(spark, folder):
    return dumps.stamp_hour(Tables(spark, folder).dump_lines)


def validate_files(spark, folder):
    return dumps.validate_files(Tables(spark, folder).dump_lines)


def quarantine_bad_files(spark, folder):
    """Bad lines with their reason, written to a quarantine folder and read back."""
    t = Tables(spark, folder)
    store = new_store(spark, "quarantine")
    target = store.path("quarantine", "all")
    dumps.bad_lines(t.dump_lines).write.parquet(target)
    return spark.read.parquet(target).select("file_name", "line_no", "line", "reason")


def rejected_files(spark, folder):
    t = Tables(spark, folder)
    return dumps.rejected_files(t.dump_lines, t.folder_listing)


def duplicate_deliveries(spark, folder):
    return dumps.duplicate_deliveries(Tables(spark, folder).dump_lines)


def late_arrivals(spark, folder, threshold_hours: int = 6):
    return dumps.late_arrivals(Tables(spark, folder).dump_lines, threshold_hours)


def repeated_page_lines(spark, folder):
    return dumps.repeated_page_lines(Tables(spark, folder).dump_lines)


def overflowing_totals(spark, folder):
    return dumps.overflowing_totals(Tables(spark, folder).dump_lines)


# -- blocklist -----------------------------------------------------------

def blocked_pages(spark, folder):
    return blocklist.blocked_pages(Tables(spark, folder).blocklist)


def drop_blocklisted(spark, folder):
    t = Tables(spark, folder)
    return blocklist.drop_blocklisted(t.dump_lines, t.blocklist)


def blocklist_hits(spark, folder):
    t = Tables(spark, folder)
    return blocklist.blocklist_hits(t.dump_lines, t.blocklist)


# -- the fact table ------------------------------------------------------

def page_totals(spark, folder):
    return ranking.page_totals(Tables(spark, folder).page_view_facts)


def top_pages_per_domain(spark, folder, n: int = TOP_N):
    return ranking.top_pages_per_domain(Tables(spark, folder).page_view_facts, n)


def last_domains_slice(spark, folder, n: int = TOP_N):
    return ranking.last_domains_slice(Tables(spark, folder).page_view_facts, n)


def order_report(spark, folder, n: int = TOP_N):
    return ranking.order_report(Tables(spark, folder).page_view_facts, n)


def report_mode_diff(spark, folder, n: int = TOP_N):
    return ranking.report_mode_diff(Tables(spark, folder).page_view_facts, n)


def daily_top_pages(spark, folder, n: int = TOP_N):
    t = Tables(spark, folder)
    return ranking.daily_top_pages(t.page_view_facts, t.file_ledger, n)


def range_top_pages(spark, folder, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END,
                    n: int = TOP_N):
    t = Tables(spark, folder)
    return ranking.range_top_pages(t.page_view_facts, t.file_ledger, start, end, n)


def slice_hours(spark, folder, start: dt.datetime = SLICE_START, end: dt.datetime = SLICE_END):
    return ranking.slice_hours(Tables(spark, folder).page_view_facts, start, end)


def trending_pages(spark, folder, n: int = 10):
    t = Tables(spark, folder)
    return ranking.trending_pages(t.page_view_facts, t.file_ledger, n)


def domain_hour_totals(spark, folder):
    t = Tables(spark, folder)
    return traffic.domain_hour_totals(t.page_view_facts, t.file_ledger)


def page_hourly_series(spark, folder, domain: str = "en", page: str = "Main_Page"):
    t = Tables(spark, folder)
    return traffic.page_hourly_series(t.page_view_facts, t.file_ledger, domain, page)


def orphan_fact_hours(spark, folder):
    t = Tables(spark, folder)
    return traffic.orphan_fact_hours(t.page_view_facts, t.file_ledger)


def hour_coverage(spark, folder, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END):
    t = Tables(spark, folder)
    return traffic.hour_coverage(spark, t.folder_listing, t.file_ledger, t.page_view_facts, start, end)


def approx_top_pages(spark, folder, n: int = TOP_N):
    return approx.approx_top_pages(Tables(spark, folder).page_view_facts, n)


def approx_distinct_pages(spark, folder):
    return approx.approx_distinct_pages(Tables(spark, folder).page_view_facts)


def approx_view_quantiles(spark, folder):
    return approx.approx_view_quantiles(Tables(spark, folder).page_view_facts)


def hourly_views_forecast(spark, folder):
    t = Tables(spark, folder)
    return forecast.hourly_views_forecast(t.page_view_facts, t.file_ledger)


def top_page_streaks(spark, folder, n: int = TOP_N):
    t = Tables(spark, folder)
    return ranking.top_page_streaks(t.page_view_facts, t.file_ledger, n)


# -- audits --------------------------------------------------------------

def reconcile_loaded_hours(spark, folder):
    t = Tables(spark, folder)
    return audit.reconcile_loaded_hours(t.file_ledger, t.dump_lines, t.blocklist, t.page_view_facts)


def report_files_inventory(spark, folder):
    t = Tables(spark, folder)
    return audit.report_files_inventory(t.folder_listing, t.report_lines, t.file_ledger)


def store_versions_history(spark, folder):
    return audit.store_versions_history(Tables(spark, folder).load_log)


# -- the download log ----------------------------------------------------

def fetch_status(spark, folder):
    return fetch_log.fetch_status(Tables(spark, folder).fetch_attempts)


def fetch_failures_by_kind(spark, folder):
    return fetch_log.fetch_failures_by_kind(Tables(spark, folder).fetch_attempts)


def file_name_from_url(spark, folder):
    return fetch_log.file_name_from_url(Tables(spark, folder).fetch_attempts)


# -- jobs that change a store --------------------------------------------

def ensure_tables(spark, folder):
    """Create the tables, import the existing ones, then ensure again: nothing is recreated.

    Columns: table, created_first, created_again, n_rows.
    """
    t = Tables(spark, folder)
    store = PageStore(spark, f"{shared_work_dir(spark)}/pageflow-stores/ensure-{uuid.uuid4().hex[:12]}")
    first = store.ensure_tables().withColumnRenamed("created", "created_first")
    store.adopt(t.page_view_facts, t.file_ledger)
    store.seed_blocklist(t.blocklist)
    again = store.ensure_tables().withColumnRenamed("created", "created_again")
    counts = (
        store.facts().select(F.lit("fact").alias("table"))
        .unionByName(store.read("versions").select(F.lit("versions").alias("table")))
        .unionByName(store.read("hour_totals").select(F.lit("hour_totals").alias("table")))
        .unionByName(store.read("ledger").select(F.lit("ledger").alias("table")))
        .unionByName(store.blocklist().select(F.lit("blocklist").alias("table")))
        .groupBy("table").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return (first.join(again, "table")
            .join(counts, "table", "left")
            .select("table", "created_first", "created_again",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def seed_blocklist(spark, folder):
    """Seed an empty blocklist table, then try again: the table is not doubled."""
    t = Tables(spark, folder)
    store = new_store(spark, "seed")
    store.seed_blocklist(t.blocklist)
    store.seed_blocklist(t.blocklist)
    return store.blocklist()


def ingest_new_dumps(spark, folder):
    """The fact table after loading every landed dump the ledger lacks."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "ingest")
    ingest_files(store, t.dump_lines, t.folder_listing)
    return store.facts()


def record_ledger(spark, folder):
    """The ledger after a load and a repeated load of the landed dumps."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "ledger")
    ingest_files(store, t.dump_lines, t.folder_listing)
    ingest_files(store, t.dump_lines, t.folder_listing)
    return store.ledger()


def write_fact_partitions(spark, folder):
    """The fact table after writing the rows of new, wholly good dumps, twice over."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "write")
    stamped = dumps.file_hour_stamp(t.dump_lines).where("valid").select("file_name", "date", "hour")
    new = stamped.join(t.file_ledger.select("file_name"), "file_name", "left_anti")
    load_files(store, t.dump_lines, new, clear_empty_hours=False)
    load_files(store, t.dump_lines, new, clear_empty_hours=False)
    return store.facts()


def catch_up_backfill(spark, folder, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END):
    """The fact table after day-by-day ingest runs over the span."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "backfill")
    repair.catch_up_backfill(store, t.dump_lines, t.folder_listing, start, end)
    return store.facts()


def heal_uncommitted_hours(spark, folder):
    """Rows of the hours that lacked a ledger row, after they are reloaded or emptied."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "heal")
    healed = repair.heal_uncommitted_hours(store, t.dump_lines, t.folder_listing)
    return store.facts().join(healed, ["date", "hour"], "left_semi")


def reload_hours(spark, folder, start: dt.datetime = RELOAD_START, end: dt.datetime = RELOAD_END):
    """The fact table after reloading the hours of a range from their landed files."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "reload")
    repair.reload_hours(store, t.dump_lines, t.folder_listing, start, end)
    return store.facts()


def refresh_daily_totals(spark, folder):
    """The stored daily page totals after all landed dumps loaded, late and repeated ones too."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "daily-totals")
    refresh_summary(store, DAILY_TOTALS)
    load_files(store, t.dump_lines, dumps.dump_files(t.dump_lines))
    refresh_summary(store, DAILY_TOTALS)
    return read_summary(store, DAILY_TOTALS)


def extend_blocklist(spark, folder, titles: tuple[str, ...] = ("Main_Page", "-")):
    """The fact table after blocking further titles in loaded hours too."""
    store = adopted_store(spark, Tables(spark, folder), "block")
    repair.extend_blocklist(store, spark.createDataFrame([(t,) for t in titles], "page string"))
    return store.facts()


def run_request_queue(spark, folder, n: int = TOP_N):
    """What each queued run request loaded and reported."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "queue")
    return queue.run_request_queue(store, t.run_requests, t.dump_lines, t.folder_listing, n).outcomes


def publish_missing_reports(spark, folder, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END,
                            n: int = TOP_N):
    """Rows of the reports written for loaded hours of the span that had none."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "publish")
    hours = report_hours(store, start, end, requests.existing_reports(t.folder_listing))
    rows = publish_reports(store, hours, n, span=(start, end))
    return rows.select("report_name", "page", "domain", "total_page_count")


def write_reports(spark, folder, n: int = TOP_N):
    """The lines of the CSV report written for every ledger hour: file_name, line_no, text."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "reports")
    publish_reports(store, store.ledger().select("date", "hour"), n)
    return read_report_lines(spark, store.path("reports"))


def hourly_report_run(spark, folder, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END,
                      n: int = TOP_N):
    """Rows of the reports one run over the span publishes after loading what it lacks."""
    t = Tables(spark, folder)
    store = adopted_store(spark, t, "run", seed_blocklist=False)
    result = run_hours(store, start, end, t.dump_lines, t.folder_listing, blocklist_source=t.blocklist, n=n)
    return result.reports.select("report_name", "page", "domain", "total_page_count")
