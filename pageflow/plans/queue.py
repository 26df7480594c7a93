"""Working off queued run requests, each hour once however many requests cover it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions.names import dump_file_name, report_name
from pageflow.operators.ranking import DEFAULT_TOP_N
from pageflow.operators.requests import existing_reports, expand_hours, invalid_run_requests, resolve_requests
from pageflow.plans.ingest import LoadResult, ingest_new_dumps
from pageflow.plans.reports import publish_reports
from pageflow.plans.store import PageStore
from pageflow.sources.landing import list_folder


@dataclass
class QueueResult:
    invalid: DataFrame  # request_id, reason
    load: LoadResult
    outcomes: DataFrame  # request_id, hour_start, loaded, reported


def first_requests(requests: DataFrame) -> DataFrame:
    """The first valid request that covers each hour: hour_start, date, hour, request_id.

    Requests run in the order they were made, ties by id.  What a request
    finds to do in an hour does not change until the next one covers it, so
    only the first ever has anything to do there.
    """
    hours = expand_hours(resolve_requests(requests))
    first = F.min(F.struct("requested_at", "request_id"))
    return hours.groupBy("hour_start", "date", "hour").agg(first.alias("first")).select(
        "hour_start", "date", "hour", F.col("first.request_id").alias("request_id"))


def run_request_queue(store: PageStore, requests: DataFrame, lines: DataFrame, listing: DataFrame,
                      n: int = DEFAULT_TOP_N) -> QueueResult:
    """Load every requested hour that is missing, then publish its report if it has none.

    One load and one ranking cover all requests.  Invalid requests are named
    and the others run.
    """
    load_id = store.new_load_id()
    invalid = store.run_table(load_id, "invalid_requests", invalid_run_requests(requests))
    hours = store.run_table(load_id, "requested_hours", first_requests(requests))
    load = ingest_new_dumps(store, lines, listing, hours, load_id=load_id)
    published = existing_reports(listing.unionByName(list_folder(store.spark, store.root, ("reports",))))
    named = hours.withColumn("file_name", dump_file_name(F.col("date"), F.col("hour"))).withColumn(
        "report_name", report_name(F.col("date"), F.col("hour")))
    to_report = named.join(store.ledger().select("file_name"), "file_name", "left_semi").join(
        published, "report_name", "left_anti")
    to_report = store.run_table(load_id, "hours_to_report", to_report.select("date", "hour"))
    publish_reports(store, to_report, n, load_id=load_id + "-report")
    done = lambda frame, name: frame.select("date", "hour").withColumn(name, F.lit(True))
    outcomes = hours.join(done(load.accepted, "loaded"), ["date", "hour"], "left").join(
        done(to_report, "reported"), ["date", "hour"], "left").select(
        "request_id", "hour_start", F.coalesce("loaded", F.lit(False)).alias("loaded"),
        F.coalesce("reported", F.lit(False)).alias("reported")).where("loaded or reported")
    return QueueResult(invalid, load, outcomes)
