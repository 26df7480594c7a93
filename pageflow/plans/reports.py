"""Hourly CSV reports of the most viewed pages of each domain.

One job ranks every requested hour at once.  Each report is one file,
``YYYYMMDD_H.csv`` (hour not padded) with the header
``page,domain,total_page_count`` and rows ordered by domain, total
descending, page.  A field is quoted, inner quotes doubled, when it is empty
or holds a comma, a quote, CR or LF.  A loaded hour without rows gets the
header alone.  Existing reports are rewritten only by ``refresh_stale_reports``.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.functions.names import report_name
from pageflow.operators.audit import stale_reports
from pageflow.operators.ranking import (
    DEFAULT_TOP_N,
    hour_range_filter,
    last_domains_slice,
    report_position,
    top_pages_per_domain,
)
from pageflow.plans.store import PageStore

HEADER = "page,domain,total_page_count"
RANKINGS = ("per_domain", "last_domains")


def csv_field(value: Column) -> Column:
    """A text field as the report writes it."""
    needs_quotes = (value == "") | value.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(value), F.lit(""))


def csv_line() -> Column:
    return F.concat_ws(",", csv_field(F.col("page")), csv_field(F.col("domain")),
                       F.col("total_page_count").cast("string"))


def report_rows(facts: DataFrame, hours: DataFrame, n: int = DEFAULT_TOP_N,
                ranking: str = "per_domain") -> DataFrame:
    """Rows of the reports of ``hours`` (date, hour) in published order.

    Columns: report_name, position, page, domain, total_page_count.
    ``per_domain`` keeps the ``n`` most viewed pages of each domain;
    ``last_domains`` keeps the first ``n`` totals of the hour by domain
    descending, whatever their views (the compatibility ranking).
    """
    if ranking not in RANKINGS:
        raise ValueError(f"ranking must be one of {RANKINGS}")
    rows = facts.join(hours.select("date", "hour").distinct(), ["date", "hour"], "left_semi")
    top = top_pages_per_domain(rows, n) if ranking == "per_domain" else last_domains_slice(rows, n)
    named = top.withColumn("report_name", report_name(F.col("date"), F.col("hour")))
    window = Window.partitionBy("report_name").orderBy(*report_position())
    return named.select("report_name", F.row_number().over(window).alias("position"),
                        "page", "domain", "total_page_count")


def _writer(reports_uri: str, header: str, replace: bool):
    """The per-report write, self-contained so executors need only pyarrow and pandas."""

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        import uuid

        from pyarrow import fs as pafs

        name = pdf["report_name"].iloc[0]
        body = pdf[pdf["position"].notna()].sort_values("position")["text"].tolist()
        if "://" in reports_uri:
            fsys, folder = pafs.FileSystem.from_uri(reports_uri)
        else:
            fsys, folder = pafs.LocalFileSystem(), reports_uri
        folder = folder.rstrip("/")
        path = f"{folder}/{name}.csv"
        written = False
        if replace or fsys.get_file_info(path).type == pafs.FileType.NotFound:
            staging = f"{folder}/.{name}.csv.{uuid.uuid4().hex}.tmp"
            with fsys.open_output_stream(staging, compression=None) as out:
                out.write("".join(line + "\n" for line in [header, *body]).encode("utf-8"))
            fsys.move(staging, path)
            written = True
        return pd.DataFrame({"report_name": [name], "n_rows": [len(body)], "written": [written]})

    return write


def write_reports(rows: DataFrame, hours: DataFrame, reports_uri: str, replace: bool = False) -> DataFrame:
    """Write one CSV per report hour; returns report_name, n_rows, written per file.

    Each report is written by one task through a staging name and a move, so
    a reader never sees half a report.  An existing one stays unless
    ``replace`` is set.  A report is bounded by ``n`` rows per
    domain of its hour.
    """
    names = hours.select(report_name(F.col("date"), F.col("hour")).alias("report_name")).distinct()
    lines = rows.select("report_name", F.col("position").cast("int").alias("position"),
                        csv_line().alias("text"))
    placeholders = names.select("report_name", F.lit(None).cast("int").alias("position"),
                                F.lit(None).cast("string").alias("text"))
    return lines.unionByName(placeholders).groupBy("report_name").applyInPandas(
        _writer(reports_uri, HEADER, replace), "report_name string, n_rows long, written boolean")


def report_hours(store: PageStore, start: dt.datetime, end: dt.datetime, existing: DataFrame) -> DataFrame:
    """Loaded hours of ``[start, end)`` whose report is not in ``existing`` (report_name)."""
    loaded = store.ledger().where(hour_range_filter(start, end)).select("date", "hour").distinct()
    named = loaded.withColumn("report_name", report_name(F.col("date"), F.col("hour")))
    return named.join(existing.select("report_name"), "report_name", "left_anti").select("date", "hour")


def publish_reports(store: PageStore, hours: DataFrame, n: int = DEFAULT_TOP_N,
                    ranking: str = "per_domain", load_id: str | None = None,
                    span: tuple[dt.datetime, dt.datetime] | None = None, replace: bool = False) -> DataFrame:
    """Write the reports of ``hours`` and return their rows as written.

    The rows and the hours are first fixed in the run folder, then the files
    are written from them.  ``span``, when the caller knows it, bounds the
    hours so the fact scan is pruned without looking at them first.
    Returns report_name, position, page, domain, total_page_count.
    """
    load_id = load_id or store.new_load_id()
    hours = store.run_table(load_id, "report_hours", hours.select("date", "hour").distinct())
    start, end = span if span is not None else _span(hours)
    facts = store.facts()
    if start is not None:
        facts = facts.where(hour_range_filter(start, end))
    rows = store.run_table(load_id, "report_rows", report_rows(facts, hours, n, ranking))
    outcome = write_reports(rows, hours, store.path("reports"), replace)
    store.run_table(load_id, "report_files", outcome)
    return rows


def refresh_stale_reports(store: PageStore, listing: DataFrame, load_log: DataFrame,
                          n: int = DEFAULT_TOP_N) -> DataFrame:
    """Replace every published report whose hour was loaded again after it was written.

    ``listing`` tells when each report was written, ``load_log`` (load_id,
    file_name, committed_at) when each hour was loaded.  Other reports stay
    untouched.  Returns the new rows like ``publish_reports``.
    """
    return publish_reports(store, stale_reports(listing, load_log, store.ledger()), n, replace=True)


def _span(hours: DataFrame):
    """Smallest and largest hour in ``hours``, to prune the fact scan; two scalars."""
    bounds = hours.select(F.min(F.col("date").cast("bigint") * 100 + F.col("hour")).alias("lo"),
                          F.max(F.col("date").cast("bigint") * 100 + F.col("hour")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return None, None
    lo, hi = str(bounds["lo"]), str(bounds["hi"])
    start = dt.datetime.strptime(lo, "%Y%m%d%H")
    end = dt.datetime.strptime(hi, "%Y%m%d%H") + dt.timedelta(hours=1)
    return start, end


def read_report_lines(spark: SparkSession, reports_uri: str) -> DataFrame:
    """Lines of the CSV files in a reports folder: file_name, line_no (from 1), text."""
    raw = spark.read.option("lineSep", "\n").text(f"{reports_uri.rstrip('/')}/*.csv").select(
        F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("text"))
    # A report is one small file read by one task, so the read order is the line order.
    order = Window.partitionBy("file_name").orderBy("_seq")
    return raw.select("file_name", F.row_number().over(order).cast("int").alias("line_no"), "text")
