"""Totals and rankings over the fact table.

Every ranking keeps its rank filter directly on ``row_number`` so Spark
inserts a partial group limit before the shuffle: each task forwards at most
``n`` rows per group, and a domain or hour holding most of the data never has
to be sorted whole in one task.  Ties break on the page in binary (code
point) order, which is Spark's string order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.functions.names import dump_file_name, hour_start, is_dump_name, report_name

DEFAULT_TOP_N = 25


def total_views(col: str = "page_view_count") -> Column:
    """64-bit sum of an INT column."""
    return F.sum(F.col(col).cast("bigint"))


def page_totals(facts: DataFrame) -> DataFrame:
    """Views per page and domain within each hour: date, hour, domain, page, total_page_count."""
    return facts.groupBy("date", "hour", "domain", "page").agg(total_views().alias("total_page_count"))


def loaded_facts(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fact rows of hours the ledger lists; rows of other hours are ignored."""
    hours = ledger.select("date", "hour").distinct()
    return facts.join(hours, ["date", "hour"], "left_semi")


def rank_within(df: DataFrame, keys: list[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each ``keys`` group in ``order``, numbering them 1..n."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= n)


def _by_total() -> list[Column]:
    return [F.col("total_page_count").desc(), F.col("page").asc()]


def top_pages_per_domain(facts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most viewed pages of each domain in each hour, with their rank."""
    ranked = rank_within(page_totals(facts), ["date", "hour", "domain"], _by_total(), n)
    return ranked.select("date", "hour", "domain", "page", "total_page_count", "rank")


def last_domains_slice(facts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The compatibility ranking: per hour the first ``n`` totals by domain descending, page ascending."""
    order = [F.col("domain").desc(), F.col("page").asc()]
    ranked = rank_within(page_totals(facts), ["date", "hour"], order, n, "_position")
    return ranked.select("date", "hour", "page", "domain", "total_page_count")


def report_position() -> list[Column]:
    """Published order of a report's rows: domain, then total descending, then page."""
    return [F.col("domain").asc(), F.col("total_page_count").desc(), F.col("page").asc()]


def order_report(facts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top rows per domain and hour, numbered in published report order.

    Columns: report_name, position, page, domain, total_page_count.
    """
    top = top_pages_per_domain(facts, n).withColumn("report_name", report_name(F.col("date"), F.col("hour")))
    window = Window.partitionBy("report_name").orderBy(*report_position())
    return top.select("report_name", F.row_number().over(window).alias("position"),
                      "page", "domain", "total_page_count")


def report_mode_diff(facts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rows on which the per-domain and the compatibility ranking disagree, with the side holding them.

    side is 'documented_only' for rows only the per-domain ranking keeps and
    'coded_only' for rows only the compatibility ranking keeps.
    """
    keys = ["date", "hour", "domain", "page", "total_page_count"]
    documented = top_pages_per_domain(facts, n).select(*keys, F.lit(1).alias("doc"), F.lit(0).alias("coded"))
    coded = last_domains_slice(facts, n).select(*keys, F.lit(0).alias("doc"), F.lit(1).alias("coded"))
    both = documented.unionByName(coded).groupBy(*keys).agg(F.max("doc").alias("doc"), F.max("coded").alias("coded"))
    side = F.when(F.col("doc") == 1, F.lit("documented_only")).otherwise(F.lit("coded_only"))
    return both.where(F.col("doc") + F.col("coded") == 1).select(*keys, side.alias("side"))


def daily_top_pages(facts: DataFrame, ledger: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most viewed pages of each domain per day over loaded hours, with rank."""
    totals = loaded_facts(facts, ledger).groupBy("date", "domain", "page").agg(
        total_views().alias("total_page_count"))
    ranked = rank_within(totals, ["date", "domain"], _by_total(), n)
    return ranked.select("date", "domain", "page", "total_page_count", "rank")


def hour_range_filter(start: dt.datetime, end: dt.datetime) -> Column:
    """Predicate on integer date and hour columns for ``start <= hour < end``.

    It is written on the columns themselves, not on a timestamp built from
    them, so Spark can prune the fact table's date and hour partitions.
    """
    d0, h0 = int(start.strftime("%Y%m%d")), start.hour
    d1, h1 = int(end.strftime("%Y%m%d")), end.hour
    date, hour = F.col("date"), F.col("hour")
    after_start = (date > d0) | ((date == d0) & (hour >= h0))
    before_end = (date < d1) | ((date == d1) & (hour < h1))
    return (date >= d0) & (date <= d1) & after_start & before_end


def slice_hours(facts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Fact rows whose hour lies in ``[start, end)``, all hours in one pass."""
    return facts.where(hour_range_filter(start, end))


def range_top_pages(facts: DataFrame, ledger: DataFrame, start: dt.datetime, end: dt.datetime,
                    n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most viewed pages of each domain over the loaded hours of a range."""
    rows = loaded_facts(slice_hours(facts, start, end), ledger)
    totals = rows.groupBy("domain", "page").agg(total_views().alias("total_page_count"))
    ranked = rank_within(totals, ["domain"], _by_total(), n)
    return ranked.select("domain", "page", "total_page_count", "rank")


def _next_day(date: Column) -> Column:
    day = F.to_date(date.cast("string"), "yyyyMMdd")
    return F.date_format(F.date_add(day, 1), "yyyyMMdd").cast("int")


def trending_pages(facts: DataFrame, ledger: DataFrame, n: int = 10) -> DataFrame:
    """Per domain and loaded hour, the ``n`` pages whose views rose most against a day earlier.

    Facts are summed once per page and hour; each total then looks back to the
    page's total before it, which counts if it is of the same hour one day
    earlier and as zero otherwise.  A page without rows in the hour itself has
    no growth there.
    """
    hours = ledger.select("date", "hour").distinct()
    comparable = hours.join(
        hours.select(_next_day(F.col("date")).alias("date"), "hour"), ["date", "hour"], "left_semi")
    before = Window.partitionBy("hour", "domain", "page").orderBy("date")
    last_date, last_total = (F.lag(c).over(before) for c in ("date", "total_page_count"))
    totals = (
        loaded_facts(facts, ledger)
        .groupBy("date", "hour", "domain", "page")
        .agg(F.sum(F.col("page_view_count").cast("bigint")).alias("total_page_count"))
        .withColumn("previous_total", F.when(_next_day(last_date) == F.col("date"), last_total).otherwise(0))
        .join(comparable, ["date", "hour"], "left_semi")
        .withColumn("growth", F.col("total_page_count") - F.col("previous_total"))
        .where(F.col("growth") > 0)
    )
    ranked = rank_within(totals, ["date", "hour", "domain"], [F.col("growth").desc(), F.col("page").asc()], n)
    return ranked.select("date", "hour", "domain", "page", "total_page_count", "previous_total", "growth", "rank")


def top_page_streaks(facts: DataFrame, ledger: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Unbroken runs of hours in which a page is among its domain's ``n`` most viewed.

    Columns: domain, page, first_hour, last_hour, n_hours, total_page_count.
    """
    hours = ledger.select("date", "hour").distinct().where(
        is_dump_name(dump_file_name(F.col("date"), F.col("hour"))))
    top = top_pages_per_domain(facts.join(hours, ["date", "hour"], "left_semi"), n)
    top = top.withColumn("at", hour_start(F.col("date"), F.col("hour")))
    # Consecutive hours less their number in order give one and the same hour.
    order = Window.partitionBy("domain", "page").orderBy("at")
    streak = F.timestamp_add("HOUR", -F.row_number().over(order), F.col("at"))
    return top.withColumn("streak", streak).groupBy("domain", "page", "streak").agg(
        F.min("at").alias("first_hour"), F.max("at").alias("last_hour"), F.count(F.lit(1)).alias("n_hours"),
        F.sum("total_page_count").alias("total_page_count")).drop("streak")
