"""Stored summaries of the fact table that follow its loads.

A summary holds rows for each hour or each day.  A refresh finds the hours or
days with a load since they were last summarised and computes only those
again, so its cost follows what was loaded and not the history::

    summaries/NAME/rows/refresh=R/date=D/*.parquet   rows written by refresh R
    summaries/NAME/marks/*.parquet                   (date[, hour], load, refresh)

A mark says which refresh holds the current rows of an hour or day, and up to
which load it is right.  Marks are written last: a refresh that stops halfway
leaves nothing visible, and the next one does its work again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.operators.ranking import loaded_facts, top_pages_per_domain, total_views
from pageflow.plans.store import PageStore
from pageflow.sources import files

# Ranks kept per domain and hour; readers may ask for fewer.
STORED_TOP_N = 100


@dataclass(frozen=True)
class Summary:
    name: str
    keys: tuple[str, ...]  # date, or date and hour
    schema: str
    rows: Callable[[PageStore, DataFrame], DataFrame]  # from the store and the fact rows of some keys


def _daily_totals(store: PageStore, facts: DataFrame) -> DataFrame:
    hours = F.bit_count(F.bit_or(F.expr("shiftleft(1L, hour)"))).cast("bigint")
    return loaded_facts(facts, store.read("ledger")).groupBy("date", "domain", "page").agg(
        total_views().alias("total_views"), hours.alias("n_hours"))


def _hour_top_pages(_store: PageStore, facts: DataFrame) -> DataFrame:
    # Dealt by domain and hour first, rows are added up and ranked after one shuffle, in parts that
    # fit in memory.  A domain's hour never outgrows its dump file, which one task reads anyway.
    return top_pages_per_domain(facts.repartition("date", "hour", "domain"), STORED_TOP_N)


DAILY_TOTALS = Summary(
    "daily_totals", ("date",), "date int, domain string, page string, total_views bigint, n_hours bigint",
    _daily_totals)
HOUR_TOP_PAGES = Summary(
    "hour_top_pages", ("date", "hour"),
    "date int, hour int, domain string, page string, total_page_count bigint, rank int",
    _hour_top_pages)


def _marks(store: PageStore, summary: Summary) -> DataFrame:
    """The last mark of each hour or day: keys, load, refresh."""
    schema = ", ".join(f"{key} int" for key in summary.keys) + ", load string, refresh string"
    folder = store.path("summaries", summary.name, "marks")
    if not files.exists(folder):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(folder).groupBy(*summary.keys).agg(
        F.max("load").alias("load"), F.max_by("refresh", "load").alias("refresh"))


def refresh_summary(store: PageStore, summary: Summary) -> DataFrame:
    """Summarise again what was loaded since the last refresh; returns those hours or days (keys, load)."""
    keys, refresh = list(summary.keys), f"R{uuid.uuid4().hex}"
    current = store.versions().groupBy(*keys).agg(F.max("load").alias("load"))
    stale = store.run_table(refresh, summary.name, current.join(
        _marks(store, summary).select(*keys, "load"), [*keys, "load"], "left_anti"))
    if not stale.isEmpty():
        rows = summary.rows(store, store.facts_of(stale.select(*keys), keys))
        rows.withColumn("refresh", F.lit(refresh)).hint("rebalance", "date").write.mode("append").partitionBy(
            "refresh", "date").parquet(store.path("summaries", summary.name, "rows"))
        stale.withColumn("refresh", F.lit(refresh)).coalesce(1).write.mode("append").parquet(
            store.path("summaries", summary.name, "marks"))
    return stale


def read_summary(store: PageStore, summary: Summary) -> DataFrame:
    """The summary's rows as of its last refresh."""
    folder = store.path("summaries", summary.name, "rows")
    if not files.exists(folder):
        return store.spark.createDataFrame([], summary.schema)
    rows = store.spark.read.schema(f"{summary.schema}, refresh string").parquet(folder)
    return rows.join(_marks(store, summary), [*summary.keys, "refresh"], "left_semi").drop("refresh")
