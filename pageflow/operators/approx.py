"""Approximate statistics that stay cheap on very large domains.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna
summary, both built into Spark and merged map-side, so no domain's rows ever
have to meet in one task.  Top pages use weighted Misra-Gries summaries: a task
sends on only the pages that may be heavy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.operators.ranking import DEFAULT_TOP_N, rank_within

# Relative standard deviation of the distinct-page estimate.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Pages a task remembers per domain.  A total is at most a domain's views / (SUMMARY_PAGES + 1) too low.
SUMMARY_PAGES = 2_000
# Rows waiting to be summarised, in bytes.
BUFFER_BYTES = 64 << 20


def approx_distinct_pages(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct pages per domain and day: date, domain, distinct_pages."""
    return facts.groupBy("date", "domain").agg(
        F.approx_count_distinct("page", rsd).alias("distinct_pages"))


def approx_view_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile of per-line views per domain."""
    q = F.percentile_approx("page_view_count", [0.5, 0.99], accuracy)
    return facts.groupBy("domain").agg(q.alias("q")).select(
        "domain", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p99"))


def page_summaries(rows: DataFrame, pages: int = SUMMARY_PAGES) -> DataFrame:
    """Each task's heaviest pages per domain with their views there: domain, page, views.

    Rows without positive views pass as they are.
    """
    return rows.mapInArrow(_summariser(pages, BUFFER_BYTES), "domain string, page string, views bigint")


def _summariser(pages: int, buffer_bytes: int):
    """The per-task summary, self-contained so executors need only numpy and pyarrow."""

    def heaviest(views: pa.Table) -> pa.Table:
        """At most ``pages`` pages of each domain, from one row per page: domain, page, views.

        In a domain with more, every page gives up as many views as the heaviest
        page without a place has, and those left without views are forgotten.  Each
        view that a kept page gives up goes with one of ``pages`` others, which
        bounds the error by the domain's views / (pages + 1), however often
        summaries are merged and cut.
        """
        if not len(views):
            return views
        domains = pc.dictionary_encode(views["domain"].combine_chunks(), null_encoding="encode").indices.to_numpy()
        counts = views["views"].to_numpy()
        order = np.lexsort((-counts, domains))
        ordered = domains[order]
        place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        given_up = np.zeros(domains.max() + 1, dtype=np.int64)
        given_up[ordered[place == pages]] = counts[order][place == pages]
        left = counts - given_up[domains]
        return views.set_column(2, "views", pa.array(left)).filter(pa.array(left > 0))

    def merged(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(held).group_by(["domain", "page"]).aggregate([("views", "sum")])
        return heaviest(sums.rename_columns(["domain", "page", "views"])).to_batches()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, limit = [], 0, buffer_bytes
        for batch in batches:
            positive = pc.greater(batch["views"], 0)
            yield batch.filter(pc.invert(positive))
            held.append(batch.filter(positive))
            waiting += held[-1].nbytes
            if waiting > limit:
                held = merged(held)
                waiting = sum(b.nbytes for b in held)
                # Merge again only when as much has come in as is kept.
                limit = max(buffer_bytes, 2 * waiting)
        if held:
            yield from merged(held)

    return summarise


def approx_top_pages(facts: DataFrame, n: int = DEFAULT_TOP_N, pages: int = SUMMARY_PAGES) -> DataFrame:
    """Most viewed pages per domain over the whole table: domain, page, estimated_total.

    An estimate is at most a domain's views / (``pages`` + 1) below the true
    total and never above it; it is exact where no task meets more than
    ``pages`` pages of the domain.  What is shuffled is bounded by tasks,
    domains and ``pages``, not by the number of different pages.
    """
    views = facts.select("domain", "page", F.col("page_view_count").cast("bigint").alias("views"))
    totals = page_summaries(views, pages).groupBy("domain", "page").agg(F.sum("views").alias("estimated_total"))
    ranked = rank_within(totals, ["domain"], [F.col("estimated_total").desc(), F.col("page").asc()], n)
    return ranked.select("domain", "page", "estimated_total")
