"""The blocklist: page titles that must never be loaded, under any domain.

Matching is on the page alone and exact: case, white space, backslashes and
Unicode are compared as stored, so ``main_page`` does not block
``Main_Page``.  The blocklist's own domain column is informational only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions.lines import dump_fields
from pageflow.operators.dumps import distinct_lines, view_lines


def blocked_pages(blocklist: DataFrame) -> DataFrame:
    """One row per distinct blocked page with its number of entries: page, n_entries."""
    return blocklist.groupBy("page").agg(F.count(F.lit(1)).alias("n_entries"))


def _pages(blocklist: DataFrame) -> DataFrame:
    # The distinct titles; the join below is size-checked by adaptive
    # execution, which broadcasts them while they stay small.
    return blocklist.select("page").where(F.col("page").isNotNull()).distinct()


def remove_blocked(df: DataFrame, blocklist: DataFrame, page_col: str = "page") -> DataFrame:
    """Rows of ``df`` whose page is not blocked (a left anti join on the page)."""
    pages = _pages(blocklist).withColumnRenamed("page", "_blocked_page")
    return df.join(pages, df[page_col] == pages["_blocked_page"], "left_anti")


def drop_blocklisted(lines: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Four-field dump lines whose page is not blocked: file_name, line_no, domain, page."""
    fields = dump_fields(F.col("line"))
    split = distinct_lines(lines).where(F.size(fields) == 4).select(
        "file_name", "line_no", F.get(fields, 0).alias("domain"), F.get(fields, 1).alias("page"))
    return remove_blocked(split, blocklist)


def blocklist_hits(lines: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Lines and views the blocklist removes, per blocked page and line domain.

    Columns: page, domain, n_lines, views.
    """
    # Whether a line is hit depends on its text alone, so the few hit lines are
    # picked out before de-duplication and only they are shuffled.
    page = F.get(dump_fields(F.col("line")), 1)
    pages = _pages(blocklist).withColumnRenamed("page", "_blocked_page")
    candidates = lines.join(pages, page == pages["_blocked_page"], "left_semi")
    hits = view_lines(candidates)
    return hits.groupBy("page", "domain").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("page_view_count").cast("bigint")).alias("views"))
