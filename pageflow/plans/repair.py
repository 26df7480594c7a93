"""Repairs and catch-up: heal stopped runs, reload chosen hours, block pages, backfill by day."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions.names import dump_file_name
from pageflow.operators.blocklist import remove_blocked
from pageflow.operators.dumps import list_landed_files
from pageflow.operators.ranking import hour_range_filter
from pageflow.plans.ingest import LoadResult, load_files, new_landed_files
from pageflow.plans.store import PageStore
from pageflow.schemas import FACT


def uncommitted_hours(store: PageStore) -> DataFrame:
    """Visible hours with fact rows whose dump file is not in the ledger: date, hour."""
    hours = store.facts().select("date", "hour").distinct().withColumn(
        "file_name", dump_file_name(F.col("date"), F.col("hour")))
    return hours.join(store.ledger().select("file_name"), "file_name", "left_anti").select("date", "hour")


def heal_uncommitted_hours(store: PageStore, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Repair hours that hold fact rows but no ledger row.

    An hour whose dump is landed and wholly good is reloaded from it and
    recorded in the ledger; any other such hour is emptied.  Returns the
    repaired hours (date, hour).
    """
    load_id = store.new_load_id()
    orphans = store.run_table(load_id, "orphan_hours", uncommitted_hours(store))
    landed = list_landed_files(listing).select("file_name", "date", "hour")
    candidates = landed.join(orphans, ["date", "hour"], "left_semi")
    result = load_files(store, lines, candidates, load_id=load_id)
    unfixable = orphans.join(result.accepted.select("date", "hour"), ["date", "hour"], "left_anti")
    empty = store.spark.createDataFrame([], FACT)
    store.write_fact(empty, load_id + "-clear", unfixable)
    return orphans


def reload_hours(store: PageStore, lines: DataFrame, listing: DataFrame,
                 start: dt.datetime, end: dt.datetime) -> LoadResult:
    """Reload the hours of ``[start, end)`` from their landed files, loaded before or not.

    Hours without a landed, wholly good file keep their rows.  The ledger
    keeps one row per file.
    """
    landed = list_landed_files(listing).where(hour_range_filter(start, end)).select("file_name", "date", "hour")
    return load_files(store, lines, landed)


def extend_blocklist(store: PageStore, titles: DataFrame) -> DataFrame:
    """Block further page titles (page) and remove every blocked page from the loaded hours.

    Only hours that hold a blocked page are written again; their ledger rows
    stay, also where no fact row is left.  Returns those hours (date, hour),
    none when all is done already.
    """
    load_id = store.new_load_id()
    new = titles.select("page").where("page is not null").distinct().join(
        store.blocklist().select("page"), "page", "left_anti")
    new = store.run_table(load_id, "new_titles", new.select(F.lit("").alias("domain"), "page"))
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(store.path("blocklist"))
    blocked = store.blocklist().select("page").distinct()
    hours = store.run_table(load_id, "blocked_hours", store.facts().join(blocked, "page", "left_semi").select(
        "date", "hour").distinct())
    if not hours.isEmpty():
        rows = store.facts().join(hours, ["date", "hour"], "left_semi")
        store.write_fact(remove_blocked(rows, store.blocklist()), load_id, hours)
    return hours


def catch_up_backfill(store: PageStore, lines: DataFrame, listing: DataFrame,
                      start: dt.datetime, end: dt.datetime, step: dt.timedelta = dt.timedelta(days=1)) -> int:
    """Ingest ``[start, end)`` one step at a time, in time order, until a sweep loads nothing.

    Each step is one load that commits its own hours and ledger rows.
    Returns the number of files loaded.
    """
    steps = []
    begin = start
    while begin < end:
        steps.append((begin, min(begin + step, end)))
        begin = steps[-1][1]
    # Files rejected during this backfill cannot turn good before it ends, so
    # later sweeps skip them instead of validating them again.
    rejected = None
    total = 0
    while True:
        pending = new_landed_files(store, listing)
        if rejected is not None:
            pending = pending.join(rejected, "file_name", "left_anti")
        loaded_in_sweep = 0
        for index in _steps_with_pending(pending, steps):
            begin, stop = steps[index]
            result = load_files(store, lines, pending.where(hour_range_filter(begin, stop)))
            loaded_in_sweep += result.accepted.count()
            names = result.rejected.select("file_name")
            # Written, so that the plan stays as short after a thousand steps as after one.
            rejected = store.run_table(result.load_id, "rejected", names if rejected is None else rejected.unionByName(names))
        total += loaded_in_sweep
        if loaded_in_sweep == 0:
            break
    return total


def _steps_with_pending(pending: DataFrame, steps: list[tuple[dt.datetime, dt.datetime]]) -> list[int]:
    """Indexes of the steps holding at least one pending file, in time order (one small job)."""
    if not steps:
        return []
    # At most one row per hour of the span.
    hours = pending.where(hour_range_filter(steps[0][0], steps[-1][1])).select("date", "hour").distinct().collect()
    starts = [begin for begin, _ in steps]
    return sorted({bisect_right(starts, dt.datetime.strptime(f"{r['date']}{r['hour']:02d}", "%Y%m%d%H")) - 1
                   for r in hours})
