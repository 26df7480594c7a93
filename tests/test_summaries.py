"""Stored summaries follow the loads and rewrite only what was loaded."""

import os

import pytest

from pageflow.plans.store import PageStore
from pageflow.plans.summaries import DAILY_TOTALS, HOUR_TOP_PAGES, read_summary, refresh_summary
from pageflow.schemas import FACT, LEDGER


def _load(store, rows, hours):
    load = store.new_load_id()
    days = store.spark.createDataFrame([(f"pageviews-{d}-{h:02d}0000.gz", d, h) for d, h in hours], LEDGER)
    store.write_fact(store.spark.createDataFrame(rows, FACT), load, days)
    store.record_ledger(days, load)


@pytest.fixture
def store(spark, work_dir):
    # Made-up facts: two days, and an hour whose load was never recorded.
    store = PageStore(spark, os.path.join(work_dir, "store"))
    store.ensure_tables()
    _load(store, [(20240101, 0, "en", "A", 1), (20240101, 0, "en", "A", 2), (20240101, 5, "en", "A", 4),
                  (20240102, 0, "en", "B", 8)], [(20240101, 0), (20240101, 5), (20240102, 0)])
    store.write_fact(spark.createDataFrame([(20240102, 1, "en", "B", 100)], FACT), store.new_load_id())
    return store


def _rows(store, summary):
    return sorted(tuple(r) for r in read_summary(store, summary).collect())


def test_only_days_with_a_new_load_are_written(spark, store):
    assert _rows(store, DAILY_TOTALS) == []
    assert refresh_summary(store, DAILY_TOTALS).count() == 2
    assert _rows(store, DAILY_TOTALS) == [(20240101, "en", "A", 7, 2), (20240102, "en", "B", 8, 1)]
    assert refresh_summary(store, DAILY_TOTALS).count() == 0
    # One hour is loaded again with other rows, another is left empty.
    _load(store, [(20240101, 0, "de", "C", 3)], [(20240101, 0), (20240101, 5)])
    assert [r["date"] for r in refresh_summary(store, DAILY_TOTALS).collect()] == [20240101]
    assert _rows(store, DAILY_TOTALS) == [(20240101, "de", "C", 3, 1), (20240102, "en", "B", 8, 1)]


def test_a_refresh_that_stopped_before_its_marks_is_done_again(spark, store, monkeypatch):
    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", stop)
        with pytest.raises(Stopped):
            refresh_summary(store, HOUR_TOP_PAGES)
    assert _rows(store, HOUR_TOP_PAGES) == []
    refresh_summary(store, HOUR_TOP_PAGES)
    assert _rows(store, HOUR_TOP_PAGES) == [
        (20240101, 0, "en", "A", 3, 1), (20240101, 5, "en", "A", 4, 1), (20240102, 0, "en", "B", 8, 1),
        (20240102, 1, "en", "B", 100, 1)]
