"""Store invariants: reruns, overlapping loads, crashes between writes, empty hours."""

import os

import pytest
from pyspark.sql import functions as F

from pageflow.plans.ingest import fact_rows, ingest_new_dumps, load_files
from pageflow.plans.repair import heal_uncommitted_hours
from pageflow.plans.store import PageStore
from pageflow.schemas import BLOCKLIST, DUMP_LINES, FACT, FOLDER_LISTING, LEDGER


def _lines(spark, files):
    rows = [(name, n + 1, line, None) for name, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, DUMP_LINES)


def _listing(spark, names):
    return spark.createDataFrame([(f"landing/{n}", 1, None) for n in names], FOLDER_LISTING)


# Made-up dump files for the test; the third holds a deliberately broken line.
FILES = {
    "pageviews-20240101-000000.gz": ["en A 1 0", "en A 2 0", "de B 3 0", "en Blocked 9 0"],
    "pageviews-20240101-010000.gz": ["en Blocked 5 0"],
    "pageviews-20240101-020000.gz": ["en C 1 0", "broken"],
}


@pytest.fixture
def store(spark, work_dir):
    s = PageStore(spark, os.path.join(work_dir, "store"))
    s.ensure_tables()
    s.seed_blocklist(spark.createDataFrame([("xx", "Blocked")], BLOCKLIST))
    return s


def _facts(store):
    return sorted(tuple(r) for r in store.facts().collect())


def test_load_once_and_rerun(spark, store):
    lines, listing = _lines(spark, FILES), _listing(spark, FILES)
    first = ingest_new_dumps(store, lines, listing)
    assert sorted(r["file_name"] for r in first.rejected.collect()) == ["pageviews-20240101-020000.gz"]
    assert _facts(store) == [(20240101, 0, "de", "B", 3), (20240101, 0, "en", "A", 1), (20240101, 0, "en", "A", 2)]
    assert sorted(r["file_name"] for r in store.ledger().collect()) == [
        "pageviews-20240101-000000.gz", "pageviews-20240101-010000.gz"]
    again = ingest_new_dumps(store, lines, listing)
    assert [r["file_name"] for r in again.verdicts.collect()] == ["pageviews-20240101-020000.gz"]
    assert store.ledger().count() == 2
    assert _facts(store) == [(20240101, 0, "de", "B", 3), (20240101, 0, "en", "A", 1), (20240101, 0, "en", "A", 2)]


def test_empty_accepted_file_clears_its_hour(spark, store):
    store.adopt(spark.createDataFrame([(20240101, 1, "en", "Old", 4)], FACT), None)
    ingest_new_dumps(store, _lines(spark, FILES), _listing(spark, FILES))
    assert all(r["hour"] != 1 for r in store.facts().collect())


def test_crash_between_fact_and_ledger_heals_on_rerun(spark, store):
    lines, listing = _lines(spark, FILES), _listing(spark, FILES)
    # A load that wrote its rows and hour versions but stopped before its ledger rows.
    crashed = store.new_load_id()
    rows = fact_rows(lines.where(F.col("file_name") == "pageviews-20240101-000000.gz"), store.blocklist())
    store.write_fact(rows.unionByName(rows), crashed)
    ingest_new_dumps(store, lines, listing)
    assert _facts(store) == [(20240101, 0, "de", "B", 3), (20240101, 0, "en", "A", 1), (20240101, 0, "en", "A", 2)]
    assert store.ledger().count() == 2


def test_rows_of_an_uncommitted_load_stay_invisible(spark, store):
    rows = spark.createDataFrame([(20240101, 5, "en", "Half", 1)], FACT)
    store._append_fact(rows.withColumn("load", F.lit(store.new_load_id())))
    assert store.facts().count() == 0


def test_facts_of_an_hour_are_read_from_the_loads_that_hold_it(spark, store, work_dir):
    adopted = os.path.join(work_dir, "adopted.parquet")
    spark.createDataFrame([(20240101, 0, "en", "Old", 1), (20240101, 3, "en", "Old", 2)], FACT).write.parquet(adopted)
    store.adopt_in_place(adopted)
    ingest_new_dumps(store, _lines(spark, FILES), _listing(spark, FILES))
    hours = spark.createDataFrame([(20240101, 0)], "date int, hour int")
    loaded = [(20240101, 0, "de", "B", 3), (20240101, 0, "en", "A", 1), (20240101, 0, "en", "A", 2)]
    facts = store.facts_of(hours, ["date", "hour"])
    assert sorted(tuple(r) for r in facts.collect()) == loaded
    assert facts.inputFiles() and not any("adopted.parquet" in path for path in facts.inputFiles())
    day = store.facts_of(hours.select("date"), ["date"])
    assert sorted(tuple(r) for r in day.collect()) == [*loaded, (20240101, 3, "en", "Old", 2)]


def test_overlapping_loads_equal_one_load(spark, work_dir):
    def fresh(name):
        s = PageStore(spark, os.path.join(work_dir, name))
        s.ensure_tables()
        s.seed_blocklist(spark.createDataFrame([("xx", "Blocked")], BLOCKLIST))
        return s

    lines = _lines(spark, FILES)
    names = sorted(FILES)
    one, two = fresh("one"), fresh("two")
    ingest_new_dumps(one, lines, _listing(spark, names))
    ingest_new_dumps(two, lines, _listing(spark, names[:2]))
    ingest_new_dumps(two, lines, _listing(spark, names[1:]))
    assert _facts(one) == _facts(two)
    assert sorted(one.ledger().collect()) == sorted(two.ledger().collect())


def test_heal_reloads_or_empties_orphan_hours(spark, store):
    adopted = spark.createDataFrame([(20240101, 0, "en", "Stale", 1), (20240101, 3, "en", "Lost", 2),
                                    (20240101, 4, "en", "Kept", 5)], FACT)
    ledger = spark.createDataFrame([("pageviews-20240101-040000.gz", 20240101, 4)], LEDGER)
    store.adopt(adopted, ledger)
    healed = heal_uncommitted_hours(store, _lines(spark, FILES), _listing(spark, FILES))
    assert sorted((r["date"], r["hour"]) for r in healed.collect()) == [(20240101, 0), (20240101, 3)]
    assert _facts(store) == [(20240101, 0, "de", "B", 3), (20240101, 0, "en", "A", 1), (20240101, 0, "en", "A", 2),
                             (20240101, 4, "en", "Kept", 5)]
    assert "pageviews-20240101-000000.gz" in {r["file_name"] for r in store.ledger().collect()}


def test_results_do_not_depend_on_partitioning(spark, store, work_dir):
    lines = _lines(spark, FILES).repartition(7)
    result = load_files(store, lines, spark.createDataFrame(
        [("pageviews-20240101-000000.gz", 20240101, 0)], "file_name string, date int, hour int"))
    assert result.accepted.count() == 1
    assert _facts(store) == [(20240101, 0, "de", "B", 3), (20240101, 0, "en", "A", 1), (20240101, 0, "en", "A", 2)]


def test_hour_totals_follow_the_visible_rows(spark, store):
    adopted = spark.createDataFrame([(20240101, 0, "en", "Stale", 7), (20240101, 4, "en", "Kept", 5),
                                     (20240101, 4, "de", "Kept", 2)], FACT)
    store.adopt(adopted, None)
    lines, listing = _lines(spark, FILES), _listing(spark, FILES)
    ingest_new_dumps(store, lines, listing)
    heal_uncommitted_hours(store, lines, listing)
    from pyspark.sql import functions as F
    expected = sorted(tuple(r) for r in store.facts().groupBy("date", "hour", "domain").agg(
        F.sum("page_view_count").cast("bigint"), F.count(F.lit(1))).collect())
    assert sorted(tuple(r) for r in store.hour_totals().collect()) == expected
    assert expected == [(20240101, 0, "de", 3, 1), (20240101, 0, "en", 3, 2)]


def test_adopting_in_place_equals_copying(spark, work_dir):
    # Made-up existing fact table, written where another system kept it.
    rows = [(20240101, h, d, f"P{h}{d}", h + 1) for h in range(3) for d in ("en", "de")]
    rows += [(20240101, 1, "en", "P1en", 4)]
    source = os.path.join(work_dir, "existing_facts")
    spark.createDataFrame(rows, FACT).write.parquet(source)
    copied = PageStore(spark, os.path.join(work_dir, "copied"))
    in_place = PageStore(spark, os.path.join(work_dir, "in_place"))
    for s in (copied, in_place):
        s.ensure_tables()
    copied.adopt(spark.read.parquet(source), None)
    in_place.adopt_in_place(source)
    assert _facts(copied) == _facts(in_place) == sorted(rows)
    assert sorted(copied.hour_totals().collect()) == sorted(in_place.hour_totals().collect())
    assert in_place.rejected_files().count() == 0
