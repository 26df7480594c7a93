"""Small hand-made cases of rules that the sample tables hardly touch."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from pageflow.functions.lines import bad_line_reason
from pageflow.operators.dumps import late_arrivals, with_reason
from pageflow.operators.ranking import trending_pages
from pageflow.operators.requests import default_hour_range
from pageflow.plans.run import run_store
from pageflow.plans.store import PageStore
from pageflow.schemas import DUMP_LINES, FACT, LEDGER, RUN_REQUESTS
from pageflow.sources.landing import read_blocklist


@pytest.mark.parametrize("end", ["\r", "\u0085", " ", "\n"])
def test_a_line_end_after_a_number_is_no_digit(spark, end):
    rows = spark.createDataFrame([(f"en P 1{end} 0",), (f"en P 1 0{end}",)], "line string")
    assert [r[0] for r in rows.select(bad_line_reason(F.col("line"))).collect()] == [
        "views_not_int", "bytes_not_int"]


def test_bytes_that_are_not_utf8_reject_a_line(spark):
    rows = spark.createDataFrame([(bytearray(b"en P\xff 1 0"),)], "raw binary").select(
        F.col("raw").cast("string").alias("line"))
    assert with_reason(rows).select("reason").first()[0] == "not_utf8"


def test_trending_needs_views_in_the_hour_itself(spark):
    rows = [(20240101, 5, "en", "Gone", -50), (20240101, 5, "en", "Up", 3), (20240102, 5, "en", "Up", 10),
            (20240102, 5, "en", "New", 4), (20240103, 5, "en", "Up", 1), (20240103, 5, "en", "New", 9)]
    ledger = [(f"pageviews-{d}-050000.gz", d, 5) for d in (20240101, 20240102, 20240103)]
    got = trending_pages(spark.createDataFrame(rows, FACT), spark.createDataFrame(ledger, LEDGER))
    assert sorted((r["date"], r["page"], r["growth"]) for r in got.collect()) == [
        (20240102, "New", 4), (20240102, "Up", 7), (20240103, "New", 5)]


def test_a_file_half_a_second_too_late_is_late(spark):
    arrivals = [dt.datetime(2024, 1, 1, 7, 0, 0, us) for us in (0, 500_000)]
    rows = [(f"pageviews-20240101-0{i}0000.gz", 1, "en A 1 0", at) for i, at in enumerate(arrivals)]
    rows[1] = (rows[1][0], 1, "en A 1 0", arrivals[1] + dt.timedelta(hours=1))
    got = late_arrivals(spark.createDataFrame(rows, DUMP_LINES)).collect()
    assert [(r["file_name"], r["delay_minutes"]) for r in got] == [("pageviews-20240101-010000.gz", 360)]


def test_default_range_ignores_the_session_time_zone(spark):
    request = spark.createDataFrame([(1, dt.datetime(2024, 3, 31, 2, 30), None, None, None, None)], RUN_REQUESTS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        end = default_hour_range(request).select(F.col("range_end").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert end == "2024-03-31 02:00:00"


def test_a_blocked_title_needs_no_domain(spark, work_dir):
    with open(f"{work_dir}/blocklist.txt", "w") as file:
        file.write("en Main_Page\nAlone\n\n")
    rows = sorted(map(tuple, read_blocklist(spark, f"{work_dir}/blocklist.txt").collect()))
    assert rows == [("", "Alone"), ("en", "Main_Page")]


def test_later_loads_win_whatever_the_clock_says(spark, work_dir):
    store = PageStore(spark, work_dir)
    store.ensure_tables()
    for views in (1, 2, 3):
        rows = spark.createDataFrame([(20240101, 0, "en", "A", views)], FACT)
        store.write_fact(rows, store.new_load_id())
        assert [r["page_view_count"] for r in store.facts().collect()] == [views]


def test_a_corrupt_dump_of_another_hour_stops_nothing(spark, work_dir):
    store = PageStore(spark, work_dir)
    store.ensure_tables()
    with gzip.open(f"{work_dir}/landing/pageviews-20240101-000000.gz", "wt") as file:
        file.write("en A 5 0\n")
    with open(f"{work_dir}/landing/pageviews-20230101-000000.gz", "wb") as file:
        file.write(b"\x1f\x8b not gzip")
    result = run_store(spark, work_dir, start_date="20240101", start_hour=0, end_date="20240101", end_hour=1)
    assert result.load.accepted.count() == 1
    assert store.facts().count() == 1
