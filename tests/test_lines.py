"""Line and file-name rules on small rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pageflow.functions.lines import bad_line_reason, is_plain_line
from pageflow.functions.names import dump_date, dump_hour, is_dump_name
from pageflow.operators.dumps import file_verdicts, parse_pageviews
from pageflow.plans.run import range_hours, resolve_run_bounds

# Made-up dump lines for the test, most of them deliberately malformed.
LINE_CASES = [
    ("en Page 1", "field_count"),
    ("en Two words 1 0", "field_count"),
    ("", "field_count"),
    ("en\tPage 1 0", "field_count"),
    ("en Page x 0", "views_not_int"),
    ("en Page 1.5 0", "views_not_int"),
    ("en Page 2147483648 0", "views_overflow"),
    ("en Page -2147483649 0", "views_overflow"),
    ("en Page 1 x", "bytes_not_int"),
    ("en Page 1 99999999999", "bytes_overflow"),
    ("abcdefghijklmnopqrstu Page 1 0", "domain_too_long"),
    ("en  6 0", None),
    ("en Page -3 0", None),
    ("en Page +007 0", None),
    ("en Page 2147483647 -2147483648", None),
    ('en "Quoted\\N 1 0', None),
    ("abcdefghijklmnopqrst Page 1 0", None),
]


def test_line_reasons(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINE_CASES)], "i int, line string")
    got = {r["i"]: r["reason"] for r in df.select("i", bad_line_reason(F.col("line")).alias("reason")).collect()}
    assert [got[i] for i in range(len(LINE_CASES))] == [reason for _, reason in LINE_CASES]


def test_plain_lines_are_good_ones(spark):
    plain = ["en Page 12 0", "en Seite_\u00fc\U0001f600 +999999999 -1", "\U0001f600" * 20 + "  1 0"]
    lines = [*plain, *(line for line, _ in LINE_CASES), "en Page 1 0\n", "\U0001f600" * 21 + " Page 1 0"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r["line"]: r for r in df.select(
        "line", is_plain_line(F.col("line")).alias("plain"), bad_line_reason(F.col("line")).alias("reason")).collect()}
    assert all(got[line]["plain"] for line in plain)
    assert all(r["reason"] is None for r in got.values() if r["plain"])


def test_empty_page_is_text_not_null(spark):
    df = spark.createDataFrame([("pageviews-20240101-000000.gz", 1, "en  6 0", None)],
                               "file_name string, line_no bigint, line string, landed_at timestamp_ntz")
    row = parse_pageviews(df).first()
    assert row["page"] == "" and row["page_view_count"] == 6 and row["good"]


def test_one_bad_line_rejects_its_file_and_copies_do_not_matter(spark):
    rows = [("pageviews-20240101-000000.gz", n, line, None) for n, line in
            [(1, "en A 1 0"), (2, "en B x 0"), (2, "en B x 0"), (3, "en C 1 0")]]
    rows += [("pageviews-20240101-010000.gz", 1, "en A 1 0", None)] * 2
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp_ntz")
    verdicts = {r["file_name"]: (r["accepted"], r["first_bad_line_no"], r["first_bad_reason"])
                for r in file_verdicts(df).collect()}
    assert verdicts == {"pageviews-20240101-000000.gz": (False, 2, "views_not_int"),
                        "pageviews-20240101-010000.gz": (True, None, None)}


@pytest.mark.parametrize("name,date,hour", [
    ("pageviews-20240229-230000.gz", 20240229, 23),
    ("pageviews-20230229-230000.gz", None, None),
    ("pageviews-20240301-240000.gz", None, None),
    ("pageviews-20240301-010000.gz.tmp", None, None),
    ("pageviews-20240301-010000", None, None),
    ("Pageviews-20240301-010000.gz", None, None),
    ("pageviews-2024031-010000.gz", None, None),
])
def test_dump_names(spark, name, date, hour):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(is_dump_name(F.col("n")).alias("ok"), dump_date(F.col("n")).alias("d"),
                    dump_hour(F.col("n")).alias("h")).first()
    assert (row["ok"], row["d"], row["h"]) == (date is not None, date, hour)


def _hours(spark, **bounds):
    start, end = resolve_run_bounds(spark, **bounds)
    return [r["hour_start"] for r in range_hours(spark, start, end).orderBy("hour_start").collect()]


def test_range_one_hour(spark):
    hours = _hours(spark, start_date="20210601", start_hour=1, end_date="20210601", end_hour=2)
    assert hours == [dt.datetime(2021, 6, 1, 1)]


def test_default_range_is_the_24_hours_before_now(spark):
    hours = _hours(spark, now=dt.datetime(2021, 6, 2, 10, 37))
    assert len(hours) == 24 and hours[0] == dt.datetime(2021, 6, 1, 10) and hours[-1] == dt.datetime(2021, 6, 2, 9)


def test_hour_zero_is_midnight(spark):
    hours = _hours(spark, start_date="20210601", start_hour=0, end_date="20210601", end_hour=3)
    assert hours == [dt.datetime(2021, 6, 1, h) for h in range(3)]


def test_leap_day_range(spark):
    assert len(_hours(spark, start_date="20200228", start_hour=23, end_date="20200301", end_hour=1)) == 26


@pytest.mark.parametrize("end_hour", [5, 4])
def test_equal_or_reversed_range_is_empty(spark, end_hour):
    assert _hours(spark, start_date="20210601", start_hour=5, end_date="20210601", end_hour=end_hour) == []
