"""Names of dump files and reports, and the hour they stand for."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dump file name: pageviews-YYYYMMDD-HH0000.gz, hour zero-padded and 00-23.
DUMP_NAME_RE = r"^pageviews-[0-9]{8}-([01][0-9]|2[0-3])0000\.gz\z"


def _parts(name: Column):
    """(valid, date text, hour text) of a dump name.

    One regex and integer checks, no date parsing: this test runs once per
    line wherever Spark copies a file filter onto the lines.
    """
    matched = name.rlike(DUMP_NAME_RE)
    year = F.when(matched, F.substring(name, 11, 4).cast("int"))
    month = F.when(matched, F.substring(name, 15, 2).cast("int"))
    day = F.when(matched, F.substring(name, 17, 2).cast("int"))
    month_ok = month.between(1, 12)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, F.when(month_ok, month), F.lit(1))))
    ok = matched & (year >= 1) & month_ok & (day >= 1) & (day <= month_days)
    return ok, F.substring(name, 11, 8), F.substring(name, 20, 2)


def is_dump_name(name: Column) -> Column:
    """True when ``name`` is exactly a dump file name of a real date and hour 00-23."""
    ok, _, _ = _parts(name)
    return F.coalesce(ok, F.lit(False))


def dump_date(name: Column) -> Column:
    """YYYYMMDD integer of a valid dump file name, else NULL."""
    ok, day, _ = _parts(name)
    return F.when(ok, day.cast("int"))


def dump_hour(name: Column) -> Column:
    """Hour of day of a valid dump file name, else NULL."""
    ok, _, hh = _parts(name)
    return F.when(ok, hh.cast("int"))


def dump_file_name(date: Column, hour: Column) -> Column:
    """``pageviews-YYYYMMDD-HH0000.gz`` for an integer date and hour."""
    return F.format_string("pageviews-%08d-%02d0000.gz", date, hour)


def report_name(date: Column, hour: Column) -> Column:
    """``YYYYMMDD_H`` with the hour not padded, as reports are named."""
    return F.format_string("%08d_%d", date, hour)


def hour_start(date: Column, hour: Column) -> Column:
    """TIMESTAMP_NTZ of an integer YYYYMMDD date at an hour of day."""
    return F.make_timestamp_ntz(
        (date / 10000).cast("int"), ((date / 100) % 100).cast("int"), date % 100,
        hour, F.lit(0), F.lit(0))


def date_int(ts: Column) -> Column:
    """YYYYMMDD integer of a timestamp."""
    return F.date_format(ts, "yyyyMMdd").cast("int")
