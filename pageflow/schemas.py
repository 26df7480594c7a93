"""Spark schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw lines of landed dump files, one row per line.
DUMP_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("landed_at", TimestampNTZType()),
)

# The fact table: one row per surviving dump line, stamped with its hour.
FACT = _schema(
    ("date", IntegerType()),
    ("hour", IntegerType()),
    ("domain", StringType()),
    ("page", StringType()),
    ("page_view_count", IntegerType()),
)

# Dump files already loaded.
LEDGER = _schema(
    ("file_name", StringType()),
    ("date", IntegerType()),
    ("hour", IntegerType()),
)

# Pages that must never be loaded; the domain column is informational.
BLOCKLIST = _schema(
    ("domain", StringType()),
    ("page", StringType()),
)

# A listing of the landing and report folders, paths relative to the root.
FOLDER_LISTING = _schema(
    ("path", StringType()),
    ("length", LongType()),
    ("modified_at", TimestampNTZType()),
)

# Run configurations as users submit them.
RUN_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("start_date", StringType()),
    ("end_date", StringType()),
    ("start_hour", IntegerType()),
    ("end_hour", IntegerType()),
)

# Log of download attempts.
FETCH_ATTEMPTS = _schema(
    ("attempt_id", LongType()),
    ("url", StringType()),
    ("attempt_no", IntegerType()),
    ("attempted_at", TimestampNTZType()),
    ("status_code", IntegerType()),
    ("n_bytes", LongType()),
    ("error", StringType()),
)

# One row of a published report.
REPORT = _schema(
    ("page", StringType()),
    ("domain", StringType()),
    ("total_page_count", LongType()),
)

# Outcome of one download.
FETCH_RESULT = _schema(
    ("file_name", StringType()),
    ("url", StringType()),
    ("ok", BooleanType()),
    ("attempts", IntegerType()),
    ("n_bytes", LongType()),
    ("error", StringType()),
)

# Text lines of published report files.
REPORT_LINES = _schema(
    ("path", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# Every load of a dump file into the fact table, in the order of load_id.
LOAD_LOG = _schema(
    ("load_id", LongType()),
    ("file_name", StringType()),
    ("kind", StringType()),
    ("started_at", TimestampNTZType()),
    ("committed_at", TimestampNTZType()),
)

TABLE_SCHEMAS = {
    "dump_lines": DUMP_LINES,
    "page_view_facts": FACT,
    "file_ledger": LEDGER,
    "blocklist": BLOCKLIST,
    "folder_listing": FOLDER_LISTING,
    "run_requests": RUN_REQUESTS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "report_lines": REPORT_LINES,
    "load_log": LOAD_LOG,
}

__all__ = [
    "BLOCKLIST",
    "DUMP_LINES",
    "FACT",
    "FETCH_ATTEMPTS",
    "FETCH_RESULT",
    "FOLDER_LISTING",
    "LEDGER",
    "LOAD_LOG",
    "REPORT",
    "REPORT_LINES",
    "RUN_REQUESTS",
    "TABLE_SCHEMAS",
]
