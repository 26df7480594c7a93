"""Column expressions shared by the operators.  All stay inside the JVM."""

from pageflow.functions.bounds import is_real_yyyymmdd, parse_yyyymmdd
from pageflow.functions.lines import (
    bad_line_reason,
    dump_fields,
    int32_field,
)
from pageflow.functions.names import (
    dump_date,
    dump_file_name,
    dump_hour,
    hour_start,
    is_dump_name,
    report_name,
)

__all__ = [
    "bad_line_reason",
    "dump_date",
    "dump_fields",
    "dump_file_name",
    "dump_hour",
    "hour_start",
    "int32_field",
    "is_dump_name",
    "is_real_yyyymmdd",
    "parse_yyyymmdd",
    "report_name",
]
