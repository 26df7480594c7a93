"""Splitting and checking of dump lines ``domain page views bytes``.

A line is split on the single space character only; tabs, quotes,
backslashes and a literal ``\\N`` are ordinary text.  A good line has exactly
four fields, a domain of at most 20 characters and two numbers that are an
optional sign plus ASCII digits within the signed 32-bit range.  The page may
be empty.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DOMAIN_CHARS = 20
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Nine digits always fit 32 bits.
_PLAIN_LINE = rf"^[^ ]{{0,{MAX_DOMAIN_CHARS}}} [^ ]* [+-]?[0-9]{{1,9}} [+-]?[0-9]{{1,9}}\z"


def dump_fields(line: Column) -> Column:
    """The space-separated fields of a line, empty fields kept."""
    return F.split(line, " ", -1)


def int32_field(text: Column) -> Column:
    """The INT written by ``text``, or NULL unless it is sign-plus-digits within 32 bits."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def is_plain_line(line: Column) -> Column:
    """True for most good lines, told by one pattern without splitting them; never for a bad one."""
    return line.rlike(_PLAIN_LINE) & F.is_valid_utf8(line)


def bad_line_reason(line: Column) -> Column:
    """Why a dump line is bad, the first rule that applies, or NULL for a good line.

    Reasons: field_count, domain_too_long, views_not_int, views_overflow,
    bytes_not_int, bytes_overflow.
    """
    return bad_fields_reason(dump_fields(line))


def bad_fields_reason(fields: Column) -> Column:
    """``bad_line_reason`` of a line already split into its fields.

    Splitting once in a projection of its own and testing the array saves
    splitting the line again for every rule.
    """
    domain = F.get(fields, 0)
    views = F.get(fields, 2)
    nbytes = F.get(fields, 3)
    return (
        F.when(F.size(fields) != 4, F.lit("field_count"))
        .when(F.length(domain) > MAX_DOMAIN_CHARS, F.lit("domain_too_long"))
        .when(~views.rlike(_INTEGER_TEXT), F.lit("views_not_int"))
        .when(views.try_cast("int").isNull(), F.lit("views_overflow"))
        .when(~nbytes.rlike(_INTEGER_TEXT), F.lit("bytes_not_int"))
        .when(nbytes.try_cast("int").isNull(), F.lit("bytes_overflow"))
    )

