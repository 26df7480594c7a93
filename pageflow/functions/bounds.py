"""Parsing of YYYYMMDD dates typed by users or found in file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EIGHT_DIGITS = r"^[0-9]{8}\z"


def parse_yyyymmdd(text: Column) -> Column:
    """The DATE spelled by exactly eight ASCII digits, or NULL.

    Spaces, dashes, seven or nine digits, impossible days such as 20240230
    and year 0000 all give NULL.
    """
    parsed = F.try_to_date(text, "yyyyMMdd")
    ok = text.rlike(_EIGHT_DIGITS) & (F.year(parsed) >= 1)
    return F.when(ok, parsed)


def is_real_yyyymmdd(text: Column) -> Column:
    """True when ``text`` is eight digits naming a real calendar date."""
    return F.coalesce(parse_yyyymmdd(text).isNotNull(), F.lit(False))
