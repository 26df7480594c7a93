"""Column expressions over raw text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def unused_name(frame: DataFrame, wish: str) -> str:
    """`wish`, with underscores added until no column of `frame` has the name."""
    taken = {name.lower() for name in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
