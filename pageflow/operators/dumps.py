"""Landed dump files and their lines: naming, parsing and whole-file validation.

Lines arrive as ``(file_name, line_no, line)``.  A file delivered twice shows
every ``(file_name, line_no)`` twice with the same text, so lines are made
distinct on that pair before anything is counted or loaded.  That
de-duplication hashes on both columns, so one huge file is spread over all
tasks rather than landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions.lines import MAX_DOMAIN_CHARS, bad_line_reason, dump_fields, int32_field, is_plain_line
from pageflow.functions.names import dump_date, dump_hour, is_dump_name

LANDING_PREFIX = "landing/"


def with_reason(lines: DataFrame) -> DataFrame:
    """Adds ``reason``, why each line is bad, or NULL for a good line.

    A line whose bytes are not UTF-8 is bad whatever its fields hold.  Only
    the few lines that are not plainly good are split and tested by each rule.
    """
    line = F.col("line")
    return lines.withColumn("reason", F.when(is_plain_line(line), F.lit(None).cast("string")).when(
        ~F.is_valid_utf8(line), "not_utf8").otherwise(bad_line_reason(line)))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no, line); copies of a delivery collapse.

    Copies agree on all three columns, so a plain distinct gives one row per
    (file_name, line_no) and runs as a hash aggregate.
    """
    return lines.select("file_name", "line_no", "line").distinct()


def dump_files(df: DataFrame) -> DataFrame:
    """The distinct valid dump names of ``df`` with their date and hour: file_name, date, hour.

    Names are checked once per file, not once per line; the result has one
    row per hour of data and is broadcast while it stays small.
    """
    name = F.col("file_name")
    # The name test is phrased on the aggregated row (it also reads the row
    # count), so Spark can neither push it below the aggregate nor copy it
    # across joins on file_name: it runs once per file, not once per line.
    once_per_file = F.when(F.col("_rows") > 0, is_dump_name(name)).otherwise(F.lit(False))
    return (
        df.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
        .where(once_per_file)
        .select("file_name", dump_date(name).alias("date"), dump_hour(name).alias("hour"))
    )


def with_dump_hour(df: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Keep rows whose file_name is a valid dump name, adding its date and hour.

    ``names`` is where the file names are read from, by default ``df``
    itself; passing the raw lines avoids computing a derived ``df`` twice.
    """
    return df.join(dump_files(df if names is None else names), "file_name")


def file_hour_stamp(lines: DataFrame) -> DataFrame:
    """Every distinct file name seen, with its date and hour when it is a valid dump name."""
    name = F.col("file_name")
    # As in dump_files, so that a filter on the result is not tested on every line.
    valid = F.when(F.col("_rows") > 0, is_dump_name(name)).otherwise(F.lit(False))
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows")).select(
        "file_name", dump_date(name).alias("date"), dump_hour(name).alias("hour"), valid.alias("valid"))


def list_landed_files(listing: DataFrame) -> DataFrame:
    """Dump files ready to load in a folder listing.

    Only ``landing/NAME`` paths with NAME a valid dump name qualify: partial
    ``.tmp`` downloads, unpacked copies, other files and other folders are
    left out.  Columns: file_name, date, hour, length, modified_at.
    """
    landed = listing.where(F.col("path").startswith(LANDING_PREFIX)).withColumn(
        "file_name", F.expr(f"substring(path, {len(LANDING_PREFIX) + 1})"))
    return with_dump_hour(landed).select("file_name", "date", "hour", "length", "modified_at")


def scan_dump_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines of every landed dump file, each (file_name, line_no) once."""
    landed = list_landed_files(listing).select("file_name")
    return distinct_lines(lines.join(landed, "file_name", "left_semi")).select("file_name", "line_no", "line")


def parse_fields(lines: DataFrame) -> DataFrame:
    """Adds typed domain, page, page_view_count, bytes and good to each line.

    With exactly four fields, domain and page are taken as written (the page
    may be empty) and each number is an INT when it is sign-plus-digits within
    32 bits, else NULL.  With any other field count all four are NULL.
    """
    fields = dump_fields(F.col("line"))
    four = F.size(fields) == 4

    def field(i):
        return F.when(four, F.get(fields, i))

    parsed = (
        lines.withColumn("domain", field(0))
        .withColumn("page", field(1))
        .withColumn("page_view_count", int32_field(field(2)))
        .withColumn("bytes", int32_field(field(3)))
    )
    good = (four & (F.length("domain") <= MAX_DOMAIN_CHARS)
            & F.col("page_view_count").isNotNull() & F.col("bytes").isNotNull())
    return parsed.withColumn("good", F.coalesce(good, F.lit(False)))


def parse_pageviews(lines: DataFrame) -> DataFrame:
    """Every distinct line split into typed fields with a good flag."""
    return parse_fields(distinct_lines(lines)).select(
        "file_name", "line_no", "domain", "page", "page_view_count", "bytes", "good")


def view_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of valid dump names with four fields and a 32-bit view count.

    Columns: file_name, line_no, date, hour, domain, page, page_view_count.
    The bytes field and the domain length play no part here.
    """
    fields = dump_fields(F.col("line"))
    views = int32_field(F.get(fields, 2))
    return (
        with_dump_hour(distinct_lines(lines), lines)
        .where((F.size(fields) == 4) & views.isNotNull())
        .select("file_name", "line_no", "date", "hour",
                F.get(fields, 0).alias("domain"), F.get(fields, 1).alias("page"),
                views.alias("page_view_count"))
    )


def stamp_hour(lines: DataFrame) -> DataFrame:
    """Each usable line with the date and hour of its file name; bytes dropped."""
    return view_lines(lines)


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Whether each file may load: any bad line rejects it.

    Needs no de-duplication, since a copy of a line cannot change whether a
    bad line exists; the aggregate is combined map-side, so a file's lines
    never have to meet in one task.  Columns: file_name, accepted,
    first_bad_line_no, first_bad_reason.
    """
    bad = F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason"))
    return (
        with_reason(lines).select("file_name", bad.alias("bad"))
        .groupBy("file_name")
        .agg(F.min("bad").alias("first_bad"))
        .select("file_name", F.col("first_bad").isNull().alias("accepted"),
                F.col("first_bad.line_no").alias("first_bad_line_no"),
                F.col("first_bad.reason").alias("first_bad_reason"))
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Per valid dump file: n_lines, n_bad and whether it is accepted."""
    # Copies of a line agree in their reason, so the line text is not shuffled.
    judged = with_reason(lines).select("file_name", "line_no", "reason").distinct()
    per_file = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("reason").isNotNull()).alias("n_bad"))
    return (
        with_dump_hour(per_file, lines)
        .withColumn("accepted", F.col("n_bad") == 0)
        .select("file_name", "date", "hour", "n_lines", "n_bad", "accepted")
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every bad line of valid dump names, with its reason: file_name, line_no, line, reason."""
    return (
        with_dump_hour(with_reason(lines).where(F.col("reason").isNotNull())
                       .select("file_name", "line_no", "line", "reason").distinct(), lines)
        .select("file_name", "line_no", "line", "reason")
    )


def rejected_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Landed dump files that cannot load, with their first bad line.

    Columns: file_name, date, hour, n_lines, n_bad, first_bad_line_no,
    first_bad_reason, first_bad_line.  Only the text of bad lines is shuffled.
    """
    landed = list_landed_files(listing).select("file_name", "date", "hour")
    their_lines = lines.join(landed.select("file_name"), "file_name", "left_semi")
    bad = bad_lines(their_lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_bad"),
        F.min(F.struct("line_no", "reason", "line")).alias("first"))
    numbers = their_lines.join(bad.select("file_name"), "file_name", "left_semi").select("file_name", "line_no")
    counted = numbers.distinct().groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        landed.join(bad, "file_name").join(counted, "file_name")
        .select("file_name", "date", "hour", "n_lines", "n_bad",
                F.col("first.line_no").alias("first_bad_line_no"),
                F.col("first.reason").alias("first_bad_reason"),
                F.col("first.line").alias("first_bad_line"))
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Files holding repeated (file_name, line_no) rows: n_rows, n_lines, surplus."""
    per_line = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_line.groupBy("file_name")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_rows") > F.col("n_lines"))
        .select("file_name", "n_rows", "n_lines", (F.col("n_rows") - F.col("n_lines")).alias("surplus"))
    )


def late_arrivals(lines: DataFrame, threshold_hours: int = 6) -> DataFrame:
    """Dump files that arrived more than ``threshold_hours`` after their hour ended.

    Columns: file_name, arrived (earliest landed_at), delay_minutes.
    """
    files = with_dump_hour(lines.groupBy("file_name").agg(F.min("landed_at").alias("arrived")))
    day = F.to_date(F.col("date").cast("string"), "yyyyMMdd").cast("timestamp_ntz")
    hour_end = F.timestamp_add("HOUR", F.col("hour") + 1, day)
    late = F.col("arrived") > F.timestamp_add("HOUR", F.lit(threshold_hours), hour_end)
    delay_seconds = F.timestamp_diff("SECOND", hour_end, F.col("arrived"))
    return (
        files.where(late)
        .select("file_name", "arrived", F.floor(delay_seconds / 60).cast("bigint").alias("delay_minutes"))
    )


def repeated_page_lines(lines: DataFrame) -> DataFrame:
    """Pages on two or more lines of one dump: file_name, domain, page, n_lines, total_views."""
    return (
        view_lines(lines).groupBy("file_name", "domain", "page")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("page_view_count").cast("bigint").alias("total_views"))
        .where(F.col("n_lines") >= 2)
    )


def overflowing_totals(lines: DataFrame) -> DataFrame:
    """Per-file page totals outside the 32-bit range: file_name, domain, page, total_views."""
    total = F.sum(F.col("page_view_count").cast("bigint"))
    return (
        view_lines(lines).groupBy("file_name", "domain", "page")
        .agg(total.alias("total_views"))
        .where((F.col("total_views") > 2147483647) | (F.col("total_views") < -2147483648))
    )
