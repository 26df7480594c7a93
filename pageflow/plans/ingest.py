"""Load-once ingest of landed dump files into the store.

A load runs in two passes over the new files' lines:

1. bad lines: every bad line of the candidate files is written, with its
   reason, to the load's quarantine folder.  Bad lines are few, so this
   pass is a scan and a filter; the per-file verdicts are then read off the
   small quarantine table (a file is accepted when it has no bad line) and
   fixed in the load's run folder.
2. rows: lines of accepted files are made distinct on (file_name, line_no),
   blocklisted pages are dropped (anti join, broadcast while the list is
   small), each line is stamped with the date and hour of its file and the
   hours are replaced in the fact table.

Only then is the ledger appended.  Rejected files are named with their first
bad line and its reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions.lines import dump_fields
from pageflow.operators.blocklist import remove_blocked
from pageflow.operators.dumps import distinct_lines, dump_files, list_landed_files, with_reason
from pageflow.plans.store import PageStore
from pageflow.sources.archives import check_archives

QUARANTINE = "file_name string, line_no bigint, line string, reason string"


@dataclass
class LoadResult:
    load_id: str
    verdicts: DataFrame  # file_name, date, hour, accepted, first_bad_line_no, first_bad_reason

    @property
    def accepted(self) -> DataFrame:
        return self.verdicts.where("accepted").select("file_name", "date", "hour")

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.where("NOT accepted").select(
            "file_name", "first_bad_line_no", "first_bad_reason")


def fact_rows(lines: DataFrame, blocklist: DataFrame, files: DataFrame | None = None,
              copies: bool = True) -> DataFrame:
    """Fact rows of good lines: date, hour, domain, page, page_view_count.

    ``files`` (file_name, date, hour) stamps each line with its hour; by
    default the hour is read from each distinct file name.  Without
    ``copies`` no line comes twice, so the lines need not be made distinct.
    """
    fields = dump_fields(F.col("line"))
    files = dump_files(lines) if files is None else files.select("file_name", "date", "hour")
    if copies:
        lines = distinct_lines(lines.join(files.select("file_name"), "file_name", "left_semi"))
    split = lines.join(files, "file_name").select(
        "date", "hour", F.get(fields, 0).alias("domain"), F.get(fields, 1).alias("page"),
        F.get(fields, 2).cast("int").alias("page_view_count"))
    return remove_blocked(split, blocklist)


def bad_lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The bad lines of some files (file_name, hour): file_name, line_no, line, reason."""
    theirs = lines.join(files.select("file_name", F.col("hour").alias("_hour")), "file_name")
    # Phrased on a column of the files, so that only their lines are tested and not all.
    is_bad = F.when(F.col("_hour").isNotNull(), F.col("reason")).isNotNull()
    return with_reason(theirs).where(is_bad).select("file_name", "line_no", "line", "reason").distinct()


def load_files(store: PageStore, lines: DataFrame, candidates: DataFrame, *,
               clear_empty_hours: bool = True, load_id: str | None = None,
               damaged: DataFrame | None = None, copies: bool = True) -> LoadResult:
    """Validate and load the candidate files (file_name, date, hour), then record them.

    ``damaged`` (file_name, reason) names candidates that cannot be read;
    ``lines`` must not touch them.  They are rejected and the others load.
    Without ``copies`` each file is read once from its folder, by one task.
    No line comes twice then and an hour's rows lie together, so that the
    lines are loaded without a shuffle.

    Every accepted file replaces its hour; with ``clear_empty_hours`` an
    accepted file without surviving lines leaves its hour empty, otherwise
    only hours that received rows are replaced.
    """
    load_id = load_id or store.new_load_id()
    chosen = store.run_table(load_id, "candidates",
                             candidates.select("file_name", "date", "hour").distinct())
    if chosen.isEmpty():
        empty = chosen.select("file_name", "date", "hour", F.lit(True).alias("accepted"),
                              F.lit(None).cast("bigint").alias("first_bad_line_no"),
                              F.lit(None).cast("string").alias("first_bad_reason"))
        return LoadResult(load_id, empty)
    quarantine = store.path("quarantine", f"load={load_id}")
    bad_lines_of(chosen, lines).write.mode("errorifexists").parquet(quarantine)
    first_bad = (
        store.spark.read.schema(QUARANTINE).parquet(quarantine)
        .groupBy("file_name").agg(F.min(F.struct("line_no", "reason")).alias("bad"))
    )
    if damaged is not None:
        no_line = F.struct(F.lit(None).cast("bigint").alias("line_no"), "reason")
        first_bad = first_bad.unionByName(damaged.select("file_name", no_line.alias("bad")))
    verdicts = chosen.join(first_bad, "file_name", "left").select(
        "file_name", "date", "hour", F.col("bad").isNull().alias("accepted"),
        F.col("bad.line_no").alias("first_bad_line_no"), F.col("bad.reason").alias("first_bad_reason"))
    verdicts = store.run_table(load_id, "verdicts", verdicts)
    result = LoadResult(load_id, verdicts)

    accepted = result.accepted
    rows = fact_rows(lines, store.blocklist(), accepted, copies)
    hours = accepted.select("date", "hour") if clear_empty_hours else None
    store.write_fact(rows, load_id, hours, by_hour=not copies)
    store.record_ledger(accepted, load_id)
    return result


def new_landed_files(store: PageStore, listing: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """Landed dump files not in the ledger, optionally only those of some (date, hour) pairs."""
    landed = list_landed_files(listing).select("file_name", "date", "hour")
    if hours is not None:
        landed = landed.join(hours.select("date", "hour"), ["date", "hour"], "left_semi")
    return landed.join(store.ledger().select("file_name"), "file_name", "left_anti")


def ingest_new_dumps(store: PageStore, lines: DataFrame, listing: DataFrame,
                     hours: DataFrame | None = None, load_id: str | None = None,
                     damaged: DataFrame | None = None) -> LoadResult:
    """Load every landed dump not in the ledger exactly once (files already there are skipped)."""
    return load_files(store, lines, new_landed_files(store, listing, hours), load_id=load_id, damaged=damaged)


def damaged_archives(store: PageStore, landing_uri: str, names: DataFrame, load_id: str) -> DataFrame:
    """The landed files of ``names`` (file_name) whose gzip stream is broken: file_name, reason.

    The verdicts are fixed in the load's run folder, so every archive is
    unpacked for them once.
    """
    archives = names.select("file_name", F.concat(F.lit(landing_uri.rstrip("/") + "/"), "file_name").alias("uri"))
    checked = store.run_table(load_id, "archives", check_archives(archives))
    return checked.where("status = 'bad_gzip'").select("file_name", F.col("status").alias("reason"))
