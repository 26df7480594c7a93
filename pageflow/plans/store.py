"""The page-view store: fact table, hour versions, ledger, blocklist and reports.

Layout under one root folder that every executor can reach::

    fact/date=D/hour=H/load=L/*.parquet   fact rows, written by load L
    versions/*.parquet                    (date, hour, load): L is the hour's content
    hour_totals/*.parquet                 (date, hour, domain, load): views and lines of load L
    ledger/*.parquet                      (file_name, date, hour, load): files loaded
    blocklist/*.parquet                   (domain, page)
    adopted/*.parquet                     (path) of a fact table adopted in place
    reports/YYYYMMDD_H.csv                published reports
    quarantine/load=L/*.parquet           bad lines of files rejected by load L
    rejects/*.parquet                     files the ingest stream rejected, with their first bad line
    runs/L/...                            small tables a load fixes before it commits
    summaries/NAME/...                    summaries that follow the loads (``plans.summaries``)

Writes only ever append.  A load first writes its fact rows under a new
``load=L`` folder and their per-domain hour totals, then appends one
versions row per hour it replaces (the commit of those hours), then
appends its ledger rows.  Readers see, for
each hour, only the rows of the latest committed load, so replacing an hour
is atomic, an empty version clears an hour, and a run stopped before its
commit leaves nothing visible; the rerun simply loads again.  Nothing is
deleted.  This assumes one writer per store at a time.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from pageflow.schemas import BLOCKLIST, FACT, LEDGER
from pageflow.sources import files

# Load id of rows adopted from an existing fact table; sorts before every new load.
ADOPTED_LOAD = "L0000000000000-adopted"

_FACT_STORED = StructType([*FACT.fields, StructField("load", StringType(), True)])
_VERSIONS = StructType([
    StructField("date", FACT["date"].dataType, True),
    StructField("hour", FACT["hour"].dataType, True),
    StructField("load", StringType(), True),
    StructField("committed_at", TimestampNTZType(), True),
])
_HOUR_TOTALS = StructType([
    StructField("date", FACT["date"].dataType, True),
    StructField("hour", FACT["hour"].dataType, True),
    StructField("domain", StringType(), True),
    StructField("load", StringType(), True),
    StructField("total_views", LongType(), True),
    StructField("n_lines", LongType(), True),
])
_LEDGER_STORED = StructType([
    *LEDGER.fields,
    StructField("load", StringType(), True),
    StructField("recorded_at", TimestampNTZType(), True),
])

_REJECTS = StructType([
    *LEDGER.fields,
    StructField("length", LongType(), True),
    StructField("modified_at", TimestampNTZType(), True),
    StructField("line_no", LongType(), True),
    StructField("line", StringType(), True),
    StructField("reason", StringType(), True),
    StructField("load", StringType(), True),
])

TABLES = {
    "fact": _FACT_STORED,
    "versions": _VERSIONS,
    "hour_totals": _HOUR_TOTALS,
    "ledger": _LEDGER_STORED,
    "blocklist": BLOCKLIST,
}


@dataclass
class PageStore:
    spark: SparkSession
    root: str

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def new_load_id(self) -> str:
        """An id that sorts after every load committed so far, whatever the clock says.

        It holds the highest committed load number plus one, and a random tag.
        """
        number = F.regexp_extract("load", r"^L([0-9]{13})-", 1).cast("bigint")
        loads = self.read("versions").select("load").unionByName(self.read("ledger").select("load"))
        last = loads.agg(F.max(number)).first()[0] or 0
        return f"L{last + 1:013d}-{uuid.uuid4().hex[:8]}"

    # -- tables -----------------------------------------------------------

    def ensure_tables(self) -> DataFrame:
        """Create absent tables empty with their schemas; existing ones stay untouched.

        Returns one row per table: table, created.
        """
        created = []
        for name, schema in TABLES.items():
            target = self.path(name)
            is_new = not files.exists(target)
            if is_new:
                files.make_dirs(target)
            created.append((name, is_new))
        for folder in ("reports", "quarantine", "runs", "landing"):
            if not files.exists(self.path(folder)):
                files.make_dirs(self.path(folder))
        return self.spark.createDataFrame(created, "table string, created boolean")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def versions(self) -> DataFrame:
        """The committed load of each hour that has one: date, hour, load."""
        return self.read("versions").groupBy("date", "hour").agg(F.max("load").alias("load"))

    def stored_facts(self) -> DataFrame:
        """All fact rows of every load, adopted tables included: FACT columns plus load."""
        stored = self.read("fact")
        for path in self._adopted_paths():
            adopted = self.spark.read.schema(FACT).parquet(path).withColumn("load", F.lit(ADOPTED_LOAD))
            stored = stored.unionByName(adopted)
        return stored

    def facts(self) -> DataFrame:
        """Visible fact rows: date, hour, domain, page, page_view_count.

        A semi join on (date, hour, load) against the small versions table;
        adaptive execution broadcasts it while it is small, and the join on
        the partition columns lets Spark prune the fact folders at run time.
        """
        visible = self.stored_facts().join(self.versions(), ["date", "hour", "load"], "left_semi")
        return visible.select(*FACT.fieldNames())

    def facts_of(self, hours: DataFrame, keys: list[str]) -> DataFrame:
        """Visible fact rows of some hours or days (``keys``: date, or date and hour).

        Folders of loads before the first that they need are not read, nor is
        a table adopted in place unless it still holds one of them.
        """
        loads = self.versions().join(hours, keys, "left_semi")
        first = loads.agg(F.min("load")).first()[0] or ""
        stored = self.stored_facts().where(F.col("load") >= first)
        return stored.join(loads, ["date", "hour", "load"], "left_semi").select(*FACT.fieldNames())

    def _adopted_paths(self) -> list[str]:
        target = self.path("adopted")
        if not files.has_data_files(target):
            return []
        return [r["path"] for r in self.spark.read.parquet(target).collect()]

    def hour_totals(self) -> DataFrame:
        """Views and lines per domain and hour of the visible rows.

        Read from the small per-load totals each load writes, not from the
        fact rows, so the cost does not grow with the rows loaded.
        Columns: date, hour, domain, total_views, n_lines.
        """
        visible = self.read("hour_totals").join(self.versions(), ["date", "hour", "load"], "left_semi")
        return visible.groupBy("date", "hour", "domain").agg(
            F.sum("total_views").alias("total_views"), F.sum("n_lines").alias("n_lines"))

    def ledger(self) -> DataFrame:
        """One row per loaded file: file_name, date, hour (its latest record)."""
        latest = F.max_by(F.struct("date", "hour"), F.col("load"))
        return self.read("ledger").groupBy("file_name").agg(latest.alias("x")).select(
            "file_name", F.col("x.date").alias("date"), F.col("x.hour").alias("hour"))

    def blocklist(self) -> DataFrame:
        return self.read("blocklist")

    def rejected_files(self) -> DataFrame:
        """Files any load rejected, with the load and the first bad line.

        Columns: load, file_name, date, hour, first_bad_line_no, first_bad_reason.
        A file rejected by several loads (it stays pending) appears once per load.
        """
        schema = ("file_name string, date int, hour int, accepted boolean, "
                  "first_bad_line_no bigint, first_bad_reason string")
        if not files.exists(self.path("runs")) or not any(
                files.has_data_files(f"{folder}/verdicts") for folder in self._run_folders()):
            return self.spark.createDataFrame([], "load string, " + schema.replace(", accepted boolean", ""))
        verdicts = self.spark.read.schema(schema).parquet(self.path("runs", "*", "verdicts"))
        load = F.regexp_extract(F.col("_metadata.file_path"), r"/runs/([^/]+)/verdicts/", 1)
        return verdicts.where(~F.col("accepted")).select(
            load.alias("load"), "file_name", "date", "hour", "first_bad_line_no", "first_bad_reason")

    def rejects(self) -> DataFrame:
        """The last rejected copy of each file that the ingest stream has not loaded since.

        Columns: file_name, date, hour, length and modified_at of the copy,
        line_no (from 1), line and reason of its first bad line (no line for
        a damaged archive), load.
        """
        if not files.exists(self.path("rejects")):
            return self.spark.createDataFrame([], _REJECTS)
        last = self.spark.read.schema(_REJECTS).parquet(self.path("rejects")).groupBy("file_name").agg(
            F.max_by(F.struct(*_REJECTS.fieldNames()), F.col("load")).alias("last")).select("last.*")
        return last.join(self.ledger().select("file_name"), "file_name", "left_anti").select(*_REJECTS.fieldNames())

    def _run_folders(self) -> list[str]:
        fsys, base = files.filesystem(self.path("runs"))
        selector = files.pafs.FileSelector(base, recursive=False)
        prefix = self.path("runs")
        return [f"{prefix}/{info.base_name}" for info in fsys.get_file_info(selector)]

    # -- writes -----------------------------------------------------------

    def adopt(self, facts: DataFrame | None = None, ledger: DataFrame | None = None) -> None:
        """Import an existing fact table and ledger kept by another system.

        The rows are copied into the store.  Every hour present in ``facts``
        becomes visible with exactly its rows, whether or not the ledger
        lists it.
        """
        if facts is not None:
            rows = facts.select(*FACT.fieldNames()).withColumn("load", F.lit(ADOPTED_LOAD))
            self._append_fact(rows)
            self._append_hour_totals(self.read("fact").where(F.col("load") == ADOPTED_LOAD), ADOPTED_LOAD)
            self._append_versions(self._hours_of(ADOPTED_LOAD), ADOPTED_LOAD)
        if ledger is not None:
            self.record_ledger(ledger.select(*LEDGER.fieldNames()), ADOPTED_LOAD)

    def adopt_in_place(self, facts_path: str, ledger: DataFrame | None = None) -> None:
        """Adopt an existing Parquet fact table where it lies, without copying it.

        One scan computes its per-domain hour totals, which also mark the
        hours it holds; its rows are read on demand and hidden hour by hour
        as loads replace them.  The table must not change afterwards.
        """
        self._append_hour_totals(self.spark.read.schema(FACT).parquet(facts_path), ADOPTED_LOAD)
        self._append_versions(self._hours_of(ADOPTED_LOAD), ADOPTED_LOAD)
        self.spark.createDataFrame([(facts_path,)], "path string").write.mode("append").parquet(
            self.path("adopted"))
        if ledger is not None:
            self.record_ledger(ledger.select(*LEDGER.fieldNames()), ADOPTED_LOAD)

    def seed_blocklist(self, source: DataFrame) -> bool:
        """Load ``source`` into the blocklist table only while that table is empty.

        A table holding any row is never refreshed.  Returns True if it seeded.
        """
        if not self.read("blocklist").isEmpty():
            return False
        source.select(*BLOCKLIST.fieldNames()).write.mode("append").parquet(self.path("blocklist"))
        return True

    def _append_fact(self, rows: DataFrame, by_hour: bool = False) -> None:
        # Rebalance on the hour: adaptive execution splits a hot hour over
        # several tasks and packs small hours together, so each hour gets a
        # few well-sized files rather than one file per task.  Rows that come
        # by hour need no shuffle for that.
        ((rows if by_hour else rows.hint("rebalance", "date", "hour"))
         .write.mode("append").partitionBy("date", "hour", "load").parquet(self.path("fact")))

    def _append_hour_totals(self, rows: DataFrame, load_id: str) -> None:
        # Combined map-side per (date, hour, domain): a few rows per hour.
        (rows.groupBy("date", "hour", "domain")
         .agg(F.sum(F.col("page_view_count").cast("bigint")).alias("total_views"),
              F.count(F.lit(1)).alias("n_lines"))
         .select("date", "hour", "domain", F.lit(load_id).alias("load"), "total_views", "n_lines")
         .write.mode("append").parquet(self.path("hour_totals")))

    def _hours_of(self, load_id: str) -> DataFrame:
        """The hours a load wrote rows for, from its totals."""
        return self.read("hour_totals").where(F.col("load") == load_id).select("date", "hour").distinct()

    def _append_versions(self, hours: DataFrame, load_id: str) -> None:
        (hours.select("date", "hour").distinct()
         .select("date", "hour", F.lit(load_id).alias("load"),
                 F.localtimestamp().alias("committed_at"))
         .coalesce(1).write.mode("append").parquet(self.path("versions")))

    def write_fact(self, rows: DataFrame, load_id: str, hours: DataFrame | None = None,
                   by_hour: bool = False) -> None:
        """Replace whole hours of the fact table with ``rows``.

        ``hours`` lists the (date, hour) pairs to replace; an hour listed
        there without rows becomes empty.  Without ``hours``, the hours that
        received rows are replaced.  ``by_hour`` tells that each hour's rows
        already lie in one task, or in few.
        """
        self._append_fact(rows.select(*FACT.fieldNames()).withColumn("load", F.lit(load_id)), by_hour)
        self._append_hour_totals(self.read("fact").where(F.col("load") == load_id), load_id)
        if hours is None:
            hours = self._hours_of(load_id)
        self._append_versions(hours, load_id)

    def record_ledger(self, loaded: DataFrame, load_id: str) -> None:
        """Append (file_name, date, hour) rows for loaded files."""
        (loaded.select(*LEDGER.fieldNames()).distinct()
         .select(*LEDGER.fieldNames(), F.lit(load_id).alias("load"), F.localtimestamp().alias("recorded_at"))
         .coalesce(1).write.mode("append").parquet(self.path("ledger")))

    def record_rejects(self, rejected: DataFrame, load_id: str) -> None:
        """Append rejected copies with the columns that ``rejects`` gives."""
        (rejected.withColumn("load", F.lit(load_id)).select(*_REJECTS.fieldNames())
         .coalesce(1).write.mode("append").parquet(self.path("rejects")))

    def run_table(self, load_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write a small table a load must fix before committing, and read it back.

        Writing cuts the lineage: later reads see what was decided, even
        though the ledger and versions change once the load commits.
        """
        target = self.path("runs", load_id, name)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)
