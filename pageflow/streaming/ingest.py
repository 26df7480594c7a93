"""Load-once ingest as a stream over arriving dump files.

The file source reports each new ``pageviews-*.gz`` file in the landing
folder once and records what it has seen in the checkpoint, so a stopped
stream restarts where it left off.  It reads names only; each micro-batch
then checks its archives and commits the sound ones to the store through the
same load as the batch ingest.  Its hours become visible atomically, and a
batch replayed after a failure finds its files in the ledger.

A damaged archive or a file with a bad line is rejected and the stream goes
on.  The store keeps every reject with its first bad line and with the size
and time of the copy that was judged.  A corrected copy under the same name,
which the file source never reports, is therefore found by the next
micro-batch, or when the stream starts again; the same copy is not judged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pageflow.operators.dumps import dump_files, with_reason
from pageflow.operators.ranking import DEFAULT_TOP_N
from pageflow.plans.ingest import damaged_archives, load_files
from pageflow.plans.store import PageStore
from pageflow.plans.summaries import HOUR_TOP_PAGES, STORED_TOP_N, read_summary, refresh_summary
from pageflow.schemas import DUMP_LINES
from pageflow.sources.landing import list_files, scan_gzip_lines

DUMP_GLOB = "pageviews-*.gz"


def arriving_files(spark: SparkSession, landing_uri: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Names of dump files as they arrive in ``landing_uri``: file_name.

    Partial downloads (``*.gz.tmp``) and other names never match the glob.
    """
    reader = (spark.readStream.format("binaryFile").option("pathGlobFilter", DUMP_GLOB)
              .schema("path string, modificationTime timestamp, length long, content binary"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_uri).select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"))


def first_bad_lines(lines: DataFrame) -> DataFrame:
    """The first bad line of each file: file_name, line_no (from 1), line, reason.

    ``lines`` come from ``scan_gzip_lines``, which numbers a file's lines
    one by one from any start.
    """
    bad = F.when(F.col("reason").isNotNull(), F.struct("line_no", "line", "reason"))
    return with_reason(lines).groupBy("file_name").agg(
        F.min("line_no").alias("start"), F.min(bad).alias("bad")).where("bad is not null").select(
        "file_name", (F.col("bad.line_no") - F.col("start") + 1).alias("line_no"), "bad.line", "bad.reason")


def ingest_landed(store: PageStore, landing_uri: str, arrived: DataFrame | None = None) -> None:
    """Load the landed files that arrived or whose rejected copy was replaced.

    Files in the ledger and copies already rejected are left alone.
    """
    spark, load_id = store.spark, store.new_load_id()
    landed = list_files(spark, landing_uri, DUMP_GLOB)
    rejects = store.rejects()
    names = rejects.select("file_name")
    if arrived is not None:
        names = names.unionByName(arrived.select("file_name"))
    candidates = dump_files(landed.join(names, "file_name", "left_semi")).join(
        store.ledger().select("file_name"), "file_name", "left_anti").join(landed, "file_name").join(
        rejects.select("file_name", "length", "modified_at"), ["file_name", "length", "modified_at"], "left_anti")
    candidates = store.run_table(load_id, "landed", candidates)
    if candidates.isEmpty():
        return
    damaged = damaged_archives(store, landing_uri, candidates, load_id)

    def lines_of(names: DataFrame) -> DataFrame:
        # A list of paths, at most one per file of the micro-batch.
        paths = [f"{landing_uri.rstrip('/')}/{r['file_name']}" for r in names.select("file_name").collect()]
        return scan_gzip_lines(spark, paths) if paths else spark.createDataFrame([], DUMP_LINES)

    result = load_files(store, lines_of(candidates.join(damaged, "file_name", "left_anti")), candidates,
                        load_id=load_id, damaged=damaged, copies=False)
    bad = lines_of(result.rejected.join(damaged, "file_name", "left_anti"))
    found = first_bad_lines(bad).unionByName(damaged, allowMissingColumns=True)
    store.record_rejects(candidates.join(found, "file_name"), load_id)


def start_ingest_stream(store: PageStore, landing_uri: str, checkpoint_uri: str, *,
                        available_now: bool = False, processing_time: str = "1 minute",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` drains what has landed and stops.

    Each micro-batch ends by ranking the hours it loaded, for ``top_pages``.
    """
    def take_in(arrived: DataFrame | None = None, _batch_id: int | None = None) -> None:
        ingest_landed(store, landing_uri, arrived)
        refresh_summary(store, HOUR_TOP_PAGES)

    take_in()
    files = arriving_files(store.spark, landing_uri, max_files_per_trigger)
    writer = files.writeStream.option("checkpointLocation", checkpoint_uri).foreachBatch(take_in)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def domain_hour_totals(store: PageStore) -> DataFrame:
    """Current view totals and line counts per domain and hour of a stream-fed store.

    Each micro-batch's load writes its per-domain hour totals before it
    commits, so these running totals are read from those small partials,
    never from the fact rows.
    """
    return store.hour_totals()


def top_pages(store: PageStore, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Current ``n`` most viewed pages per domain and hour of a stream-fed store, with rank.

    Read from the rankings stored after each micro-batch, which hold
    ``STORED_TOP_N`` pages per domain and hour, never from the fact rows.
    """
    if n > STORED_TOP_N:
        raise ValueError(f"only the first {STORED_TOP_N} pages of each domain and hour are stored")
    return read_summary(store, HOUR_TOP_PAGES).where(F.col("rank") <= n)
