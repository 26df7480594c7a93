"""The ingest stream: a stop and restart neither repeats nor skips a file."""

import gzip
import os

from pageflow.plans.store import PageStore
from pageflow.schemas import BLOCKLIST
from pageflow.streaming.ingest import domain_hour_totals, start_ingest_stream


def _land(folder, name, lines):
    with open(os.path.join(folder, name), "wb") as out:
        out.write(gzip.compress("".join(line + "\n" for line in lines).encode("utf-8")))


def _drain(store, landing, checkpoint):
    query = start_ingest_stream(store, landing, checkpoint, available_now=True, max_files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None


def test_restart_picks_up_late_files_once(spark, work_dir):
    store = PageStore(spark, os.path.join(work_dir, "store"))
    store.ensure_tables()
    store.seed_blocklist(spark.createDataFrame([("xx", "Blocked")], BLOCKLIST))
    landing, checkpoint = os.path.join(work_dir, "landing"), os.path.join(work_dir, "checkpoint")
    os.makedirs(landing)
    # Made-up dumps for the test: one good, one with a deliberately broken line, one partial.
    _land(landing, "pageviews-20240102-050000.gz", ["en A 1 0", "en Blocked 3 0"])
    _land(landing, "pageviews-20240102-060000.gz", ["en A 2 0", "bad line"])
    _land(landing, "pageviews-20240102-070000.gz.tmp", ["en Partial 1 0"])
    _drain(store, landing, checkpoint)
    # A late file for an earlier hour arrives while the stream is stopped.
    _land(landing, "pageviews-20240101-230000.gz", ["de B 4 0", "de B 5 0"])
    _drain(store, landing, checkpoint)
    _drain(store, landing, checkpoint)
    totals = sorted(tuple(r) for r in domain_hour_totals(store).collect())
    assert totals == [(20240101, 23, "de", 9, 2), (20240102, 5, "en", 1, 1)]
    assert sorted(r["file_name"] for r in store.ledger().collect()) == [
        "pageviews-20240101-230000.gz", "pageviews-20240102-050000.gz"]
    rejected = [(r["file_name"], r["first_bad_line_no"] is not None, r["first_bad_reason"])
                for r in store.rejected_files().collect()]
    assert rejected == [("pageviews-20240102-060000.gz", True, "field_count")]


def test_damaged_and_corrected_files(spark, work_dir):
    store = PageStore(spark, os.path.join(work_dir, "store"))
    store.ensure_tables()
    landing, checkpoint = os.path.join(work_dir, "landing"), os.path.join(work_dir, "checkpoint")
    os.makedirs(landing)
    # Made-up dumps for the test: a good one, one with bad lines, one cut short.
    good, bad, cut = (f"pageviews-20240102-0{hour}0000.gz" for hour in range(3))
    _land(landing, good, ["en A 1 0"])
    _land(landing, bad, ["en A 2 0", "", "en B x 0"])
    with open(os.path.join(landing, cut), "wb") as out:
        out.write(gzip.compress(b"en C 4 0\n" * 500)[:-9])

    def rejects():
        return sorted((r["file_name"], r["line_no"], r["line"], r["reason"], r["load"]) for r in store.rejects().collect())

    _drain(store, landing, checkpoint)
    first = rejects()
    assert [r[:4] for r in first] == [(bad, 2, "", "field_count"), (cut, None, None, "bad_gzip")]
    _drain(store, landing, checkpoint)
    assert rejects() == first
    assert [r["file_name"] for r in store.ledger().collect()] == [good]
    # Corrected copies under the same names load when the stream starts again.
    _land(landing, bad, ["en A 2 0"])
    _land(landing, cut, ["en C 4 0"])
    _drain(store, landing, checkpoint)
    assert rejects() == []
    assert sorted(tuple(r) for r in store.facts().collect()) == [
        (20240102, 0, "en", "A", 1), (20240102, 1, "en", "A", 2), (20240102, 2, "en", "C", 4)]
