"""Raw archives: every kind of damage is named, and one damaged dump does not stop a run."""

import gzip
import os

from pageflow.plans.run import run_store
from pageflow.plans.store import PageStore
from pageflow.sources.archives import check_archives

MEMBER = gzip.compress(b"en A 1 0\nen B 2 0\n")
# Made-up archives for the test, most of them deliberately damaged.
ARCHIVES = {
    "whole": (MEMBER, "ok", 2),
    "no last line feed": (gzip.compress(b"a\nb"), "ok", 2),
    "no lines": (gzip.compress(b""), "ok", 0),
    "two members": (MEMBER + MEMBER, "ok", 4),
    "large": (gzip.compress(b"\n" * 30_000_000), "ok", 30_000_000),
    "empty": (b"", "bad_gzip", None),
    "cut": (MEMBER[:-1], "bad_gzip", None),
    "half": (gzip.compress(os.urandom(5_000_000))[:2_500_000], "bad_gzip", None),
    "second member cut": (MEMBER + MEMBER[:-4], "bad_gzip", None),
    "bytes behind": (MEMBER + b"x", "bad_gzip", None),
    "wrong checksum": (MEMBER[:-8] + b"0000" + MEMBER[-4:], "bad_gzip", None),
    "plain text": (b"en A 1 0\n", "bad_gzip", None),
    "latin": (gzip.compress(b"a\n\xe9\n"), "bad_utf8", None),
    "cut letter": (gzip.compress("é".encode()[:1]), "bad_utf8", None),
    "latin and cut": (gzip.compress(b"\xe9\n" * 9)[:-3], "bad_gzip", None),
}


def test_each_kind_of_damage(spark, work_dir):
    rows = [(name, os.path.join(work_dir, name)) for name in ARCHIVES]
    for name, path in rows:
        with open(path, "wb") as out:
            out.write(ARCHIVES[name][0])
    found = check_archives(spark.createDataFrame([*rows, ("absent", work_dir + "/absent")], "file_name string, uri string"))
    expected = {name: (status, n) for name, (_, status, n) in ARCHIVES.items()} | {"absent": ("bad_gzip", None)}
    assert {r["file_name"]: (r["status"], r["n_lines"]) for r in found.collect()} == expected


def test_a_damaged_dump_is_named_and_the_others_load(spark, work_dir):
    store = PageStore(spark, os.path.join(work_dir, "store"))
    store.ensure_tables()
    for hour, data in enumerate((MEMBER, MEMBER[:-4])):
        with open(store.path("landing", f"pageviews-20240102-0{hour}0000.gz"), "wb") as out:
            out.write(data)
    result = run_store(spark, store.root, start_date="20240102", start_hour=0, end_date="20240102", end_hour=2)
    assert [tuple(r) for r in result.load.rejected.collect()] == [("pageviews-20240102-010000.gz", None, "bad_gzip")]
    assert [r["hour"] for r in result.missing.collect()] == [1]
    assert [r["report_name"] for r in result.report_files.collect()] == ["20240102_0"]
    assert store.facts().count() == 2
