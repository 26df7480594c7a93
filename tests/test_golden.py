"""A small store run end to end, with the exact report files it must write."""

import gzip
import os

import pytest

from pageflow.plans.run import InvalidRunBounds, run_store
from pageflow.plans.store import PageStore

# Made-up dump lines for the test, with odd titles (a quote, a backslash, a literal \N).
HOUR_23 = [
    "en Main_Page 100 0",
    "en Main_Page 20 0",
    "en Spark 120 0",
    "en Zebra 7 0",
    "en Blocked 999 0",
    "de Blocked 888 0",
    "de Berlin 50 0",
    'de "Quoted 3 0',
    "zu A\\B 2 0",
    "zu \\N 1 0",
]

EXPECTED_23 = (
    "page,domain,total_page_count\n"
    "Berlin,de,50\n"
    '"""Quoted",de,3\n'
    "Main_Page,en,120\n"
    "Spark,en,120\n"
    "A\\B,zu,2\n"
    "\\N,zu,1\n"
)


def _dump(root, name, lines):
    os.makedirs(os.path.join(root, "landing"), exist_ok=True)
    with open(os.path.join(root, "landing", name), "wb") as out:
        out.write(gzip.compress("".join(line + "\n" for line in lines).encode("utf-8")))


@pytest.fixture
def golden(work_dir):
    root = os.path.join(work_dir, "store")
    _dump(root, "pageviews-20210531-230000.gz", HOUR_23)
    _dump(root, "pageviews-20210601-000000.gz", ["en Big 2147483647 0", "en Big 1 0"])
    _dump(root, "pageviews-20210601-010000.gz", ["en Blocked 5 0"])
    blocklist = os.path.join(work_dir, "blocklist.txt")
    with open(blocklist, "w") as out:
        out.write("en Blocked\nen Blocked\nfr Absent\n")
    return root, blocklist


def _run(spark, root, blocklist, ranking="per_domain"):
    return run_store(spark, root, start_date="20210531", start_hour=23, end_date="20210601", end_hour=3,
                     blocklist_path=blocklist, n=2, ranking=ranking)


def _report(root, name):
    with open(os.path.join(root, "reports", f"{name}.csv"), encoding="utf-8") as f:
        return f.read()


def test_golden_run_writes_exact_reports(spark, golden):
    root, blocklist = golden
    result = _run(spark, root, blocklist)
    assert _report(root, "20210531_23") == EXPECTED_23
    assert _report(root, "20210601_0") == "page,domain,total_page_count\nBig,en,2147483648\n"
    assert _report(root, "20210601_1") == "page,domain,total_page_count\n"
    assert not os.path.exists(os.path.join(root, "reports", "20210601_2.csv"))
    assert [(r["date"], r["hour"]) for r in result.missing.collect()] == [(20210601, 2)]
    store = PageStore(spark, root)
    assert store.facts().count() == 10
    assert store.ledger().count() == 3
    assert result.load.rejected.count() == 0


def test_second_run_changes_nothing(spark, golden):
    root, blocklist = golden
    _run(spark, root, blocklist)
    store = PageStore(spark, root)
    facts = sorted(store.facts().collect())
    reports = {name: _report(root, name) for name in ("20210531_23", "20210601_0", "20210601_1")}
    again = _run(spark, root, blocklist)
    assert again.reports.count() == 0
    assert again.load.verdicts.count() == 0
    assert sorted(store.facts().collect()) == facts
    assert store.ledger().count() == 3
    assert {name: _report(root, name) for name in reports} == reports


def test_coded_ranking_keeps_the_last_domains(spark, golden):
    root, blocklist = golden
    _run(spark, root, blocklist, ranking="last_domains")
    assert _report(root, "20210531_23") == "page,domain,total_page_count\nA\\B,zu,2\n\\N,zu,1\n"


def test_bad_file_is_named_and_others_load(spark, golden):
    root, blocklist = golden
    # A made-up dump whose only line is deliberately broken (three fields).
    _dump(root, "pageviews-20210601-020000.gz", ["en Page 1"])
    result = _run(spark, root, blocklist)
    rejected = result.load.rejected.collect()
    assert [(r["file_name"], r["first_bad_line_no"] is not None, r["first_bad_reason"]) for r in rejected] == [
        ("pageviews-20210601-020000.gz", True, "field_count")]
    assert PageStore(spark, root).ledger().count() == 3
    assert not os.path.exists(os.path.join(root, "reports", "20210601_2.csv"))


@pytest.mark.parametrize("bounds", [
    {"start_date": "20210601"},
    {"start_date": "20210230", "end_date": "20210301", "start_hour": 0, "end_hour": 0},
    {"start_date": "202161", "end_date": "20210601", "start_hour": 0, "end_hour": 1},
    {"start_date": "20210601", "end_date": "20210601", "start_hour": 24, "end_hour": 1},
])
def test_bad_bounds_stop_before_any_work(spark, work_dir, bounds):
    root = os.path.join(work_dir, "untouched")
    with pytest.raises(InvalidRunBounds):
        run_store(spark, root, **bounds)
    assert not os.path.exists(root)


def test_command_line_runs_the_job(spark, golden, capsys):
    from pageflow.__main__ import main

    root, blocklist = golden
    code = main(["--root", root, "--start-date", "20210531", "--start-hour", "23", "--end-date", "20210601",
                 "--end-hour", "3", "--blocklist", blocklist, "--top", "2"])
    out = capsys.readouterr().out
    assert code == 0
    assert "reports written: 3" in out and "hours not loaded: 1" in out
    assert _report(root, "20210531_23") == EXPECTED_23


def test_run_fetches_pending_dumps_first(spark, golden, work_dir):
    root, blocklist = golden
    # A made-up mirror laid out as the dump site: base/YYYY/YYYY-MM/file.
    mirror = os.path.join(work_dir, "mirror")
    os.makedirs(os.path.join(mirror, "2021", "2021-06"))
    with open(os.path.join(mirror, "2021", "2021-06", "pageviews-20210601-020000.gz"), "wb") as out:
        out.write(gzip.compress(b"en Late 4 0\n"))
    result = run_store(spark, root, start_date="20210531", start_hour=23, end_date="20210601", end_hour=3,
                       blocklist_path=blocklist, n=2, base_url=f"file://{mirror}/", wait_seconds=0)
    assert result.missing.count() == 0
    assert os.path.exists(os.path.join(root, "landing", "pageviews-20210601-020000.gz"))
    assert _report(root, "20210601_2") == "page,domain,total_page_count\nLate,en,4\n"
    assert PageStore(spark, root).ledger().count() == 4
