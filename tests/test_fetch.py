"""Downloads: retries, truncated streams and file:// sources."""

import gzip
import io
import os
import sys

from pyspark import cloudpickle

from pageflow.sources.fetch import fetch_files

# The openers below run on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GOOD_BODY = gzip.compress(b"en Page 1 0\n")


class Reply(io.BytesIO):
    status = 200


def flaky_opener(url, timeout):
    """Fails until a marker file records two earlier attempts, then succeeds."""
    marker = url.split("://", 1)[1] + ".tries"
    tries = int(open(marker).read()) if os.path.exists(marker) else 0
    with open(marker, "w") as out:
        out.write(str(tries + 1))
    if tries < 2:
        raise ConnectionResetError("connection reset")
    return Reply(GOOD_BODY)


def truncated_opener(url, timeout):
    # A made-up reply whose gzip body is deliberately cut short.
    return Reply(GOOD_BODY[:-6])


def refused_opener(url, timeout):
    reply = Reply(b"")
    reply.status = 503
    return reply


def _fetch(spark, work_dir, opener, name="pageviews-20210601-000000.gz"):
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing, exist_ok=True)
    manifest = spark.createDataFrame([(name, f"test://{work_dir}/{name}")], "file_name string, url string")
    row = fetch_files(manifest, landing, wait_seconds=0, opener=opener).first()
    return row, sorted(os.listdir(landing))


def test_retry_after_two_failures_lands_the_file(spark, work_dir):
    row, landed = _fetch(spark, work_dir, flaky_opener)
    assert (row["ok"], row["attempts"], row["error"]) == (True, 3, None)
    assert landed == ["pageviews-20210601-000000.gz"]


def test_truncated_gzip_never_lands(spark, work_dir):
    row, landed = _fetch(spark, work_dir, truncated_opener)
    assert (row["ok"], row["attempts"]) == (False, 4)
    assert "truncated" in row["error"]
    assert not [n for n in landed if not n.startswith(".")]


def test_status_other_than_200_fails(spark, work_dir):
    row, landed = _fetch(spark, work_dir, refused_opener)
    assert (row["ok"], row["attempts"]) == (False, 4)
    assert "503" in row["error"]


def test_file_urls_are_fetched(spark, work_dir):
    source = os.path.join(work_dir, "mirror")
    os.makedirs(source)
    with open(os.path.join(source, "pageviews-20210601-010000.gz"), "wb") as out:
        out.write(GOOD_BODY)
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing)
    manifest = spark.createDataFrame(
        [("pageviews-20210601-010000.gz", f"file://{source}/pageviews-20210601-010000.gz"),
         ("pageviews-20210601-020000.gz", f"file://{source}/pageviews-20210601-020000.gz")],
        "file_name string, url string")
    rows = {r["file_name"]: (r["ok"], r["attempts"], r["n_bytes"])
            for r in fetch_files(manifest, landing, wait_seconds=0).collect()}
    assert rows == {"pageviews-20210601-010000.gz": (True, 1, len(GOOD_BODY)),
                    "pageviews-20210601-020000.gz": (False, 4, None)}
    with open(os.path.join(landing, "pageviews-20210601-010000.gz"), "rb") as f:
        assert f.read() == GOOD_BODY
