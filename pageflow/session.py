"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from the
# sizes it measures at run time: a dimension such as the blocklist or the
# ledger is broadcast only while it stays under the broadcast threshold and
# is shuffled otherwise; skewed shuffle partitions are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "pageflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder all executors share, as the cluster names it.

    Jobs that need scratch space (stores built for a one-off run, stream
    checkpoints, lineage cuts) place it under ``spark.checkpoint.dir``.  The
    setting is read from the session and never invented here: on a cluster a
    machine-local folder would not be visible to other executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")
