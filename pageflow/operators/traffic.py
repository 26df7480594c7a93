"""Traffic views over the fact table for dashboards and gap hunting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.names import dump_file_name, report_name
from pageflow.operators.dumps import list_landed_files
from pageflow.operators.ranking import hour_range_filter, loaded_facts, total_views
from pageflow.operators.requests import existing_reports, expand_hours


def domain_hour_totals(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Views, rows and distinct pages per domain and loaded hour."""
    return loaded_facts(facts, ledger).groupBy("date", "hour", "domain").agg(
        total_views().alias("total_views"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("page").alias("n_pages"))


def page_hourly_series(facts: DataFrame, ledger: DataFrame, domain: str = "en",
                       page: str = "Main_Page") -> DataFrame:
    """Hourly views of one page in one domain over every ledger hour, zeros included."""
    hours = ledger.select("date", "hour").distinct()
    views = (
        facts.where((F.col("domain") == domain) & (F.col("page") == page))
        .groupBy("date", "hour").agg(total_views().alias("views"))
    )
    return hours.join(views, ["date", "hour"], "left").select(
        "date", "hour", F.coalesce("views", F.lit(0).cast("bigint")).alias("views"))


def orphan_fact_hours(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Hours holding fact rows but no ledger row: date, hour, n_rows, total_views."""
    per_hour = facts.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"), total_views().alias("total_views"))
    return per_hour.join(ledger.select("date", "hour"), ["date", "hour"], "left_anti")


def hour_coverage(spark: SparkSession, listing: DataFrame, ledger: DataFrame, facts: DataFrame,
                  start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per hour of ``[start, end)``: landed, in_ledger, fact_rows and reported."""
    n_hours = int((end - start).total_seconds() // 3600)
    span = spark.createDataFrame([(start, n_hours)], "range_start timestamp_ntz, n_hours int")
    hours = expand_hours(span).withColumn("file_name", dump_file_name(F.col("date"), F.col("hour"))).withColumn(
        "report_name", report_name(F.col("date"), F.col("hour")))
    landed = list_landed_files(listing).select("file_name").distinct().withColumn("landed", F.lit(True))
    loaded = ledger.select("file_name").distinct().withColumn("in_ledger", F.lit(True))
    rows = facts.where(hour_range_filter(start, end)).groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    reported = existing_reports(listing).withColumn("reported", F.lit(True))
    return (
        hours.join(landed, "file_name", "left")
        .join(loaded, "file_name", "left")
        .join(rows, ["date", "hour"], "left")
        .join(reported, "report_name", "left")
        .select("hour_start",
                F.coalesce("landed", F.lit(False)).alias("landed"),
                F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
                F.coalesce("fact_rows", F.lit(0).cast("bigint")).alias("fact_rows"),
                F.coalesce("reported", F.lit(False)).alias("reported"))
    )
