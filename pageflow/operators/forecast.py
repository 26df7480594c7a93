"""Next-day hourly views per domain from the loaded history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.operators.ranking import loaded_facts

HALF_LIFE_DAYS = 7


def hourly_views_forecast(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Weighted mean forecast for the day after the last loaded date.

    For each domain and hour of day, the forecast is the mean of that hour's
    views over all loaded days, where a day's weight halves with every
    ``HALF_LIFE_DAYS`` of age.  An hour that was loaded but held no rows for
    the domain counts as zero, so every domain has a row for each hour of day
    that was ever loaded.

    Columns: domain, date (forecast day, YYYYMMDD), hour, forecast_views,
    n_days (loaded days behind the mean).
    """
    day = F.to_date(F.col("date").cast("string"), "yyyyMMdd")
    last = ledger.agg(F.max(day).alias("last_day"))
    loaded = ledger.select("date", "hour").distinct().join(last, F.lit(True)).select(
        "date", "hour", F.date_format(F.date_add("last_day", 1), "yyyyMMdd").cast("int").alias("target"),
        F.pow(F.lit(0.5), F.date_diff("last_day", day) / HALF_LIFE_DAYS).alias("weight"))
    per_hour = loaded.groupBy("hour", "target").agg(
        F.sum("weight").alias("total_weight"), F.count(F.lit(1)).alias("n_days"))
    hourly = loaded_facts(facts, ledger).groupBy("domain", "date", "hour").agg(
        F.sum(F.col("page_view_count").cast("bigint")).alias("views"))
    sums = hourly.join(loaded, ["date", "hour"]).groupBy("domain", "hour").agg(
        F.sum(F.col("views") * F.col("weight")).alias("views"))
    grid = sums.select("domain").distinct().withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).join(per_hour, "hour")
    return grid.join(sums, ["domain", "hour"], "left").select(
        "domain", F.col("target").alias("date"), "hour",
        (F.coalesce("views", F.lit(0)) / F.col("total_weight")).alias("forecast_views"), "n_days")
