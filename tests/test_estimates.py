"""Jobs without a SQL statement, checked against exact or brute-force answers."""

import os
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pageflow import jobs
from pageflow.operators import approx
from pageflow.operators.forecast import hourly_views_forecast
from pageflow.schemas import FACT, LEDGER


@pytest.fixture(scope="module")
def facts_pdf(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "sf0.001", "page_view_facts.parquet"))


def test_distinct_pages_within_five_percent(spark, data_dir, facts_pdf):
    got = {(r["date"], r["domain"]): r["distinct_pages"]
           for r in jobs.approx_distinct_pages(spark, os.path.join(data_dir, "sf0.001")).collect()}
    exact = facts_pdf.groupby(["date", "domain"])["page"].nunique().to_dict()
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, data_dir, facts_pdf):
    rows = jobs.approx_view_quantiles(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert {r["domain"] for r in rows} == set(facts_pdf["domain"])
    for r in rows:
        values = sorted(facts_pdf.loc[facts_pdf["domain"] == r["domain"], "page_view_count"])
        n = len(values)
        for q, value in ((0.5, r["p50"]), (0.99, r["p99"])):
            below = sum(v < value for v in values)
            at_most = sum(v <= value for v in values)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_top_pages_are_exact_for_small_domains(spark, data_dir, facts_pdf):
    got = {(r["domain"], r["page"]): r["estimated_total"]
           for r in jobs.approx_top_pages(spark, os.path.join(data_dir, "sf0.001")).collect()}
    totals = facts_pdf.groupby(["domain", "page"])["page_view_count"].sum().reset_index()
    totals = totals.sort_values(["domain", "page_view_count", "page"], ascending=[True, False, True])
    exact = {(d, p): t for d, p, t in totals.groupby("domain").head(25).itertuples(index=False)}
    assert got == exact


def test_top_pages_of_crowded_domains_stay_within_their_bounds(spark, monkeypatch):
    """Made-up domains with far more pages than a summary holds, merged every few batches."""
    monkeypatch.setattr(approx, "BUFFER_BYTES", 20_000)
    rng, pages, n = random.Random(1), 50, 5
    rows = [(20240101, 0, domain, f"p{int(rng.paretovariate(0.4)) % 5000}", rng.choice([0, 1, 1, 2, 30]))
            for domain in ("en", "de") for _ in range(20_000)] + [(20240101, 0, "en", "p1", -7), (20240101, 0, "fr", "A", 0)]
    facts = spark.createDataFrame(rows, FACT).repartition(6)
    views = facts.select("domain", "page", F.col("page_view_count").cast("bigint").alias("views"))
    true, weight = Counter(), Counter()
    for _, _, domain, page, count in rows:
        true[domain, page] += count
        weight[domain] += max(count, 0)
    summaries = approx.page_summaries(views.where("views > 0"), pages).collect()
    assert len(summaries) <= 6 * 2 * pages < len(true) / 4
    got = {(r["domain"], r["page"]): r["estimated_total"]
           for r in approx.approx_top_pages(facts, n, pages).collect()}
    assert got["fr", "A"] == 0
    for (domain, page), total in got.items():
        assert true[domain, page] - weight[domain] / (pages + 1) <= total <= true[domain, page]
    for domain in ("en", "de"):
        totals = sorted((t for (d, _), t in true.items() if d == domain), reverse=True)
        surely = {key for key, t in true.items()
                  if key[0] == domain and t > totals[n - 1] + weight[domain] / (pages + 1)}
        assert surely and surely <= set(got)


def test_forecast_matches_brute_force(spark):
    # Made-up history: two domains over three loaded days, one hour left unloaded.
    rows, ledger = [], []
    for day in (20240101, 20240102, 20240103):
        for hour in (0, 1):
            if (day, hour) == (20240102, 1):
                continue
            ledger.append((f"pageviews-{day}-{hour:02d}0000.gz", day, hour))
            rows.append((day, hour, "en", "A", day % 100 + hour))
            if hour == 0 and day != 20240103:
                rows.append((day, hour, "de", "B", 10))
    rows.append((20240102, 1, "en", "Unloaded", 1000))
    got = {(r["domain"], r["hour"]): (r["date"], round(r["forecast_views"], 6), r["n_days"])
           for r in hourly_views_forecast(spark.createDataFrame(rows, FACT),
                                          spark.createDataFrame(ledger, LEDGER)).collect()}
    w = [0.5 ** (age / 7) for age in range(3)]
    assert got == {
        ("en", 0): (20240104, round((1 * w[2] + 2 * w[1] + 3) / (w[2] + w[1] + 1), 6), 3),
        ("en", 1): (20240104, round((2 * w[2] + 4) / (w[2] + 1), 6), 2),
        ("de", 0): (20240104, round(10 * (w[2] + w[1]) / (w[2] + w[1] + 1), 6), 3),
        ("de", 1): (20240104, 0.0, 2),
    }


def test_ensure_tables_keeps_existing_tables(spark, data_dir):
    rows = {r["table"]: r for r in jobs.ensure_tables(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert set(rows) == {"fact", "versions", "hour_totals", "ledger", "blocklist"}
    assert all(r["created_first"] and not r["created_again"] for r in rows.values())
    facts = pd.read_parquet(os.path.join(data_dir, "sf0.001", "page_view_facts.parquet"))
    assert rows["fact"]["n_rows"] == len(facts)
