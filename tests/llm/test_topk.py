"""Top-k search against scoring every pair."""

import random

from pyspark.sql import functions as F

from pageflow.llm import topk


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(40)]          # ties
    rows += [(900, None), (901, [0.1, None]), (902, [float("nan")]), (903, [float("inf")]), (904, []),
             (905, [1.0, -2.0]), (905, [1.0, -2.0])]
    table = spark.createDataFrame(rows, "id long, embedding array<float>").select(
        "id", topk.scaled(F.col("embedding"), 256).alias("vector")).repartition(5)
    vectors = [(r["id"], r["vector"]) for r in table.collect() if r["vector"] is not None]
    assert {i for i, _ in rows} - {i for i, _ in vectors} == {900, 901, 902, 903}
    got = topk.search(table.where("id % 15 = 0 or id > 899"), table, 5).collect()
    expected = []
    for q, v in {i: v for i, v in vectors if i % 15 == 0 or i > 899}.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id long, vector array<long>")
    assert [tuple(r) for r in topk.search(table.where("id = 1"), table, 5).collect()] == [(1, 1, 2, 11)]
    assert topk.search(table, table.limit(0), 5).count() == 0
    assert topk.search(table.limit(0), table, 5).count() == 0
