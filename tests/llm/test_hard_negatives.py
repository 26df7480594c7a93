"""Hard negatives against scoring every pair."""

import random

import pytest
from pyspark.sql import functions as F

from pageflow.llm import hard_negatives

SCHEMA = "id long, label int, vector array<long>, means string"


def score(a, b):
    return sum(x * y for x, y in zip(a, b))


def every_pair(rows, anchors, positives, negatives, low, high):
    rows = [r for r in rows if None not in r[:3] and None not in r[2]]
    found = []
    for a, label, v in sorted((r[:3] for r in rows if r[0] in anchors), reverse=True):
        if any((a, *other) < (a, label, v) for i, *other in (r[:3] for r in rows) if i == a):
            continue
        scored = sorted((-score(v, w), i, other) for i, other, w, _ in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            hard = [(-t, i) for t, i, other in scored if other != label and low * -s <= 100 * -t <= high * -s]
            found += [(a, p, rank, i, -s, t) for rank, (t, i) in enumerate(hard[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("width, block", [(1, 1000), (7, 4), (64, 1000)])
def test_matches_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", block)
    rng = random.Random(width)
    centres = [[rng.gauss(0, 90) for _ in range(width)] for _ in range(4)]
    rows = [(i, i % 5, [round(c + rng.gauss(0, 60)) for c in centres[i * 7 % 4]], "x") for i in range(500)]
    rows += [(500 + i, i % 3, rows[i][2], "x") for i in range(60)]              # ties
    rows += [(900, 1, None, "x"), (910, None, [1], "x"), (920, 1, [None, 1], "x"), (None, 1, [5], "x"),
             (930, 2, [], "x"), (940, 2, [9], "x"), (950, 3, [40, 2][:width], "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = hard_negatives.mine(table, F.col("id") % 10 == 0, 5, 10, 30, 90).collect()
    expected = every_pair(rows, range(0, 1000, 10), 5, 10, 30, 90)
    assert sorted(map(tuple, found)) == expected and len(expected) > 100


def test_repeated_rows(spark):
    rows = [(0, 2, [9, 9], "x"), (0, 1, [10, 1], "x"), (1, 1, [10, 0], "x"), (2, 2, [5, 0], "x"),
            (2, 2, [5, 0], "x"), (3, 2, [1, 0], "x")]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 100, 50), (0, 1, 2, 2, 100, 50)]


def test_no_rows_anchors_or_matches(spark):
    table = spark.createDataFrame([(1, 1, [1, 2], "x"), (2, 1, [3, 4], "x")], SCHEMA)
    assert hard_negatives.mine(table, F.col("id") == 1).count() == 0
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_the_floats_exact_range(spark):
    big = 1 << 29
    rows = [(0, 1, [big + 1, big, 3], "x"), (1, 1, [big, big, 1], "x")]
    rows += [(i, 2, [big // 2 + i % 7, big // 2 - i % 5, i % 3], "x") for i in range(2, 60)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert sorted(map(tuple, found)) == every_pair(rows, [0], 5, 10, 30, 90)
