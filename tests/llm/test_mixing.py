"""Mixing: targets against sharing step by step, and sources near their targets."""

import random

import pytest
from pyspark.sql import functions as F

from pageflow.llm import mixing

CYCLE = (5, 2, 1)


def shared_targets(sizes, most=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: CYCLE[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in above or set(open_):
            target[s] = most * sizes[s] if above else unit * weight[s]
            left -= target[s]
            open_.remove(s)
    return target


def test_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["b", "b", "b", "b", "a", "Ä", "z", None]), " w" * int(rng.paretovariate(0.9) * 9))
            for i in range(3000)]
    rows += [(3000, "empty", None), (3001, "empty", ""), (3002, "tiny", "x"), (3003, "b", " ")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = mixing.cycled_weights(docs, "source", CYCLE)
    sized = docs.withColumn("size", F.size(F.expr("filter(split(coalesce(text, ''), ' '), x -> x <> '')")).cast("long"))
    got = mixing.with_copies(sized, weights, "doc_id", "source", "size", "m").collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["m"]["copies"]
        assert 0 <= r["m"]["copies"] <= 3
    for source, target in shared_targets(sizes).items():
        row = next(r for r in got if r["source"] == source)["m"]
        assert row["target"] == pytest.approx(target) and row["source_size"] == sizes[source]
        assert abs(taken[source] - target) <= max(3, 0.01 * target), source
    again = mixing.with_copies(sized.repartition(7), weights, "doc_id", "source", "size", "m").collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mix_repeats_rows_and_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x y z", 0), (2, "b", " ".join("w" * 60), 0), (2, "b", "v", 0)],
                                 "doc_id long, source string, text string, size int")
    mixed = mixing.mix(docs, mixing.cycled_weights(docs, "source", CYCLE))
    assert mixed.columns == docs.columns
    assert sum(r["doc_id"] == 1 for r in mixed.collect()) == 3
    assert mixing.mix(docs.limit(0), mixing.cycled_weights(docs, "source", CYCLE)).count() == 0
