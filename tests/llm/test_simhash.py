"""SimHash groups against fingerprints and links computed pair by pair."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pageflow.llm import simhash
from pageflow.llm.components import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    group = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if bin(prints[a] ^ prints[b]).count("1") <= distance and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def made_up_docs():
    """Made-up texts: copies, chains of small edits, empty and odd ones."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "Ünï çödé", "a b c", "a b c d e"]
    for _ in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(40, 400))]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "edit"
    return [(i, t, "x") for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    groups = slow_groups(prints, 4)
    assert {i: r["component_id"] for i, r in got.items()} == groups
    kept = simhash.keep_one_of_each_group(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Fingerprints around few centres, with buckets dealt out in parts of ten rows."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 10)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {}
    for i in range(240):
        value = rng.choice(centres)
        for bit in rng.sample(range(64), rng.randrange(0, 8)):
            value ^= 1 << bit
        prints[value] = value
    signed = [int(np.uint64(v).view(np.int64)) for v in prints]
    links = simhash.close_fingerprints(
        spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = slow_groups(prints, 4)
    groups = {}
    for value, s in zip(prints, signed):
        groups.setdefault(found.get(s, s), set()).add(expected[value])
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len(set(expected.values()))


def test_pivots_save_comparisons_and_lose_no_link():
    """One bucket of random fingerprints and close copies of some."""
    rng = np.random.default_rng(8)
    prints = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    prints[300:] = prints[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    reach = np.sort(np.bitwise_count(prints ^ simhash.PIVOTS[0]).astype(np.int8))
    keys = np.zeros(600, dtype=np.int64)
    compared, all_pairs = (sum(len(first) for first, _ in simhash.pairs_in_reach(keys, reach, far)) for far in (4, 64))
    assert all_pairs == 600 * 599 // 2 and compared < 0.7 * all_pairs
    links = simhash.bucket_links(keys, prints, 4)
    assert sorted((min(a, b), max(a, b)) for a, b in links) == [(i, i + 300) for i in range(300)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(chain).collect()
    assert len(rows) == 301 and {r["component"] for r in rows} == {0}
    assert connected_components(chain.limit(0)).count() == 0


def test_different_texts_with_one_id_or_none_all_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in "abcd"]
    rows = [(None, texts[0], 1), (None, texts[1], 1), (7, texts[2], 1), (7, texts[3], 1), (7, texts[3], 1),
            (8, texts[3], 1), (None, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect())) == sorted(
        [(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3])])
