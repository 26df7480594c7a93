"""Context-tree weighting against the recursion it is defined by."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pageflow.llm import bytes_model
from pageflow.llm.bytes_model import DEPTH
from pageflow.llm.hashes import mix


def bits(data):
    """Context, bits of the byte so far and next bit, for every bit of a text."""
    data = b"\n" * DEPTH + data
    for i in range(DEPTH, len(data)):
        for k in range(8):
            yield data[i - DEPTH:i], (1 << k) | data[i] >> (8 - k), data[i] >> (7 - k) & 1


def weighted(counts, context, prefix):
    """Log of the weighted probability of the node whose context is `context`."""
    own = [sum(n for (c, p, b), n in counts.items() if p == prefix and b == bit
               and c.endswith(context)) for bit in (0, 1)]
    estimate = (math.lgamma(own[0] + 0.5) + math.lgamma(own[1] + 0.5)
                - math.lgamma(sum(own) + 1) - math.log(math.pi))
    if len(context) == DEPTH or not sum(own):
        return estimate
    below = {c[DEPTH - len(context) - 1:] for c, p, _ in counts if p == prefix and c.endswith(context)}
    below = sum(weighted(counts, c, prefix) for c in below)
    return math.log(0.5) + max(estimate, below) + math.log1p(math.exp(-abs(estimate - below)))


def normal(text):
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def test_scores_match_the_definition(spark):
    learned = ["the cat sat", "The  hat\n", "", None, "a cat é"]
    scored = ["the rat", None, "zzz é", "the rat"]
    docs = spark.createDataFrame(
        [(i, t, i < len(learned)) for i, t in enumerate(learned + scored)],
        "doc_id long, text string, score boolean")
    got = {r["doc_id"]: r for r in bytes_model.score(docs, "doc_id", "text", F.col("score")).collect()}
    counts = Counter(x for t in learned for x in bits(normal(t)))
    tokens = Counter(w for t in learned for w in normal(t).split() + [b"\n"])
    by_prefix = defaultdict(Counter)
    for x, n in counts.items():
        by_prefix[x[1]][x] = n
    for i, text in enumerate(scored, len(learned)):
        total = 0.0
        for x in bits(normal(text)):
            tree = by_prefix[x[1]]
            total += weighted(tree + Counter([x]), b"", x[1]) - weighted(tree, b"", x[1])
        assert got[i]["score"] == pytest.approx(total / math.log(10), rel=1e-6)
        words = normal(text).split() + [b"\n"]
        base = sum(math.log10((tokens[w] + 1) / (tokens.total() + len(tokens) + 1)) for w in words)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (
            len(words), sum(w in tokens for w in words), tokens.total())


def test_more_passes_and_longer_texts_change_nothing(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["ab", "abc", "Cde", "é"]) for _ in range(rng.randrange(200)))
             for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(
        spark.createDataFrame([(0, texts[0])], "doc_id long, text string"))
    whole = sorted(map(tuple, bytes_model.score(docs, "doc_id", "text", F.col("doc_id") > 5).collect()))
    monkeypatch.setattr(bytes_model, "PART_ROWS", 60)
    monkeypatch.setattr(bytes_model, "BLOCK", 64)
    parts = sorted(map(tuple, bytes_model.score(docs, "doc_id", "text", F.col("doc_id") > 5).collect()))
    assert len(whole) == 31
    for a, b in zip(whole, parts):
        assert a == pytest.approx(b)


def test_opened_tables_stay_in_their_files(spark):
    keys = mix(np.arange(5000, dtype=np.uint64))
    table = spark.createDataFrame(pd.DataFrame({"hash": keys.view(np.int64), "value": np.arange(5000, dtype=np.float32)}))
    table = bytes_model.Values(bytes_model.write_slices(table, 1)[0])
    assert not any(array.flags.owndata for index, values in table.slices for array in (index.keys, index.starts, values))
    values, found = table.look_up(np.append(keys, np.uint64(1)))
    assert values[:5000].tolist() == list(range(5000)) and found.tolist() == [True] * 5000 + [False]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bytes_model.score(docs, "doc_id", "text", F.lit(True)).count() == 0
