"""Language identification: held-out accuracy, exact probabilities and odd texts."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pageflow.llm import language
from pageflow.llm.hashes import SortedHashes, mix

# Made-up syllables, some of them common to all three languages.
SYLLABLES = {"aa": "ka lo mi ru te an", "bb": "sch ei ung ge te an", "cc": "äo ñi çu êt te an"}


def made_up_text(lang, rng, words):
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4)))
                    for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(lang, rng, rng.randrange(8, 60)), lang)
            for i, lang in enumerate(rng.choices(sorted(SYLLABLES), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 3 <> 1").unionByName(
        spark.createDataFrame([(0, None, "aa"), (0, "x", None)], docs.schema)))
    odd = [(1000, None), (1001, ""), (1002, "12 !?"), (1003, "ЖЩЮЯ ЖЩЮЯ " * 20),
           (1004, "sch" + "ei" * 300_000)]
    held_out = docs.where("doc_id % 3 = 1").select("doc_id", "text").union(
        spark.createDataFrame(odd, "doc_id long, text string"))
    got = {r["doc_id"]: r["p"] for r in held_out.select("doc_id", language.identify(
        spark, F.col("text"), model).alias("p")).collect()}
    right = [got[i]["lang"] == lang for i, _, lang in rows if i % 3 == 1]
    assert np.mean(right) > 0.98
    assert np.mean([got[i]["accepted"] for i, *_ in rows if i % 3 == 1]) > 0.99
    assert all(0 <= p["score"] <= 1 for p in got.values())
    for i in (1000, 1001, 1002):
        assert tuple(got[i]) == ("und", 0.0, False)
    assert not got[1003]["accepted"] and got[1004]["lang"] == "bb"


def test_copies_do_not_fill_the_sample(spark):
    rng = random.Random(3)
    texts = {lang: [made_up_text(lang, rng, 30) for _ in range(60)] for lang in ("aa", "bb")}
    docs = spark.createDataFrame([(t, lang) for lang in texts for t in texts[lang]],
                                 "text string, lang string")
    first = docs.where("lang = 'aa'").orderBy(F.xxhash64("text")).limit(1)
    copies = first.crossJoin(spark.range(200)).select("text", "lang")
    alone, crowded = (language.fit_languages(d, sample_rows=50) for d in (docs, docs.union(copies)))
    assert np.array_equal(alone.keys, crowded.keys) and np.array_equal(alone.logs, crowded.logs)
    assert np.allclose(alone.limit, crowded.limit)


def test_one_junk_text_does_not_let_foreign_texts_pass(spark):
    rng = random.Random(4)
    counts, labelled = [], [(lang, "ЖЩЮЯ " * 400) for lang in ("aa", "bb")]
    for lang in ("aa", "bb"):
        sequences, n = np.unique(language.packed([made_up_text(lang, rng, 9000)], [0])[0], return_counts=True)
        counts.append(pd.DataFrame({"lang": lang, "sequence": sequences.view(np.int64), "n": n}))
        labelled += [(lang, made_up_text(lang, rng, rng.randrange(8, 60))) for _ in range(500)]
    model = language.Identifier(language.calibrate(
        language.combine(pd.concat(counts)), spark.createDataFrame(labelled, "lang string, text string")))
    own = [made_up_text(lang, rng, rng.randrange(8, 60)) for lang in ("aa", "bb") for _ in range(200)]
    foreign = ["жлю мяк рос тив " * 10, "ñi çu êt äo çuñi " * 9]
    assert model.identify(own)["accepted"].mean() > 0.99
    assert not model.identify(foreign)["accepted"].any()


def test_no_labelled_text(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.fit_languages(docs) is None
    assert docs.select(language.identify(spark, F.col("text"), None)["lang"]).first()[0] == "und"


def test_probabilities_of_a_context_sum_to_one():
    rng = random.Random(2)
    parts = [made_up_text(lang, rng, 300) for lang in sorted(SYLLABLES)]
    counts = []
    for lang, part in zip(sorted(SYLLABLES), parts):
        sequences, n = np.unique(language.packed([part], [0])[0], return_counts=True)
        counts.append(pd.DataFrame({"lang": lang, "sequence": sequences.view(np.int64), "n": n}))
    model = language.Identifier(language.combine(pd.concat(counts)))
    alphabet = np.unique(language.last(language.packed(parts, [0] * len(parts))[0], 1))
    for context in (" ka", "sch", "xyz", "te "):
        before = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        total = np.exp(model.log_probabilities(np.uint64(before) | alphabet)).sum(axis=0)
        # The rest is left to characters never seen.
        assert np.all(total < 1) and np.all(total > 0.9)


def test_sorted_hashes_find_what_they_hold():
    keys = np.unique(mix(np.arange(0, 5000, 2, dtype=np.uint64)))
    at = SortedHashes(keys).find(mix(np.arange(5000, dtype=np.uint64)))
    assert np.all(at[1::2] == -1)
    assert np.all(keys[at[::2]] == mix(np.arange(0, 5000, 2, dtype=np.uint64)))
    assert SortedHashes(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_cutting_a_text_changes_nothing(monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcİé漢   .,!?\n") for _ in range(400)), "a" * 50, "..." * 30, None, "x..." + "." * 90 + "y"]

    def read():
        found = {i: [] for i in range(len(texts))}
        for numbers, parts, old in language.pieces(texts):
            for number, part, n in zip(numbers, parts, old):
                found[number] += language.packed([part], [n])[0].tolist()
        return found

    whole = read()
    for size in (1, 7, 64):
        monkeypatch.setattr(language, "PIECE", size)
        assert read() == whole
