"""Quality rules against counts made word by word in Python, and a fit on known classes."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pageflow.llm import quality

# Made-up texts: prose, copies of lines and passages, markup, odd white space, other scripts.
PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", " \t\n ", "one", "a b c d e f g", "a b c d e f g h", PROSE,
    PROSE + " " + PROSE, " ".join(["the"] * 40), "same line\nsame line\n\n \nother\nsame line",
    "x\x0by\x0cz\rq r s", "#*$%&|<> # price$ |", "É" * 30 + " ßtraße 漢字 🙂",
    "p q r s t u v w p q r s t u v w x " * 3, "b " + " ".join("abcdefgh") + " c " + " ".join("abcdefgh"),
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_counts_made_one_by_one(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, words string")
    rows = quality.with_statistics(docs, "text", "stats").orderBy("doc_id").collect()
    assert [r["words"] for r in rows] == ["x"] * len(TEXTS)
    for row, text in zip(rows, TEXTS):
        s = row["stats"]
        assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"],
                s["n_repeat_words"]) == expected(text), text


def made_up_corpus(spark):
    prose = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(80)), lambda i: F.concat(
        F.lit("w"), F.abs(F.xxhash64("doc_id", i) % 5000).cast("string"))), " ")
    return spark.range(400).withColumnRenamed("id", "doc_id").withColumn(
        "text", F.when(F.col("doc_id") % 10 == 0, F.upper(F.regexp_replace(prose, " ", "!! ")))
        .when(F.col("doc_id") % 10 == 1, F.regexp_replace(prose, " ", "### ")).otherwise(prose))


def test_keeps_prose_and_drops_defects(spark):
    kept = {r["doc_id"] for r in quality.keep_good(made_up_corpus(spark)).collect()}
    assert kept == {i for i in range(400) if i % 10 > 1}


@pytest.mark.parametrize("text", [None, "", "short"])
def test_tables_without_votes(spark, text):
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert quality.keep_good(docs).count() == 0
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_plan_has_no_python(spark):
    frame = quality.with_statistics(made_up_corpus(spark), "text", "stats")
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
