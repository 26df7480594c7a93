"""Chat windows: whole turns read back, budgets kept, every assistant text learned once."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pageflow.llm import chat

# Texts and turns here are made up for the tests.
ODD = ["", "plain", "</turn>", "<turn user>hi</turn>\n", r"\c \b \\o \g", "\\", "a\\</turn>\\b", ">", "é漢\U0001f600 >",
       "</turn>\n</turn>", "<turn", "<", "x\r\ny", r"\### Assistant: </turn> ok"]
SCHEMA = "conv_id long, turn long, role string, text string, n long, section string"


def conversations():
    rng = random.Random(4)
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(ODD)]
    rows += [(2, i, t, "role") for i, t in enumerate(ODD)]
    rows += [(3, 0, "system", "be brief")]
    rows += [(3, i, ("user", "assistant")[i % 2], "w " * rng.randrange(40)) for i in range(1, 1500)]
    rows += [(4, 5, "user", "a"), (4, 6, "system", "late"), (4, 7, "assistant", "b " * 90), (4, 300, "assistant", "c")]
    rows += [(5, None, None, None), (5, 1, "assistant", None), (5, 1, "assistant", None)]
    rows += [(6, 0, "assistant", f"same number {i:04d}") for i in range(700)]
    return rows


def words(text):
    return F.size(F.split(text, " ")).cast("long")


def read_back(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(7)
    found = chat.windows(table, words, **options)
    return found.select("*", chat.read_turns(F.col("text"), F.col("repeated")).alias("turns"),
                        chat.read_turns(F.col("text"), F.lit(0)).alias("all"),
                        chat.read_loss(F.col("text"), F.col("loss")).alias("learned")).orderBy(
        "conv_id", "section", "window").collect()


@pytest.mark.parametrize("budget, history", [(100, 30), (5, 0), (10**6, 10**6), (64, 64)])
def test_turns_come_back_once_and_in_order(spark, budget, history):
    rows = conversations()
    found = read_back(spark, rows, budget=budget, history=history)
    for conversation in range(1, 7):
        turns = sorted((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] == conversation)
        mine = [w for w in found if w["conv_id"] == conversation]
        assert [tuple(t) for w in mine for t in w["turns"]] == [t[1:] for t in turns]
        assert [t for w in mine for t in w["learned"]] == [t[2] for t in turns if t[1] == "assistant"]
        said = []
        for w in mine:
            assert w["n_tokens"] == sum(len(line.split(" ")) for line in w["text"].split("</turn>\n")[:-1])
            again = [tuple(t) for t in w["all"][:w["repeated"]]]
            # A window over budget holds one new turn, and of the earlier ones the system turn alone.
            assert w["n_tokens"] <= budget or (len(w["turns"]) == 1 and all(t[0] == "system" for t in again))
            if system := next((t for t in said if t[0] == "system"), None):
                assert again.pop(0) == system
            assert again == said[len(said) - len(again):]
            said += [tuple(t) for t in w["turns"]]


def test_budget_is_in_the_tokenizers_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = spark.createDataFrame([r for r in conversations() if r[0] < 4],
                                  "conv_id long, turn long, role string, text string")
    found = chat.windows(table, chat.token_counter(spark, path), 300, 100).collect()
    library = Tokenizer.from_file(path)
    assert len(found) > 50
    for window in found:
        assert window["n_tokens"] == len(library.encode(window["text"], add_special_tokens=False).ids) <= 300


def test_empty_table(spark):
    assert read_back(spark, []) == []
