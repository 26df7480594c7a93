"""Piece counts against a greedy longest-match tokenizer."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import models

from pageflow.llm import wordpiece


def test_counts_match_greedy_tokenizing():
    rng = random.Random(7)
    for _ in range(60):
        piece = lambda: "".join(rng.choice("abé") for _ in range(rng.randrange(1, 5)))
        first, further = ({piece() for _ in range(rng.randrange(1, 12))} for _ in range(2))
        vocabulary = {p: i for i, p in enumerate(["[UNK]", *first, *("##" + p for p in further)])}
        greedy = models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=1000)
        counter = wordpiece.PieceCounter(first, further)
        for _ in range(80):
            word = "".join(rng.choice("abé") for _ in range(rng.randrange(1, 12)))
            tokens = [t.value for t in greedy.tokenize(word)]
            assert counter[word.encode()] == (0 if tokens == ["[UNK]"] else len(tokens)), word


def test_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    first, further = wordpiece.sentencepiece_vocabulary(path)
    texts = [None, "", " \n", "the", "the the\nça \U00012000 word", "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [tuple(r["c"]) for r in docs.orderBy("doc_id").select(
        wordpiece.count_pieces(spark, F.col("text"), first, further).alias("c")).collect()]
    assert got[:4] == [(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 1, 0)]
    assert got[4][0] == 5 and got[4][2] == 1 and got[5][1] > 1000
