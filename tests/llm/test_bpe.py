"""Encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pageflow.llm import bpe

# Made-up texts with odd white space, scripts, contractions and special tokens.
TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a\n b", "a \nb", "it's we'll I'D 'twas", "x\t\ty z\n\n\nq",
    "naïve café 漢字 🙂 é", "\x1ca\x1fb\x85c d e", "12 345,67", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
    "z" * 5000, "word, word; (word) word...", "�​\u0000", "The the THE  the\r\nthe",
]


def test_matches_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(9)
    pieces = ["the", " ", " ", "\n", "ing", "é", "'s", "1", "!", "<|endoftext|>", "ß", "　", "漢"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    codec = bpe.build_codec(docs, "text", path, lexicon_words=40)
    encoded = bpe.encode(docs.withColumn("source", F.col("text")), "source", codec, decoded="again")
    assert encoded.columns == ["doc_id", "text", "ids", "again"]
    rows = encoded.withColumn("back", bpe.decode(spark, F.col("ids"), codec)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["again"] == row["back"]
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, repr(row["text"])
        assert row["back"] == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("words", [[], [b""], [b"a"], [b"tops", b"top", b"stops", b"stop", b"taps", b"tap"]])
def test_lexicon_finds_its_words_alone(words):
    lexicon = bpe.Lexicon(bpe.compile_lexicon({w: [len(w), i] for i, w in enumerate(words)}))
    others = [b"b", b"to", b"topsy", b"s", b"ap"]
    known = [np.array([len(word), i], dtype="<u4").tobytes() for i, word in enumerate(words)]
    assert lexicon.find(words + others) == known + [None] * len(others)


def test_suffixes_are_shared():
    words = {a + b"ation": [1] for a in (b"st", b"n", b"r", b"f", b"c")}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(words))
    assert len(lexicon.ends) == 8   # root, after "st", and one chain for "ation"
