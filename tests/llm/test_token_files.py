"""Token files: what is read back against the tokenizers library, text by text."""

import os
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

from pageflow.llm import token_files

# Made-up texts with odd white space, special tokens and mixed case.
TEXTS = [None, "", " ", "The Cat's  hat", "a\nb\r\tc\x0bd\x1ce\x85f\xa0g", "é ́ É ΑΣ ΑΣ. İ", "<|endoftext|> x<|startoftext|>y",
         "漢字 123 !?", "long " * 3000, "same", "same", "It's 'S ''s DON'T!'ll x1y22-z_9 <|ENDOFTEXT|> <|endoftext", "w'" * 90,
         "x\x7fy \x01", "".join(map(chr, range(0x21, 0x250))), " ".join(map(chr, range(0x21, 0x250))),
         "ÉCOLE Ünï\xadcode straße ŒUVRE o\u0308 İI ŉ", "Ⅳ² ß ŉ ﬁ"]


@pytest.mark.parametrize("read_ids", [3, 1 << 22])
def test_round_trip(spark, work_dir, monkeypatch, read_ids):
    monkeypatch.setattr(token_files, "READ_IDS", read_ids)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [((i * 7) % len(TEXTS) - 3, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    folder = f"{work_dir}/{uuid.uuid4().hex}"
    token_files.write_tokens(docs, folder, path, end_id=1)
    got = sorted(map(tuple, token_files.read_tokens(spark, folder).collect()))
    library, start = Tokenizer.from_file(path), 0
    assert len(got) == len(rows)
    for (doc_id, text, _), (found, begin, ids) in zip(sorted(rows, key=lambda r: r[0]), got):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found, begin) == (doc_id, start), text
        assert np.frombuffer(bytes(ids), dtype="<u4").tolist() == expected, text
        start += len(expected)


def test_empty_table(spark, work_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{work_dir}/empty", path, end_id=1)
    assert token_files.read_tokens(spark, f"{work_dir}/empty").count() == 0


def test_rows_without_an_id_come_first(spark, work_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "a"), (-5, "b c"), (None, "d")], "doc_id long, text string")
    token_files.write_tokens(docs, f"{work_dir}/no-ids", path, end_id=1)
    found = token_files.read_tokens(spark, f"{work_dir}/no-ids").orderBy("start").collect()
    assert [(r["id"], r["start"], len(r["ids"])) for r in found] == [(None, 0, 8), (None, 2, 8), (-5, 4, 12)]
