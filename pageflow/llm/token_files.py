"""Corpora as flat files of token ids that training jobs map into memory.

A folder holds one `.ids` file of unsigned little-endian integers per range of documents, an
`.offsets` file beside it with the 64-bit place in it where each document begins (and the end
of the last), a `.documents` file with their 64-bit ids, and a table `manifest` of the files.
Documents are in ascending order across the files.  The ids before a file, its base, come
from prefix sums over the files' sizes, so no task needs to know another's.

A task writes under names of its own, and the manifest lists only the files of tasks that
succeeded; a repeated task never touches what another wrote.

A null text counts as an empty one and gets only the end id.  Rows without an id come first,
under the number `NO_ID`, and are read back without one.  Repeated rows are written one by one.
An empty table gives an empty manifest.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.llm.bpe import byte_characters
from pageflow.llm.files import create, open_mapped

CACHED_WORDS = 1_200_000
READ_IDS = 1 << 22
# Characters that normalising leaves alone and that have one lower-case form: Latin letters and
# marks up to U+017F without white space, controls and the dotted capital I.
PLAIN = regex.compile("[!-~¡-¬®-įı-ſ]+")
BYTE_CHARACTERS = {byte: character for character, byte in byte_characters().items()}
LONG_WORD = 100
NO_ID = -(1 << 63)


class WordEncoder(dict):
    """Ids of each word as bytes, by the tokenizers library.

    For tokenizers that drop white space: a text's ids are those of its words.  Words of plain
    characters are cut by the tokenizer's own pattern, and those pieces are words as well.  The
    library's model gets the pieces, and the library all other words, each once while it is kept.
    """

    def __init__(self, definition: str, dtype: str):
        """`definition` is the text of the tokenizer's JSON file."""
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # one core to a task
        from tokenizers import Tokenizer

        self.tokenizer, self.code = Tokenizer.from_str(definition), np.dtype(dtype).char
        self.model = self.tokenizer.model
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(definition)
        self.special = [token["content"] for token in rules["added_tokens"]]
        cut = [step["pattern"]["Regex"] for step in rules["pre_tokenizer"].get("pretokenizers", ())
               if step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"]]
        lower = {"type": "Lowercase"} in (rules["normalizer"] or {}).get("normalizers", ())
        self.pattern = regex.compile(cut[0]) if len(cut) == 1 and lower else None

    def packed(self, ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}{self.code}", *ids)

    def piece(self, piece: str) -> bytes:
        """Ids of a piece, by the tokenizer's model alone, which reads bytes as characters."""
        text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = self.packed([token.id for token in self.model.tokenize(text)])
        if len(piece) <= LONG_WORD:
            self[piece] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if self.pattern and PLAIN.fullmatch(word) and not any(s in word for s in self.special):
            ids = b"".join([self.get(piece) or self.piece(piece) for piece in self.pattern.findall(word.lower())])
        else:
            ids = self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONG_WORD:      # texts without spaces would fill the memory
            self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as bytes."""
        for text in texts:
            if len(self) > CACHED_WORDS:
                self.clear()
            yield b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(definition: str, dtype: str) -> WordEncoder:
    """This process's encoder: the words it has met serve later tasks too."""
    return WordEncoder(definition, dtype)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                 id: str = "doc_id", text: str = "text", dtype: str = "<u2") -> DataFrame:
    """Encode `docs` into files in a new `folder`, and return its manifest.

    `dtype` must hold every id: "<u2" for vocabularies up to 65,536, else "<u4".
    No other id may be `NO_ID`.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        encoder, end = word_encoder(tokenizer.value, dtype), np.array(end_id, dtype=dtype).tobytes()
        width, documents, places = np.dtype(dtype).itemsize, 0, 0
        files = None
        for batch in batches:
            if not len(batch):
                continue
            files = files or [create(f"{folder}/{name}.{kind}") for kind in ("ids", "offsets", "documents")]
            encoded = [ids + end for ids in encoder.encode(batch["text"].tolist())]
            lengths = np.array([len(ids) // width for ids in encoded], dtype="<i8")
            files[0].write(b"".join(encoded))
            files[1].write((places + np.cumsum(lengths) - lengths).astype("<i8").tobytes())
            files[2].write(batch["id"].to_numpy(dtype="<i8").tobytes())
            documents, places = documents + len(batch), places + int(lengths.sum())
        if files:
            files[1].write(np.array(places, dtype="<i8").tobytes())
            for file in files:
                file.close()
            yield pd.DataFrame({"part": [part], "name": name, "documents": documents, "ids": places})

    rows = docs.select(F.coalesce(F.col(f"`{id}`").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(f"`{text}`").alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    written = rows.mapInPandas(write, "part int, name string, documents long, ids long").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = written.select("part", "name", "documents", "ids", F.lit(dtype).alias("dtype"), F.coalesce(
        F.sum("ids").over(before), F.lit(0)).alias("base"))
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Columns id, start (ids of all documents before it) and ids, a binary of `<u4` integers."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples():
                path, width = f"{folder}/{file.name}", np.dtype(file.dtype).itemsize
                with open_mapped(f"{path}.offsets") as a, open_mapped(f"{path}.documents") as b:
                    offsets = np.frombuffer(a.read_buffer(), dtype="<i8")
                    documents = np.frombuffer(b.read_buffer(), dtype="<i8")
                with open_mapped(f"{path}.ids") as ids:
                    first = 0
                    while first < len(documents):
                        # At least one document, and more while they stay under READ_IDS ids.
                        end = max(int(np.searchsorted(offsets, offsets[first] + READ_IDS)) - 1, first + 1)
                        end = min(end, len(documents))
                        ids.seek(int(offsets[first]) * width)
                        block = np.frombuffer(ids.read_buffer(int(offsets[end] - offsets[first]) * width),
                                              dtype=file.dtype).astype("<u4")
                        cuts = offsets[first:end + 1] - offsets[first]
                        yield pd.DataFrame({
                            "id": documents[first:end], "start": file.base + offsets[first:end],
                            "ids": [block[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})
                        first = end

    manifest = spark.read.parquet(f"{folder}/manifest").select("name", "dtype", "base")
    files = manifest.repartition(max(manifest.count(), 1), "name")
    return files.mapInPandas(read, "id long, start long, ids binary").withColumn(
        "id", F.when(F.col("id") != NO_ID, F.col("id")))
