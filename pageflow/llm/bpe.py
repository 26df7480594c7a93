"""Byte-pair encoding and decoding with a compiled lexicon.

The words that occur most often in a corpus are encoded once and compiled into a minimal
acyclic transducer: words share prefixes and suffixes, and the numbers along a word's path
add up to its place in a table of token ids.  The lexicon is one flat file, which every
executor gets a copy of and its processes map into memory.  Words that it lacks are encoded
by exact merges, so the lexicon changes the speed of encoding and never its result.

Token strings of special tokens in a text become those tokens.  A null text counts as an
empty one.
"""

from __future__ import annotations

import heapq
import json
import mmap
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pageflow.llm.files import create
from pageflow.llm.hashes import SortedHashes, mix
from pageflow.session import shared_work_dir

# How byte-level vocabularies split text into words; white space is Unicode's.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Single spaces between other characters cut a text at word borders; longer runs don't.
SPACE_RUN = regex.compile(r"\p{White_Space} | \p{White_Space}")
CACHED_CHUNKS = 1_000_000
SLICE_ROWS = 256
LONG_WORD = 100
MERGED_WORDS = 20_000
BLOCK = 1 << 20
NO_MERGE = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    tokens: dict[int, bytes]
    single: dict[int, int]                          # byte -> id
    merges: dict[tuple[int, int], tuple[int, int]]  # pair of ids -> rank and merged id
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read the JSON file of a byte-level BPE tokenizer."""
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        bytes_of, ids = byte_characters(), data["model"]["vocab"]
        tokens = {i: bytes(bytes_of[c] for c in token) for token, i in ids.items()}
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        merges = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges[ids[a], ids[b]] = rank, ids[a + b]
        return cls(tokens | {i: t.encode() for t, i in special.items()},
                   {t[0]: i for i, t in tokens.items() if len(t) == 1}, merges, special)

    def merge_long(self, word: bytes) -> list[int]:
        """Token ids of one word: the earliest learned merge first, from left to right."""
        ids = [self.single[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(ids):
                found = self.merges.get((ids[left], ids[after[left]]))
                if found:
                    heapq.heappush(heap, (found[0], left, found[1]))

        for i in range(len(ids)):
            offer(i)
        while heap:
            rank, i, new = heapq.heappop(heap)
            j = after[i]
            # Skip pairs that an earlier merge has changed.
            if ids[i] < 0 or j >= len(ids) or self.merges.get((ids[i], ids[j])) != (rank, new):
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]


class Merger:
    """Exact merges for many words at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        pairs = np.array(list(vocabulary.merges), dtype=np.uint64).reshape(-1, 2)
        merged = np.array(list(vocabulary.merges.values()), dtype=np.int32).reshape(-1, 2)
        keys = mix(pairs[:, 0] << np.uint64(32) | pairs[:, 1])
        order = np.argsort(keys)
        self.pairs, self.ranks = SortedHashes(keys[order]), np.append(merged[order, 0], NO_MERGE)
        self.merged = np.zeros(int(merged[:, 0].max(initial=0)) + 1, dtype=np.int32)
        self.merged[merged[:, 0]] = merged[:, 1]
        self.single = np.array([vocabulary.single[b] for b in range(256)], dtype=np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = mix(left.ravel().astype(np.uint64) << np.uint64(32) | right.ravel().astype(np.uint64))
        return self.ranks[self.pairs.find(keys)].reshape(left.shape)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as the bytes of 32-bit integers."""
        found: list = [None] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        while order and len(words[order[-1]]) > LONG_WORD:
            i = order.pop()
            found[i] = np.array(self.vocabulary.merge_long(words[i]), dtype=np.int32).tobytes()
        for _, alike in groupby(order, lambda i: len(words[i]).bit_length()):
            rows = list(alike)
            for start in range(0, len(rows), MERGED_WORDS):
                block = rows[start:start + MERGED_WORDS]
                for i, ids in zip(block, self._merge_block([words[i] for i in block])):
                    found[i] = ids
        return found

    def _merge_block(self, words: list[bytes]) -> Iterator[bytes]:
        """One row per word.  In each round every word left makes its next merge."""
        sizes = np.array(list(map(len, words)))
        width = max(int(sizes.max()), 1)
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8)
        ids = np.where(np.arange(width) < sizes[:, None], self.single[data].reshape(-1, width), -1)
        ranks = np.column_stack([self.rank(ids[:, :-1], ids[:, 1:]), np.full(len(words), NO_MERGE, np.int32)])
        rows, final, lengths = np.arange(len(words)), np.empty_like(ids), np.zeros_like(sizes)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            left = best != NO_MERGE
            if not left.all():
                final[rows[~left], :ids.shape[1]], lengths[rows[~left]] = ids[~left], sizes[~left]
                ids, ranks, rows, sizes, at, best = (x[left] for x in (ids, ranks, rows, sizes, at, best))
                if not len(rows):
                    break
            sizes = sizes - 1
            every, columns = np.arange(len(rows)), np.arange(sizes.max())
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            ids[every, at] = self.merged[best]
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.rank(ids[inner, at[inner] - 1], ids[inner, at[inner]])
            inner = np.flatnonzero(at + 1 < ids.shape[1])
            ranks[inner, at[inner]] = self.rank(ids[inner, at[inner]], ids[inner, at[inner] + 1])
            ranks[:, -1] = NO_MERGE
        flat = final[np.arange(width) < lengths[:, None]].tobytes()
        ends = (4 * np.cumsum(lengths)).tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends))


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The transducer of `words` as unsigned 32-bit integers.

    Sorted words are added one by one; what no later word can change is merged with an equal
    state already there, so that suffixes are shared.  An edge carries the number of words
    that sort before those below it.
    """
    states: dict[tuple, int] = {}
    finished: list[tuple[bool, tuple]] = []
    sizes: list[int] = []
    path: list[list] = [[False, []]]   # per open state: ends a word, edges (byte, state)
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, edges = path.pop()
            state = ends, tuple(edges)
            if state not in states:
                states[state] = len(finished)
                finished.append(state)
                sizes.append(ends + sum(sizes[to] for _, to in edges))
            path[-1][1].append((last[len(path) - 1], states[state]))

    for word in sorted(words):
        common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(common)
        path.extend([False, []] for _ in word[common:])
        path[-1][0], last = True, word
    close(0)
    finished.append((path[0][0], tuple(path[0][1])))
    edges = []
    for state, (ends, own) in enumerate(finished):
        skipped = int(ends)
        for byte, to in own:
            edges.append((state << 8 | byte, to, skipped))
            skipped += sizes[to]
    edges.append((len(finished) << 8, 0, 0))   # so that every search ends at an edge
    lengths = [0, *np.cumsum([len(words[w]) for w in sorted(words)], dtype=np.int64).tolist()]
    ids = [i for w in sorted(words) for i in words[w]]
    parts = [[int(e) for e, _ in finished], *zip(*edges), lengths, ids]
    return b"".join(np.array(p, dtype="<u4").tobytes() for p in ([len(p) for p in parts], *parts))


class Lexicon:
    """A compiled lexicon, read in place."""

    def __init__(self, data: bytes | mmap.mmap):
        numbers = np.frombuffer(data, dtype="<u4")
        ends = np.cumsum([6, *numbers[:6]]).tolist()
        self.ends, self.edges, self.targets, self.skips, self.lengths = (
            numbers[a:b] for a, b in zip(ends, ends[1:-1]))
        self.data, self.ids = data, 4 * ends[-2]

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's token ids as the bytes of 32-bit integers, or None if the lexicon lacks it.

        All words take a step at a time; those without an edge for their next byte drop out.
        """
        found: list = [None] * len(words)
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        end = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        at, row = np.append(0, end)[:-1], np.arange(len(words))
        state = np.full(len(words), len(self.ends) - 1, dtype=np.uint32)
        number = np.zeros(len(words), dtype=np.int64)
        while len(row):
            whole = (at == end) & (self.ends[state] == 1)
            places = number[whole]
            for i, a, b in zip(row[whole].tolist(), self.lengths[places].tolist(),
                               self.lengths[places + 1].tolist()):
                found[i] = self.data[self.ids + 4 * a:self.ids + 4 * b]
            row, at, end, state, number = (x[at < end] for x in (row, at, end, state, number))
            wanted = state << np.uint32(8) | text[at]
            edge = np.searchsorted(self.edges, wanted)
            number, state, at = number + self.skips[edge], self.targets[edge], at + 1
            row, at, end, state, number = (
                x[self.edges[edge] == wanted] for x in (row, at, end, state, number))
        return found


def chunks(text: str) -> list[str]:
    """Parts of a text that are encoded one by one: words with the space before them."""
    if SPACE_RUN.search(text):
        return WORDS.findall(text)
    first, *others = text.split(" ")
    return [first, *(" " + part for part in others)] if first else [" " + part for part in others]


class Encoder:
    """Encodes texts, and keeps the token ids of the chunks it has met."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon, self.merger = vocabulary, lexicon, Merger(vocabulary)
        self.known: dict[str, bytes] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(
            vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None

    def learn(self, new: set[str]) -> None:
        """Find the ids of chunks: word by word in the lexicon, the rest by merges."""
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        split = {chunk: WORDS.findall(chunk) for chunk in new}
        words = list({word for parts in split.values() for word in parts})
        encoded = [word.encode() for word in words]
        ids = dict(zip(words, self.lexicon.find(encoded)))
        unseen = [i for i, word in enumerate(words) if ids[word] is None]
        ids.update(zip([words[i] for i in unseen], self.merger.merge([encoded[i] for i in unseen])))
        for chunk, parts in split.items():
            self.known[chunk] = ids[parts[0]] if len(parts) == 1 else b"".join([ids[w] for w in parts])

    def split(self, text: str | None) -> list[str]:
        parts = self.special.split(text or "") if self.special else [text or ""]
        return [c for i, part in enumerate(parts) for c in ([part] if i % 2 else chunks(part))]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, read about BLOCK characters at a time."""
        start = 0
        while start < len(texts):
            split, size = [], 0
            while start < len(texts) and size < BLOCK:
                split.append(self.split(texts[start]))
                size += len(texts[start] or "")
                start += 1
            needed = {chunk for part in split for chunk in part}
            new = needed.difference(self.known)
            if len(self.known) > CACHED_CHUNKS:
                new = needed
            self.learn(new - self.vocabulary.special.keys())
            for token, i in self.vocabulary.special.items():
                self.known[token] = np.int32(i).tobytes()
            for part in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, part)), dtype=np.int32)
            for chunk in new:       # texts without spaces would fill the memory
                if len(chunk) > LONG_WORD:
                    self.known.pop(chunk, None)


def frequent_words(docs: DataFrame, text: str, most: int) -> list[str]:
    """The words in the pieces between spaces that occur most often in all texts of `docs`.

    Pieces are ranked by the size of their count, in steps of an eighth of a doubling, and as
    many steps are taken as hold `most` pieces or fewer.  So the driver never gets more.
    Pieces that occur once or have over LONG_WORD characters are left to merging.
    """
    pieces = docs.select(F.explode(F.split(F.col(f"`{text}`"), " ")).alias("piece")).where(
        F.length("piece") <= LONG_WORD).groupBy("piece").count().where("count > 1").select(
        "piece", F.floor(8 * F.log2("count")).alias("step")).checkpoint()
    steps = pieces.groupBy("step").count().orderBy(F.desc("step")).collect()
    taken = [step["step"] for step, total in zip(steps, accumulate(s["count"] for s in steps)) if total <= most]
    top = pieces.where(F.col("step") >= taken[-1]).select("piece").collect() if taken else []
    return list({word for row in top for word in WORDS.findall(" " + row["piece"])})


# The encoder of each process, by its lexicon: what it has learned serves later tasks too.
ENCODERS: dict[str, Encoder] = {}


@dataclass(frozen=True)
class Codec:
    """What tasks need to encode and decode: a vocabulary and the name of a lexicon file."""

    vocabulary: Vocabulary
    lexicon: str

    def encoder(self) -> Encoder:
        if self.lexicon not in ENCODERS:
            ENCODERS.clear()
            with open(SparkFiles.get(self.lexicon), "rb") as file:
                data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
            ENCODERS[self.lexicon] = Encoder(self.vocabulary, Lexicon(data))
        return ENCODERS[self.lexicon]


def build_codec(docs: DataFrame, text: str, vocabulary_path: str, lexicon_words: int = 50_000) -> Codec:
    """Compile the most frequent words of `docs` and hand the file to every executor."""
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(vocabulary_path)
    words = [w.encode() for w in frequent_words(docs, text, lexicon_words)]
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{shared_work_dir(spark)}/{name}"
    with create(path) as file:
        file.write(compile_lexicon({
            w: np.frombuffer(ids, np.int32).tolist() for w, ids in zip(words, Merger(vocabulary).merge(words))}))
    spark.sparkContext.addFile(path)
    return Codec(vocabulary, name)


def text_of(ids: np.ndarray, tokens: dict[int, bytes]) -> str:
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def decode(spark: SparkSession, ids: Column, codec: Codec) -> Column:
    """The text that token ids stand for; bytes that are no UTF-8 become U+FFFD."""
    shared = spark.sparkContext.broadcast(codec.vocabulary.tokens)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if r is None else text_of(r, shared.value) for r in rows], dtype=object)

    return text(ids)


def encode(docs: DataFrame, text: str, codec: Codec, ids: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """`docs` without `text` and with its token ids as an array of int in column `ids`.

    With `decoded`, a column of that name holds the text decoded from the ids again.  New
    columns take the place of others of their name.
    Rows go through in small slices, so that memory does not depend on Spark's batches.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    gone = {name.lower() for name in (text, ids, decoded) if name}
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in gone),
                       F.col(f"`{text}`").alias(f"{ids}_text"))
    kept = StructType(rows.schema.fields[:-1])
    schema = StructType([*kept.fields, StructField(ids, ArrayType(IntegerType()))])
    if decoded is not None:
        schema = schema.add(decoded, StringType())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = shared.value.encoder(), shared.value.vocabulary.tokens
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                *columns, texts = batch.slice(start, SLICE_ROWS).columns
                found = list(encoder.encode(texts.to_pylist()))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(found)))
                if decoded is not None:
                    columns.append(pa.array([text_of(i, tokens) for i in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(encoded, schema)
