"""Language-model scores by context-tree weighting over bytes.

A text is read as its words in lower case (A-Z), one space between them and a line feed at
the end.  Each byte is eight binary decisions, and every decision has a tree of contexts:
nothing, the byte before, the two bytes before, and so on down to `DEPTH` bytes.  Each node
keeps a Krichevsky-Trofimov estimate of its decision.  Weighting mixes a node's own estimate
with what the nodes below it say, by how well each has described the training texts, so
every depth takes part in the probability of every bit.

The trees are built in Spark, one depth at a time, from counts of byte sequences over the
whole table.  Sequences that occur only in texts to be scored enter with a count of zero, so
the result is a table with the exact log probability of every byte in its context.  Tasks
write it as sorted arrays into the shared folder, and tasks map them into memory to look
texts up, a part at a time: a part has about `PART_ROWS` entries, and more entries mean more
passes over the texts, never a larger table in memory.

A null text counts as an empty one, which is just the end.  Equal texts get equal scores.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.files import create, open_mapped, stored
from pageflow.llm.hashes import SortedHashes, mix
from pageflow.session import shared_work_dir

DEPTH = 5
END = b"\n"
BLOCK = 1 << 21
TEXTS = 1000
COUNTED = 1 << 22
SENT = 1 << 18
PART_ROWS = 32_000_000
SLICES = 32
WORD = np.uint64(0x5851F42D4C957F2D)   # tells words' keys from those of bytes


def read_words(text: str | None) -> list[bytes]:
    """The text's words in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


def blocks(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte with the DEPTH bytes before it, packed in 64 bits, and its text's number.

    About BLOCK bytes come at a time, however long a text is.  Line feeds stand before a text.
    """
    numbers, parts, size = [], [], 0

    def pack():
        data = b"".join(parts) + bytes(7)
        lengths = np.array([len(p) for p in parts])
        starts = np.cumsum(lengths) - lengths
        # Eight bytes from every place on, of which the first DEPTH + 1 are wanted.
        windows = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
        inside = np.ones(len(windows), dtype=bool)
        inside[(starts + lengths)[:, None] - np.arange(1, DEPTH + 1)] = False
        sequences = windows[inside].astype(np.uint64) >> np.uint64(8 * (7 - DEPTH))
        return sequences, np.repeat(np.array(numbers), lengths - DEPTH)

    for i, words in enumerate(texts):
        data = END * DEPTH + b" ".join(words[:-1]) + END
        for start in range(0, len(data) - DEPTH, BLOCK):
            numbers.append(i)
            parts.append(data[start:start + BLOCK + DEPTH])
            size += len(parts[-1])
            if size >= BLOCK:
                yield pack()
                numbers, parts, size = [], [], 0
    if parts:
        yield pack()


def word_hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def count(docs: DataFrame, text: str, training: Column) -> DataFrame:
    """Columns word (or else bytes), key and n: occurrences in training texts.

    Byte sequences of other texts are there too, with what the training texts have of them.
    """
    def byte_counts(waiting: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        # In place and sent in pieces, since every core of an executor does this at once.
        keys = np.concatenate(waiting)
        waiting.clear()
        keys.sort()
        learned = keys.astype(np.uint8) & np.uint8(1)
        keys >>= np.uint64(1)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n, keys = np.add.reduceat(learned, starts, dtype=np.int64), keys[starts].view(np.int64)
        for start in range(0, len(keys), SENT):
            yield pd.DataFrame({"word": False, "key": keys[start:start + SENT], "n": n[start:start + SENT]})

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sequences that wait to be counted; the lowest bit tells whether to learn from them.
        waiting, size = [], 0
        for batch in batches:
            for learn, part in ((learn, part[start:start + TEXTS])
                                for learn, part in batch.groupby("learn")
                                for start in range(0, len(part), TEXTS)):
                texts = [read_words(t) for t in part["text"]]
                for sequences, _ in blocks(texts):
                    waiting.append(sequences << np.uint64(1) | np.uint64(learn))
                    size += len(sequences)
                    if size >= COUNTED:
                        yield from byte_counts(waiting)
                        size = 0
                if learn:
                    words = Counter(chain.from_iterable(texts))
                    yield pd.DataFrame({"word": True, "key": word_hashes(words).view(np.int64),
                                        "n": list(words.values())})
        if waiting:
            yield from byte_counts(waiting)

    rows = docs.select(F.col(f"`{text}`").alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    return stored(rows.mapInPandas(counts, "word boolean, key long, n long").groupBy("word", "key").agg(
        F.sum("n").alias("n")))


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 6."""
    y = x + 6
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def estimate_log(n0: Column, n1: Column) -> Column:
    """Log of the Krichevsky-Trofimov probability of n0 zeros and n1 ones."""
    return log_gamma(n0 + 0.5) + log_gamma(n1 + 0.5) - log_gamma(n0 + n1 + 1.0) - math.log(math.pi)


def decisions(counts: DataFrame) -> DataFrame:
    """Eight rows for each byte sequence: the deepest node of each bit, and the bit.

    A node is the context's bytes above eight bits that hold a one and the bits so far.
    """
    byte = F.col("key").bitwiseAND(F.lit(255))
    steps = F.array(*(F.struct(
        (F.col("key") - byte + (F.shiftright(byte, 8 - k) + (1 << k))).alias("node"),
        F.shiftright(byte, 7 - k).bitwiseAND(F.lit(1)).alias("bit")) for k in range(8)))
    return counts.select("key", "n", F.explode(steps).alias("step")).select("key", "n", "step.*")


def byte_probabilities(counts: DataFrame) -> DataFrame:
    """Columns key and value: log10 probability of each sequence's last byte after the others.

    `counts` has columns key and n.
    """
    own, ones = F.col("own"), (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1)
    half = math.log(0.5)
    level = decisions(counts).groupBy("node").agg(
        F.sum(F.when(F.col("bit") == 0, F.col("n")).otherwise(0)).alias("n0"),
        F.sum(F.when(F.col("bit") == 1, F.col("n")).otherwise(0)).alias("n1"))
    level = stored(level.withColumn("weighted", estimate_log(F.col("n0"), F.col("n1"))).withColumn(
        "own", F.lit(1.0)))
    levels = [level]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))
        level = levels[-1].groupBy(shorter.alias("node")).agg(
            F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("weighted").alias("below"))
        level = level.withColumn("estimate", estimate_log(F.col("n0"), F.col("n1")))
        most = F.greatest("estimate", "below")
        level = level.withColumn("weighted", half + most + F.log(
            F.exp(F.col("estimate") - most) + F.exp(F.col("below") - most)))
        levels.append(stored(level.select("node", "n0", "n1", "weighted", F.exp(
            half + F.col("estimate") - F.col("weighted")).alias("own"))))
    # From the root down: what shorter contexts say of a one, and the weight they leave.
    # Spark cannot foresee how many nodes come out of a text, so it is told not to broadcast.
    mixed = levels[-1].select("node", (own * ones).alias("said"), (1 - own).alias("rest"))
    for depth, level in enumerate(reversed(levels[:-1])):
        parent = mixed.withColumnRenamed("node", "parent")
        level = level.withColumn("parent", F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1)))
        mixed = level.join(parent.hint("merge"), "parent").select(
            "node", (F.col("said") + F.col("rest") * own * ones).alias("said"),
            (F.col("rest") * (1 - own)).alias("rest"))
    chance = F.when(F.col("bit") == 1, F.col("said")).otherwise(1 - F.col("said"))
    return decisions(counts).join(mixed.hint("merge"), "node").groupBy("key").agg(
        F.sum(F.log10(chance)).alias("value"))


def score(docs: DataFrame, id: str, text: str, training: Column) -> DataFrame:
    """Scores of every row of `docs`, learned from the rows where `training` is true.

    Columns: `id`; n_tokens (words and the end), n_known (those in a training text) and
    train_tokens; base_score, the log10 probability under add-one word frequencies; score,
    the log10 probability under context-tree weighting; bits_per_byte, its code length.
    """
    counts = count(docs, text, training)
    words = counts.where("word").select("key", F.log10(F.col("n") + 1).alias("value"), "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    table = stored(hashed(byte_probabilities(counts.where("not word").select("key", "n")), 0).unionByName(
        hashed(words, WORD)))
    parts = max(math.ceil(table.count() / PART_ROWS), 1)
    # A score depends on the text alone, so passes meet on two hashes of it.
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.struct(
        F.xxhash64("text").alias("a"), F.crc32(F.col("text").cast("binary")).alias("b")))
    passes = [look_up(rows, files).checkpoint() for files in write_slices(table, parts)]
    sums = passes[0]
    for more in passes[1:]:
        sums = sums.unionByName(more)
    sums = sums.groupBy("text_key").agg(
        F.max("n_tokens").alias("n_tokens"), F.max("n_bytes").alias("n_bytes"),
        *(F.sum(c).alias(c) for c in ("n_known", "base", "score")))
    return rows.select("id", "text_key").join(sums, "text_key").select(
        F.col("id").alias(id), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        "score", (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"))


def hashed(table: DataFrame, kind: int) -> DataFrame:
    """Columns hash and value, from key and value."""
    @F.pandas_udf("long")
    def hashes(keys: pd.Series) -> pd.Series:
        return pd.Series(mix(keys.to_numpy().view(np.uint64) ^ np.uint64(kind)).view(np.int64))

    return table.select(hashes("key").alias("hash"), F.col("value").cast("float").alias("value"))


def write_slices(table: DataFrame, parts: int) -> list[tuple[str | None, ...]]:
    """Write the table as files: the number of rows, sorted hashes, their values, where runs start.

    Returns the files of each part, by the lowest bits of the hash; None where no hash has them.
    A repeated task writes under a new name, so nothing reads half a file.
    """
    folder = f"{shared_work_dir(table.sparkSession)}/scores-{uuid.uuid4().hex}"

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        keys, path = rows["hash"].to_numpy().view(np.uint64), f"{folder}/{uuid.uuid4().hex}"
        order = np.argsort(keys)
        with create(path) as file:
            file.write(np.int64(len(keys)).tobytes())
            file.write(keys[order].tobytes())
            file.write(rows["value"].to_numpy()[order].tobytes())
            file.write(SortedHashes(keys[order]).starts.tobytes())
        return rows[["part", "slice"]][:1].assign(path=path)

    written = table.select(
        F.pmod(F.shiftrightunsigned("hash", 8), F.lit(parts)).alias("part"),
        F.col("hash").bitwiseAND(F.lit(SLICES - 1)).alias("slice"), "hash", "value")
    paths = {(r["part"], r["slice"]): r["path"] for r in written.groupBy("part", "slice").applyInPandas(
        write, "part long, slice long, path string").collect()}
    return [tuple(paths.get((part, i)) for i in range(SLICES)) for part in range(parts)]


def read_slice(path: str | None) -> tuple[SortedHashes, np.ndarray]:
    """Hashes and values of a file, mapped into memory where the folder is mounted."""
    if path is None:
        return SortedHashes(np.empty(0, dtype=np.uint64)), np.empty(0, dtype=np.float32)
    with open_mapped(path) as file:
        data = file.read_buffer()
    n = int(np.frombuffer(data, np.int64, 1)[0])
    keys, values = np.frombuffer(data, np.uint64, n, 8), np.frombuffer(data, np.float32, n, 8 + 8 * n)
    return SortedHashes(keys, np.frombuffer(data, np.int32, offset=8 + 12 * n)), values


class Values:
    """A part of the table in one process."""

    def __init__(self, files: tuple[str | None, ...]):
        self.slices = list(map(read_slice, files))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each hash, and whether the part has it."""
        values, found = np.zeros(len(hashes)), np.zeros(len(hashes), dtype=bool)
        own = (hashes % np.uint64(SLICES)).astype(np.uint8)
        order = np.argsort(own, kind="stable")
        for places, (keys, known) in zip(np.split(order, np.searchsorted(own[order], range(1, SLICES))),
                                         self.slices):
            at = keys.find(hashes[places])
            hit = at >= 0
            values[places[hit]], found[places[hit]] = known[at[hit]], True
        return values, found


def text_sums(sequences: np.ndarray, text: np.ndarray, table: Values, texts: int) -> np.ndarray:
    """Sum of the table's values over each text's byte sequences.

    Sorting brings equal sequences together, so each is looked up once in a block.
    """
    # A sequence leaves 16 bits free, and there are at most TEXTS texts.
    pairs = np.sort(sequences << np.uint64(16) | text.astype(np.uint64))
    sequences = pairs >> np.uint64(16)
    starts = np.flatnonzero(np.append(True, sequences[1:] != sequences[:-1]))
    values, _ = table.look_up(mix(sequences[starts]))
    values = np.repeat(values, np.diff(np.append(starts, len(pairs))))
    return np.bincount((pairs & np.uint64(0xFFFF)).astype(np.int64), values, texts)


@lru_cache(maxsize=1)
def opened(files: tuple[str | None, ...]) -> Values:
    """The part that this process reads; later tasks of the same pass find it ready."""
    return Values(files)


def look_up(rows: DataFrame, files: tuple[str | None, ...]) -> DataFrame:
    """Sums of the values in a part's files over each distinct text's bytes and words."""
    def sums(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = opened(files)
        for batch in batches:
            n_bytes, score = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch))
            n_tokens, n_known, base = (np.zeros(len(batch), dtype=t) for t in ("int64", "int64", float))
            for start in range(0, len(batch), TEXTS):
                texts = [read_words(t) for t in batch[start:start + TEXTS]]
                own = slice(start, start + len(texts))
                for sequences, text in blocks(texts):
                    score[own] += text_sums(sequences, text, table, len(texts))
                    n_bytes[own] += np.bincount(text, minlength=len(texts))
                lengths = list(map(len, texts))
                text = np.repeat(np.arange(len(texts)), lengths)
                words = {word: i for i, word in enumerate(set(chain.from_iterable(texts)))}
                places = np.fromiter(map(words.__getitem__, chain.from_iterable(texts)), np.int64, len(text))
                values, found = table.look_up(mix(word_hashes(words) ^ WORD))
                n_tokens[own] = lengths
                n_known[own] = np.bincount(text, found[places], len(texts))
                base[own] = np.bincount(text, values[places], len(texts))
            yield pd.DataFrame({"n_tokens": n_tokens, "n_bytes": n_bytes, "n_known": n_known,
                                "base": base, "score": score})

    measure = F.pandas_udf(sums, "n_tokens long, n_bytes long, n_known long, base double, score double")
    scored = rows.select("text_key", measure("text").alias("s")).select("text_key", "s.*")
    return scored.groupBy("text_key").agg(*(F.max(c).alias(c) for c in scored.columns[1:]))
