"""Language identification by character language models.

For each language an interpolated Kneser-Ney model gives the probability of a character
after the three before it.  A text gets the language whose model has the lowest
cross-entropy per character over the whole text.  Models are learned from at most
`sample_rows` labelled texts per language, so that their tables fit in every task; one half
of the sample counts characters, the other half calibrates rejection.

All languages share one sorted array of hashed character sequences, with a column of log
probabilities each.

A text is rejected (`accepted` is false) when even its best model finds it much less likely
than nearly all labelled texts of that language, allowing for its length.  A null text or one
without a letter has the language "und" and score zero, and is rejected.  So is every text
when no labelled text is given.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageflow.llm.hashes import SortedHashes, mix

ORDER = 4
DISCOUNT = 0.75
MARGIN = 2.0
USUAL_SHARE = 0.995     # of labelled texts; the others may be junk or mislabelled
UNKNOWN = "und"
PIECE = 1 << 18
SPACE = ord(" ")
_letters: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter; made once in each process."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0]


def last(sequences: np.ndarray, length: int) -> np.ndarray:
    """The last `length` characters of packed sequences."""
    return sequences & np.uint64((1 << 16 * length) - 1)


def carried(text: str, start: int) -> str:
    """The last ORDER - 1 characters before `start`, with single spaces for all but letters."""
    found = ""
    while start and len(found) < ORDER - 1:
        start -= 1
        for c in reversed(text[start].lower()):
            if c.isalpha():
                found = c + found
            elif found[:1] != " ":
                found = " " + found
    return found[1 - ORDER:]


def pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str], list[int]]]:
    """Text numbers and pieces of text, about PIECE characters at a time.

    Longer texts are cut.  A piece begins with what is carried over from the one before, and
    comes with the number of those characters.
    """
    numbers, parts, old, size = [], [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), PIECE):
            before = carried(text, start)
            numbers.append(i)
            old.append(len(before))
            parts.append(before + text[start:start + PIECE].lower())
            size += len(parts[-1])
            if size >= PIECE:
                yield numbers, parts, old
                numbers, parts, old, size = [], [], [], 0
    if parts:
        yield numbers, parts, old


def packed(parts: list[str], old: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each character with the three before it in 64 bits, its part, and if it is a letter.

    The first characters of a part, as many as `old` says, were read before and don't come.
    A run of characters other than letters is one space.  Code points keep 16 bits.
    """
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    letter = letter_table()[codes]
    starts = np.append(True, part[1:] != part[:-1])
    keep = letter | starts | np.append(True, letter[:-1])
    part, letter = part[keep], letter[keep]
    codes = np.where(letter, np.maximum(codes[keep] & 0xFFFF, 1), SPACE).astype(np.uint64)
    first = np.maximum.accumulate(np.where(starts[keep], np.arange(len(codes)), 0))
    offset = np.arange(len(codes)) - first
    sequences = codes.copy()
    for back in range(1, ORDER):
        before = np.append(np.full(back, SPACE, dtype=np.uint64), codes)[:len(codes)]
        before[offset < back] = SPACE
        sequences |= before << np.uint64(16 * back)
    new = offset >= np.array(old)[part]
    return sequences[new], part[new], letter[new]


class KneserNey:
    """Character probabilities of one language, from counts of ORDER-character sequences."""

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, alphabet: int):
        self.alphabet, self.levels = alphabet, {}
        for length in range(ORDER, 0, -1):
            context, place = np.unique(sequences >> np.uint64(16), return_inverse=True)
            self.levels[length] = (sequences, counts, context, np.bincount(place, counts),
                                   np.bincount(place))
            # Below the highest order, a sequence counts once for each character before it.
            sequences, counts = np.unique(last(sequences, length - 1), return_counts=True)

    @staticmethod
    def _look_up(keys, values, wanted):
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], 0)

    def backoff(self, contexts: np.ndarray, length: int) -> np.ndarray:
        """Weight of the shorter sequence after these contexts of `length` - 1 characters."""
        _, _, known, total, kinds = self.levels[length]
        total = self._look_up(known, total, contexts)
        return np.where(total > 0, DISCOUNT * self._look_up(known, kinds, contexts)
                        / np.maximum(total, 1), 1.0)

    def probability(self, sequences: np.ndarray, length: int) -> np.ndarray:
        """Probability of the last of `length` characters after the others."""
        if not length:
            return np.full(len(sequences), 1 / self.alphabet)
        known, counts, contexts, total, _ = self.levels[length]
        context = sequences >> np.uint64(16)
        own = np.maximum(self._look_up(known, counts, sequences) - DISCOUNT, 0)
        own = own / np.maximum(self._look_up(contexts, total, context), 1)
        return own + self.backoff(context, length) * self.probability(
            last(sequences, length - 1), length - 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    keys: np.ndarray        # sorted hashes of the sequences of every length
    logs: np.ndarray        # log probability of a sequence's last character, by language
    contexts: np.ndarray    # sorted hashes of the contexts of every length
    backoffs: np.ndarray    # log weight of the next shorter sequence, by language
    alphabet: int
    usual: np.ndarray | None = None     # mean cross-entropy of labelled texts, by language
    limit: np.ndarray | None = None     # most it may be above that, times the root of length


def combine(counts: pd.DataFrame) -> LanguageModel:
    """One table of log probabilities from columns lang, sequence and n."""
    counts = counts.assign(sequence=counts["sequence"].to_numpy().view(np.uint64)).sort_values(
        ["lang", "sequence"])
    alphabet = len(np.unique(last(counts["sequence"].to_numpy(), 1))) + 1
    models = {lang: KneserNey(part["sequence"].to_numpy(), part["n"].to_numpy(), alphabet)
              for lang, part in counts.groupby("lang")}

    def table(values):
        keys, rows = zip(*values)
        keys, rows = mix(np.concatenate(keys)), np.concatenate(rows)
        order = np.argsort(keys)
        return keys[order], np.log(rows[order]).astype(np.float32)

    whole = np.unique(counts["sequence"].to_numpy())
    grams = {n: np.unique(last(whole, n)) for n in range(1, ORDER + 1)}
    befores = {n: np.unique(g >> np.uint64(16)) for n, g in grams.items()}
    by_language = lambda f: np.stack([f(m) for m in models.values()], axis=1)
    keys, logs = table((g, by_language(lambda m: m.probability(g, n))) for n, g in grams.items())
    contexts, backoffs = table((b, by_language(lambda m: m.backoff(b, n)))
                               for n, b in befores.items())
    return LanguageModel(list(models), keys, logs, contexts, backoffs, alphabet)


class Identifier:
    """A model made ready for look-ups, in one process."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.grams, self.contexts = SortedHashes(model.keys), SortedHashes(model.contexts)

    def log_probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Log probability of each sequence's last character, by language."""
        logs = np.zeros((len(sequences), len(self.model.languages)), dtype=np.float32)
        left = np.arange(len(sequences))
        for length in range(ORDER, 0, -1):
            wanted = last(sequences[left], length)
            at = self.grams.find(mix(wanted))
            logs[left[at >= 0]] += self.model.logs[at[at >= 0]]
            left, wanted = left[at < 0], wanted[at < 0]
            if not len(left):
                return logs
            at = self.contexts.find(mix(wanted >> np.uint64(16)))
            logs[left[at >= 0]] += self.model.backoffs[at[at >= 0]]
        logs[left] -= np.log(self.model.alphabet)
        return logs

    def measure(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: cross-entropy by language, characters read, and letters."""
        total = np.zeros((len(texts), len(self.model.languages)))
        read, letters = np.zeros(len(texts)), np.zeros(len(texts))
        for numbers, parts, old in pieces(texts):
            sequences, part, letter = packed(parts, old)
            if not len(part):
                continue
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            text = np.array(numbers)[part[starts]]
            logs = self.log_probabilities(sequences)
            np.add.at(total, text, -np.add.reduceat(logs, starts, axis=0, dtype=np.float64))
            np.add.at(read, text, np.diff(np.append(starts, len(part))))
            np.add.at(letters, text, np.add.reduceat(letter, starts, dtype=np.int64))
        return total / np.maximum(read, 1)[:, None], read, letters

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        entropy, read, letters = self.measure(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        odds = np.exp(np.maximum((lowest[:, None] - entropy) * read[:, None], -700))
        known = letters > 0
        above = (lowest - self.model.usual[best]) * np.sqrt(read)
        return pd.DataFrame({
            "lang": np.where(known, np.array(self.model.languages, dtype=object)[best], UNKNOWN),
            "score": np.where(known, 1 / odds.sum(axis=1), 0.0),
            "accepted": known & (above <= self.model.limit[best])})


def calibrate(model: LanguageModel, labelled: DataFrame) -> LanguageModel:
    """Set how unlikely a text may be, from columns lang and text of texts not counted.

    The texts are measured where they are, and only figures come back.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(shared.value)
        for batch in batches:
            entropy, read, letters = identifier.measure(batch["text"].tolist())
            own = np.array([shared.value.languages.index(lang) for lang in batch["lang"]], dtype=int)
            yield pd.DataFrame({"own": own, "entropy": entropy[np.arange(len(own)), own], "read": read,
                                "letters": letters})

    known = labelled.where(F.col("lang").isin(list(model.languages)))
    found = known.mapInPandas(measure, "own int, entropy double, read double, letters double").toPandas()
    found = found[found["letters"] > 0].sort_values(["own", "entropy", "read"])
    usual, limit = np.zeros(len(model.languages)), np.full(len(model.languages), np.inf)
    for i, part in found.groupby("own"):
        usual[i] = np.average(part["entropy"], weights=part["read"])
        limit[i] = MARGIN * max(np.quantile((part["entropy"] - usual[i]) * np.sqrt(part["read"]), USUAL_SHARE), 1.0)
    return LanguageModel(**(model.__dict__ | {"usual": usual, "limit": limit}))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  sample_rows: int = 1000) -> LanguageModel | None:
    """Learn every language of `labelled` from at most `sample_rows` different texts each.

    Rows without a language or a text are left out.  None if there are no others.
    """
    rows = labelled.select(F.col(f"`{lang}`").cast("string").alias("lang"),
                           F.col(f"`{text}`").alias("text")).where("lang is not null and text is not null")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    # Copies share a hash.  Only hashes are made distinct over all rows, to shuffle few texts.
    # Hashes are spread evenly, so those below a bound hold the lowest: about four times as many
    # as wanted, however many rows and tasks there are.
    hashes = rows.select("lang", "hash")
    texts = hashes.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    place = (F.col("hash") / float(1 << 63) + 1) / 2
    # A row per language, of which the model holds far more, is small enough to broadcast.
    lowest = hashes.join(F.broadcast(texts), "lang").where(place * F.col("texts") <= 4 * sample_rows).select(
        "lang", "hash").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_rows)
    highest = lowest.groupBy("lang").agg(F.max("hash").alias("highest"))
    sample = rows.join(F.broadcast(highest), "lang").where("hash <= highest").select(
        "lang", "text", "hash").distinct().withColumn("n", F.row_number().over(order)).checkpoint()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("lang"):
                for _, parts, old in pieces(part["text"].tolist()):
                    sequences, n = np.unique(packed(parts, old)[0], return_counts=True)
                    yield pd.DataFrame({"lang": name, "sequence": sequences.view(np.int64), "n": n})

    counts = sample.where("n % 2 = 1").select("lang", "text").mapInPandas(
        count, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(
        F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    return calibrate(combine(counts), sample.where("n % 2 = 0").select("lang", "text"))


def identify(spark: SparkSession, text: Column, model: LanguageModel | None) -> Column:
    """A struct of lang, score (the language's posterior probability) and accepted."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                        F.lit(False).alias("accepted"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(shared.value)
        for texts in batches:
            yield identifier.identify(texts.tolist())

    return languages(text)
