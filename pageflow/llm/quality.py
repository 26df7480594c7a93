"""Document quality by weak supervision, in DataFrame expressions only.

Each rule looks at one property of a text and votes good, votes bad or abstains.
No rule decides alone: expectation maximisation over the vote patterns of the whole
table estimates how accurate each rule's votes are, and a document is kept when its
posterior probability of being good is at least one half.

A null text counts as an empty one.  Repeated rows are scored alike, and each counts in
the estimate.  An empty table yields an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.files import stored
from pageflow.llm.text import unused_name, words

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]+"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def with_statistics(docs: DataFrame, text: str, name: str) -> DataFrame:
    """`docs` with a struct column `name` of counts over the whole text.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word),
    n_dup_lines (of those, equal to an earlier one), n_repeat_words (words in 8-word
    windows that occur twice or more in the text, the first occurrence included),
    n_distinct_words, n_upper and n_shouts (runs of two or more exclamation or question
    marks).  Windows are compared by a 64-bit hash.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    temp = {k: unused_name(docs, k) for k in ("words", "chars", "lines", "hashes", "sorted")}
    w, chars, lines, h, order = (F.col(temp[k]) for k in temp)
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    removed = lambda pattern: F.length(source) - F.length(F.regexp_replace(source, pattern, ""))
    at = lambda i: F.get(order, i)
    repeated = F.filter(order, lambda x, i: (x["hash"] == at(i - 1)["hash"])
                        | (x["hash"] == at(i + 1)["hash"]))
    starts = F.array_sort(F.transform(repeated, lambda x: x["start"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, p: F.struct((p + WINDOW).alias("end"),
                              (s["n"] + WINDOW - F.greatest(s["end"] - p, F.lit(0))).alias("n")),
        lambda s: s["n"])
    frame = docs.select(
        *columns, words(source).alias(temp["words"]),
        F.filter(F.split(source, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias(temp["lines"]))
    frame = frame.select(*columns, lines, F.length(F.array_join(w, "")).alias(temp["chars"]),
                         F.transform(w, lambda x: F.xxhash64(x)).alias(temp["hashes"]))
    frame = frame.select(*columns, lines, chars, h, F.size(F.array_distinct(h)).alias(temp["words"]))
    # Hashes of one word become those of two, four and eight; a hash that would pass the
    # end of the text mixes in null, and only whole windows are kept.
    def pairs(hashes: Column, apart: int) -> Column:
        return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + apart)))

    frame = frame.withColumn(temp["sorted"], pairs(h, 1))
    frame = frame.withColumn(temp["sorted"], pairs(order, 2))
    frame = frame.withColumn(temp["sorted"], pairs(order, 4))
    whole = F.filter(order, lambda x, i: i <= F.size(h) - WINDOW)
    frame = frame.withColumn(temp["sorted"], whole)
    # Only texts with a repeated window pay for sorting their windows.
    frame = frame.withColumn(temp["sorted"], F.when(
        F.size(F.array_distinct(order)) < F.size(order),
        F.sort_array(F.transform(order, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))))))
    return frame.select(*columns, F.struct(
        F.size(h).cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
        removed(SYMBOLS).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        w.cast("long").alias("n_distinct_words"),
        removed(r"\p{Lu}+").cast("long").alias("n_upper"),
        F.regexp_count(source, F.lit(r"[!?]{2,}")).cast("long").alias("n_shouts")).alias(name))


def base_failed(stats: Column) -> Column:
    """Too short to judge, or mostly repeated passages."""
    return ((stats["n_words"] < LEAST_WORDS)
            | (100 * stats["n_repeat_words"] > MOST_REPEATED_PERCENT * stats["n_words"]))


def votes(stats: Column) -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains (always, on a text without words).

    Most rules look for one defect and abstain where they find none, since the lack of
    one defect says little about the others.
    """
    n = stats["n_words"]
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    symbols, shouts = share(stats["n_symbols"], n), share(stats["n_shouts"], n)
    passages = share(stats["n_repeat_words"], n)
    lines = share(stats["n_dup_lines"], stats["n_lines"])
    capitals = share(stats["n_upper"], stats["word_chars"])
    length = share(stats["word_chars"], n)
    distinct = stats["n_distinct_words"]
    prose = ((symbols <= 0.02) & (shouts <= 0.01) & (passages <= 0.05) & (lines <= 0.05)
             & (capitals <= 0.15))

    def vote(bad: Column, good: Column | None = None) -> Column:
        return F.when(n == 0, 0).when(bad, -1).when(F.lit(False) if good is None else good,
                                                    1).otherwise(0)

    return {
        "prose": vote(F.lit(False), prose),
        # Distinct words grow as a power of the length: 0.5 is far below prose.
        "vocabulary": vote(distinct < F.pow(n, F.lit(0.5))),
        "symbols": vote(symbols >= 0.1),
        "shouts": vote(shouts >= 0.1),
        "repeated_passages": vote(passages >= 0.25),
        "repeated_lines": vote(lines >= 0.5),
        "capitals": vote(capitals >= 0.4),
        "word_length": vote(~length.between(2, 15)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how often each rule casts each vote on each kind.

    `rates[rule, vote]` is the pair of rates on good and on bad documents.
    """

    good_share: float
    rates: dict[tuple[str, int], tuple[float, float]]

    def evidence(self, rule: str, vote: int) -> float:
        """Log odds that a vote adds for a good document; abstaining adds none."""
        on_good, on_bad = self.rates.get((rule, vote), (1, 1))
        return math.log(on_good / on_bad)

    @property
    def prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, rules: dict[str, Column]) -> Column:
        """Posterior probability that a document with these votes is good."""
        odds = F.lit(self.prior)
        for rule, vote in rules.items():
            odds = odds + F.when(vote == 1, self.evidence(rule, 1)).when(
                vote == -1, self.evidence(rule, -1)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(rules: DataFrame, rounds: int = 200, tolerance: float = 1e-6) -> VoteModel:
    """Estimate a VoteModel by expectation maximisation from a table with a column per rule.

    Spark counts all rows by vote pattern.  The rounds then need only those counts: at most
    3^rules numbers, whatever the size of the table.  A vote is never read backwards: one
    that turns out likelier on the other kind of document counts for nothing.
    """
    names = rules.columns
    patterns = sorted(tuple(r) for r in rules.groupBy(*names).agg(F.count(F.lit(1))).collect())
    cast = [(name, vote) for name in names for vote in (1, -1)]
    # To begin with, a vote is ten times as likely from a document it is right about.  That
    # belief keeps the weight of one document in a hundred, which decides for a rule whose
    # votes never meet another's.
    start = {(name, v): (0.4, 0.04)[::v] for name, v in cast}
    model, weight = VoteModel(0.8, start), 1 + 0.01 * sum(n for *_, n in patterns)
    for _ in range(rounds):
        n_good = n_bad = weight
        sums = {key: [weight * on_good, weight * on_bad] for key, (on_good, on_bad) in start.items()}
        for *pattern, n in patterns:
            odds = model.prior + sum(map(model.evidence, names, pattern))
            good = n / (1 + math.exp(-odds))
            n_good, n_bad = n_good + good, n_bad + n - good
            for key in zip(names, pattern):
                if key in sums:
                    sums[key][0] += good
                    sums[key][1] += n - good
        rates = {}
        for key, (good, bad) in sums.items():
            on_good, on_bad = good / n_good, bad / n_bad
            backwards = (on_good < on_bad) == (key[1] == 1)
            rates[key] = (on_bad, on_bad) if backwards else (on_good, on_bad)
        new = VoteModel(n_good / (n_good + n_bad), rates)
        moved = max(abs(a - b) for k in cast for a, b in zip(new.rates[k], model.rates[k]))
        model = new
        if moved < tolerance:
            break
    return model


def fit_quality(docs: DataFrame, stats: str) -> VoteModel:
    """Fit the rules' accuracies on every row of `docs`, whose column `stats` holds statistics."""
    return fit_votes(docs.select(*(v.alias(k) for k, v in votes(F.col(stats)).items())))


def quality(stats: Column, model: VoteModel) -> Column:
    return model.probability(votes(stats))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` that pass the base check and are probably good, all columns kept.

    The statistics cost most, so they are written once, with the rows.
    """
    name = unused_name(docs, "statistics")
    measured = stored(with_statistics(docs, text, name))
    stats, model = F.col(name), fit_quality(measured, name)
    return measured.where(~base_failed(stats) & (quality(stats, model) >= threshold)).drop(name)
