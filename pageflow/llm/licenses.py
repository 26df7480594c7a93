"""Licence notices in texts, found with DataFrame expressions only.

Passages are compared with licence templates by the Dice coefficient of their sets of word
bigrams: twice the shared bigrams over the bigrams of both.  Words are runs of letters and
digits in lower case, so comment marks do not count.  Passages are every line, every paragraph,
the whole text, and stretches of as many words as a template, laid so that one of the template's
marks (its longest bigrams) is in its place; those find notices inside longer passages.

A template has so many marks that no passage reaches `threshold` without one of them.  Texts
without any mark, which are most, are not looked at further.

A null or empty text holds no licence.  Of equally good templates of one licence, one is
reported.  Different licences are all reported, except one whose words, as far as they are in the
text, all belong to a better match of another.  Repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.license_texts import NOTICES
from pageflow.llm.text import unused_name

THRESHOLD = 0.8


def word_pairs(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def template_bigrams(text: str) -> list[str]:
    return sorted(set(word_pairs(text)))


def template_marks(text: str, threshold: float) -> list[str]:
    """The longest bigrams of a template, one more than a matching passage may lack."""
    bigrams = template_bigrams(text)
    lacking = int(len(bigrams) * (1 - threshold / (2 - threshold)) + 1e-9)
    return sorted(bigrams, key=lambda b: (-len(b), b))[:lacking + 1]


def mark_places(texts: list[str], threshold: float) -> dict[str, list[tuple[int, int]]]:
    """For every mark, its places in templates and the numbers of word pairs of those."""
    places = defaultdict(set)
    for text in texts:
        pairs, marks = word_pairs(text), set(template_marks(text, threshold))
        for at, pair in enumerate(pairs):
            if pair in marks:
                places[pair].add((at, len(pairs)))
    return {mark: sorted(found) for mark, found in sorted(places.items())}


def any_of(marks: list[str]) -> str:
    """A pattern for spaced words that hold one of the marks; common first words are read once."""
    seconds = defaultdict(list)
    for mark in marks:
        first, second = mark.split(" ")
        seconds[first].append(second)
    return " (?:" + "|".join(f"{a} (?:{'|'.join(b)})" for a, b in seconds.items()) + ") "


def with_licenses(docs: DataFrame, text: str, name: str, threshold: float = THRESHOLD,
                  notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """`docs` with an array column `name` of structs license and dice, by license.

    `dice` is the best coefficient of any passage with any template of the licence.
    """
    templates = [(license, template_bigrams(t)) for license, texts in notices.items() for t in texts]
    sizes = [len(bigrams) for _, bigrams in templates]
    least, most = threshold / (2 - threshold) * min(sizes), (2 - threshold) / threshold * max(sizes)
    known = F.array(*(F.struct(F.lit(license).alias("license"), F.lit(len(bigrams)).alias("size"), F.array(
        *map(F.lit, bigrams)).alias("bigrams")) for license, bigrams in templates))
    places = mark_places([t for texts in notices.values() for t in texts], threshold)
    longest = 1 + max(n for found in places.values() for _, n in found)
    place_of = F.create_map(*(c for mark, found in places.items() for c in (F.lit(mark), F.array(*(
        F.struct(F.lit(at).alias("at"), F.lit(n).alias("n")) for at, n in found)))))
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    spaced, pairs, temp = (unused_name(docs, name + end) for end in ("_words", "_pairs", "_passages"))
    columns = [F.col(f"`{c}`") for c in docs.columns]

    def words(passage: Column) -> Column:
        return F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " ")

    def bigrams(passage: Column) -> Column:
        found = F.split(F.trim(passage), " ")
        return F.zip_with(F.slice(found, 1, F.size(found) - 1), F.slice(found, 2, F.size(found)),
                          lambda a, b: F.concat(a, F.lit(" "), b))

    def stretches(all_pairs: Column) -> Column:
        marked = F.filter(F.transform(all_pairs, lambda p, i: F.when(
            p.isin(list(places)), F.struct(p.alias("mark"), i.alias("i")))), lambda m: m.isNotNull())
        # Start and length in one number: Spark hashes numbers and strings to make them distinct,
        # but compares structs and arrays pair by pair.
        spans = F.array_distinct(F.flatten(F.transform(marked, lambda m: F.transform(
            F.element_at(place_of, m["mark"]),
            lambda p: F.greatest(m["i"] - p["at"], F.lit(0)).cast("long") * longest + p["n"]))))
        return F.transform(spans, lambda s: F.array_distinct(F.slice(
            all_pairs, F.floor(s / longest).cast("int") + 1, (s % longest).cast("int"))))

    def distinct(passages: Column) -> Column:
        joined = F.array_distinct(F.transform(passages, lambda b: F.array_join(b, ",")))
        return F.transform(joined, lambda b: F.split(b, ","))

    def matches(passage: Column) -> Column:
        size = F.size(passage)
        fitting = F.filter(known, lambda t: (size >= threshold / (2 - threshold) * t["size"])
                           & (size <= (2 - threshold) / threshold * t["size"]))
        shared = F.transform(fitting, lambda t: F.struct(
            t["license"].alias("license"), t["size"].alias("size"),
            F.array_intersect(passage, t["bigrams"]).alias("shared")))
        scored = F.transform(shared, lambda t: F.struct(
            t["license"].alias("license"), (2 * F.size(t["shared"]) / (size + t["size"])).alias("dice"),
            t["shared"].alias("shared"), passage.alias("passage")))
        return F.filter(scored, lambda m: m["dice"] >= threshold)

    def if_marked(column: Column) -> Column:
        return F.when(F.col(spaced).isNotNull(), column)

    # A passage of n distinct bigrams has at least 2n + 1 characters; longer ones than any
    # template may match are told by their words.
    passages = F.filter(F.array_distinct(F.concat(
        F.split(source, r"\n"), F.split(source, r"\n\s*\n"))), lambda p: F.length(p) > 2 * least)
    frame = docs.select(*columns, F.concat(F.lit(" "), words(source), F.lit(" ")).alias(spaced))
    frame = frame.select(*columns, F.when(
        F.col(spaced).rlike(any_of(list(places))), F.col(spaced)).alias(spaced))
    frame = frame.select(*columns, F.col(spaced), if_marked(bigrams(F.col(spaced))).alias(pairs))
    frame = frame.select(*columns, if_marked(distinct(F.filter(F.concat(
        F.transform(passages, lambda p: F.array_distinct(bigrams(words(p)))),
        F.array(F.array_distinct(F.col(pairs))), stretches(F.col(pairs))),
        lambda b: F.size(b).between(least, most)))).alias(temp))
    frame = frame.select(*columns, F.coalesce(F.flatten(F.transform(
        F.col(temp), matches)), F.array()).alias(temp))
    frame = frame.select(*columns, F.filter(F.col(temp), lambda m: ~F.exists(F.col(temp), lambda o: (
        o["dice"] > m["dice"]) & (o["license"] != m["license"]) & (
        F.size(F.array_except(m["shared"], o["passage"])) == 0))).alias(temp))
    best = F.transform(F.array_sort(F.array_distinct(F.transform(F.col(temp), lambda m: m["license"]))),
                       lambda license: F.struct(license.alias("license"), F.array_max(F.transform(F.filter(
                           F.col(temp), lambda m: m["license"] == license), lambda m: m["dice"])).alias("dice")))
    return frame.select(*columns, best.alias(name))
