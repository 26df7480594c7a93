"""Licence scans against Dice coefficients computed one by one."""

import re
import textwrap

from pageflow.llm import licenses
from pageflow.llm.license_texts import NOTICES

MIT = " ".join(NOTICES["MIT"][2].split())
# Made-up texts around customary notices.
TEXTS = [
    None, "", "\n\n", "no licence here at all", "Some prose.\nReleased under the MIT License.\nMore prose.",
    "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.\nlicensed under the apache license version 2.0",
    MIT, MIT.replace(" ", "\n"), "Intro text\n\n" + MIT[:300] + "\n" + MIT[300:] + "\n\nint main() {}",
    MIT.replace("Software", "Work"), "ab " * 5000, "Released under the MIT License. " * 50,
]


def expected(text):
    text, matches = text or "", []
    pairs = licenses.word_pairs(text)
    passages = [set(licenses.word_pairs(p)) for p in [
        *text.split("\n"), *re.split(r"\n\s*\n", text), text]]
    for license, notices in NOTICES.items():
        for notice in notices:
            other = set(licenses.template_bigrams(notice))
            length = len(licenses.word_pairs(notice))
            stretches = [set(pairs[i:i + length]) for i in range(len(pairs))]
            for own in {frozenset(p) for p in passages + stretches}:
                dice = 2 * len(own & other) / (len(own) + len(other))
                if dice >= licenses.THRESHOLD:
                    matches.append((license, dice, own & other, own))
    best = {}
    for license, dice, shared, _ in matches:
        if not any(d > dice and l != license and shared <= o for l, d, _, o in matches):
            best[license] = max(dice, best.get(license, 0))
    return sorted(best.items())


def test_matches_every_pair(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, found_passages int")
    found = licenses.with_licenses(docs, "text", "found")
    assert found.columns == [*docs.columns, "found"]
    rows = found.orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS):
        assert [tuple(m) for m in row["found"]] == expected(text), text
    assert rows[4]["found"] and rows[9]["found"] and not rows[3]["found"]
    assert licenses.with_licenses(docs.limit(0), "text", "found").count() == 0


def found_in(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.with_licenses(docs, "text", "found").orderBy("doc_id").collect()
    return [[m["license"] for m in row["found"]] for row in rows]


def test_notices_inside_longer_passages(spark):
    header = "Copyright (c) 2021 Jane Doe\n\n" + textwrap.fill(MIT, 70) + (
        "\n\nThe above copyright notice and this permission notice shall be included in all copies"
        "\nor substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED AS IS, WITHOUT"
        "\nWARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES"
        "\nOF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")
    bsd = " ".join(NOTICES["BSD"][1].split()) + (
        "\n1. Redistributions of source code must retain the above copyright notice, this list of"
        "\nconditions and the following disclaimer.\n2. Redistributions in binary form must reproduce"
        "\nthe above copyright notice in the documentation provided with the distribution.")
    assert found_in(spark, [
        "/*\n" + textwrap.indent(header, " * ", lambda line: True) + "\n */\nint main() {}",
        textwrap.indent(header, "# ", lambda line: True), bsd,
        "Copyright 2021 Jane Doe. Released under the MIT License.",
        "The MIT museum was released from its licence under the bridge.",
    ]) == [["MIT"], ["MIT"], ["BSD"], ["MIT"], []]


def test_each_notice_names_its_own_licence_alone(spark):
    notices = [(license, " ".join(t.split())) for license, texts in NOTICES.items() for t in texts]
    notices.append(("LGPL-2.1", """This library is free software; you can redistribute it and/or modify
        it under the terms of the GNU Lesser General Public License as published by the Free Software
        Foundation; either version 2.1 of the License, or (at your option) any later version."""))
    before, after = "// Part of the frobnicator, by Jane Doe. ", " See the manual for how to build it."
    assert found_in(spark, [t for _, t in notices]) == [[license] for license, _ in notices]
    assert found_in(spark, [before + t + after for _, t in notices]) == [[license] for license, _ in notices]


def test_a_header_above_very_many_lines(spark):
    # Made-up lines, each different and with words that notices hold too.
    lines = [f"row {i} of the software without warranty of any kind goes to shelf {7 * i}" for i in range(20_000)]
    assert found_in(spark, ["\n".join([MIT, *lines]), "\n".join(lines)]) == [["MIT"], []]
