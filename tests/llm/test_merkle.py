"""Manifests against one built node by node in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pageflow.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def whole_tree(rows):
    """Subroot of each group and the root of rows (group, id, leaf)."""
    groups = {}
    for group, _, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append(leaf)
    subroots = {group: root_of(leaves) for group, leaves in groups.items()}
    return subroots, root_of([subroots[g] for g in groups])


# Groups of every kind: none, one row, one whole block, a block and one row more.
SIZES = {None: 3, "": 1, "de": 8, "en": 700, "es": 513, "fr": 512, "é": 65}


@pytest.mark.parametrize("sizes", [SIZES, {"en": 1}, {"en": 9}, {f"x{i}": 1 for i in range(70)}])
def test_matches_a_tree_built_in_one_piece(spark, sizes):
    rows = [(g, i, digest(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    subroots, root = whole_tree(rows)
    changed = {(g, i): digest("changed", str(i)) for g, i, _ in rows if i % 97 == 3}
    table = spark.createDataFrame([(*r, changed.get(r[:2]), "x") for r in rows],
                                  "lang string, n long, leaf string, other string, root string").repartition(5)
    found = merkle.manifest(table, "lang", "n", "leaf", "other").collect()
    assert len(found) == len(rows)
    by_leaf = {r["leaf"]: r for r in found}
    for group, i, leaf in rows:
        row = by_leaf[leaf]
        assert (row["id"], row["subroot"], row["root"]) == (i, subroots[group], root)
        node = leaf
        for step in row["proof"]:
            node = digest(step["before"], node, step["after"])
        assert node == root
        assert (row["copied"][-1] == root) == ((group, i) not in changed)
    for (group, i), leaf in list(changed.items())[:5]:
        version = [(g, j, leaf if (g, j) == (group, i) else old) for g, j, old in rows]
        row = by_leaf[digest(str(group), str(i))]
        assert row["copied"][0] == leaf and row["copied"][-1] == whole_tree(version)[1]


def test_repeated_and_null_ids(spark):
    rows = [("en", None, digest("a")), ("en", None, digest("b")), ("en", 2**60 + 1, digest("c")),
            ("en", 2**60 + 1, digest("c"))]
    found = merkle.manifest(spark.createDataFrame(rows, "g string, id long, leaf string"), "g", "id", "leaf").collect()
    assert sorted(r["id"] or 0 for r in found) == [0, 0, 2**60 + 1, 2**60 + 1]
    assert {r["root"] for r in found} == {r["copied"][-1] for r in found} == {whole_tree(rows)[1]}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "g string, id long, leaf string")
    assert merkle.manifest(empty, "g", "id", "leaf").count() == 0


def test_values_never_encode_alike(spark):
    rows = [("1:a", None), (None, "1:a"), ("", None), (None, ""), (None, None), ("-", "-"), ("é", "")]
    table = spark.createDataFrame(rows, "a string, b string")
    found = table.select("a", "b", merkle.row_digest(F.col("a"), F.col("b")).alias("d")).collect()
    assert len({r["d"] for r in found}) == len(rows)
    assert {(r["a"], r["b"]): r["d"] for r in found}[("é", "")] == digest("2:é0:")
