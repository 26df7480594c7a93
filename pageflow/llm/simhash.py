"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A document's 64-bit fingerprint holds the majority bits of its word shingles' hashes.
Documents whose fingerprints differ in at most `distance` bits are linked, and linked
documents form a group.

Copies share a fingerprint, so the search runs on distinct fingerprints.  They meet in
buckets: of `distance + 2` blocks of bits, two close fingerprints agree on at least two,
so a bucket for every pair of blocks misses no link.  A table holds the Hamming distances of a
bucket's rows to reference fingerprints (the pivots).  By the triangle inequality, two rows
whose distances to any pivot differ by more than `distance` are no link.  So a bucket is sorted
by the distance to the first pivot, and a row meets only those up to `distance` further on; the
other pivots discard most of these pairs, and the rest is compared bit by bit.  A bucket reports a spanning forest of its links, never all pairs,
and one above `BUCKET_ROWS` rows is dealt out in parts, each pair of parts to a task.

A text without words (null, empty, white space) has fingerprint zero and is linked like
any other.  Repeated rows are copies of each other.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm.components import connected_components
from pageflow.llm.text import unused_name

SEED = 42
BUCKET_ROWS = 20_000
# Reference fingerprints: any fixed values spread over the 64-bit space will do.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), seed=SEED) for i in range(32)], dtype=np.uint64)


def text_fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), seed=SEED)
             for i in range(start, min(start + (1 << 16), n))), dtype=np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The text's fingerprint as a signed 64-bit integer, A-Z in lower case."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def bucket_masks(distance: int) -> list[int]:
    """Bit masks, as signed integers, of every pair of `distance + 2` blocks."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(a | b) for a, b in combinations(blocks, 2)]


def pairs_in_reach(keys: np.ndarray, reach: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """Pairs of rows of equal key whose `reach` differs by at most `distance`.

    Rows are sorted by key and reach.  Pairs come as first rows and how far on the second ones are.
    """
    first, apart = np.arange(len(keys)), 0
    while len(first):
        apart += 1
        first = first[first + apart < len(keys)]
        # A row out of reach of one is out of reach of all after it.
        first = first[(keys[first] == keys[first + apart]) & (reach[first + apart] - reach[first] <= distance)]
        yield first, apart


def bucket_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between rows of equal key."""
    table = np.bitwise_count(prints[None, :] ^ PIVOTS[:, None]).astype(np.int8)
    order = np.lexsort((table[0], keys))
    keys, prints, table = keys[order], prints[order], table[:, order]
    root, found = np.arange(len(keys)), []
    for first, apart in pairs_in_reach(keys, table[0], distance):
        i = first[root[first] != root[first + apart]]
        for coordinates in table[1:]:
            i = i[np.abs(coordinates[i] - coordinates[i + apart]) <= distance]
        i = i[np.bitwise_count(prints[i] ^ prints[i + apart]) <= distance]
        for a, b in zip(i.tolist(), (i + apart).tolist()):
            if root[a] != root[b]:
                found.append((order[a], order[b]))
                # Relabelling within one key's rows keeps each label exact.
                low = np.searchsorted(keys, keys[a], "left")
                high = np.searchsorted(keys, keys[a], "right")
                part = root[low:high]
                part[part == root[b]] = root[a]
    return found


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Columns a and b: links that connect all fingerprints within `distance` bits.

    `prints` has one column, fingerprint, of distinct signed 64-bit integers.
    """
    buckets = prints.select("fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(bucket_masks(distance))))).alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = buckets.join(sizes, "bucket").select(
        "fingerprint", "bucket", own.alias("own"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    keyed = dealt.select("fingerprint", F.xxhash64(
        "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("key"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            values = rows["fingerprint"].to_numpy()
            pairs = np.array(bucket_links(rows["key"].to_numpy(), values.view(np.uint64),
                                          distance), dtype=np.int64).reshape(-1, 2)
            return pd.DataFrame({"a": values[pairs[:, 0]], "b": values[pairs[:, 1]]})

        # A key's rows are consecutive but may go on in the next batch.
        held: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch) and held and batch["key"].iloc[-1] == held[0]["key"].iloc[0]:
                held.append(batch)
            elif len(batch):
                rows = pd.concat([*held, batch], ignore_index=True)
                cut = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]))
                yield compare(rows[:cut])
                held = [rows[cut:]]
        if held:
            yield compare(pd.concat(held, ignore_index=True))

    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(links, "a long, b long")


def fingerprint_groups(rows: DataFrame, distance: int) -> DataFrame:
    """Columns fingerprint and component (the group's name) of all fingerprints in `rows`."""
    prints = rows.select("fingerprint").distinct()
    components = connected_components(close_fingerprints(prints, distance))
    return prints.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """Columns `id`, fingerprint (hex) and component_id, the smallest id of the row's group."""
    rows = docs.select(F.col(f"`{id}`").alias("id"), fingerprint(
        F.col(f"`{text}`"), shingle).alias("fingerprint")).checkpoint()
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    grouped = fingerprint_groups(rows, distance).join(first, "fingerprint")
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = grouped.join(first, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text",
                           shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of `docs` for each group, all columns kept.

    It is the one with the smallest id; rows without an id come last.  Rows may share an id or
    have none: different texts that are no near duplicates all stay.
    """
    key, copy = unused_name(docs, "text_key"), unused_name(docs, "copy")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.xxhash64(f"`{text}`").alias("key"), fingerprint(
        F.col(f"`{text}`"), shingle).alias("fingerprint")).checkpoint()
    kept = rows.join(fingerprint_groups(rows, distance), "fingerprint").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("row")).select("row.id", "row.key")
    docs = docs.withColumn(key, F.xxhash64(f"`{text}`"))
    same = Window.partitionBy(f"`{id}`", key).orderBy(F.xxhash64(*columns))
    return docs.join(kept, docs[f"`{id}`"].eqNullSafe(kept["id"]) & (docs[key] == kept["key"]), "left_semi").withColumn(
        copy, F.row_number().over(same)).where(F.col(copy) == 1).drop(copy, key)
