"""Hard negatives for training embeddings: rows of another label that still score high.

An anchor's positives are its best rows of the same label.  For each of them, the hard negatives
are the best rows of other labels whose score lies in a band below the positive's.

Every vector is cut into segments, and each segment's mean and deviation are stored beside it.
Two segments of n components have an inner product of n * mean * mean', give or take at most
n * deviation * deviation', so the stored figures bound a pair's score from both sides.  Pairs
whose bounds miss the band, or the best rows found so far, are left out; the others are bounded
again over smaller segments, and only the survivors are scored, exactly within 64 bits.

Anchors go out in blocks of `ANCHOR_ROWS`, two passes over all vectors each.  A task keeps its
best rows per anchor, and Spark merges them, so neither side is ever whole in one place.

Rows with a null id, label or vector, or a null component, take no part.  Shorter vectors end in
zeros.  Equal scores go to the smaller id.  Of rows that share an anchor's id, the one with the
smallest label and vector is the anchor, and none is its match; elsewhere repeated rows count
one by one.  An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ANCHOR_ROWS = 10_000
FIRST_TILE, TILE = 64, 1024     # rows compared at a time: few until there are scores to beat
SEGMENTS = (1, 4, 16)
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def cuts(width: int, segments: int) -> np.ndarray:
    """Where each segment of `width` components begins."""
    return np.unique(np.arange(segments) * width // segments)


def padded(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def summarised(rows: DataFrame, width: int) -> DataFrame:
    """`rows` with vectors of equal width, and their segments' means and deviations."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = padded(batch["vector"], width)
            means, deviations = [], []
            for segments in SEGMENTS:
                starts = cuts(width, segments)
                lengths = np.diff(starts, append=width)
                mean = np.add.reduceat(vectors, starts, axis=1) / lengths
                apart = vectors - np.repeat(mean, lengths, axis=1)
                means.append(mean)
                deviations.append(np.sqrt(np.add.reduceat(apart * apart, starts, axis=1) / lengths))
            yield batch.assign(vector=list(vectors), means=list(np.hstack(means)),
                               deviations=list(np.hstack(deviations)))

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("id", "label", "vector").mapInPandas(
        summarise, f"id long, label {label}, vector array<long>, means array<double>, deviations array<double>")


def mine(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
         low: int = 30, high: int = 90) -> DataFrame:
    """The best `negatives` rows for each anchor and each of its `positives` positives.

    `rows` has columns id (long), label and vector (array of long); `anchor` tells which of them
    are anchors.  A negative scores `low` to `high` percent of the positive.  Columns: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    rows = rows.where("id is not null and label is not null and vector is not null "
                      "and not exists(vector, x -> x is null)")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    vectors = summarised(rows, width).checkpoint()
    anchors = vectors.where(anchor).groupBy("id").agg(F.min(F.struct(
        "label", "vector", "means", "deviations")).alias("row")).select("id", "row.*").checkpoint()
    found = None
    for part in range(parts := max(math.ceil(anchors.count() / ANCHOR_ROWS), 1)):
        block = Anchors(anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas())
        every = np.full((len(block.ids), 1), LEAST), np.full((len(block.ids), 1), MOST)
        near = best(block, every, vectors, True, positives).toPandas().sort_values(["anchor", "rank"])
        # The band below each positive; anchors with fewer positives have empty ones.
        bands = np.full((len(block.ids), positives), MOST), np.full((len(block.ids), positives), LEAST)
        at = near["anchor"], near["rank"] - 1
        bands[0][at], bands[1][at] = -percent(-near["score"], low), percent(near["score"], high)
        hard = best(block, bands, vectors, False, negatives)
        near = rows.sparkSession.createDataFrame(
            near.assign(anchor_id=block.ids[near["anchor"]], band=at[1])[
                ["anchor", "band", "anchor_id", "match", "score"]],
            "anchor int, band int, anchor_id long, positive_id long, positive_score long")
        hard = hard.join(near, ["anchor", "band"]).select(
            "anchor_id", "positive_id", "rank", F.col("match").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).checkpoint()
        found = hard if found is None else found.unionByName(hard)
    return found


def percent(scores: pd.Series, share: int) -> pd.Series:
    """`share` percent, rounded down; the product itself might not fit in 64 bits."""
    return scores // 100 * share + scores % 100 * share // 100


class Anchors:
    """Vectors and summaries as matrices, one row each."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        if len(rows):
            self.vectors, self.means, self.deviations = (
                np.stack(rows[c].map(np.asarray)) for c in ("vector", "means", "deviations"))

    def rows(self, which) -> Anchors:
        part = copy(self)
        part.__dict__.update({name: values[which] for name, values in self.__dict__.items()})
        return part


def best(anchors: Anchors, bands: tuple[np.ndarray, np.ndarray], vectors: DataFrame, same_label: bool,
         k: int) -> DataFrame:
    """The `k` best rows of the anchor's label, or of all others, in each band of each anchor.

    `bands` are the least and the greatest scores allowed, a row for each anchor.  Columns: anchor
    and band (their places), match, score and rank.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, bands))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, (low, high) = shared.value
        least = low.copy()      # rises to the k-th best score found
        held = pd.DataFrame({"anchor": [], "band": [], "match": [], "score": []}, dtype="int64")
        size = FIRST_TILE
        for batch in batches:
            if not (len(batch) and len(anchors.ids)):
                continue
            table, start = Anchors(batch), 0
            while start < len(batch):
                tile = table.rows(slice(start, start + size))
                lots = [held]
                for first in range(0, len(anchors.ids), TILE):
                    some = slice(first, first + TILE)
                    at, match, score = pairs(anchors.rows(some), tile, same_label, least[some].min(axis=1),
                                             high[some].max(axis=1))
                    pair, band = np.nonzero((score[:, None] >= least[some][at]) & (score[:, None] <= high[some][at]))
                    lots.append(pd.DataFrame({"anchor": at[pair] + first, "band": band, "match": match[pair],
                                              "score": score[pair]}))
                held = pd.concat(lots).sort_values(["anchor", "band", "score", "match"],
                                                   ascending=[True, True, False, True])
                rank = held.groupby(["anchor", "band"]).cumcount()
                last = held[rank == k - 1]
                least[last["anchor"], last["band"]] = last["score"]
                held = held[rank < k]
                start, size = start + size, min(2 * size, TILE)
        yield held

    found = vectors.mapInPandas(search, "anchor int, band int, match long, score long")
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "match")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def pairs(anchors: Anchors, table: Anchors, same_label: bool, least: np.ndarray,
          most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that score from `least` to `most` of their anchor: its place, the row's id, the score."""
    alive = (anchors.labels[:, None] == table.labels) == same_label
    alive &= anchors.ids[:, None] != table.ids
    places, width, first = np.arange(len(anchors.ids)), table.vectors.shape[1], 0
    longest = np.linalg.norm(anchors.vectors, axis=1).max() * np.linalg.norm(table.vectors, axis=1).max()
    for segments in SEGMENTS:
        starts = cuts(width, segments)
        lengths, level = np.diff(starts, append=width), slice(first, first := first + len(starts))
        middle = (anchors.means[:, level] * lengths) @ table.means[:, level].T
        spread = (anchors.deviations[:, level] * lengths) @ table.deviations[:, level].T
        spread += 1 + 1e-12 * longest       # more than rounding can take away
        alive &= middle + spread >= least[:, None]
        alive &= middle - spread <= most[:, None]
        left, right = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        anchors, table, alive = anchors.rows(left), table.rows(right), alive[np.ix_(left, right)]
        places, least, most = places[left], least[left], most[left]
        if not alive.size:
            break
    # Products of floats are fast, and exact while no sum can pass 2 ** 53.
    exact = float if longest < 1 << 53 else np.int64
    scores = (anchors.vectors.astype(exact) @ table.vectors.T.astype(exact)).astype(np.int64)
    alive &= (scores >= least[:, None]) & (scores <= most[:, None])
    left, right = np.nonzero(alive)
    return places[left], table.ids[right], scores[left, right]
