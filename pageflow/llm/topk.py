"""Exact top-k search by inner product, with MaxScore pruning.

A vector's dimensions are the terms and its integer components the impacts.  Tasks read the
candidates in shards and keep a list of impacts (postings) per term.  For a query, a term's
bound is the most it can add to a score within the shard.  The terms whose bounds together
cannot reach the query's k-th best score so far are non-essential: the others' postings are
traversed first, and the non-essential ones are probed, largest bound first, only for
candidates that can still compete.  Shards' results are merged by Spark.

Queries go out in blocks of `QUERY_ROWS`, one pass over the candidates each, so neither side
is ever whole in one place.

Vectors that are null or hold a null take no part; shorter vectors end in zeros.  Equal scores
go to the smaller id.  A repeated query row counts once; repeated candidate rows count one by
one.  A query never finds rows with its own id.  Scores are exact within 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 20_000


def scaled(vector: Column, factor: int) -> Column:
    """floor(factor * x) of every component; null if one is null, infinite or not a number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
                      & ~F.isnan(x.cast("double")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """One row of impacts per term, one column per vector."""
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return np.ascontiguousarray(rows.T)


def competitors(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray,
                least: float) -> tuple[np.ndarray, np.ndarray]:
    """Columns of `postings` that may score `least` or more, and their exact scores."""
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(bounds)
    rest = np.cumsum(bounds[order])
    split = int(np.searchsorted(np.maximum.accumulate(rest), least)) if least > -math.inf else 0
    scores = np.zeros(postings.shape[1], dtype=np.int64)
    for term in order[split:]:
        scores += query[term] * postings[term]
    alive = np.arange(len(scores))
    for place in range(split - 1, -1, -1):
        keep = scores + rest[place] >= least
        if not keep.all():
            alive, scores = alive[keep], scores[keep]
        scores = scores + query[order[place]] * postings[order[place]][alive]
    keep = scores >= least
    return alive[keep], scores[keep]


def search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Columns query_id, rank (from 1), id and score of each query's `k` best candidates.

    Both tables have columns id (long) and vector (array of long).
    """
    queries = queries.where("vector is not null and not exists(vector, x -> x is null)")
    candidates = candidates.where("vector is not null and not exists(vector, x -> x is null)")
    queries = queries.dropDuplicates(["id"]).checkpoint()
    found = None
    for part in range(parts := max(math.ceil(queries.count() / QUERY_ROWS), 1)):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas()
        best = best_of_block(block, candidates, k).checkpoint()
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def best_of_block(block: pd.DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Every task's `k` best candidates for each query of `block`."""
    width = max(map(len, block["vector"]), default=0)
    shared = candidates.sparkSession.sparkContext.broadcast(
        (block["id"].to_numpy(), matrix(list(block["vector"]), width).T.copy()))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, queries = shared.value
        tops = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids)
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["id"].to_numpy()
            postings = matrix([v[:width] for v in batch["vector"]], width)
            low, high = postings.min(axis=1, initial=0), postings.max(axis=1, initial=0)
            for i, query in enumerate(queries):
                top_scores, top_ids = tops[i]
                least = top_scores[-1] if len(top_scores) == k else -math.inf
                at, scores = competitors(query, postings, low, high, least)
                own = ids[at] != query_ids[i]
                scores = np.append(top_scores, scores[own])
                merged = np.append(top_ids, ids[at][own])
                order = np.lexsort((merged, -scores))[:k]
                tops[i] = scores[order], merged[order]
        for query_id, (scores, ids) in zip(query_ids, tops):
            if len(ids):
                yield pd.DataFrame({"query_id": query_id, "id": ids, "score": scores})

    return candidates.select("id", "vector").mapInPandas(best, "query_id long, id long, score long")
