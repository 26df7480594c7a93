"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the copies it should have in the mix.  Rates stay as close to one
as relative entropy allows while each source's words add up to its target, which makes them
exponential in a document's size, up to `most` copies: min(most, exp(multiplier * size)).
The multipliers, one per source, solve the convex dual by Newton steps.  A step is one Spark
aggregate over (source, size) counts; nothing per document or per source is collected.

Rates then become whole copies.  Within a source, sizes are rounded from the largest down and
each takes up the error left so far, so that a source misses its target by little more than
its smallest texts.  Among documents of one size, hashes of ids pick those with a copy more,
so reruns agree.

Documents of size zero keep one copy.  A null source is a source of its own.  Repeated rows
count, and are copied, one by one.  An empty table gives an empty mix.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm.text import unused_name, word_count

SLOT_ROWS = 1000
STEPS = 60
TOLERANCE = 1e-6


def exact_sum(values: Column) -> Column:
    """A sum that does not depend on the order of its rows."""
    return F.coalesce(F.sum(values.cast("decimal(38,9)")), F.lit(0)).cast("double")


def targets(sources: DataFrame, most: int) -> DataFrame:
    """`sources` (source, weight, source_size) with a target each.

    All sizes together are shared out by weight; what a source would get beyond `most` times
    its own size is shared among the others, again by weight.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit, share = most * F.col("source_size"), 0.0
    while True:
        free = F.col("weight") * share < limit
        held, weight = sources.agg(exact_sum(F.when(~free, limit)),
                                   exact_sum(F.when(free, F.col("weight")))).first()
        new = (total - held) / weight if weight else share
        if new <= share:
            break
        share = new
    return sources.withColumn("target", F.least(F.col("weight") * share, limit.cast("double")))


def rate(most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(F.col("multiplier") * F.col("x"), F.lit(50.0))))


def solve(cells: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """`cells` (source, size, n) with each size's rate; `sources` has source and target."""
    scale = cells.groupBy("source").agg(
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("scale"), F.min("size").alias("least"))
    state = sources.join(scale, sources["source"].eqNullSafe(scale["source"])).select(
        sources["source"].alias("of"), "target", "scale", F.lit(0.0).alias("multiplier"),
        (F.lit(-50.0) * F.col("scale") / F.col("least")).alias("low"),
        (F.lit(math.log(most) + 1e-9) * F.col("scale") / F.col("least")).alias("high"))
    state = state.checkpoint()
    paired = lambda: cells.join(state, cells["source"].eqNullSafe(state["of"])).withColumn(
        "x", F.col("size") / F.col("scale"))
    for _ in range(STEPS):
        words = F.col("n") * F.col("size") * rate(most)
        sums = paired().groupBy("of", "target", "scale", "multiplier", "low", "high").agg(
            exact_sum(words).alias("words"),
            exact_sum(F.when(rate(most) < most, words * F.col("x"))).alias("slope"))
        gap = F.log(F.col("words") / F.col("target"))
        low = F.when(gap < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - gap * F.col("words") / F.col("slope")
        # A step that leaves the bracket is replaced by halving it.
        step = F.when((F.col("slope") > 0) & (newton > low) & (newton < high), newton).otherwise(
            (low + high) / 2)
        done = F.abs(gap) <= TOLERANCE
        state = sums.select("of", "target", "scale", F.when(done, F.col("multiplier")).otherwise(
            step).alias("multiplier"), low.alias("low"), high.alias("high"),
            done.alias("done")).checkpoint()
        left = state.where(~F.col("done")).limit(1).count()
        state = state.drop("done")
        if not left:
            break
    return paired().select("source", "size", "n", "target", rate(most).alias("rate"))


def round_rates(cells: DataFrame, most: int) -> DataFrame:
    """Per source and size: copies all documents get, and how many get one more.

    A group is one source's distinct sizes, not its documents.
    """
    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ascending=False)
        wanted = taken = 0.0
        extra = []
        for size, n, rate in zip(group["size"], group["n"], group["rate"]):
            wanted += size * n * rate
            taken += size * n * math.floor(rate)
            more = min(max(round((wanted - taken) / size), 0), n) if rate < most else 0
            taken += size * more
            extra.append(more)
        return pd.DataFrame({"source": group["source"], "size": group["size"], "n": group["n"],
                             "copies": group["rate"].astype(int), "extra": extra})

    return cells.groupBy("source").applyInPandas(
        rounded, "source string, size long, n long, copies long, extra long")


def with_copies(docs: DataFrame, weights: DataFrame, id: str, source: str, size: str, name: str,
                most: int = 3) -> DataFrame:
    """`docs` with a struct column `name` of source_size, target and copies.

    `weights` has columns source and weight; a source it lacks has no part in the mix.
    """
    key = F.col(f"`{source}`").cast("string").alias("source")
    cells = docs.select(key, F.col(f"`{size}`").cast("long").alias("size")).groupBy(
        "source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    shares = targets(sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(
        sizes["source"], "weight", "source_size"), most).checkpoint()
    rates = solve(cells.where("size > 0"), shares.where("target > 0"), most)
    rounded = round_rates(rates, most)
    plan = cells.select("source", "size").join(
        shares, cells["source"].eqNullSafe(shares["source"])).select(
        cells["source"], "size", "source_size", "target")
    plan = plan.join(rounded, plan["source"].eqNullSafe(rounded["source"])
                     & (plan["size"] == rounded["size"]), "left").select(
        plan["source"].alias("of"), plan["size"].alias("words"), "source_size", "target",
        F.coalesce("n", F.lit(1)).alias("n"), F.coalesce(
            "copies", F.when(plan["size"] == 0, 1).otherwise(0)).alias("copies"),
        F.coalesce("extra", F.lit(0)).alias("extra")).checkpoint()
    # Documents of one source and size are dealt into slots of about SLOT_ROWS.
    temp = unused_name(docs, "plan")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    plan = plan.select(F.struct(*plan.columns).alias(temp))
    joined = docs.join(plan, F.col(f"`{source}`").cast("string").eqNullSafe(F.col(f"{temp}.of"))
                       & (F.col(f"`{size}`") == F.col(f"{temp}.words")))
    p, hashed = F.col(temp), F.xxhash64(F.col(f"`{id}`"), F.lit("mix"))
    slots = F.ceil(p["n"] / SLOT_ROWS)
    slot = F.pmod(hashed, slots)
    share = F.floor(p["extra"] * (slot + 1) / slots) - F.floor(p["extra"] * slot / slots)
    order = Window.partitionBy(p["of"], p["words"], slot).orderBy(hashed, F.col(f"`{id}`"))
    more = (F.row_number().over(order) <= share).cast("long")
    return joined.select(*columns, F.struct(
        p["source_size"].alias("source_size"), p["target"].alias("target"),
        (p["copies"] + more).alias("copies")).alias(name))


def cycled_weights(docs: DataFrame, source: str, cycle: tuple[float, ...]) -> DataFrame:
    """Weights for all sources by their order of code points, null last, repeating `cycle`."""
    names = docs.select(F.col(f"`{source}`").cast("string").alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.get(F.array(*map(F.lit, map(float, cycle))),
                                        place % len(cycle)).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame, id: str = "doc_id", source: str = "source",
        text: str = "text", most: int = 3) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it, all columns kept."""
    size, plan = unused_name(docs, "size"), unused_name(docs, "mixed")
    sized = docs.withColumn(size, word_count(F.col(f"`{text}`")))
    counted = with_copies(sized, weights, id, source, size, plan, most)
    copy = unused_name(counted, "copy")
    return counted.where(F.col(plan)["copies"] > 0).withColumn(copy, F.explode(
        F.sequence(F.lit(1), F.col(plan)["copies"].cast("int")))).select(
        *(F.col(f"`{c}`") for c in docs.columns))
