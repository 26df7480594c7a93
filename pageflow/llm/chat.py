r"""Conversations as training texts: windows of whole turns within a token budget.

A turn is written as `<turn ROLE>TEXT</turn>` and a line feed.  Control strings inside roles
and texts are escaped (`escaped`), so only the template marks turns, and `read_turns` gives the
very texts back.

A window takes as many turns as its budget holds, found in the prefix sums of their tokens.  It
begins with the conversation's system turn and repeats a limited history of the turns before it.
`loss` tells which characters to learn from: the assistant's texts, each in the window that
holds it first, and masked where history repeats it.

Long conversations are cut into sections of `SECTION` turn numbers, which different tasks
format.  The system turn and the history go along to the next section.

A null text or role counts as an empty one, a null turn number as the lowest.  Turns that share a
number are ordered by role, then text; repeated rows count one by one.  The system turn is the
first with that role; turns before it go without.  A turn that is longer than the budget gets a
window to itself and the system turn, and is not cut.  An empty table gives no windows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECTION = 256
HISTORY_TURNS = 8
OPEN, CLOSE = "<turn ", "</turn>"
ESCAPES = (("\\", r"\b"), (OPEN, r"\o"), (CLOSE, r"\c"), (">", r"\g"))
FIRST = -(1 << 62)
SYSTEM, HISTORY, FRESH = 0, 1, 2


def escaped(text: Column, role: bool = False) -> Column:
    r"""`text` without control strings; `>` ends a role, so there it is escaped too."""
    for plain, code in ESCAPES if role else ESCAPES[:-1]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    # Backslashes come last: until then each one begins a code.
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


@lru_cache(maxsize=1)
def tokenizer(definition: str):
    """This process's tokenizer, from the text of its JSON file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # one core to a task
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(definition)
    found.no_truncation()
    found.no_padding()
    return found


def token_counter(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """Counts a text's tokens by the tokenizers library, given the tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        found = tokenizer(shared.value).encode_batch_fast(texts.tolist(), add_special_tokens=False)
        return pd.Series([len(e.ids) for e in found], dtype="int64")

    return count


def windows(turns: DataFrame, tokens: Callable[[Column], Column], budget: int = 2048,
            history: int = 512) -> DataFrame:
    """Windows of all conversations in `turns` (conv_id, turn, role, text).

    `tokens` counts a text's tokens.  Columns: conv_id, section and window (their order), text,
    n_tokens, repeated (how many turns at the start were in earlier windows) and loss, spans of
    characters from start up to end.
    """
    role = F.coalesce("role", F.lit(""))
    turns = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(FIRST)).alias("turn"),
                         role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    section = F.floor(F.col("turn") / SECTION)
    last = F.pmod("turn", F.lit(SECTION)) >= SECTION - HISTORY_TURNS
    fresh = F.struct(section.alias("section"), F.lit(FRESH).alias("kind"))
    again = F.struct((section + 1).alias("section"), F.lit(HISTORY).alias("kind"))
    placed = turns.withColumn("at", F.explode(F.when(last, F.array(fresh, again)).otherwise(F.array(fresh))))
    system = turns.where("role = 'system'").groupBy("conv_id").agg(
        F.min(F.struct("turn", "role", "text")).alias("first")).select("conv_id", "first.*")
    later = turns.select("conv_id", section.alias("section")).distinct().join(system, "conv_id").where(
        F.col("section") > section)
    rows = placed.select("conv_id", "at.*", "turn", "role", "text").unionByName(
        later.withColumn("kind", F.lit(SYSTEM)))
    head = F.concat(F.lit(OPEN), escaped(F.col("role"), role=True), F.lit(">"))
    rows = rows.withColumn("head", F.length(head)).withColumn(
        "line", F.concat(head, escaped(F.col("text")), F.lit(CLOSE + "\n"))).withColumn("n", tokens(F.col("line")))
    order = ["conv_id", "section", "kind", "turn", "role", "text"]
    rows = rows.repartition("conv_id", "section").sortWithinPartitions(*order).select(
        "conv_id", "section", "kind", "role", "head", "line", "n")

    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in in_lots(windows_of_sections(batches, budget, history)):
            yield pd.DataFrame(found, columns=["conv_id", "section", "window", "text", "n_tokens", "repeated", "loss"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInPandas(form, f"conv_id {id_type}, section long, window int, text string, n_tokens long, "
                                  "repeated int, loss array<struct<start: int, end: int>>")


def in_lots(rows: Iterator[tuple], size: int = 1000) -> Iterator[list[tuple]]:
    lot = []
    for row in rows:
        lot.append(row)
        if len(lot) == size:
            yield lot
            lot = []
    if lot:
        yield lot


def windows_of_sections(batches: Iterator[pd.DataFrame], budget: int, history: int) -> Iterator[tuple]:
    """Windows of sorted turns.  At most about two sections' turns are held at a time."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for (conversation, section), turns in groupby(rows, lambda row: (row.conv_id, row.section)):
        system, held, fresh, window = None, [], 0, 0
        for turn in turns:
            if turn.kind == SYSTEM:
                system = turn
                continue
            if turn.kind == FRESH and fresh == SECTION:     # turns that share numbers
                for found in spans(system, held, len(held) - fresh, budget, history):
                    yield conversation, section, window, *found
                    window += 1
                system = system or next((t for t in held if t.role == "system"), None)
                held, fresh = held[-HISTORY_TURNS:], 0
            held.append(turn)
            fresh += turn.kind == FRESH
        if fresh:
            for found in spans(system, held, len(held) - fresh, budget, history):
                yield conversation, section, window, *found
                window += 1


def spans(system, turns: list, start: int, budget: int, history: int) -> Iterator[tuple]:
    """Windows over turns[start:]: text, tokens, number of repeated turns and loss spans."""
    before = np.cumsum([0, *(turn.n for turn in turns)])     # tokens before each turn
    # No history reaches behind the system turn, which each window after it repeats.
    first = 0
    if system:
        first = next((i + 1 for i, t in enumerate(turns[:start]) if t.line == system.line), 0)
    while start < len(turns):
        if not system:
            at = next((i for i, t in enumerate(turns[:start]) if t.role == "system"), None)
            if at is not None:
                system, first = turns[at], at + 1
        room = budget - (system.n if system else 0)
        allowed = min(history, max(room - turns[start].n, 0))
        oldest = max(int(np.searchsorted(before, before[start] - allowed)), start - HISTORY_TURNS, first)
        end = int(np.searchsorted(before, before[oldest] + room, side="right")) - 1
        end = max(end, start + 1)
        repeated = ([system] if system else []) + turns[oldest:start]
        taken = repeated + turns[start:end]
        ends = np.cumsum([len(turn.line) for turn in taken]).tolist()
        loss = [{"start": end - len(turn.line) + turn.head, "end": end - len(CLOSE) - 1}
                for turn, end in list(zip(taken, ends))[len(repeated):] if turn.role == "assistant"]
        yield "".join(turn.line for turn in taken), sum(turn.n for turn in taken), len(repeated), loss
        start = end


def read_turns(text: Column, repeated: Column) -> Column:
    """Structs role and text of the turns that a window holds first."""
    lines = F.split(text, CLOSE + "\n")
    lines = F.slice(lines, repeated + 1, F.size(lines) - 1 - repeated)

    def turn(line: Column) -> Column:
        head = F.substring_index(line, ">", 1)
        return F.struct(unescaped(head.substr(F.lit(len(OPEN) + 1), F.length(head))).alias("role"),
                        unescaped(line.substr(F.length(head) + 2, F.length(line))).alias("text"))

    return F.transform(lines, turn)


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under a window's loss mask, in order."""
    return F.transform(loss, lambda span: unescaped(text.substr(span["start"] + 1, span["end"] - span["start"])))
