"""Word-piece token counts without building the pieces.

Greedy word-piece tokenizing takes the longest piece at the start of a word, then the longest
continuing piece, and so on.  Here a trie of the vocabulary has failure links: when a node has
no branch for the next byte, the link leads to what is left of the text read after taking the
longest pieces off its front, and the node knows how many pieces that takes.  A word is read
once, byte by byte, and its count is the sum of those numbers.

A word that pieces cannot spell counts as one unknown token.  Words are runs of characters
other than ASCII white space.  A null text has no tokens; repeated rows are counted alike.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

START, REST = 0, 1
CACHED_WORDS = 1_000_000


class PieceCounter(dict):
    """Pieces of each word asked for, 0 if it cannot be spelled; keeps what it has counted."""

    def __init__(self, first: Iterable[str], further: Iterable[str]):
        """`first` pieces begin a word, `further` pieces continue one."""
        super().__init__()
        self.branches: dict[int, int] = {}   # node * 256 + byte -> node
        nodes, whole = 2, set()
        for root, pieces in ((START, first), (REST, further)):
            for piece in pieces:
                node = root
                for byte in piece.encode():
                    if (step := node << 8 | byte) not in self.branches:
                        self.branches[step] = nodes
                        nodes += 1
                    node = self.branches[step]
                if node != root:
                    whole.add(node)
        # Links of a node come from its parent's, so parents go first.
        self.link: list[int | None] = [None] * nodes
        self.taken = [0] * nodes
        below: dict[int, list[tuple[int, int]]] = {}
        for step, node in self.branches.items():
            below.setdefault(step >> 8, []).append((step & 255, node))
        queue = deque([START, REST])
        while queue:
            parent = queue.popleft()
            for byte, node in below.get(parent, ()):
                queue.append(node)
                if node in whole:
                    self.link[node], self.taken[node] = REST, 1
                    continue
                at, taken = self.link[parent], self.taken[parent]
                while at is not None and (at << 8 | byte) not in self.branches:
                    taken += self.taken[at]
                    at = self.link[at]
                if at is not None:
                    self.link[node], self.taken[node] = self.branches[at << 8 | byte], taken

    def __missing__(self, word: bytes) -> int:
        node, count = START, 0
        for byte in word:
            while (following := self.branches.get(node << 8 | byte)) is None:
                count += self.taken[node]
                node = self.link[node]
                if node is None:
                    self[word] = 0
                    return 0
            node = following
        while node != REST:
            count += self.taken[node]
            node = self.link[node]
            if node is None:
                count = 0
                break
        self[word] = count
        return count


def count_pieces(spark: SparkSession, text: Column, first: Iterable[str],
                 further: Iterable[str]) -> Column:
    """A struct of n_words, n_tokens and n_unknown for the whole text."""
    shared = spark.sparkContext.broadcast((list(first), list(further)))

    @F.pandas_udf("n_words long, n_tokens long, n_unknown long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(*shared.value)
        for batch in batches:
            rows = []
            for text in batch:
                pieces = [counter[w] for w in (text or "").encode().split()]
                unknown = pieces.count(0)
                rows.append((len(pieces), sum(pieces) + unknown, unknown))
                if len(counter) > CACHED_WORDS:
                    counter.clear()
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown"], dtype="int64")

    return counts(text)


def sentencepiece_vocabulary(path: str) -> tuple[list[str], list[str]]:
    """Pieces that begin and that continue a word, from a SentencePiece model file.

    Besides the pieces marked so, any single character may begin a word.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    mark = "▁"
    further = [p for p in pieces if mark not in p]
    return ([p[1:] for p in pieces if p.startswith(mark) and len(p) > 1]
            + [p for p in further if len(p) == 1], further)
