"""Byte-level BPE: texts to token ids and back, by a published rank file.

A text is cut by the tokenizer's split pattern and each piece is merged on its
own. Merging always joins the pair of lowest rank, the leftmost one on a tie. A
segment tree over the piece's byte positions holds each live token's rank with
its right neighbour; the root names the next merge and a merge changes three
leaves, so a piece of n bytes costs O(n log n) however long it is (a page of
one repeated character, a base64 blob).

The work is one pass over the rows without any shuffle. Each Python worker
keeps the pieces it has met, up to a fixed number. Token ids are stored packed,
as little-endian unsigned 32-bit integers, the form training code maps into
memory.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resalytics.llm.text import small_text_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Rank of a position whose token cannot be merged with the next.
NO_PAIR = 1 << 40
#: Pieces a Python worker remembers, about 150 MB.
PIECES_KEPT = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file's token bytes and their ids: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    rank_of = ranks.get
    leaves = 1 << (n - 1).bit_length()
    pairs = [rank_of(piece[i : i + 2], NO_PAIR) for i in range(n - 1)]
    tree = pairs + [NO_PAIR] * (leaves - n + 1)
    level = tree
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        tree = level + tree
    tree.insert(0, NO_PAIR)  # the root is node 1, the children of node k are 2k and 2k + 1
    end = list(range(1, n + 1))  # where the token that starts at a position ends
    before = list(range(-1, n))  # where the token to the left of a position starts

    while (lowest := tree[1]) != NO_PAIR:
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] != lowest:
                node += 1
        start = node - leaves
        joined = end[start]
        stop = end[start] = end[joined]
        before[stop] = start
        changed = [(joined, NO_PAIR), (start, rank_of(piece[start : end[stop]], NO_PAIR) if stop < n else NO_PAIR)]
        if start:
            left = before[start]
            changed.append((left, rank_of(piece[left:stop], NO_PAIR)))
        for position, rank in changed:
            node = leaves + position
            tree[node] = rank
            while node > 1:
                other = tree[node ^ 1]
                if other < rank:
                    rank = other
                node >>= 1
                if tree[node] == rank:
                    break
                tree[node] = rank
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class PackedPieces(dict):
    """Packed ids of each piece met, computed on first use; emptied when full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES_KEPT:
            self.clear()
        packed = self[piece] = b"".join(
            [token.to_bytes(4, "little") for token in merge_piece(piece.encode(), self.ranks)]
        )
        return packed


class ByteBPE:
    """Encoder and decoder expressions for one rank file.

    The file (about 1 MB) is read where the job is started and broadcast, so
    executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None, pattern: str = SPLIT_PATTERN):
        small_text_batches(spark)
        path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
        self._ranks = spark.sparkContext.broadcast(read_ranks(path))
        self._pattern = pattern

    def encode(self, text: str | Column) -> Column:
        """Packed token ids (binary) of a text column; NULL counts as empty, empty has no ids."""
        ranks, pattern = self._ranks, self._pattern

        @F.pandas_udf("binary")
        def packed_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            pieces, split = PackedPieces(ranks.value), regex.compile(pattern).findall
            for texts in batches:
                yield pd.Series([b"".join(map(pieces.__getitem__, split(text or ""))) for text in texts], dtype=object)

        return packed_ids(text)

    def decode(self, packed: str | Column) -> Column:
        """The bytes that packed ids stand for; UTF-8 of the text where they came from `encode`."""
        ranks = self._ranks

        @F.pandas_udf("binary")
        def token_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokens = {rank: token for token, rank in ranks.value.items()}
            for series in batches:
                yield pd.Series(
                    [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in series],
                    dtype=object,
                )

        return token_bytes(packed)


def token_count(packed: str | Column) -> Column:
    return F.floor(F.octet_length(packed) / 4).cast("long")


def add_token_ids(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """`documents` with `token_ids` (packed) and `n_tokens` of the whole `text`; every row stays."""
    encoded = documents.withColumn("token_ids", ByteBPE(documents.sparkSession, rank_file).encode("text"))
    return encoded.withColumn("n_tokens", token_count("token_ids"))
