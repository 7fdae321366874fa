"""Byte-level BPE encoding and decoding.

A vocabulary ranks byte strings; encoding a word merges its neighbouring pieces
in rank order until no merge is left. Text repeats its words, so each task folds
the merges over every distinct word once and looks it up after that. Decoding
joins the byte strings of the tokens again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import pandas_udf

from depthbook.llm.subwords import with_column
from depthbook.session import ship_by_value

ship_by_value(__name__)

#: How texts are cut into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of distinct words that a task remembers, and what each takes beside its letters; emptied beyond it.
REMEMBERED, ENTRY = 1 << 26, 250


@dataclass(frozen=True)
class BytePairs:
    """A vocabulary: byte strings by rank, single bytes included."""

    pieces: list[bytes]

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null ids give null."""
        pieces = self.pieces

        @pandas_udf("binary")
        def joined(rows: pd.Series) -> pd.Series:
            return rows.map(lambda row: None if row is None else b"".join(map(pieces.__getitem__, row.tolist())))

        return joined(ids)


def little_endian(ids: Column) -> Column:
    """Token ids as a row of unsigned 32-bit integers, the lowest byte first."""

    @pandas_udf("binary")
    def packed(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: None if row is None else row.astype("<u4").tobytes())

    return packed(ids)


def load_ranks(path: str) -> BytePairs:
    """Read a rank file: lines of a base64 byte string and its rank, from 0 without gaps."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    pieces = sorted(ranks, key=ranks.get)
    if [ranks[piece] for piece in pieces] != list(range(len(pieces))) or not all(bytes([b]) in ranks for b in range(256)):
        raise ValueError(f"{path} has gaps between its ranks or lacks single bytes")
    return BytePairs(pieces)


class WordTokens(dict):
    """Ids of words as little-endian 32-bit bytes, each word merged once."""

    def __init__(self, pieces: list[bytes]):
        self.ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self.words, self.held = regex.compile(SPLIT), 0

    def merged(self, word: bytes) -> Iterator[int]:
        """Fold the merges over a word: the lowest rank first, the leftmost of equal ones."""
        rank, size = self.ranks.get, len(word)
        # The end of the piece that starts at each place, and the start of the one that ends there.
        ends, starts = [*range(1, size + 1), -1], list(range(-1, size))
        merges = [(found, at, at + 2) for at in range(size - 1) if (found := rank(word[at : at + 2])) is not None]
        heapify(merges)
        while merges:
            _, start, end = heappop(merges)
            middle = ends[start]
            if ends[middle] != end:  # one of the two pieces has merged with another since
                continue
            ends[start], ends[middle], starts[end] = end, size, start
            for left, right in ((starts[start], end), (start, ends[end])):
                if left >= 0 and right >= 0 and (found := rank(word[left:right])) is not None:
                    heappush(merges, (found, left, right))
        at = 0
        while at < size:
            yield self.ranks[word[at : ends[at]]]
            at = ends[at]

    def __missing__(self, word: str) -> bytes:
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        spelled = word.encode()
        whole = self.ranks.get(spelled)
        self[word] = packed = array("I", self.merged(spelled) if whole is None else [whole]).tobytes()
        self.held += ENTRY + len(word) + len(packed)
        return packed

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words.findall(text)))


def encode(docs: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """``docs`` with a column ``ids``: the tokens of each whole ``text``.

    A null or empty text has no tokens. Repeated rows and all other columns stay
    as they are, but a column named ids is replaced. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(shared.value)
        for part in parts:
            rows = [words.of_text(text.as_py() or "") for text in part.column("text")]
            offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))
            kept = [name for name in part.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), ids], [*kept, "ids"])

    return docs.mapInArrow(encoded, with_column(docs.schema, "ids", T.ArrayType(T.IntegerType())))
