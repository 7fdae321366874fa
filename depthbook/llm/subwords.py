"""SentencePiece encoding of merge-type models by backtracking, and decoding.

A merge-type model joins neighbouring pieces in order of their scores until no
join is left. Instead of joining, the encoder takes the longest piece at each
place and goes back when it cannot go on. Two neighbouring pieces may stand side
by side only if joining their characters gives just these two again. A row of
pieces in which all neighbours pass this check is what joining gives for the
whole, and only one such row ends at each place: a place where the search fails
once needs no second visit, so the time grows in proportion to the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from depthbook.session import ship_by_value

ship_by_value(__name__)

#: Stands for a space inside pieces.
SPACE = "▁"
#: Distinct words, and pairs of pieces, that a worker remembers; each store is emptied beyond it.
REMEMBERED = 1 << 20


@dataclass(frozen=True)
class PieceModel:
    """Pieces and their scores, the ids of single bytes, and what each id stands for."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    spelled: list[bytes]


def load_pieces(path: str) -> PieceModel:
    """Read a merge-type model with byte fallback that keeps texts as they are, but for a space before them."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    if any(map(model.is_unused, ids)) or model.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a {SPACE}ﬁ{SPACE}":
        raise ValueError(f"{path} has unused pieces or changes texts before it encodes them")
    spelled, byte_ids, plain = [], [0] * 256, {}
    for i in ids:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            spelled.append(b"" if model.is_control(i) else " ⁇ ".encode())
        else:
            plain[piece] = i
            spelled.append(piece.replace(SPACE, " ").encode())
    if not any(byte_ids):
        raise ValueError(f"{path} has no pieces for single bytes")
    return PieceModel({piece: model.get_score(i) for piece, i in plain.items()}, plain, byte_ids, spelled)


class WordPieces(dict):
    """Ids of words as little-endian 32-bit bytes, each word encoded once."""

    def __init__(self, model: PieceModel):
        self.model, self.neighbours = model, {}
        self.matches = ahocorasick.Automaton()
        for piece in model.ids:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        # Where no piece has a space behind another character, words are encoded apart.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in model.ids)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else ".+", re.DOTALL)

    def joined(self, text: str) -> list[str]:
        """Join the characters of a short text: the highest score first, the leftmost of equal ones."""
        parts, score, none = list(text), self.model.scores.get, -np.inf
        joins = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while joins and (best := max(joins)) > none:
            i = joins.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joins[i]
            if i:
                joins[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(joins):
                joins[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are side by side."""
        pair = left, right
        if (known := self.neighbours.get(pair)) is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[pair] = self.joined(left + right) == [left, right]
        return known

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word; a character that is no piece stands alone."""
        longest = list(range(1, len(word) + 1))
        for last, length in self.matches.iter(word):
            longest[last + 1 - length] = last + 1
        failed, found, before, at, end = bytearray(len(word) + 1), [], None, 0, longest[0]
        while at < len(word):
            piece = word[at:end]
            if not failed[end] and (before is None or self.fit(before, piece)):
                found.append(piece)
                before, at = piece, end
                end = longest[at] if at < len(word) else at
                continue
            end -= 1
            while end > at + 1 and word[at:end] not in self.model.ids:
                end -= 1
            if end == at:  # no piece goes on from here
                failed[at] = 1
                at -= len(found.pop())
                before = found[-1] if found else None
        return found

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids, known, single = array("I"), self.model.ids, self.model.byte_ids
        for piece in self.pieces(word):
            if piece in known:
                ids.append(known[piece])
            else:
                ids.extend(single[byte] for byte in piece.encode())
        self[word] = packed = ids.tobytes()
        return packed

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE)))) if text else b""


def with_column(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    """``schema`` with the column ``name`` last, in place of one of that name."""
    return T.StructType([f for f in schema.fields if f.name != name] + [T.StructField(name, kind)])


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with a column ``ids``: the tokens of each whole ``text``.

    A null or empty text has no tokens. Repeated rows and all other columns stay
    as they are, but a column named ids is replaced. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordPieces(shared.value)
        for part in parts:
            rows = [words.of_text(text.as_py() or "") for text in part.column("text")]
            offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))
            kept = [name for name in part.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), ids], [*kept, "ids"])

    return docs.mapInArrow(encoded, with_column(docs.schema, "ids", T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with a column ``decoded``: the text that the tokens in ``ids`` stand for.

    The space put before a text goes again. Null ids give a null text, and bytes
    that form no character become U+FFFD. Other columns stay as they are, but a
    column named decoded is replaced.
    """
    # The second half of the list is for the first token of a text.
    pieces = pa.array([*model.spelled, *(piece.removeprefix(b" ") for piece in model.spelled)], pa.large_binary())
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def texts(ids: pa.Array) -> pa.Array:
        values, offsets = ids.values.to_numpy(zero_copy_only=False).copy(), ids.offsets.to_numpy()
        values[offsets[:-1][np.diff(offsets) > 0]] += len(shared.value) // 2
        spelled = shared.value.take(pa.array(values))
        bounds, data = (np.frombuffer(b, kind) if b else np.zeros(1, kind) for b, kind in zip(spelled.buffers()[1:], (np.int64, np.uint8)))
        decoded = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds[offsets].tobytes()), pa.py_buffer(data)])
        try:
            return decoded.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.as_py().decode(errors="replace") for text in decoded], pa.string())

    def decoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column("ids")
            found = texts(ids.fill_null([]) if ids.null_count else ids)
            if ids.null_count:
                found = pa.array([None if i.as_py() is None else t.as_py() for i, t in zip(ids, found)], pa.string())
            kept = [name for name in part.schema.names if name != "decoded"]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), found], [*kept, "decoded"])

    return docs.mapInArrow(decoded, with_column(docs.schema, "decoded", T.StringType()))
