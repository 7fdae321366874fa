"""Cost-balanced packing of tokenised documents into fixed-length sequences.

Training time of a packed sequence grows with its length and, through
attention, with the square of each piece in it. Sequences that only balance
token counts therefore differ widely in cost. Here each piece is charged
``linear * n + n**2``, and pieces are placed from the longest down, each into
the cheapest sequence that still has room.

Packing needs no shuffle: a task packs the documents it reads, some millions of
tokens at a time, so memory does not grow with the input.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from depthbook.session import ship_by_value

ship_by_value(__name__)

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)

#: Tokens packed together by one task; bounds its memory.
GROUP_TOKENS = 1 << 22
#: Distinct words whose ids a worker remembers; the store is emptied beyond it.
REMEMBERED_WORDS = 1 << 20


def word_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The tokenizer's merges alone, as an encoder of single lower-case words.

    Its vocabulary lists the 256 bytes, the same bytes at the end of a word, and
    then one token per merge, so ids are merge ranks. The end of a word is
    written as the space that follows it.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown += sorted(set(range(256)) - set(shown))
    tokens = sorted(tokenizer.get_vocab(with_added_tokens=False).items(), key=lambda x: x[1])
    byte = {token: shown[i] for token, i in tokens[:256]}
    ranks = {bytes(byte[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): i for token, i in tokens}
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """Token ids of white-space separated words as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins words across it, so a text
    has the ids of its words in a row. Words of plain letters, with or without
    marks behind them, take the short way through the merges alone.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.words = word_encoding(self.tokenizer)
        # Letters below U+0130 are alone in their normal form and have one lower-case letter.
        letters = "".join(chr(c) for c in range(0x130) if chr(c).isalpha())
        self.plain = re.compile(f"([{letters}]+)([!-/:-@\\[-`{{-~]*)")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if found := self.plain.fullmatch(word):
            letters, marks = found.groups()
            ids = self.words.encode_ordinary(f"{letters.lower()} {marks} " if marks else f"{letters.lower()} ")
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = packed = array("I", ids).tobytes()
        return packed

    def of_text(self, text: str) -> bytes:
        # str.split() also cuts at these four control characters, which the tokenizer keeps.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.split()))


def place(lengths: np.ndarray, capacity: int, linear: float) -> list[tuple[int, int, int, int, int]]:
    """Where the tokens of documents of these lengths go.

    Returns (document, start, length, sequence, offset) for each piece. Every
    sequence is full except for the last few, whose lengths are powers of two.
    """
    pieces, made = [], 0
    for d in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[d]) - capacity + 1, capacity):
            pieces.append((int(d), start, capacity, made, 0))
            made += 1
    rest = lengths % capacity
    count = int(rest.sum()) // capacity
    cost, used, waiting = np.zeros(count), np.zeros(count, np.int64), []
    for d in np.argsort(-rest, kind="stable"):
        n, start = int(rest[d]), int(lengths[d] - rest[d])
        if not n:
            break
        roomy = np.where(used + n <= capacity, cost, np.inf)
        if not count or np.isinf(roomy[s := int(roomy.argmin())]):
            waiting.append((int(d), start, n))
            continue
        pieces.append((int(d), start, n, made + s, int(used[s])))
        cost[s] += linear * n + n * n
        used[s] += n
    # What fits nowhere whole is cut to fill the gaps, and then sequences of 2**k tokens.
    left = sum(n for _, _, n in waiting) - int((capacity - used).sum())
    gaps = [(made + int(s), int(used[s]), capacity) for s in np.argsort(cost, kind="stable") if used[s] < capacity]
    gaps += [(made + count + i, 0, 1 << b) for i, b in enumerate(b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1)]
    gaps.reverse()
    for d, start, n in waiting:
        while n:
            s, at, end = gaps.pop()
            take = min(n, end - at)
            pieces.append((d, start, take, s, at))
            start, n = start + take, n - take
            if at + take < end:
                gaps.append((s, at + take, end))
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, linear: float = 6144.0) -> DataFrame:
    """Token pieces of every document of ``docs`` (doc_id, text), placed in sequences.

    A document's ids are those of its whole text followed by ``end_id``; a null
    text counts as empty. A piece says where it starts in the document and in
    its sequence, and carries its ids as little-endian 32-bit integers.
    Repeated rows are packed as often as they occur, a null doc_id stays null,
    other columns are ignored, and an empty table gives no pieces. Sequences
    hold ``capacity`` tokens; the last few of each task hold a power of two, so
    nothing needs padding. Cutting is free: only documents longer than a
    sequence and the few that fill gaps are cut.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first = WordIds(tokenizer_json.value), (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        end = np.array([end_id], "<u4").tobytes()
        ids, texts, total = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            lengths = np.array([len(t) // 4 for t in texts])
            pieces = place(lengths, capacity, linear)
            for i in range(0, len(pieces), 2000):
                d, start, n, seq, at = map(np.array, zip(*pieces[i : i + 2000]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[x] for x in d], pa.int64()), pa.array(start), pa.array(n), pa.array(lengths[d]),
                    pa.array(first + seq), pa.array(at),
                    pa.array([texts[x][4 * a : 4 * (a + m)] for x, a, m in zip(d, start, n)], pa.binary()),
                ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            first += max(p[3] for p in pieces) + 1

        for part in parts:
            for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids.append(doc)
                texts.append(words.of_text(text.as_py() or "") + end)
                total += len(texts[-1]) // 4
                if total >= GROUP_TOKENS:
                    yield from packed()
                    ids, texts, total = [], [], 0
        if texts:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(batches, PIECES)
